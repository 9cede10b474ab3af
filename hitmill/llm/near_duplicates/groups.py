"""Group documents into clusters of near duplicates.

Exact duplicates are collapsed into a single node before any comparison. The corpus is scanned twice:
once to compute all signatures, and once to build full shingle sets for texts that have a candidate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.llm.near_duplicates.confirmation import (
    verify_candidates,
    assign_pairs_to_blocks,
)
from hitmill.llm.near_duplicates.contraction import (
    find_connected_components,
    relabel_components,
)
from hitmill.llm.near_duplicates.crowds import (
    early_shingles,
    find_pivot_pairs,
    assign_unmatched_to_blocks,
)
from hitmill.llm.near_duplicates.forest import find_lsh_candidates
from hitmill.llm.near_duplicates.minhash import (
    Resemblance,
    hash_shingles,
    compute_sketch,
)
from hitmill.llm.texts import text_digest
from hitmill.operators.skew import (
    SkewedTable,
    broadcast_if_small,
    with_group_aggregates,
)
from hitmill.storage.scratch import materialize, materialize_and_clean_up


def near_duplicate_groups(
    docs: DataFrame, resemblance: Resemblance = Resemblance()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every input row.

    `component_id` is the smallest id in the row's connected component, whose edges are verified on full
    shingle sets. `kept` is true if that is the row's own id. Null or blank texts match nothing.
    Each row is treated as a separate document, so duplicate rows get the same result, and null ids
    sort last. Other columns are ignored, and empty input yields empty output.
    """
    members = materialize_and_clean_up(
        docs.sparkSession,
        "near-duplicates",
        lambda: _assign_group_members(docs, resemblance),
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return members.select("doc_id", "n_shingles", "component_id", is_kept.alias("kept"))


def drop_near_duplicates(
    docs: DataFrame, resemblance: Resemblance = Resemblance()
) -> DataFrame:
    """Keep only the row with the smallest id in each group, with all its columns. Ties are broken arbitrarily."""

    def find_duplicate_keys() -> DataFrame:
        is_head = F.col("is_head_text") & F.col("doc_id").eqNullSafe(
            F.col("component_id")
        )
        key_counts = (
            _assign_group_members(docs, resemblance)
            .groupBy("doc_id", "digest", is_head.alias("is_head"))
            .count()
        )
        return key_counts.filter(~F.col("is_head") | (F.col("count") > 1))

    duplicate_keys = materialize_and_clean_up(
        docs.sparkSession, "surplus-documents", find_duplicate_keys
    )
    unique_docs = _join_on_id_and_digest(docs, duplicate_keys, "left_anti")
    tied_keys = duplicate_keys.filter("is_head")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = _join_on_id_and_digest(docs, tied_keys, "left_semi")
    keyed = tied_docs.select(
        "doc_id", text_digest("text").alias("digest"), F.struct("*").alias("row")
    )
    return unique_docs.union(
        keyed.groupBy("doc_id", "digest")
        .agg(F.first("row").alias("row"))
        .select("row.*")
    )


def _join_on_id_and_digest(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join documents to materialized ids and text digests, broadcast if small to avoid shuffling the corpus."""
    condition = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
        text_digest(docs["text"]) == keys["digest"]
    )
    return docs.join(broadcast_if_small(keys, keys.count()), condition, how)


def _assign_group_members(docs: DataFrame, resemblance: Resemblance) -> DataFrame:
    """Return each row's `doc_id`, `digest`, `n_shingles`, `component_id` and `is_head_text`.

    `is_head_text` is true if the row has the same text as the head (the representative document) of its group.
    """
    docs = docs.select("doc_id", "text")
    sketches = docs.select(
        "doc_id",
        text_digest("text").alias("digest"),
        compute_sketch("text", resemblance).alias("sketch"),
    )
    signatures = materialize(
        sketches.select("doc_id", "digest", "sketch.*"), "signatures"
    )
    texts = signatures.filter(F.col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "signature"
    )
    texts = texts.agg(F.min("doc_id").alias("doc_id"))
    texts = materialize(
        texts.withColumn("node", F.monotonically_increasing_id()), "distinct-texts"
    )

    initial_components, merged_components = _find_components(docs, texts, resemblance)
    joined = texts.join(initial_components, "node", "left")
    labeled = relabel_components(
        joined.select(
            "digest", "doc_id", F.coalesce("component", "node").alias("component")
        ),
        merged_components,
    )
    min_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest"))
    heads = with_group_aggregates(
        materialize(labeled, "components"), ["component"], head=min_doc
    ).select("digest", "head")

    head = F.col("head")
    return (
        SkewedTable(signatures.drop("signature"), ["digest"])
        .join(heads, "left")
        .select(
            "doc_id",
            "digest",
            "n_shingles",
            F.coalesce(head["doc_id"], "doc_id").alias("component_id"),
            F.coalesce(head["digest"] == F.col("digest"), F.lit(True)).alias(
                "is_head_text"
            ),
        )
    )


def _find_components(
    docs: DataFrame, texts: DataFrame, resemblance: Resemblance
) -> tuple[DataFrame, DataFrame]:
    """Find connected components in two passes and return both mappings.

    The first pass maps nodes to components using LSH forest candidates and pivot pairs. The second
    merges those components using the remaining edges between nodes in oversized (`crowded`) buckets.
    """
    candidates = materialize(find_lsh_candidates(texts, resemblance), "candidates")
    shingle_sets = _build_candidate_shingle_sets(
        docs, texts, candidates, resemblance.shingle_words
    )
    prefix_shingles = early_shingles(
        shingle_sets.filter("crowded"), resemblance.percent
    )
    block_assignments = assign_pairs_to_blocks(
        candidates.dropna(), find_pivot_pairs(prefix_shingles)
    )
    components = find_connected_components(
        verify_candidates(block_assignments, shingle_sets, resemblance.percent)
    )
    return components, find_connected_components(
        verify_candidates(
            assign_unmatched_to_blocks(prefix_shingles, components),
            shingle_sets,
            resemblance.percent,
        )
    )


def _build_candidate_shingle_sets(
    docs: DataFrame, texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Materialize the `shingles` and `size` of each `node` that has a candidate or is `crowded`."""
    node = F.explode(F.array_compact(F.array("a", "b")))
    endpoints = candidates.select(node.alias("node"), F.isnull("b").alias("crowded"))
    nodes = endpoints.groupBy("node").agg(F.bool_or("crowded").alias("crowded"))
    candidate_keys = texts.join(nodes, "node").select(
        "doc_id", "digest", "node", F.col("n_shingles").alias("size"), "crowded"
    )
    candidate_docs = _join_on_id_and_digest(
        docs, materialize(candidate_keys, "wanted-texts"), "inner"
    )
    node_texts = candidate_docs.select(
        "node", "size", "crowded", "text"
    ).dropDuplicates(["node"])
    return materialize(
        node_texts.withColumn("shingles", hash_shingles("text", shingle_words)).drop(
            "text"
        ),
        "shingle-sets",
    )

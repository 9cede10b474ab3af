"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitmill.llm import queries
from hitmill.llm.near_duplicates import (
    Resemblance,
    crowds,
    drop_near_duplicates,
    near_duplicate_groups,
)
from hitmill.llm.near_duplicates.confirmation import verify_candidates
from hitmill.llm.near_duplicates.contraction import (
    find_connected_components,
    relabel_components,
)
from hitmill.llm.near_duplicates.forest import find_lsh_candidates
from hitmill.llm.near_duplicates.minhash import hash_shingles, compute_sketch
from hitmill.llm.near_duplicates.tiles import Tile
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_words,
)
from tests.support import spark_settings, read_stored_rows

MANY_SMALL_TASKS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}


def find_similar_pairs(shingle_sets):
    pairs = itertools.combinations(shingle_sets.items(), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 7 * len(x & y) >= 3 * (len(x) + len(y))
    ]


def expected_groups(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    group_ids = reference_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets)
    )
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            group_ids[doc_id],
            group_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    )


def apply_random_edits(words, num_edits, seed):
    rng = random.Random(seed)
    edited_words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited_words))
        edited_words[pos : pos + 1] = rng.choice([[], ["new"], [f"new{seed}"]])
    return " ".join(edited_words)


@pytest.fixture(scope="module")
def crowded_texts():
    """Return near duplicates with and without their original, texts sharing only boilerplate, a chain and exact copies."""
    with_original = [
        apply_random_edits(generate_words(1, 120), n % 7, n) for n in range(150)
    ]
    without_original = [
        apply_random_edits(generate_words(2, 120), 2 + n % 3, n) for n in range(150)
    ]
    boilerplate = [
        " ".join(generate_words(3, 80) + generate_words(100 + n, 10 + n % 20))
        for n in range(100)
    ]
    chain = [
        " ".join(generate_words(4, 900)[start : start + 100])
        for start in range(0, 800, 12)
    ]
    texts = (
        with_original
        + without_original
        + boilerplate
        + chain
        + ["the same few words"] * 200
    )
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.usefixtures("large_scale_plans")
def test_dense_clusters_chains_and_exact_duplicates_match_brute_force(
    spark, crowded_texts
):
    with spark_settings(spark, MANY_SMALL_TASKS_SETTINGS):
        groups_df = near_duplicate_groups(
            make_documents(spark, crowded_texts), Resemblance(region_size=2)
        )
    assert sorted(groups_df.collect()) == expected_groups(
        dict(enumerate(crowded_texts))
    )


def test_sample_data_groups_match_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_stored_rows(sample_dir(0.001), "documents")
    }
    assert sorted(
        queries.near_duplicates(spark, sample_dir(0.001)).collect()
    ) == expected_groups(texts)


def test_lsh_collisions_are_paired_or_flagged_as_overflow_with_low_average_degree(
    spark, crowded_texts
):
    config = Resemblance()
    sketched_df = make_documents(spark, sorted(set(crowded_texts))).withColumn(
        "sketch", compute_sketch("text", config)
    )
    signatures_df = sketched_df.selectExpr("doc_id AS node", "sketch.*")
    with spark_settings(spark, MANY_SMALL_TASKS_SETTINGS):
        candidates = {*map(tuple, find_lsh_candidates(signatures_df, config).collect())}
    buckets = defaultdict(list)
    for row in signatures_df.collect():
        for bucket_key in enumerate(row.signature):
            buckets[bucket_key].append(row[:2])
    for (a, x), (b, y) in {
        pair for nodes in buckets.values() for pair in itertools.combinations(nodes, 2)
    }:
        assert (
            (a, b) in candidates
            or {(a, None), (b, None)} <= candidates
            or 4 * min(x, y) < 3 * max(x, y)
        )
    degrees = Counter(node for pair in candidates if None not in pair for node in pair)
    assert sum(degrees.values()) < 2 * config.trees * len(degrees)


def test_prefix_filtering_alone_finds_all_components_with_small_tiles(
    spark, crowded_texts, monkeypatch
):
    monkeypatch.setattr(crowds, "_HELD_PER_TILE", 20)
    monkeypatch.setattr(crowds, "_VISITORS_PER_TILE", 30)
    texts = sorted(set(crowded_texts))
    shingles_df = make_documents(spark, texts).withColumn(
        "shingles", hash_shingles("text", 5)
    )
    shingles_df = shingles_df.selectExpr(
        "doc_id AS node", "shingles", "size(shingles) AS size"
    ).cache()
    assignments_df = crowds.assign_unmatched_to_blocks(
        crowds.early_shingles(shingles_df, 75),
        make_documents(spark, [], "node bigint, component bigint"),
    )
    nodes = range(len(texts))
    expected = find_similar_pairs(dict(enumerate(map(shingles, texts))))
    assert reference_connected_components(
        nodes, verify_candidates(assignments_df, shingles_df, 75).collect()
    ) == reference_connected_components(nodes, expected)


def test_tile_matches_set_jaccard_for_common_and_rare_shingles():
    rng = np.random.default_rng(0)
    shingle_sets = [
        np.flatnonzero(rng.random(300) < 3 / np.arange(1, 301)) for _ in range(200)
    ]
    build_sets = shingle_sets[:80]
    probe_sets = shingle_sets[60:]
    expected = [
        (m, n)
        for (m, x), (n, y) in itertools.product(
            enumerate(map(set, probe_sets)), enumerate(map(set, build_sets))
        )
        if 100 * len(x & y) >= 30 * len(x | y)
    ]
    assert [
        *zip(*Tile(build_sets).resembling(probe_sets, 30), strict=True)
    ] == expected and 100 < len(expected) < 9000


def test_templated_text_groups_match_brute_force(spark):
    template = generate_words(6, 130)
    rng = random.Random(0)
    texts = [
        " ".join(
            word if i % 10 else f"{word}{rng.randrange(3)}"
            for i, word in enumerate(template)
        )
        for _ in range(500)
    ]
    expected = expected_groups(dict(enumerate(texts)))
    assert (
        sorted(near_duplicate_groups(make_documents(spark, texts)).collect())
        == expected
    )
    assert 10 < sum(is_canonical for *_, is_canonical in expected) < 490


def test_connected_components_handles_long_chain_and_star_graph(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 500)]
        + [(1000, 1001), (1001, 1000)]
    )
    with spark_settings(spark, MANY_SMALL_TASKS_SETTINGS):
        component_rows = find_connected_components(
            make_documents(spark, edges, "a bigint, b bigint")
        ).collect()
    nodes = {node for edge in edges for node in edge}
    assert (
        len(component_rows) == len(nodes)
        and len({row.component for row in component_rows}) == 3
    )
    assert reference_connected_components(
        nodes, component_rows
    ) == reference_connected_components(nodes, edges)


@pytest.mark.usefixtures("large_scale_plans")
def test_relabeling_spreads_skewed_component_across_partitions(spark):
    skewed_df = spark.range(4000).selectExpr("id", "IF(id < 3000, 0, id) AS component")
    with spark_settings(spark, MANY_SMALL_TASKS_SETTINGS):
        relabeled_df = relabel_components(
            skewed_df,
            make_documents(
                spark, [(0, 3999), (3999, 3999)], "node bigint, component bigint"
            ),
        )
        rows = relabeled_df.select("component", F.spark_partition_id()).collect()
    rows_per_partition = Counter(
        partition_id for component, partition_id in rows if component == 3999
    )
    assert (len(rows), rows_per_partition.total()) == (4000, 3001) and max(
        rows_per_partition.values()
    ) < 2000


def test_handles_threshold_boundary_short_texts_and_edge_case_rows(spark):
    words = generate_words(5, 40)
    at_threshold = [(10, " ".join(words[:12])), (11, " ".join(words[:10]))]
    below_threshold = [(12, " ".join(words[20:35])), (13, " ".join(words[20:32]))]
    short_rows = [
        *enumerate(
            ["One  two", "one\ntwo", "one two three", "É", "é", "A text without an id"],
            14,
        )
    ]
    groups_df = near_duplicate_groups(
        make_documents(
            spark, EDGE_CASE_ROWS + at_threshold + below_threshold + short_rows
        )
    )
    canonical_sizes = {
        -5: 0,
        0: 0,
        1: 0,
        3: 1,
        4: 1,
        2**63 - 1: 149_996,
        10: 8,
        12: 11,
        13: 8,
        14: 1,
        16: 1,
        17: 1,
        18: 1,
        19: 1,
    }
    expected = [
        (doc_id, size, doc_id, True) for doc_id, size in canonical_sizes.items()
    ] + [(2, 1, 2, True)] * 3
    expected += [(11, 6, 10, False), (15, 1, 14, False), (None, 1, 19, False)]
    assert Counter(map(tuple, groups_df.collect())) == Counter(expected)


def test_drop_near_duplicates_deduplicates_identical_rows_and_preserves_columns(spark):
    edge_case_df = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(edge_case_df)
    assert deduplicated_df.columns == edge_case_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        set(EDGE_CASE_ROWS)
    )

"""Exact similarity join for texts in oversized LSH buckets, to recover links that a deep tree descent may miss.

Buckets overflow around boilerplate and heavily duplicated texts. The join uses prefix filtering: with shingles
ordered from rare to common, two near duplicates must share a shingle in both prefixes (Xiao et al., 2008).
Boilerplate sorts last, so texts that share nothing else are never compared. Duplicates do share prefix shingles;
each is first compared with the most typical copy (the pivot), and only unmatched ones are compared with the rest.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.values import integer_divide
from hitmill.operators.skew import SkewedTable, join_lookup
from hitmill.storage.scratch import materialize

# Approximate limits on the number of texts and shingles that a tile holds in memory.
_HELD_PER_TILE = 1024
_SHINGLES_PER_TILE = 1 << 19

# Target number of probes per tile, or per held text if that is more. Fewer would not justify shuffling the held texts.
_VISITORS_PER_TILE = 512
_PROBES_PER_INDEXED_SET = 4

# A prefix shingle can trigger a full set comparison, so even keys with a few hundred rows are split as skewed.
_ROW_COST = 20


def early_shingles(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return each `shingle` that could be the rarest one a `node` shares with a near duplicate, materialized.

    In that case, the near duplicate has at most `reach` shingles. `pivot` describes the text with the most
    slack (`reach` - `size`) among those with the shingle in their prefix, and `holders` counts those texts.
    """
    size = F.col("size")
    max_partner_size = F.col("reach")
    suffix_length = F.col("rest")
    postings = shingle_sets.select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    shared_counts = postings.groupBy("shingle").count().filter(F.col("count") > 1)
    by_frequency_desc = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    ranked = SkewedTable(postings, ["shingle"]).join(shared_counts)
    ranked = ranked.withColumn(
        "rest", F.row_number().over(by_frequency_desc).cast("bigint")
    )
    prefixes = ranked.filter(100 * suffix_length >= percent * size).select(
        "shingle",
        "node",
        "size",
        (integer_divide(suffix_length * (100 + percent), percent) - size).alias(
            "reach"
        ),
    )
    prefixes = materialize(prefixes, "early-shingles")
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.max(
            F.struct((max_partner_size - size).alias("spare"), "node", "size", "reach")
        ).alias("pivot"),
        F.min(size).alias("least_size"),
        F.count("*").alias("holders"),
    )
    with_stats = SkewedTable(prefixes, ["shingle"], _ROW_COST).join(
        shingle_stats.filter(F.col("holders") > 1)
    )
    return materialize(
        with_stats.filter(max_partner_size >= F.col("least_size")).drop("least_size"),
        "contested-shingles",
    )


def find_pivot_pairs(early: DataFrame) -> DataFrame:
    """Return distinct candidate pairs of a node `a` and a pivot `b` that it could match."""
    pivot = F.col("pivot")
    is_size_compatible = (F.col("size") <= pivot["reach"]) & (
        pivot["size"] <= F.col("reach")
    )
    candidates = early.filter(is_size_compatible & (F.col("node") != pivot["node"]))
    return candidates.select("node", "pivot.node").toDF("a", "b").distinct()


def assign_unmatched_to_blocks(early: DataFrame, components: DataFrame) -> DataFrame:
    """Return block membership rows that compare a shingle's unmatched texts with all of its texts.

    A text is unmatched (`stray`) if it is outside the component of the shingle's pivot.
    """
    size = F.col("size")
    max_partner_size = F.col("reach")
    node = F.col("node")
    # The join key can be skewed, because all duplicates of a text may have the same pivot.
    pivots = components.toDF("pivot", "main")
    labelled = join_lookup(
        early.withColumn("pivot", F.col("pivot.node")), pivots, ["pivot"], "left"
    )
    labelled = labelled.join(components, "node", "left")
    labelled = labelled.withColumns(
        {
            "component": F.coalesce("component", "node"),
            "main": F.coalesce("main", "pivot"),
        }
    )
    labelled = materialize(
        labelled.withColumn("stray", F.col("component") != F.col("main")),
        "placed-shingles",
    )

    unmatched_stats = (
        labelled.filter("stray")
        .groupBy("shingle")
        .agg(
            F.ceil(
                F.greatest(
                    F.count("*") / _HELD_PER_TILE, F.sum(size) / _SHINGLES_PER_TILE
                )
            ).alias("rows"),
            F.count("*").alias("strays"),
            F.bit_xor(F.xxhash64(node)).alias("members"),
            F.min(size).alias("least_size"),
            F.max(max_partner_size).alias("most_reach"),
        )
    )
    is_size_compatible = (size <= F.col("most_reach")) & (
        max_partner_size >= F.col("least_size")
    )
    candidates = (
        SkewedTable(labelled, ["shingle"], _ROW_COST)
        .join(unmatched_stats)
        .filter(F.col("stray") | is_size_compatible)
    )
    probes_per_tile = F.greatest(
        F.lit(_VISITORS_PER_TILE),
        _PROBES_PER_INDEXED_SET * F.col("strays") / F.col("rows"),
    )
    candidates = candidates.withColumn(
        "columns", F.ceil(F.col("holders") / probes_per_tile)
    )
    # Shingles with the same unmatched texts share their tiles, so a text is not shuffled once per shingle.
    group_key = F.xxhash64("main", "members", "columns").alias("crowd")
    candidates = candidates.select(
        group_key, "node", "component", "stray", "rows", "columns"
    ).distinct()
    candidates = candidates.withColumn("own_row", F.pmod(F.xxhash64(node), "rows"))

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        return df.withColumn(hash_axis, F.pmod(F.xxhash64(node), hash_axis)).withColumn(
            replicate_axis, F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1))
        )

    indexed = assign_tiles(
        candidates.filter("stray"), hash_axis="rows", replicate_axis="columns"
    ).withColumn("held", F.lit(True))
    probes = assign_tiles(
        candidates, hash_axis="columns", replicate_axis="rows"
    ).withColumn("held", F.lit(False))
    # Texts held in the same tile are compared there, and a pair of unmatched texts only needs probing in one direction.
    probes = probes.filter(~F.col("stray") | (F.col("rows") > F.col("own_row")))
    partners = F.lit(None).cast("array<bigint>")
    block = F.xxhash64("crowd", "rows", "columns")
    return indexed.union(probes).select(
        block.alias("block"), "node", "component", "held", partners.alias("partners")
    )

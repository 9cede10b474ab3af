"""Set similarity join: find one similar known set for each unknown set without an all-pairs comparison.

Known sets (`holders`) form the index side of the join and unknown sets (`seekers`) the probe side.
Sets are bucketed by MinHash LSH bands, from long bands, which only very similar sets share, down to
single tokens. The known sets in a bucket resemble each other and one match is enough, so each unknown
set is first compared with one representative per bucket. This resolves most sets that have a match
in linear time.

The remaining sets are checked against all known sets in their buckets. With tokens sorted from rare to
common, a pair can only reach the threshold if it passes the prefix and positional filters (Xiao et al.,
2008) and the bitmap filter (Sandes et al., 2020). A salted join applies these filters, and the exact
similarity is computed only for the pairs that pass.

Bucketing by prefix token has no false negatives, but the buckets grow with the number of sets, so the join
cost is estimated first. If it is high, LSH bands are considered instead: longer bands keep buckets small,
but more of them are needed for 99% recall at the threshold. The cheapest bucketing strategy is used.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions.text import fingerprint
from hitmill.operators.projection import with_computed
from hitmill.operators.skew import SkewedTable
from hitmill.storage.scratch import materialize

_NUM_BANDS = 64
_BITMAP_WORDS = [f"bits_{index}" for index in range(12)]

# Each probe row joins to many known sets, so the hot-key threshold for tokens is lowered by this factor.
_COMPARISON_COST = 100

# Cost of adding a set to a bucket, measured in pair comparisons.
_INDEXING_COST = 20

# LSH parameters for the full search: band lengths, signature size and allowed false-negative rate.
_FULL_BAND_LENGTHS = range(3, 9)
_FULL_SIGNATURE = 512
_MISS_PROBABILITY = 0.01

# Number of bands sampled to estimate the join cost of each band length.
_SAMPLE_BANDS = 8

# Prevents floating-point error from excluding a pair that lies exactly on the threshold.
_EPSILON = 1e-9


def find_similar_matches(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Match each unknown `item` to a known `partner` and return their `similarity`.

    The input has the columns `item`, `tokens` (distinct values) and `known`. The partner is a known
    item whose Jaccard similarity reaches the threshold, though not necessarily the most similar one.
    Items without a match are omitted.
    """
    token_hashes = F.transform("tokens", lambda token: F.xxhash64(token))
    sets_df = sets_df.filter(F.size("tokens") > 0).withColumns(
        {"id": fingerprint(F.col("item")), "tokens": token_hashes}
    )
    sets_df = materialize(sets_df, "token-sets")
    known_df = sets_df.filter("known")
    unknown_df = sets_df.filter(~F.col("known"))
    long_band_pairs_df = generate_candidate_pairs(
        unknown_df, known_df, _band_keys("tokens", np.repeat([6, 4], _NUM_BANDS))
    )
    matched_df = materialize(
        _best_partners(long_band_pairs_df, unknown_df, known_df, threshold),
        "settled-items",
    )
    unmatched_df = unknown_df.join(matched_df, "id", "left_anti")
    short_band_pairs_df = generate_candidate_pairs(
        unmatched_df,
        known_df,
        F.concat(_band_keys("tokens", np.repeat([3, 2], _NUM_BANDS)), "tokens"),
    )
    matched_df = matched_df.unionByName(
        materialize(
            _best_partners(short_band_pairs_df, unknown_df, known_df, threshold),
            "settled-items",
        )
    )
    unmatched_df = materialize(
        unknown_df.join(matched_df, "id", "left_anti"), "unsettled-items"
    )
    filtered_pairs_df = _filter_pairs_by_bounds(
        unmatched_df.unionByName(known_df), threshold
    )
    return matched_df.unionByName(
        _best_partners(filtered_pairs_df, unmatched_df, known_df, threshold)
    ).drop("id")


def generate_candidate_pairs(
    seekers: DataFrame, holders: DataFrame, bucket_keys: Column
) -> DataFrame:
    """Materialize (`id`, `partner_id`) pairs of each unknown set and one representative known set per bucket.

    The representative is the smallest known set, which has the fewest tokens an unknown set could lack.
    Half of the buckets use a pseudo-random known set instead.
    """
    bucket = F.col("bucket")
    rank = F.struct(
        F.size("tokens") * F.pmod(bucket, F.lit(2)), F.xxhash64("id", bucket), "id"
    )
    index_df = holders.withColumn("bucket", F.explode(bucket_keys))
    representatives_df = index_df.groupBy(bucket).agg(
        F.min(rank)["id"].alias("partner_id")
    )
    probe_df = materialize(
        seekers.select("id", F.explode(bucket_keys).alias("bucket")), "bucket-visits"
    )
    pairs_df = SkewedTable(probe_df, ["bucket"]).join(representatives_df)
    return materialize(pairs_df.select("id", "partner_id").distinct(), "candidates")


def _filter_pairs_by_bounds(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Materialize the (`id`, `partner_id`) pairs of unknown and known sets that pass the overlap bounds."""
    summary_cols = ["size", "remaining", "id", "shareable", *_BITMAP_WORDS]
    postings_df = materialize(
        _build_cheapest_postings(sets_df, threshold).select(
            "known", "token", *summary_cols
        ),
        "postings",
    )
    index_df = postings_df.filter("known").select(
        "token", F.struct(*summary_cols).alias("holder")
    )
    probe_df = postings_df.filter(~F.col("known"))
    known_set = F.col("holder")
    min_overlap = (F.col("size") + known_set["size"]) * (
        threshold / (1 + threshold)
    ) - _EPSILON
    hamming_distance = sum(
        F.bit_count(F.col(name).bitwiseXOR(known_set[name])) for name in _BITMAP_WORDS
    )
    pairs_df = (
        SkewedTable(probe_df, ["token"], _COMPARISON_COST)
        .join(index_df)
        .filter(F.least("remaining", known_set["remaining"]) >= min_overlap)
        .filter(
            (F.col("shareable") + known_set["shareable"] - hamming_distance) / 2
            >= min_overlap
        )
    )
    return materialize(
        pairs_df.select("id", known_set["id"].alias("partner_id")).distinct(),
        "candidates",
    )


def _build_cheapest_postings(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index on prefix tokens or LSH bands, whichever has the lower estimated cost.

    Returns one row per set and bucket (`token`), with the set's summary and its `remaining` token count.
    """
    summaries_df = materialize(
        _summarize_sets(sets_df).filter(
            F.col("shareable") + _EPSILON >= F.col("size") * threshold
        ),
        "outlines",
    )
    prefix_postings_df = summaries_df.select(
        "*", F.posexplode("common_first").alias("more_common", "token")
    )
    prefix_postings_df = prefix_postings_df.withColumn(
        "remaining", F.col("more_common") + 1
    )
    prefix_postings_df = prefix_postings_df.filter(
        F.col("remaining") + _EPSILON >= F.col("size") * threshold
    )

    miss_rates = {
        length: max(1 - threshold**length, _MISS_PROBABILITY)
        for length in _FULL_BAND_LENGTHS
    }
    band_counts = {
        length: math.ceil(math.log(_MISS_PROBABILITY, miss_rate))
        for length, miss_rate in miss_rates.items()
    }
    costs = {0: 0.0} | _estimate_join_cost(
        prefix_postings_df.withColumn("length", F.lit(0))
    )
    if costs[0] > _INDEXING_COST * min(band_counts.values()) * summaries_df.count():
        summaries_df = materialize(
            summaries_df.join(sets_df.select("id", "tokens"), "id"), "outlines"
        )
        sample_lengths = np.repeat(_FULL_BAND_LENGTHS, _SAMPLE_BANDS)
        sample_postings_df = summaries_df.select(
            "known",
            F.posexplode(_band_keys("tokens", sample_lengths)).alias("band", "token"),
        )
        sample_costs = _estimate_join_cost(
            sample_postings_df.withColumn(
                "length", F.get(F.lit(sample_lengths.tolist()), "band")
            )
        )
        costs |= {
            length: sample_costs[length] * band_counts[length] / _SAMPLE_BANDS
            for length in band_counts
        }
    if not (best_length := min(costs, key=costs.get)):
        return prefix_postings_df
    bucket_keys = _band_keys(
        "tokens", [best_length] * band_counts[best_length], _FULL_SIGNATURE
    )
    return summaries_df.select(
        "*",
        F.explode(bucket_keys).alias("token"),
        F.col("shareable").alias("remaining"),
    )


def _estimate_join_cost(postings_df: DataFrame) -> dict[int, float]:
    """Estimate, per band `length`, the cost of indexing the postings and comparing the pairs in each bucket."""
    pair_count = F.count_if("known").cast("double") * F.count_if(~F.col("known"))
    bucket_costs_df = postings_df.groupBy("length", "token").agg(
        (pair_count + _INDEXING_COST * F.count("*")).alias("work")
    )
    return dict(bucket_costs_df.groupBy("length").sum("work").collect())


def _summarize_sets(sets_df: DataFrame) -> DataFrame:
    """Return each set's `size` and its `shareable` tokens as a count, a bitmap and a sorted array (`common_first`).

    Tokens that occur on only one side of the join can never overlap, so excluding them tightens every bound.
    """
    tokens_df = sets_df.select(
        "id",
        "known",
        F.size("tokens").alias("size"),
        F.explode("tokens").alias("token"),
    )
    pair_count = F.count_if("known").cast("double") * F.count_if(~F.col("known"))
    shared_tokens_df = (
        tokens_df.groupBy("token")
        .agg(pair_count.alias("pairs"))
        .filter(F.col("pairs") > 0)
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod("token", F.lit(64)).cast("int")
    )
    word_index = F.pmod(F.shiftright("token", 6), F.lit(len(_BITMAP_WORDS)))
    return (
        SkewedTable(tokens_df, ["token"])
        .join(materialize(shared_tokens_df, "shareable-tokens"))
        .groupBy("id", "known", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("pairs", "token")), asc=False)[
                "token"
            ].alias("common_first"),
            F.count("*").alias("shareable"),
            *(
                F.bit_or(F.when(word_index == i, bit_mask).otherwise(0)).alias(name)
                for i, name in enumerate(_BITMAP_WORDS)
            ),
        )
    )


def _band_keys(tokens: str, lengths: Sequence[int], hashes: int = _NUM_BANDS) -> Column:
    """Return one LSH key per entry in `lengths`, hashing that many randomly chosen values of the MinHash signature."""
    rng = np.random.default_rng(0)
    multipliers = rng.integers(1 << 62, size=hashes) * 2 + 1
    # Each key is a randomly weighted sum of the signature values in its band.
    bands = [
        (rng.choice(hashes, n, replace=False), rng.integers(1 << 62, size=n) * 2 + 1)
        for n in lengths
    ]

    @F.arrow_udf("array<bigint>")
    def compute_band_keys(token_sets: pa.Array) -> pa.Array:
        values = token_sets.flatten().to_numpy()
        offsets = token_sets.offsets.to_numpy()[:-1] - token_sets.offsets[0].as_py()
        signatures = np.stack(
            [
                np.minimum.reduceat(values * multiplier, offsets)
                for multiplier in multipliers
            ]
        )
        band_keys = np.stack(
            [weights @ signatures[indices] for indices, weights in bands], axis=1
        )
        return pa.FixedSizeListArray.from_arrays(band_keys.ravel(), len(bands)).cast(
            token_sets.type
        )

    return compute_band_keys(tokens)


def _best_partners(
    candidates: DataFrame, seekers: DataFrame, holders: DataFrame, threshold: float
) -> DataFrame:
    """Score candidates by Jaccard similarity and keep each unknown set's best match at or above the threshold."""
    overlap = F.col("shared")
    partners_df = holders.select("id", "item", "tokens").toDF(
        "partner_id", "partner", "partner_tokens"
    )
    pairs_df = SkewedTable(
        SkewedTable(candidates, ["partner_id"]).join(partners_df), ["id"]
    ).join(seekers)
    return (
        with_computed(
            pairs_df, shared=F.size(F.array_intersect("tokens", "partner_tokens"))
        )
        .withColumn(
            "similarity",
            overlap / (F.size("tokens") + F.size("partner_tokens") - overlap),
        )
        .filter(F.col("similarity") >= threshold)
        .groupBy("id", "item")
        .agg(F.max(F.struct("similarity", "partner")).alias("best"))
        .select("id", "item", "best.partner", "best.similarity")
    )

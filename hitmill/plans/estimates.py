"""Sketch-based estimates for metrics whose exact computation would shuffle every distinct value."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions.text import composite_key
from hitmill.functions.values import is_present, to_utc_date
from hitmill.operators.bloom import probe_bloom_filter, write_bloom_filter
from hitmill.operators.filters import with_request_parts
from hitmill.operators.hits import filter_valid_times
from hitmill.plans.load import with_response_times
from hitmill.schema import VISITOR_KEY

# 2^15 registers: at most 32 KB per sketch, with a standard error of 0.6%.
_HLL_REGISTER_BITS = 15

# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_FAN_IN = 256


def daily_visitor_sketches(hits: DataFrame) -> DataFrame:
    """Return the exact `hits` count and a bounded-size HyperLogLog visitor `sketch` per site and day."""
    return (
        filter_valid_times(hits, "cdt")
        .withColumn("visitor", F.xxhash64(composite_key(*VISITOR_KEY)))
        .groupBy("idsite", to_utc_date(F.col("instant")).alias("day"))
        .agg(
            F.count("*").alias("hits"),
            F.hll_sketch_agg("visitor", _HLL_REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_unique_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and all-time unique visitors per site by merging the daily sketches."""
    periods = F.stack(
        F.lit(3),
        F.lit("day"),
        F.col("day"),
        F.lit("week"),
        F.trunc("day", "week"),
        F.lit("all"),
        F.lit(None),
    )
    return (
        sketches.select("*", periods.alias("grain", "period"))
        .groupBy("idsite", "grain", "period")
        .agg(
            F.coalesce("period", F.min("day")).alias("period_start"),
            F.sum("hits").alias("hits"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"),
        )
        .drop("period")
    )


def server_time_quantiles(requests: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the p50, p90 and p99 response times per host and day."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "ms", [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    by_day = with_response_times(requests).groupBy("http_host", "day")
    daily_stats = by_day.agg(F.count("*").alias("requests"), quantiles.alias("q"))
    return daily_stats.withColumns(
        {f"p{p}_ms": F.col("q")[i] for i, p in enumerate(percentiles)}
    ).drop("q")


def find_heavy_hitters(
    requests: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find clients, user agents and URIs with at least `min_share` of all requests, using frequent-item sketches.

    Regardless of row order, the count error is less than `tolerance / 2` of all requests, so there
    are no false negatives and no value with a share below `min_share - tolerance` is reported.
    """
    max_items_tracked = F.lit(math.ceil(6 / tolerance))
    cutoff = min_share - tolerance / 2
    dimensions = {
        "client": "client_ip",
        "agent": "http_user_agent",
        "uri": "request_uri",
    }

    def call_top_k(step: str, column_name: str, size: Column) -> Column:
        return F.call_function(f"approx_top_k_{step}", F.col(column_name), size)

    return (
        with_request_parts(requests)
        .select(*(F.col(source).alias(name) for name, source in dimensions.items()))
        .unpivot([], list(dimensions), "dimension", "value")
        .groupBy("dimension", (F.spark_partition_id() % _MERGE_FAN_IN).alias("group"))
        .agg(
            F.count("*").alias("rows"),
            call_top_k("accumulate", "value", max_items_tracked).alias("sketch"),
        )
        .groupBy("dimension")
        .agg(
            F.sum("rows").alias("rows"),
            call_top_k("combine", "sketch", max_items_tracked).alias("sketch"),
        )
        .select(
            "dimension",
            "rows",
            F.inline(call_top_k("estimate", "sketch", F.lit(math.ceil(2 / cutoff)))),
        )
        .filter(F.isnotnull("item") & (F.col("count") >= F.col("rows") * cutoff))
        .select(
            "dimension", F.col("item").alias("value"), F.col("count").alias("requests")
        )
    )


def write_request_id_filter(requests: DataFrame, folder: str) -> None:
    """Write a Bloom filter of the request ids, using about two bytes per id."""
    write_bloom_filter(_select_request_ids(requests), "request_id", folder)


def probe_request_id_filter(requests: DataFrame, folder: str) -> DataFrame:
    """Return `maybe_seen` for each record with a request id by probing the filter from `write_request_id_filter`."""
    return probe_bloom_filter(_select_request_ids(requests), "request_id", folder)


def _select_request_ids(requests: DataFrame) -> DataFrame:
    return requests.filter(is_present(F.col("request_id"))).select(
        "record_id", "request_id"
    )

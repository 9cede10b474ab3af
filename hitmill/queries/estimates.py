"""Approximate queries based on sketches, summaries and similarity search."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hitmill.plans import crawlers, estimates
from hitmill.sources.tables import (
    read_hits,
    read_requests,
    read_rules,
    split_by_arrival,
)
from hitmill.storage.files import write_parquet
from hitmill.storage.scratch import new_scratch_path


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall unique visitors from compact, persisted daily sketches."""
    sketches = estimates.daily_visitor_sketches(read_hits(spark, data_dir))
    return estimates.estimate_unique_visitors(
        write_parquet(sketches, new_scratch_path(spark, "visitor-sketches"))
    )


def approx_server_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily response-time quantiles per host over all requests."""
    return estimates.server_time_quantiles(read_requests(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clients, user agents and URIs that each account for at least 0.5% of all requests."""
    return estimates.find_heavy_hitters(read_requests(spark, data_dir))


def approx_seen_requests(
    spark: SparkSession,
    data_dir: str,
    new_from: datetime = datetime(2024, 3, 18, tzinfo=UTC),
) -> DataFrame:
    """Check new records against a compact membership filter of earlier request IDs, to detect redelivered logs."""
    past_requests, new_requests = split_by_arrival(
        read_requests(spark, data_dir), new_from
    )
    filter_dir = new_scratch_path(spark, "seen-requests")
    estimates.write_request_id_filter(past_requests, filter_dir)
    return estimates.probe_request_id_filter(new_requests, filter_dir)


def approx_similar_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted user agents that closely resemble a known bot's and are likely new versions or spelling variants."""
    return crawlers.find_agents_similar_to_bots(
        read_requests(spark, data_dir), read_rules(spark, data_dir)
    )

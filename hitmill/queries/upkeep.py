"""Maintenance and export of stored requests and hits, and audits of past deliveries."""

import secrets
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.plans import hit_exports, hit_upkeep, receipts, request_tables
from hitmill.sources.tables import (
    read_hits,
    read_requests,
    read_rules,
    read_table,
    split_by_arrival,
)
from hitmill.storage.files import write_parquet
from hitmill.storage.scratch import new_scratch_path

_EPHEMERAL_SECRET = secrets.token_bytes(32)


def typed_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the requests with timestamp and numeric types, recording every value that fails to cast."""
    table = request_tables.write_typed_requests(
        read_requests(spark, data_dir), new_scratch_path(spark, "typed-requests")
    )
    numeric_cols = ("status_code", "bytes", "server_ms", "latitude", "longitude")
    return table.read().select(
        "record_id", "requested_at", "day", *numeric_cols, "invalid_fields"
    )


def upsert_requests(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime = datetime(2024, 3, 18, tzinfo=UTC),
) -> DataFrame:
    """Upsert the requests in two loads, without double-counting duplicates or corrections."""
    table = request_tables.RequestTable(spark, new_scratch_path(spark, "requests"))
    for load_df in split_by_arrival(read_requests(spark, data_dir), second_load_from):
        table.merge(load_df)
    return table.read().select(
        "record_id", "request_id", "status", "bytes_sent", "copies", "first_received_at"
    )


def upsert_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime = datetime(2024, 2, 5, tzinfo=UTC),
) -> DataFrame:
    """Build the daily traffic rollup in two loads; the second includes late-arriving hits for earlier days."""
    rollup = hit_upkeep.DailyRollup(spark, new_scratch_path(spark, "daily-rollup"))
    for load_df in split_by_arrival(read_hits(spark, data_dir), second_load_from):
        rollup.merge(load_df)
    return rollup.summary.read()


def purge_excluded_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete hits that match the current bot and IP address rules from a copy of the stored hits."""
    hits_copy = hit_upkeep.write_partitioned_by_day(
        read_hits(spark, data_dir), new_scratch_path(spark, "hits")
    )
    return hit_upkeep.purge_excluded(hits_copy, read_rules(spark, data_dir))


def repair_escaped_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair mojibake (non-ASCII text stored as one character per byte) and return only the affected hits."""
    repaired_df = hit_upkeep.repair_mojibake(read_hits(spark, data_dir)).filter(
        F.col("repaired_fields") > 0
    )
    return repaired_df.select("hit_id", *hit_upkeep.FREE_TEXT_FIELDS, "repaired_fields")


def remove_resent_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the stored hits without the duplicates caused by resent batches."""
    deduped_df = write_parquet(
        hit_upkeep.deduplicate_resent_hits(read_hits(spark, data_dir)),
        new_scratch_path(spark, "cleaned-hits"),
    )
    return deduped_df.select(
        "batch_id", "batch_pos", "hit_id", "received_at", "url", "cdt", "copies"
    )


def anonymize_hits(
    spark: SparkSession, data_dir: str, secret: bytes = _EPHEMERAL_SECRET
) -> DataFrame:
    """Export anonymized hits. Pass the same `secret` to keep pseudonyms stable across exports."""
    return hit_exports.export_anonymized(
        read_hits(spark, data_dir), secret, new_scratch_path(spark, "anonymized-hits")
    )


def sample_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits for a deterministic 10% sample of visitors, so that visits stay complete."""
    return hit_exports.sample_by_visitor(read_hits(spark, data_dir)).select(
        "hit_id", "idsite", "cip", "ua", "cdt", "url"
    )


def replay_hits_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each site's hits as bulk requests in chronological order, to backfill a new tracker."""
    hits_df = hit_upkeep.deduplicate_resent_hits(read_hits(spark, data_dir))
    return hit_exports.export_in_time_order(
        hits_df, new_scratch_path(spark, "replay-payloads")
    )


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files and runs of past imports succeeded, based on their delivery receipts."""
    return receipts.compute_run_status(read_table(spark, data_dir, "delivery_receipts"))


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivery receipts with the tracker's stored hits to find lost, partial and duplicated batches."""
    return receipts.reconcile(
        read_table(spark, data_dir, "delivery_receipts"), read_hits(spark, data_dir)
    )


def delivery_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which consecutive posts to the tracker failed."""
    return receipts.detect_outages(read_table(spark, data_dir, "delivery_receipts"))

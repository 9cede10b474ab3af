"""Streaming jobs, backfilled from warehouse tables in increments and restarted after each increment."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.queries.imports import load_import_settings, load_recorded_transport
from hitmill.sources.tables import (
    read_archive,
    read_hits,
    read_lines,
    read_requests,
    read_rules,
    read_table,
)
from hitmill.storage.scratch import new_scratch_path
from hitmill.streaming.dedupe import RequestDeduplicator
from hitmill.streaming.imports import HitBatcher, FileImportJob, LineImportJob
from hitmill.streaming.live_rules import LiveFilter
from hitmill.streaming.monitors import ErrorAlerts, VerdictMonitor
from hitmill.streaming.receipts import ReceiptMatcher
from hitmill.streaming.replay import TableReplay, backfill
from hitmill.streaming.visits import VisitSessionizer


def stream_import_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a stream of raw log lines into stored hits, quarantining invalid lines."""
    job = LineImportJob(
        spark,
        new_scratch_path(spark, "line-import"),
        load_import_settings(spark, data_dir),
    )
    backfill(job, _build_line_replay(spark, data_dir))
    return job.hits.read().drop("day")


def stream_batch_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group streamed hits into full batches per file and return each hit's batch number and position."""
    job = HitBatcher(
        spark,
        new_scratch_path(spark, "batch-filler"),
        load_import_settings(spark, data_dir),
    )
    backfill(job, _build_line_replay(spark, data_dir))
    job.finish()
    return job.hits.read().select("file_id", "line_no", "batch_no", "batch_pos")


def stream_file_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import and post each file as it arrives, and return the daily delivery totals."""
    archive = read_archive(spark, data_dir)
    settings = load_import_settings(spark, data_dir)
    transport = load_recorded_transport(spark, data_dir)
    job = FileImportJob(
        spark, new_scratch_path(spark, "file-import"), archive.only, settings, transport
    )
    backfill(job, TableReplay(archive.files, "arrived_at"))
    return job.totals.read()


def stream_verdict_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate kept, dropped and late-arriving traffic into hourly windows."""
    job = VerdictMonitor(
        spark, new_scratch_path(spark, "verdict-monitor"), read_rules(spark, data_dir)
    )
    backfill(job, _build_request_replay(spark, data_dir))
    return job.hours.read().drop("week")


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a host has too many server errors in a one-hour sliding window."""
    job = ErrorAlerts(spark, new_scratch_path(spark, "error-alerts"))
    backfill(job, _build_request_replay(spark, data_dir))
    return job.alerts.read().drop("week")


def stream_dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the request stream, since the log shipper may deliver a request more than once."""
    job = RequestDeduplicator(spark, new_scratch_path(spark, "deduplicator"))
    backfill(job, _build_request_replay(spark, data_dir))
    return job.requests.read()


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests into a visits table, merging two visits when a late request closes the gap between them."""
    job = VisitSessionizer(
        spark, new_scratch_path(spark, "visit-tracker"), read_rules(spark, data_dir)
    )
    backfill(job, _build_request_replay(spark, data_dir))
    return job.visits()


def stream_receipt_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the receipt stream against the stored-hit stream to check which acknowledged batches arrive on time."""
    job = ReceiptMatcher(spark, new_scratch_path(spark, "receipt-matcher"))
    receipt_replay = TableReplay(
        read_table(spark, data_dir, "delivery_receipts"), "sent_at"
    )
    hit_replay = TableReplay(
        read_hits(spark, data_dir).select("batch_id", "batch_pos", "received_at"),
        "received_at",
    )
    backfill(job, receipt_replay, hit_replay)
    return job.outcomes().drop("sent_at", "day")


def stream_rule_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter streaming requests as the rules change, applying the rules in effect at each request's arrival time."""
    job = LiveFilter(
        spark,
        new_scratch_path(spark, "live-filter"),
        read_table(spark, data_dir, "exclusion_rules"),
    )
    rule_change_replay = TableReplay(
        read_table(spark, data_dir, "rule_changes"), "changed_at"
    )
    backfill(job, _build_request_replay(spark, data_dir), rule_change_replay)
    return job.verdicts.read().select("record_id", "verdict", "rule_id", "rules_as_of")


def _build_line_replay(spark: SparkSession, data_dir: str) -> TableReplay:
    """Build a replay ordered by line number, to simulate tailing all files concurrently."""
    return TableReplay(read_lines(spark, data_dir), "line_no")


def _build_request_replay(spark: SparkSession, data_dir: str) -> TableReplay:
    return TableReplay(read_requests(spark, data_dir), "received_at")

"""Import jobs for the archived log files."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.delivery.ledger import DeliveryLedger
from hitmill.delivery.transport import RecordedTransport, Tracker
from hitmill.operators.files import join_lines_to_files
from hitmill.operators.line_keys import LINE_KEY
from hitmill.operators.records import parse_records
from hitmill.plans.hit_store import HitStore, ClassifiedLineTables
from hitmill.plans.importing import (
    LINE_COUNT_COLUMNS,
    build_bulk_requests,
    run_import,
    validate_logs,
)
from hitmill.plans.reimports import LineLedger, OverlappingLogImporter
from hitmill.plans.rule_audits import apply_rule_changes
from hitmill.plans.salvage import recover_quarantined_lines
from hitmill.plans.sites import prepare_site_imports
from hitmill.rules import RuleSet
from hitmill.schema import LOG_FIELDS
from hitmill.settings import ImportSettings
from hitmill.sources.archive import write_files, restore_lines
from hitmill.sources.log_files import open_logs, read_numbered_lines
from hitmill.sources.tables import read_archive, read_lines, read_rules, read_table
from hitmill.storage.payloads import read_payloads, write_payloads
from hitmill.storage.scratch import new_scratch_path

# This tracker is never contacted: dry runs get their responses from `load_recorded_transport`.
DRY_RUN_TRACKER = Tracker(
    url="https://tracker.invalid", token="rehearsal", connections=None
)


def load_import_settings(spark: SparkSession, data_dir: str) -> ImportSettings:
    """Return import settings with the warehouse's rules and the default site and batch size."""
    return ImportSettings(read_rules(spark, data_dir), tracker=DRY_RUN_TRACKER)


def load_recorded_transport(spark: SparkSession, data_dir: str) -> RecordedTransport:
    """Return a transport that replays responses from the warehouse's `tracker_replies` table."""
    return RecordedTransport(read_table(spark, data_dir, "tracker_replies"))


def build_always_ok_transport(spark: SparkSession, data_dir: str) -> RecordedTransport:
    """Return a transport that reports success for every request."""
    return RecordedTransport(read_table(spark, data_dir, "tracker_replies").limit(0))


def import_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the import end to end, from text files to posted batches, and report per-file and overall status."""
    logs = restore_lines(read_archive(spark, data_dir), new_scratch_path(spark, "logs"))
    settings = load_import_settings(spark, data_dir)
    transport = load_recorded_transport(spark, data_dir)
    report = run_import(spark, logs, settings, transport=transport, check=False)
    count_columns = ("found", "filtered", "submitted", "batches", "failed_batches")
    return report.files.select(
        "file_id", "path", "state", *count_columns, "ok", "run_ok"
    )


def import_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the import and report its failures: unreadable files, first bad lines and rejected bulk requests."""
    settings = load_import_settings(spark, data_dir)
    transport = load_recorded_transport(spark, data_dir)
    return run_import(
        spark, read_archive(spark, data_dir), settings, transport=transport, check=False
    ).failures


def import_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that an import of the text files would drop and send, without sending anything."""
    logs = restore_lines(read_archive(spark, data_dir), new_scratch_path(spark, "logs"))
    report = run_import(
        spark,
        logs,
        ImportSettings(read_rules(spark, data_dir)),
        dry_run=True,
        check=False,
    )
    return report.files.select("file_id", "state", *LINE_COUNT_COLUMNS, "ok", "run_ok")


def validate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files can be imported and the first bad line of each rejected file."""
    file_states = validate_logs(
        read_archive(spark, data_dir), read_rules(spark, data_dir)
    )
    return file_states.select(
        "file_id", "state", "malformed_lines", "error_lines", "first_bad_line"
    )


def import_hits_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the text files into a hits table partitioned by day, and return that table."""
    logs = restore_lines(
        read_archive(spark, data_dir),
        new_scratch_path(spark, "logs"),
        keep_line_numbers=True,
    )
    store = HitStore(spark, new_scratch_path(spark, "hit-store"))
    store.add(logs, load_import_settings(spark, data_dir))
    return store.hits.read()


def import_incremental(
    spark: SparkSession,
    data_dir: str,
    second_run_from: datetime = datetime(2024, 3, 21, tzinfo=UTC),
) -> DataFrame:
    """Import the files in two runs, with newer files overwriting the hits for the same path, and report each path."""
    archive = read_archive(spark, data_dir)
    settings = load_import_settings(spark, data_dir)
    store = HitStore(spark, new_scratch_path(spark, "hit-store"))
    first_run_files = archive.files.filter(F.col("arrived_at") < second_run_from)
    store.add(replace(archive, files=first_run_files), settings, replace_paths=True)
    store.add(archive, settings, replace_paths=True)
    return store.paths()


def import_new_lines(
    spark: SparkSession,
    data_dir: str,
    second_run_from: datetime = datetime(2024, 3, 21, tzinfo=UTC),
) -> DataFrame:
    """Import overlapping files in two runs, posting only lines not already seen in an earlier file."""
    archive = read_archive(spark, data_dir)
    settings = load_import_settings(spark, data_dir)
    importer = OverlappingLogImporter(spark, new_scratch_path(spark, "overlapping"))
    is_first_run = F.col("arrived_at") < second_run_from
    first_report, second_report = (
        importer.add(
            archive.only(archive.files.filter(predicate)),
            settings,
            build_always_ok_transport(spark, data_dir),
        )
        for predicate in (is_first_run, ~is_first_run)
    )
    return first_report.union(second_report).select(
        "file_id", "state", "known_hits", "new_hits", "batches", "first_new_line"
    )


def backfill_rule_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the files, backfill under the updated rules, and list hits that were undelivered or are now excluded."""
    archive = read_archive(spark, data_dir)
    settings = load_import_settings(spark, data_dir)
    ledger_dir = new_scratch_path(spark, "line-ledger")
    initial_run = LineLedger(spark, ledger_dir).backfill(
        archive, settings, load_recorded_transport(spark, data_dir)
    )
    updated_rules_df = apply_rule_changes(
        *(
            read_table(spark, data_dir, name)
            for name in ("exclusion_rules", "rule_changes")
        )
    )
    updated_settings = replace(settings, rules=RuleSet.from_table(updated_rules_df))
    backfill_run = LineLedger(spark, ledger_dir).backfill(
        archive, updated_settings, build_always_ok_transport(spark, data_dir)
    )
    comparison = backfill_run.actions.join(
        initial_run.verdicts.withColumnRenamed("verdict", "old_verdict"), LINE_KEY
    )
    new_verdict = F.col("verdict").alias("new_verdict")
    return comparison.select(
        *LINE_KEY, "action", "old_verdict", new_verdict, "batch_no", "url", "cip", "cdt"
    )


def import_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import valid lines even from partially corrupt files, quarantine bad lines, and report each line's destination."""
    return _classify_archived_lines(spark, data_dir).destinations()


def salvage_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the quarantined lines and report the verdict for each record they contain."""
    records = recover_quarantined_lines(
        _classify_archived_lines(spark, data_dir), load_import_settings(spark, data_dir)
    )
    hit_fields = (
        f"hit.{field}" for field in ("url", "cip", "cdt", "country", "dimension1")
    )
    return records.select(*LINE_KEY, "record_no", "verdict", *hit_fields)


def import_multi_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare each site's bulk requests using its own rules and batch size, and report per-file status."""
    site_settings = read_table(spark, data_dir, "site_settings")
    output_dir = new_scratch_path(spark, "site-payloads")
    return prepare_site_imports(
        read_archive(spark, data_dir),
        site_settings,
        read_rules(spark, data_dir),
        output_dir,
    )


def export_bulk_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bulk request payloads for all accepted files to a directory, then read them back."""
    return _write_and_read_payloads(spark, data_dir).drop("submitted_so_far")


def deliver_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post every bulk request once, and return the delivery receipts with each file's progress."""
    batches = build_bulk_requests(
        read_archive(spark, data_dir), load_import_settings(spark, data_dir)
    )
    ledger = DeliveryLedger(spark, new_scratch_path(spark, "ledger"))
    ledger.deliver(batches, DRY_RUN_TRACKER, load_recorded_transport(spark, data_dir))
    return ledger.receipts().select(
        "file_id", "batch_no", "n_hits", "http_status", "ok", "submitted_so_far"
    )


def import_resume(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Deliver batches over several runs, interrupting and resuming the first, and report each batch's final status."""
    batches = _write_and_read_payloads(spark, data_dir)
    ledger_dir = new_scratch_path(spark, "ledger")
    transport = load_recorded_transport(spark, data_dir)
    DeliveryLedger(spark, ledger_dir).deliver(
        batches, DRY_RUN_TRACKER, transport, run="run-1", stop_after=1
    )
    resumed_ledger = DeliveryLedger(spark, ledger_dir)
    for run_no in range(1, runs + 1):
        resumed_ledger.deliver(batches, DRY_RUN_TRACKER, transport, run=f"run-{run_no}")
    write_payloads(
        resumed_ledger.undelivered(batches), new_scratch_path(spark, "undelivered")
    )
    return resumed_ledger.batch_status().drop("last_error")


def scan_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the uploaded files to a directory and read them back as numbered lines."""
    upload_dir = new_scratch_path(spark, "uploads")
    file_name = F.col("upload_id").cast("string").alias("path")
    write_files(
        read_table(spark, data_dir, "log_uploads").select(file_name, "content"),
        upload_dir,
    )
    logs = open_logs(spark, [upload_dir])
    uploads = logs.files.withColumn(
        "upload_id", F.substring_index("path", "/", -1).cast("bigint")
    )
    return join_lines_to_files(
        read_numbered_lines(logs), uploads, ["upload_id"]
    ).select("upload_id", "line_no", "line")


def parse_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every archived line into the 17 log fields."""
    return parse_records(read_lines(spark, data_dir)).select(
        "file_id", "line_no", "parsed", *LOG_FIELDS
    )


def _classify_archived_lines(
    spark: SparkSession, data_dir: str
) -> ClassifiedLineTables:
    archive = read_archive(spark, data_dir)
    tables = ClassifiedLineTables(spark, new_scratch_path(spark, "sorted-lines"))
    tables.add(
        join_lines_to_files(archive.lines, archive.files.filter("readable")),
        load_import_settings(spark, data_dir),
        "archive",
    )
    return tables


def _write_and_read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    payload_dir = new_scratch_path(spark, "payloads")
    write_payloads(
        build_bulk_requests(
            read_archive(spark, data_dir), load_import_settings(spark, data_dir)
        ),
        payload_dir,
    )
    return read_payloads(spark, payload_dir)

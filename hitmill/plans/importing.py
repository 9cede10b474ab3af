"""The import pipeline: read log files, deliver their hits, and report counts and a status for each file.

text -> parse -> filter chain -> hit      one stage, materialized once
     -> counts and state per file         a bad line rejects its file before anything is sent
     -> batches of the accepted files -> tracker -> receipts -> status per file and run
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.delivery.ledger import DeliveryLedger
from hitmill.delivery.transport import Transport
from hitmill.functions.values import total
from hitmill.operators.batches import build_file_payloads
from hitmill.operators.files import (
    ABSENT,
    ACCEPTED,
    compute_file_states,
    aggregate_file_stats,
    null_unless_accepted,
    is_accepted,
)
from hitmill.operators.hits import classify_lines
from hitmill.plans.following import LogFollower
from hitmill.plans.judging import ClassifiedLogs
from hitmill.rules import RuleSet
from hitmill.schema import DROP_VERDICTS
from hitmill.settings import ImportSettings
from hitmill.sources.log_files import FileLogs, Logs, open_logs
from hitmill.storage.files import write_parquet
from hitmill.storage.scratch import new_scratch_path, scratch_scope

LINE_COUNT_COLUMNS = (
    "found",
    *(f"by_{verdict}" for verdict in DROP_VERDICTS),
    "to_submit",
)

_LISTING_COLUMNS = (
    "location",
    "stamp",
    "edition",
    "first_line",
    "ended_bytes",
    "has_order_mark",
)

_SETTINGS_CHANGED_MESSAGE = (
    "the ledger shows that the file was delivered under other rules, another batch size, site or endpoint; "
    "import it with those settings, or use a new ledger to post it all again"
)


@dataclass(frozen=True)
class ImportReport:
    """Per-file counts with `ok` and `run_ok`, the output of `build_failure_report`, and an overall success flag."""

    files: DataFrame
    failures: DataFrame
    ok: bool


class ImportFailed(RuntimeError):
    """Raised when any file is unreadable, rejected or not fully delivered. The other files are still imported."""

    def __init__(self, report: ImportReport):
        super().__init__("not every log file was imported; see this error's report")
        self.report = report


def run_import(
    spark: SparkSession,
    logs: Sequence[str] | Logs,
    settings: ImportSettings,
    *,
    dry_run: bool = False,
    transport: Transport | None = None,
    ledger_folder: str | None = None,
    live: bool = False,
    check: bool = True,
) -> ImportReport:
    """Import log files, given as file paths, folders and glob patterns or as a `Logs` instance.

    A dry run parses, filters and counts in a single pass and posts nothing. With a persistent `ledger_folder`,
    the import is incremental: it posts only new lines and hits pending from earlier runs; see `LogFollower`.
    Table-based logs are tracked in the ledger by id instead. With `live`, partially written lines are deferred.
    If `check` is true, `ImportFailed` is raised at the end when any file failed or has undelivered hits.
    """
    report_folder = new_scratch_path(spark, "import-report")
    with scratch_scope(spark):
        logs = logs if isinstance(logs, Logs) else open_logs(spark, logs, live)
        if dry_run:
            files, batches = (
                validate_logs(logs, settings.active_rules).withColumn(
                    "ok", is_accepted()
                ),
                None,
            )
        elif ledger_folder and isinstance(logs, FileLogs):
            dispatch = LogFollower(spark, ledger_folder).catch_up(
                logs, settings, transport
            )
            files, batches = (
                compute_file_status(dispatch.files, dispatch.batches),
                dispatch.batches,
            )
        else:
            ledger = DeliveryLedger(
                spark, ledger_folder or new_scratch_path(spark, "ledger")
            )
            files, batches = deliver_logs(logs, settings, ledger, transport)
        counts = {
            "filtered": F.col("found") - F.col("to_submit"),
            **{name: F.col(name) for name in LINE_COUNT_COLUMNS},
        }
        files = write_parquet(
            files.withColumns(null_unless_accepted(**counts)).drop(*_LISTING_COLUMNS),
            f"{report_folder}/files",
        )
        if batches is not None:
            batches = write_parquet(
                batches.filter(~F.col("delivered")), f"{report_folder}/failed-batches"
            )
    run_ok = files.filter(~F.col("ok")).isEmpty()
    report = ImportReport(
        files.withColumn("run_ok", F.lit(run_ok)),
        build_failure_report(files, batches),
        run_ok,
    )
    if check and not run_ok:
        raise ImportFailed(report)
    return report


def validate_logs(logs: Logs, rules: RuleSet) -> DataFrame:
    """Compute each file's state in a single pass, without building hits or materializing lines."""
    return compute_file_states(
        logs.files,
        logs.scan(
            lambda lines: aggregate_file_stats(classify_lines(lines, rules, site_id=""))
        ),
    )


def build_bulk_requests(logs: Logs, settings: ImportSettings) -> DataFrame:
    """Build the batches that importing these logs would post; see `build_file_payloads`."""
    return build_file_payloads(
        ClassifiedLogs.of(logs, settings).hits(), settings.batch_size
    )


def deliver_logs(
    logs: Logs,
    settings: ImportSettings,
    ledger: DeliveryLedger,
    transport: Transport | None = None,
    run: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Post the hits of accepted files; return the status of every file (see `compute_file_status`) and batch."""
    tracker = settings.required_tracker()
    classified = ClassifiedLogs.of(logs, settings)
    batches = ledger.deliver(
        build_file_payloads(classified.hits(), settings.batch_size),
        tracker,
        transport,
        run,
    )
    return compute_file_status(classified.files, batches), batches


def compute_file_status(states: DataFrame, batch_status: DataFrame) -> DataFrame:
    """Add `batches`, `failed_batches`, `submitted`, `delivered`, `owed` and `ok` to file states.

    A file is ok if it is accepted or absent and has no failed batches, even if it has no batches at all. If a batch
    failed, `cause` is `post_failed`, with the first failure as its `problem`, or `settings_changed`.
    All counts except `owed` are null for a file that was not accepted and posted nothing.
    """
    delivered = F.col("delivered")
    totals = {
        "batches": F.count("*"),
        "failed_batches": F.count_if(~delivered),
        "submitted": total("n_hits"),
        "delivered": total(F.when(delivered, F.col("n_hits"))),
    }
    first_failure = F.min(
        F.when(~delivered, F.struct("batch_no", *_batch_failure_columns()))
    ).alias("failure")
    aggregates = (column.alias(name) for name, column in totals.items())
    delivery_stats = batch_status.groupBy("file_id").agg(first_failure, *aggregates)
    return (
        states.join(delivery_stats, "file_id", "left")
        .withColumns(
            {name: F.coalesce(name, F.when(is_accepted(), 0)) for name in totals}
        )
        .withColumn("owed", F.coalesce(F.col("submitted") - delivered, F.lit(0)))
        .withColumns(
            {name: F.coalesce(name, f"failure.{name}") for name in ("cause", "problem")}
        )
        .withColumn(
            "ok",
            F.col("state").isin(ACCEPTED, ABSENT)
            & F.col("failed_batches").eqNullSafe(0),
        )
        .drop("failure")
    )


def build_failure_report(files: DataFrame, batch_status: DataFrame | None) -> DataFrame:
    """Return one row per file-level failure and one per failed post.

    The columns are `file_id`, `path`, `cause`, a rejected file's first bad `line_no`, a post's `batch_no`,
    `n_hits` and `http_status`, and a human-readable `detail`.
    """
    batch_column_types = {
        "batch_no": "bigint",
        "n_hits": "bigint",
        "http_status": "int",
    }
    null_columns = (
        F.lit(None).cast(data_type).alias(name)
        for name, data_type in batch_column_types.items()
    )
    failures = files.filter(F.col("cause") != "post_failed").select(
        "file_id",
        "path",
        "cause",
        F.col("first_bad_line").alias("line_no"),
        *null_columns,
        "problem",
    )
    if batch_status is not None:
        failed_batches = batch_status.filter(~F.col("delivered") & ~F.col("changed"))
        failed_batches = failed_batches.withColumn(
            "http_status", F.col("last_status")
        ).select("file_id", *batch_column_types, *_batch_failure_columns())
        failures = failures.unionByName(
            failed_batches.join(files.select("file_id", "path"), "file_id"),
            allowMissingColumns=True,
        )
    return failures.withColumnRenamed("problem", "detail")


def _batch_failure_columns() -> list[Column]:
    settings_changed = F.col("changed")
    error_message = F.coalesce(
        "last_error",
        F.format_string("the tracker answered with status %s", "last_status"),
    )
    cause = F.when(settings_changed, "settings_changed").otherwise("post_failed")
    return [
        cause.alias("cause"),
        F.when(settings_changed, _SETTINGS_CHANGED_MESSAGE)
        .otherwise(error_message)
        .alias("problem"),
    ]

"""Idempotent imports that track delivery per line, so logs can be reimported without posting duplicate hits."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.delivery.ledger import BATCH_KEY, DeliveryLedger
from hitmill.delivery.outbox import Outbox
from hitmill.delivery.transport import Transport
from hitmill.operators.batches import (
    assign_batches,
    encode_file_batches,
    number_file_hits,
)
from hitmill.operators.files import (
    null_unless_accepted,
    is_accepted,
    join_lines_to_files,
)
from hitmill.operators.filters import with_verdicts
from hitmill.operators.hits import hit_columns, select_kept_hits, with_day
from hitmill.operators.line_keys import (
    LINE_KEY,
    deduplicate_by_key,
    key_by_hash_chain,
    key_by_line_number,
    key_by_text_occurrence,
    semi_join_lines,
)
from hitmill.operators.records import parse_records
from hitmill.plans.importing import compute_file_status
from hitmill.plans.judging import ClassifiedLogs
from hitmill.schema import HIT_FIELDS, KEPT_VERDICT, build_string_ddl
from hitmill.settings import ImportSettings
from hitmill.sources.log_files import FileLogs, Logs
from hitmill.storage import files
from hitmill.storage.buckets import BucketedTable
from hitmill.storage.scratch import materialize, materialize_and_clean_up
from hitmill.storage.table import StoredTable

_KEYED_LINE_SCHEMA = (
    "key binary, shelf bigint, day date, file_id bigint, line_no bigint"
)


@dataclass(frozen=True)
class BackfillResult:
    """The result of one `LineLedger` backfill run.

    `files` is the output of `compute_file_status`, and `verdicts` has the verdict of every line. `actions` has
    the lines to `send` or `retract`, each with its `verdict`, its hit fields and, if it was sent, its `batch_no`.
    """

    files: DataFrame
    verdicts: DataFrame
    actions: DataFrame


class LineLedger:
    """Tracks delivered lines, so the same logs can be reimported with different rules or batch sizes.

    Each run writes its line-to-batch assignments before posting, so delivery state can be derived from
    the receipts even after a crash. `retracted` holds delivered hits that were excluded by the latest run
    to process their line; the tracker cannot delete them. Use one ledger per tracker.

    Table logs are identified by their ids. Files are identified by content, so they may be touched or renamed.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._runs = f"{base_dir}/runs"
        self._delivered = BucketedTable(
            spark,
            f"{base_dir}/delivered",
            _KEYED_LINE_SCHEMA,
            "shelf",
            partition_by="day",
        )
        retracted_schema = f"key binary, file_id bigint, line_no bigint, verdict string, {build_string_ddl(HIT_FIELDS)}"
        self.retracted = StoredTable(spark, f"{base_dir}/retracted", retracted_schema)
        files.make_folder(spark, self._runs)

    def delivered(self) -> DataFrame:
        """Return the `file_id` and `line_no` under which each hit of an acknowledged batch was posted."""
        self._settle_runs()
        return self._delivered.read().select(LINE_KEY)

    def backfill(
        self, logs: Logs, settings: ImportSettings, transport: Transport | None = None
    ) -> BackfillResult:
        """Post the undelivered hits of accepted files, and record delivered hits that are now excluded."""
        tracker = settings.required_tracker()
        key_by_content = isinstance(logs, FileLogs)

        def classify_with_hit_fields(lines: DataFrame) -> DataFrame:
            hit = F.struct(*hit_columns(settings.site_id)).alias("hit")
            verdicts = with_verdicts(parse_records(lines), settings.active_rules)
            return verdicts.select(*lines.columns, "verdict", "reason", hit)

        classified = ClassifiedLogs.by(
            logs, classify_with_hit_fields, digests=key_by_content
        )
        is_kept = F.col("verdict") == KEPT_VERDICT
        accepted_lines = join_lines_to_files(
            classified.lines, classified.files.filter(is_accepted())
        )
        dated_lines = with_day(
            accepted_lines.withColumns({"is_kept": is_kept, "cdt": F.col("hit.cdt")})
        )
        keyed_lines = (
            key_by_hash_chain(dated_lines)
            if key_by_content
            else key_by_line_number(dated_lines)
        )
        lines = deduplicate_by_key(keyed_lines, "is_kept")
        if files.list_names(self._spark, self._runs):
            lines = materialize(lines, "line-keys")
            pending_lines = self._due(lines)
        else:
            pending_lines = materialize(lines.filter("is_kept"), "due-lines")
        action = F.when(is_kept, "send").otherwise("retract").alias("action")
        # Join only on materialized keys, so hits that need no action are never shuffled.
        actions = semi_join_lines(classified.lines, pending_lines).select(
            *LINE_KEY, action, "verdict", "hit.*"
        )
        if (lines_to_retract := pending_lines.filter(~F.col("is_kept"))).isEmpty():
            lines_to_retract = lines_to_retract.limit(0)
        else:
            # Retracting and sending both read these hits, so materialize them to avoid scanning all lines twice.
            actions = materialize(actions, "actions")
        retracted_hits = materialize(
            actions.filter(~is_kept).join(lines_to_retract, LINE_KEY), "retracted"
        )

        sent_hits = materialize(
            assign_batches(
                number_file_hits(actions.filter(is_kept)), settings.batch_size
            ),
            "sent",
        )
        batch_assignments, ledger = self._records_of(uuid.uuid4().hex)
        batch_assignments.append(
            sent_hits.select(*LINE_KEY, "batch_no").join(
                pending_lines.filter("is_kept"), LINE_KEY
            )
        )
        batch_status = ledger.deliver(
            encode_file_batches(sent_hits), tracker, transport
        )
        existing_retractions = self.retracted.read()
        unaffected_retractions = (
            existing_retractions
            if existing_retractions.isEmpty()
            else existing_retractions.join(lines, "key", "left_anti")
        )
        self.retracted.replace(
            unaffected_retractions.union(
                retracted_hits.select(unaffected_retractions.columns)
            )
        )

        applied_actions = retracted_hits.unionByName(
            sent_hits, allowMissingColumns=True
        ).select(*actions.columns, "batch_no")
        verdicts = classified.lines.select(*LINE_KEY, "verdict")
        return BackfillResult(
            compute_file_status(classified.files, batch_status),
            verdicts,
            applied_actions,
        )

    def _due(self, lines: DataFrame) -> DataFrame:
        """Materialize and return the keyed lines that are kept but undelivered, or delivered but no longer kept."""
        self._settle_runs()
        # A backfill covers whole logs, so their few `shelf` values prune the delivered lines as well as all keys would.
        bucket_keys = materialize(lines.select("shelf", "day").distinct(), "shelves")
        delivered_keys = self._delivered.matching(bucket_keys, ["shelf"]).select(
            "key", F.lit(True).alias("delivered")
        )
        pending_lines = lines.join(delivered_keys, "key", "left").filter(
            F.col("is_kept") != F.isnotnull("delivered")
        )
        return materialize(pending_lines.drop("delivered"), "due-lines")

    def _settle_runs(self) -> None:
        for run_id in files.list_names(self._spark, self._runs):
            if not self._delivered.has_load(run_id):
                batch_assignments, ledger = self._records_of(run_id)
                self._delivered.append(
                    batch_assignments.read().join(
                        ledger.acknowledged(), BATCH_KEY, "left_semi"
                    ),
                    run_id,
                )

    def _records_of(self, run_id: str) -> tuple[StoredTable, DeliveryLedger]:
        run_dir = f"{self._runs}/{run_id}"
        batch_assignments = StoredTable(
            self._spark, f"{run_dir}/places", f"{_KEYED_LINE_SCHEMA}, batch_no bigint"
        )
        return batch_assignments, DeliveryLedger(self._spark, run_dir)


class OverlappingLogImporter:
    """Imports and deduplicates logs that overlap at any position, such as merged files, backups or files shipped early.

    The n-th occurrence of a line in a file is attributed to the first accepted file with at least n occurrences. Its
    hit stays in the `outbox` until the tracker acknowledges it, so later runs can post it without the source file.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self.outbox = Outbox(spark, base_dir)

    def add(
        self, logs: Logs, settings: ImportSettings, transport: Transport | None = None
    ) -> DataFrame:
        """Post the lines not seen in any earlier file, along with any hits still pending in the outbox.

        Returns the output of `compute_file_status` plus `known_hits`, `new_hits` and `first_new_line`, which are
        stable across reruns, and `run_ok`, which is false while any file is not accepted or any hit is pending.
        """
        status = materialize_and_clean_up(
            self._spark, "file-status", lambda: self._add(logs, settings, transport)
        )
        return status.withColumn("run_ok", F.lit(status.filter(~F.col("ok")).isEmpty()))

    def _add(
        self, logs: Logs, settings: ImportSettings, transport: Transport | None
    ) -> DataFrame:
        classified = ClassifiedLogs.of(logs, settings, digests=True)
        hits = select_kept_hits(classified.lines)
        keyed_hits = with_day(
            key_by_text_occurrence(hits.select(*LINE_KEY, "digest", "cdt"))
        )
        send_result = self.outbox.send(
            classified.files,
            keyed_hits,
            hits,
            settings,
            transport,
            precedence=("arrived_at",),
        )
        summary_columns = F.col("own_hits").alias("own"), F.col("first_own_line").alias(
            "first_new_line"
        )
        new_hit_totals = send_result.own_totals.select("file_id", *summary_columns)
        status = compute_file_status(send_result.files, send_result.batches).join(
            new_hit_totals, "file_id", "left"
        )
        new_hits = F.coalesce("own", F.lit(0))
        return status.withColumns(
            null_unless_accepted(
                new_hits=new_hits, known_hits=F.col("to_submit") - new_hits
            )
        ).drop("own")

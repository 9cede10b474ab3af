"""Streaming import jobs that write hits to a table, group them into batches, or deliver whole files to the tracker."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hitmill.delivery.ledger import BATCH_KEY, DeliveryLedger
from hitmill.delivery.transport import RECEIPT_SCHEMA, Transport
from hitmill.functions.values import total, to_utc_date
from hitmill.operators.batches import (
    assign_batches,
    encode_file_batches,
    number_file_hits,
)
from hitmill.operators.files import is_accepted, join_lines_to_files
from hitmill.operators.hits import (
    filter_bad_lines,
    classify_lines,
    select_kept_hits,
    with_day,
)
from hitmill.plans.hit_store import HIT_SCHEMA, QUARANTINE_SCHEMA
from hitmill.plans.importing import deliver_logs
from hitmill.schema import ERROR_VERDICTS, HIT_FIELDS, KEPT_VERDICT, build_string_ddl
from hitmill.settings import ImportSettings
from hitmill.sources.log_files import Logs
from hitmill.storage.payloads import PAYLOAD_SCHEMA
from hitmill.storage.scratch import materialize
from hitmill.streaming.job import StreamJob


class LineImportJob(StreamJob):
    """Parse a stream of `file_id`, `line_no` and `line` into `hits`, routing bad lines to `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str, settings: ImportSettings):
        super().__init__(spark, folder)
        self._settings = settings
        self.hits = self.table("hits", HIT_SCHEMA, partition_by="day")
        self.quarantine = self.table("quarantine", QUARANTINE_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        verdict = F.col("verdict")
        classified_df = classify_lines(
            stream_df, self._settings.active_rules, self._settings.site_id
        )
        return classified_df.where(
            verdict.isin(KEPT_VERDICT, *ERROR_VERDICTS)
        ).withColumn("line", F.when(verdict != KEPT_VERDICT, F.col("line")))

    def store(self, micro_batch_df: DataFrame, load_id: str) -> None:
        classified_df = materialize(micro_batch_df, "judged-lines")
        self.hits.append(with_day(select_kept_hits(classified_df)), load_id)
        self.quarantine.append(filter_bad_lines(classified_df), load_id)


class HitBatcher(StreamJob):
    """Assign each hit in a stream of lines a stable batch position within its file, and write full `batches`.

    Spark's streaming state would route all hits of a large file through one task, so state is kept in a table.
    It holds only each file's tail: the hits of its incomplete batch, or its last hit as a high-water mark.
    """

    _END = "end-of-stream"

    def __init__(self, spark: SparkSession, folder: str, settings: ImportSettings):
        super().__init__(spark, folder)
        self._settings = settings
        position_ddl = "file_id bigint, line_no bigint, hit_no bigint, batch_no bigint, batch_pos int"
        self.hits = self.table(
            "hits", f"{position_ddl}, {build_string_ddl(HIT_FIELDS)}"
        )
        self._tails = self.table(
            "tails", f"{position_ddl}, {build_string_ddl(HIT_FIELDS)}"
        )
        self.batches = self.table("batches", PAYLOAD_SCHEMA, rows_per_file=256)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        if self.batches.has_load(self._END):
            raise RuntimeError(
                "this stream has ended, and its short batches have been written"
            )
        return select_kept_hits(
            classify_lines(
                stream_df, self._settings.active_rules, self._settings.site_id
            )
        )

    def store(self, micro_batch_df: DataFrame, load_id: str) -> None:
        # The tails are committed last, so a retried micro-batch assigns its hits the same positions.
        if self._tails.has_load(load_id):
            return
        tails_df = self._tails.read()
        assigned_df = assign_batches(
            self._numbered_on(micro_batch_df, tails_df), self._settings.batch_size
        )
        assigned_df = materialize(assigned_df.select(tails_df.columns), "placed-hits")
        self.hits.append(assigned_df, load_id)
        full_batch_keys_df = assigned_df.where(self._ends_batch()).select(BATCH_KEY)
        pending_df = tails_df.where(~self._ends_batch()).union(assigned_df)
        self.batches.append(
            encode_file_batches(
                pending_df.join(full_batch_keys_df, BATCH_KEY, "left_semi")
            ),
            load_id,
        )

        combined_df = tails_df.union(assigned_df)
        last_hits_df = combined_df.groupBy("file_id").agg(
            F.max("hit_no").alias("hit_no")
        )
        high_water_marks_df = combined_df.where(self._ends_batch()).join(
            last_hits_df, ["file_id", "hit_no"], "left_semi"
        )
        self._tails.replace(
            pending_df.join(full_batch_keys_df, BATCH_KEY, "left_anti").unionByName(
                high_water_marks_df
            ),
            load=load_id,
        )

    def finish(self) -> None:
        """Flush the remaining partial batches and mark the stream as ended."""
        self.batches.append(
            encode_file_batches(self._tails.read().where(~self._ends_batch())),
            self._END,
        )

    def _ends_batch(self) -> Column:
        return F.col("batch_pos") == self._settings.batch_size

    @staticmethod
    def _numbered_on(micro_batch_df: DataFrame, tails_df: DataFrame) -> DataFrame:
        """Add a `hit_no` to the micro-batch's hits, continuing from each file's last assigned number."""
        new_hits_df = materialize(micro_batch_df, "arrived-hits")
        last_hit_numbers_df = tails_df.groupBy("file_id").agg(
            F.max("hit_no").alias("placed")
        )
        offsets_df = (
            new_hits_df.select("file_id")
            .distinct()
            .join(last_hit_numbers_df, "file_id", "left")
            .fillna(0)
        )
        numbered_df = number_file_hits(
            join_lines_to_files(
                new_hits_df, materialize(offsets_df, "file-counts"), ["placed"]
            )
        )
        return numbered_df.withColumn("hit_no", F.col("placed") + F.col("hit_no"))


class FileImportJob(StreamJob):
    """Import and post each file in a stream of file arrivals, accepting or rejecting the file as a whole.

    `open_files` converts arrivals to logs: use `open_arrivals` for a watched folder, or an archive's `only`.
    The job maintains `receipts`, per-file `status` and `totals` per arrival day. Each file arrives only
    once, so every micro-batch uses its own delivery ledger and never reads earlier ones.
    """

    _TOTALS = (
        "files",
        "accepted_files",
        "ok_files",
        "hits_submitted",
        "hits_delivered",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        open_files: Callable[[DataFrame], Logs],
        settings: ImportSettings,
        transport: Transport | None = None,
    ):
        super().__init__(spark, folder)
        self._open_files = open_files
        self._settings = settings
        self._transport = transport
        counts_ddl = "found bigint, submitted bigint, delivered bigint, failed_batches bigint, first_bad_line bigint"
        outcome_ddl = "state string, ok boolean, cause string, problem string"
        self.receipts = self.table(
            "receipts", from_arrow_schema(RECEIPT_SCHEMA).toDDL()
        )
        self.status = self.table(
            "status", f"file_id bigint, path string, {outcome_ddl}, {counts_ddl}"
        )
        self.totals = self.table(
            "totals",
            ", ".join(
                ["arrival_day date", *(f"{name} bigint" for name in self._TOTALS)]
            ),
        )

    def store(self, micro_batch_df: DataFrame, load_id: str) -> None:
        ledger = DeliveryLedger(self.spark, f"{self.folder}/ledgers/{load_id}")
        status_df, _ = deliver_logs(
            self._open_files(micro_batch_df),
            self._settings,
            ledger,
            self._transport,
            run=load_id,
        )
        status_df = materialize(status_df, "file-status")
        self.receipts.append(ledger.receipts(), load_id)
        self.status.append(status_df, load_id)
        new_counts_df = status_df.select(
            to_utc_date(F.unix_seconds("arrived_at")).alias("arrival_day"),
            F.lit(1).alias("files"),
            is_accepted().cast("int").alias("accepted_files"),
            F.col("ok").cast("int").alias("ok_files"),
            F.col("submitted").alias("hits_submitted"),
            F.col("delivered").alias("hits_delivered"),
        )
        grouped_by_day = (
            self.totals.read().unionByName(new_counts_df).groupBy("arrival_day")
        )
        self.totals.replace(
            grouped_by_day.agg(*(total(name).alias(name) for name in self._TOTALS)),
            load=load_id,
        )

"""Resumable batch delivery: an interrupted, failed or repeated run posts only unacknowledged batches."""

import itertools
import uuid
from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hitmill.delivery.transport import (
    HTTP_OK,
    RECEIPT_SCHEMA,
    HttpTransport,
    Sender,
    Tracker,
    Transport,
)
from hitmill.functions.values import integer_divide
from hitmill.limits import BATCHES_PER_TASK
from hitmill.operators.skew import broadcast_if_small
from hitmill.session import SMALL_ARROW_BATCH_SETTINGS, sizes_at_most
from hitmill.storage import files
from hitmill.storage.buckets import BucketedTable
from hitmill.storage.scratch import materialize, new_scratch_path, scratch_scope

BATCH_KEY = ["file_id", "batch_no"]
_BATCH_IDENTITY_COLUMNS = [*BATCH_KEY, "digest"]

# Number of a file's consecutive batches sent in order over one connection; larger files use several connections.
_BATCHES_PER_PARTITION = 16

# The Parquet reader decodes thousands of rows at once, so cap the request bodies per file to bound memory use.
_PAYLOADS_PER_FILE = 256


class DeliveryLedger:
    """A durable table with one receipt per POST request.

    Delivery is at-least-once: hits have no id, so a batch is duplicated if its executor is lost
    between the tracker's response and the journal write. This affects at most one batch per lost task.

    Each receipt stores a `digest` of the payload and endpoint, so it cannot acknowledge different hits
    that reuse the same batch number after a change of rules, batch size, site or endpoint.
    Receipts are bucketed by file, and a run reads only the receipts for its own files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._journals = files.qualify_path(spark, f"{folder}/journal")
        self._receipts = BucketedTable(
            spark,
            f"{folder}/receipts",
            from_arrow_schema(RECEIPT_SCHEMA).toDDL(),
            "file_id",
        )

    def deliver(
        self,
        batches: DataFrame,
        tracker: Tracker,
        transport: Transport | None = None,
        run: str | None = None,
        stop_after: int | None = None,
    ) -> DataFrame:
        """Post each unacknowledged batch from `build_file_payloads` once.

        A failed request does not abort the run. Calling this again with the same `run` name resumes
        that run, posting only batches it has not attempted; a new name also retries failed batches.
        `stop_after` limits the number of requests per connection in this call.

        A file is skipped entirely if one of its acknowledged batches differs from its current batches,
        since posting it would lose some hits and duplicate others. Returns the `batch_status` of the
        given batches, with `changed` set for those of skipped files.
        """
        run = run or uuid.uuid4().hex
        self._recover()
        stored_batches = _stored(batches, tracker)
        planned = materialize(
            self._planned(
                stored_batches.select(*_BATCH_IDENTITY_COLUMNS, "n_hits"), run
            ),
            "planned-posts",
        )
        pending = planned.where(F.isnotnull("attempt")).select(*BATCH_KEY, "attempt")
        sender = Sender(
            tracker, transport or HttpTransport(), self._journals, run, stop_after
        )
        self._post_in_waves(stored_batches, pending, sender)
        outcomes = _aggregate_batch_status(
            self._receipts_of(planned), _BATCH_IDENTITY_COLUMNS
        ).drop("n_hits")
        status = planned.join(outcomes, _BATCH_IDENTITY_COLUMNS, "left").drop(
            "digest", "attempt"
        )
        return status.fillna({"attempts": 0, "delivered": False})

    def post_all(
        self,
        batches: DataFrame,
        tracker: Tracker,
        transport: Transport | None,
        run: str,
        attempt: int,
    ) -> DataFrame:
        """Post every batch as this `attempt` of a new `run` and return its status. The caller decides what is pending."""
        stored_batches = _stored(batches, tracker)
        pending = stored_batches.select(
            *BATCH_KEY, F.lit(attempt).cast("bigint").alias("attempt")
        )
        self._post_in_waves(
            stored_batches,
            pending,
            Sender(tracker, transport or HttpTransport(), self._journals, run),
        )
        return _aggregate_batch_status(self.receipts(run), BATCH_KEY).withColumn(
            "changed", F.lit(False)
        )

    def receipts(self, run: str | None = None) -> DataFrame:
        """Return all receipts, or those of one run, with an `ok` flag. Evaluating the result sends no requests."""
        return _with_success_flag(
            self._receipts.read().where(
                F.lit(True) if run is None else F.col("run") == run
            )
        )

    def acknowledged(self, run: str | None = None) -> DataFrame:
        """Return the keys of acknowledged batches, including those from interrupted runs."""
        self._recover()
        return self.receipts(run).where("ok").select(BATCH_KEY)

    def batch_status(self) -> DataFrame:
        """Return `n_hits`, `attempts`, `last_status`, `last_error` and `delivered` for every posted batch."""
        return _aggregate_batch_status(self.receipts(), BATCH_KEY)

    def undelivered(self, batches: DataFrame) -> DataFrame:
        """Filter `batches` to those the tracker has not acknowledged."""
        return batches.join(self.acknowledged(), BATCH_KEY, "left_anti")

    def _receipts_of(self, batches: DataFrame) -> DataFrame:
        return _with_success_flag(
            self._receipts.matching(batches.select("file_id").distinct(), ["file_id"])
        )

    def _planned(self, batches: DataFrame, run: str) -> DataFrame:
        """Add `changed`, and the next `attempt` for each batch that is neither acknowledged nor attempted in this run."""
        prior_receipts = self._receipts_of(batches)
        stale_receipts = prior_receipts.where("ok").join(
            batches, _BATCH_IDENTITY_COLUMNS, "left_anti"
        )
        changed_files = stale_receipts.select(
            "file_id", F.lit(True).alias("changed")
        ).distinct()
        is_settled = F.bool_or(F.col("ok") | (F.col("run") == run)).alias("settled")
        history = prior_receipts.groupBy(BATCH_KEY).agg(
            F.count("*").alias("posts"), is_settled
        )
        with_history = batches.join(changed_files, "file_id", "left").join(
            history, BATCH_KEY, "left"
        )
        with_history = with_history.fillna(
            {"changed": False, "posts": 0, "settled": False}
        )
        attempt = F.when(~F.col("changed") & ~F.col("settled"), F.col("posts") + 1)
        return with_history.select(
            *batches.columns, "changed", attempt.alias("attempt")
        )

    def _post_in_waves(
        self, stored_batches: DataFrame, pending: DataFrame, sender: Sender
    ) -> None:
        """Post the stored batches that have a pending `attempt`, using a separate journal for each wave."""
        num_posts = pending.count()
        connections = (
            sender.tracker.connections or self._spark.sparkContext.defaultParallelism
        )
        posts = stored_batches.join(
            broadcast_if_small(sender.transport.prepare(pending), num_posts), BATCH_KEY
        )
        with scratch_scope(self._spark):
            for wave in itertools.islice(
                _split_into_waves(posts, num_posts, connections),
                None if sender.stop_after is None else 1,
            ):
                self._post(
                    wave,
                    replace(
                        sender,
                        journal_folder=f"{sender.journal_folder}/{uuid.uuid4().hex}",
                    ),
                )

    def _post(self, wave: DataFrame, sender: Sender) -> None:
        """Post a wave and commit its receipts, after which its journal is no longer needed."""
        # Streaming micro-batches run in their own session, so set the Arrow batch limit on the wave's session.
        arrow_batch_limit = sizes_at_most(wave.sparkSession, SMALL_ARROW_BATCH_SETTINGS)
        with arrow_batch_limit, files.folder_until_success(
            self._spark, sender.journal_folder
        ):
            receipts = wave.mapInArrow(sender, from_arrow_schema(RECEIPT_SCHEMA))
            self._receipts.append(
                receipts, load=sender.journal_folder.rpartition("/")[2]
            )

    def _recover(self) -> None:
        """Recover the receipts of interrupted waves from their journals and commit them."""
        for wave_id in (
            files.list_names(self._spark, self._journals)
            if files.exists(self._spark, self._journals)
            else ()
        ):
            if not self._receipts.has_load(wave_id):
                reader = self._spark.read.schema(
                    from_arrow_schema(RECEIPT_SCHEMA)
                ).options(recursiveFileLookup=True)
                self._receipts.append(
                    reader.json(f"{self._journals}/{wave_id}", pathGlobFilter="*.json"),
                    wave_id,
                )


def _stored(batches: DataFrame, tracker: Tracker) -> DataFrame:
    digest = F.xxhash64(
        F.lit(tracker.endpoint), "first_line", "last_line", "body"
    ).alias("digest")
    payloads = batches.select(*BATCH_KEY, digest, "n_hits", "submitted_so_far", "body")
    return materialize(payloads, "batches", _PAYLOADS_PER_FILE)


def _with_success_flag(receipts: DataFrame) -> DataFrame:
    return receipts.withColumn("ok", F.col("http_status").eqNullSafe(HTTP_OK))


def _split_into_waves(
    posts: DataFrame, num_posts: int, connections: int
) -> Iterator[DataFrame]:
    """Split posts into waves with one task per connection. Fewer connections mean more waves, not larger tasks."""
    spark = posts.sparkSession
    partition_keys = (
        "file_id",
        integer_divide(F.col("batch_no"), _BATCHES_PER_PARTITION),
    )
    num_waves = -(-num_posts // (connections * BATCHES_PER_TASK.of(spark)))
    waves = [posts][:num_waves]
    if num_waves > 1:
        folder = new_scratch_path(spark, "waves")
        with_wave = posts.withColumn(
            "wave", F.pmod(F.xxhash64(*partition_keys), F.lit(num_waves))
        ).hint("rebalance", "wave")
        with_wave.write.option("maxRecordsPerFile", _PAYLOADS_PER_FILE).partitionBy(
            "wave"
        ).parquet(folder)
        partition_dirs = [
            name for name in files.list_names(spark, folder) if name.startswith("wave=")
        ]
        waves = (
            spark.read.schema(posts.schema).parquet(f"{folder}/{name}")
            for name in partition_dirs
        )
    return (
        wave.repartition(connections, *partition_keys).sortWithinPartitions(BATCH_KEY)
        for wave in waves
    )


def _aggregate_batch_status(receipts: DataFrame, keys: list[str]) -> DataFrame:
    return receipts.groupBy(keys).agg(
        F.max_by("n_hits", "attempt").alias("n_hits"),
        F.count("*").alias("attempts"),
        F.max_by("http_status", "attempt").alias("last_status"),
        F.max_by("error", "attempt").alias("last_error"),
        F.bool_or("ok").alias("delivered"),
    )

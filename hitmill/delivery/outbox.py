"""Transactional outbox that delivers each line's hit once, despite duplicate input lines and failed requests.

A run claims the lines that no earlier run has claimed. Before posting, it rebatches their hits together with
all pending hits and commits them as its *dispatch*. All other state is derived from that single commit:

    claimed lines = lines in any dispatch            used to deduplicate later files
    pending hits  = the latest dispatch minus its acknowledged batches

A run can therefore be interrupted at any point, and a failed hit stays pending even if no file contains its line any more.
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.delivery.ledger import BATCH_KEY, DeliveryLedger
from hitmill.delivery.transport import Tracker, Transport
from hitmill.operators.batches import (
    assign_batches,
    encode_file_batches,
    number_file_hits,
)
from hitmill.operators.files import ABSENT, is_accepted, join_lines_to_files
from hitmill.operators.line_keys import LINE_KEY, deduplicate_by_key
from hitmill.operators.skew import broadcast_if_small, join_lookup
from hitmill.schema import HIT_FIELDS, build_string_ddl
from hitmill.settings import ImportSettings
from hitmill.storage import files
from hitmill.storage.buckets import BucketedTable
from hitmill.storage.scratch import materialize
from hitmill.storage.table import StoredTable

_CLAIM_SCHEMA = "key binary, shelf bigint, day date, file_id bigint"
_OWNED_LINE_COLUMNS = ["key", "shelf", "day", *LINE_KEY, "is_new"]
_PENDING_HIT_COLUMNS = [*_OWNED_LINE_COLUMNS, *HIT_FIELDS]


@dataclass(frozen=True)
class DispatchResult:
    """The result of one `Outbox` run.

    `files` holds the input file states with their `new_hits`, plus an `absent` row for each missing file that still
    had pending hits. `batches` holds the status of every request. `own_lines` holds the lines that no other file
    claimed first, with `is_new` marking those claimed in this run. `own_totals` aggregates these lines per file:
    the total count (`own_hits`), the count of new lines (`new_hits`) and the lowest line number (`first_own_line`).
    """

    files: DataFrame
    batches: DataFrame
    own_lines: DataFrame
    own_totals: DataFrame


@dataclass(frozen=True)
class Backlog:
    """The `hits` pending at the start of a run and the materialized ids of their missing files (`gone`); each None if empty."""

    hits: DataFrame | None = None
    gone: DataFrame | None = None


class Outbox:
    """Stores the claimed lines, the pending hits and the receipt `ledger` in one folder.

    An outbox is tied to one site and one tracker, and does not support concurrent runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.ledger = DeliveryLedger(spark, folder)
        position_ddl = "line_no bigint, is_new boolean, hit_no bigint, batch_no bigint, batch_pos int"
        self._dispatch = StoredTable(
            spark,
            f"{folder}/dispatch",
            f"{_CLAIM_SCHEMA}, {position_ddl}, {build_string_ddl(HIT_FIELDS)}",
        )
        self._claims = BucketedTable(
            spark,
            f"{folder}/claims",
            _CLAIM_SCHEMA,
            bucket_by="shelf",
            partition_by="day",
        )
        self._paths = StoredTable(
            spark, f"{folder}/paths", "file_id bigint, path string"
        )

    def owed(self) -> DataFrame:
        """Return the hits the tracker has not yet acknowledged, with their `file_id` and `line_no`."""
        return self._owed()[0]

    def debts(self, present_files: DataFrame) -> Backlog:
        """Return the backlog for the next run, given the ids of the files that are still present."""
        pending_hits, unacked_batches = self._owed()
        if unacked_batches is None:
            return Backlog()
        missing_files = materialize(
            unacked_batches.select("file_id")
            .join(present_files, "file_id", "left_anti")
            .distinct(),
            "absent-files",
        )
        return Backlog(pending_hits, None if missing_files.isEmpty() else missing_files)

    def send(
        self,
        file_states: DataFrame,
        keyed_lines: DataFrame,
        hits: DataFrame,
        settings: ImportSettings,
        transport: Transport | None = None,
        precedence: tuple[str, ...] = (),
        debts: Backlog | None = None,
    ) -> DispatchResult:
        """Post the hits of unclaimed lines and all pending hits, using the run number as each request's `attempt`.

        `keyed_lines` has the `key`, `shelf` and `day` of the lines in `file_states` that passed filtering, and `hits`
        has their fields. Each line is assigned to the first accepted file, ordered by the `precedence` columns, then id.
        Pass `debts` if the backlog has just been computed, to avoid recomputing it.
        """
        self._open(settings)
        order_columns = ["is_refused", *precedence]
        candidates = join_lines_to_files(
            keyed_lines,
            file_states.withColumn("is_refused", ~is_accepted()),
            order_columns,
        )
        deduped_lines = materialize(
            deduplicate_by_key(candidates, *order_columns), "holders"
        )
        owned_lines = self._own_lines(deduped_lines.filter(~F.col("is_refused")))
        totals = materialize(_aggregate_owned_lines(owned_lines), "own-totals")
        num_new_hits = totals.agg(F.sum("new_hits")).first()[0] or 0
        new_hits = hits.join(
            broadcast_if_small(owned_lines.filter("is_new"), num_new_hits), LINE_KEY
        )
        new_hits = new_hits if num_new_hits else new_hits.limit(0)
        return self._post(
            file_states,
            deduped_lines,
            owned_lines,
            totals,
            new_hits,
            debts or self.debts(file_states),
            settings,
            transport,
        )

    def send_owed(
        self,
        file_states: DataFrame,
        settings: ImportSettings,
        transport: Transport | None = None,
    ) -> DispatchResult:
        """Post only the pending hits, for a run that has read no lines."""
        self._open(settings)
        empty_df = self._dispatch.read().limit(0)
        owned_lines = empty_df.select(_OWNED_LINE_COLUMNS)
        return self._post(
            file_states,
            empty_df,
            owned_lines,
            _aggregate_owned_lines(owned_lines),
            empty_df,
            self.debts(file_states),
            settings,
            transport,
        )

    def _open(self, settings: ImportSettings) -> None:
        self._require_destination(settings.required_tracker(), settings.site_id)
        self._note_claims()

    def _owed(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the pending hits and the materialized keys of their unacknowledged batches (None if there are none)."""
        hits = self._dispatch.read().withColumn("is_new", F.lit(False))
        if self._dispatch.version:
            batches = hits.filter("batch_pos = 1").select(BATCH_KEY)
            acknowledged = self.ledger.acknowledged(self._run())
            unacked_batches = materialize(
                batches.join(acknowledged, BATCH_KEY, "left_anti"), "refused-batches"
            )
            if not unacked_batches.isEmpty():
                return (
                    join_lookup(hits, unacked_batches, BATCH_KEY, "left_semi").select(
                        _PENDING_HIT_COLUMNS
                    ),
                    unacked_batches,
                )
        return hits.limit(0).select(_PENDING_HIT_COLUMNS), None

    def _post(
        self,
        file_states: DataFrame,
        deduped_lines: DataFrame,
        owned_lines: DataFrame,
        totals: DataFrame,
        new_hits: DataFrame,
        debts: Backlog,
        settings: ImportSettings,
        transport: Transport | None,
    ) -> DispatchResult:
        """Commit the new and pending hits as this run's dispatch, then post it."""
        hits_to_send = new_hits.select(_PENDING_HIT_COLUMNS)
        pending_hits = debts.hits
        if pending_hits is not None:
            if debts.gone is not None:
                pending_hits = _reassign_orphaned_hits(
                    pending_hits, debts.gone, deduped_lines
                )
                file_states = self._with_absent(file_states, pending_hits)
            hits_to_send = hits_to_send.union(pending_hits)

        self._paths.replace(file_states)
        self._dispatch.replace(
            assign_batches(number_file_hits(hits_to_send), settings.batch_size)
        )
        self._note_claims()
        batches = encode_file_batches(self._dispatch.read())
        tracker = settings.required_tracker()
        status = self.ledger.post_all(
            batches, tracker, transport, self._run(), attempt=self._dispatch.version
        )
        states_with_counts = file_states.join(
            totals.select("file_id", "new_hits"), "file_id", "left"
        ).fillna({"new_hits": 0})
        return DispatchResult(states_with_counts, status, owned_lines, totals)

    def _run(self) -> str:
        return f"dispatch-{self._dispatch.version}"

    def _note_claims(self) -> None:
        """Append the latest dispatch's new lines to the claims table. Idempotent."""
        if self._dispatch.version:
            self._claims.append(self._dispatch.read().filter("is_new"), self._run())

    def _own_lines(self, deduped_lines: DataFrame) -> DataFrame:
        owners = self._claims.matching(deduped_lines, ["key"]).select(
            "key", F.col("file_id").alias("owner")
        )
        lines = deduped_lines.join(owners, "key", "left").withColumn(
            "is_new", F.isnull("owner")
        )
        owned_lines = lines.filter(
            F.col("is_new") | (F.col("owner") == F.col("file_id"))
        )
        # There are no claims before the first dispatch, so the already materialized input can be reused.
        return (
            materialize(owned_lines.select(_OWNED_LINE_COLUMNS), "own-lines")
            if self._dispatch.version
            else owned_lines.select(_OWNED_LINE_COLUMNS)
        )

    def _with_absent(
        self, file_states: DataFrame, pending_hits: DataFrame
    ) -> DataFrame:
        missing_files = (
            pending_hits.select("file_id")
            .distinct()
            .join(file_states, "file_id", "left_anti")
        )
        absent_states = missing_files.join(
            self._paths.read(), "file_id", "left"
        ).withColumn("state", F.lit(ABSENT))
        return materialize(
            file_states.unionByName(absent_states, allowMissingColumns=True),
            "file-states",
        )

    def _require_destination(self, tracker: Tracker, site_id: str) -> None:
        """Record the destination on first use and raise if it changes, since delivery state is specific to a tracker and site."""
        metadata_path = f"{self._folder}/destination.json"
        destination = json.dumps(
            {"endpoint": tracker.without_secrets(tracker.endpoint), "site": site_id}
        )
        if not files.exists(self._spark, metadata_path):
            files.publish_text(self._spark, metadata_path, destination)
        if (
            stored_destination := files.read_text(self._spark, metadata_path)
        ) != destination:
            raise ValueError(
                f"this ledger serves {stored_destination}; use a new one, or edit {metadata_path} if the tracker has moved"
            )


def _aggregate_owned_lines(owned_lines: DataFrame) -> DataFrame:
    counts = F.count("*").alias("own_hits"), F.count_if("is_new").alias("new_hits")
    return owned_lines.groupBy("file_id").agg(
        *counts, F.min("line_no").alias("first_own_line")
    )


def _reassign_orphaned_hits(
    pending_hits: DataFrame, missing_files: DataFrame, deduped_lines: DataFrame
) -> DataFrame:
    """Return all pending hits, reassigning those from missing files to the file that now contains their line, if any."""
    new_owners = deduped_lines.select("key", F.struct(*LINE_KEY).alias("heir"))
    orphaned_hits = join_lookup(
        pending_hits, missing_files, ["file_id"], "left_semi"
    ).join(new_owners, "key", "left")
    reassigned_hits = orphaned_hits.withColumns(
        {name: F.coalesce(F.col("heir")[name], name) for name in LINE_KEY}
    )
    unchanged_hits = join_lookup(pending_hits, missing_files, ["file_id"], "left_anti")
    return materialize(
        unchanged_hits.select(_PENDING_HIT_COLUMNS).union(
            reassigned_hits.select(_PENDING_HIT_COLUMNS)
        ),
        "owed-hits",
    )

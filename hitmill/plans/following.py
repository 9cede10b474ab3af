"""Incremental import of logs that may be appended to, touched, copied, rotated or compressed.

Logs are identified by content, never by name: a line is a duplicate if an earlier file has the same prefix up to
and including that line. A log that has grown or moved therefore contributes only its new lines, and a path that
now holds a different log is read from the beginning.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.delivery.outbox import DispatchResult, Outbox
from hitmill.delivery.transport import Transport
from hitmill.operators.files import COUNT_COLUMNS, UNREADABLE
from hitmill.operators.hits import select_kept_hits, with_day
from hitmill.operators.line_keys import LINE_KEY, key_by_hash_chain
from hitmill.plans.bookmarks import Bookmarks, ResumedLogs
from hitmill.schema import KEPT_VERDICT
from hitmill.settings import ImportSettings
from hitmill.sources.log_files import FileLogs
from hitmill.storage.scratch import materialize
from hitmill.storage.table import StoredTable

# A file yields the same lines as long as these columns are unchanged.
_READ_STATE_COLUMNS = ["edition", "last_line_waits"]

# Per-file results of classifying those lines.
_OUTCOME_COLUMN_TYPES = dict.fromkeys(
    ("state", "cause", "problem"), "string"
) | dict.fromkeys(("first_bad_line", *COUNT_COLUMNS), "bigint")


class LogFollower:
    """Imports the same folders incrementally, persisting an `outbox`, a table of finished files and bookmarks.

    An accepted or rejected file with no pending hits is skipped until it or the rules change, even if rotation
    renames it. A file that has grown or been copied is parsed starting at its bookmark. After a rule change,
    newly kept lines are posted, and lines already delivered to the tracker are not resent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.outbox = Outbox(spark, folder)
        outcome_ddl = ", ".join(
            f"{name}: {data_type}" for name, data_type in _OUTCOME_COLUMN_TYPES.items()
        )
        read_state_ddl = "edition bigint, last_line_waits boolean, rules string"
        self._finished = StoredTable(
            spark,
            f"{folder}/finished",
            f"{read_state_ddl}, outcome struct<{outcome_ddl}>",
        )
        self._bookmarks = Bookmarks(spark, f"{folder}/bookmarks")

    def catch_up(
        self,
        logs: FileLogs,
        settings: ImportSettings,
        transport: Transport | None = None,
    ) -> DispatchResult:
        """Post the hits from all new lines of accepted files, plus any still pending from earlier runs."""
        rules_digest = settings.active_rules.digest()
        outcome = F.col("outcome")
        finished = (
            self._finished.read().filter(F.col("rules") == rules_digest).drop("rules")
        )
        listed_files = materialize(
            logs.files.join(finished, _READ_STATE_COLUMNS, "left"), "known-files"
        )
        cached_outcome = {name: outcome[name] for name in _OUTCOME_COLUMN_TYPES}
        states = (
            listed_files.filter(outcome.isNotNull())
            .withColumns(cached_outcome)
            .drop("outcome")
        )
        if (
            changed_files := listed_files.filter(outcome.isNull()).drop("outcome")
        ).isEmpty():
            dispatch = self.outbox.send_owed(states, settings, transport)
        else:
            # Re-read pending lines only if a source file is gone, to reassign them to the file that now contains them.
            backlog = self.outbox.debts(listed_files)
            bookmarks = self._bookmarks.under(
                rules_digest, past_owed=backlog.gone is None
            )
            classified = ResumedLogs.of(FileLogs(changed_files), bookmarks, settings)
            states = states.unionByName(classified.files)
            line_keys = _get_kept_line_keys(classified)
            hits = select_kept_hits(classified.lines)
            dispatch = self.outbox.send(
                states, line_keys, hits, settings, transport, debts=backlog
            )
            pending_files = states.join(
                _get_undelivered_batches(dispatch), "file_id", "left_semi"
            )
            self._bookmarks.advance(
                classified.reached, pending_files, listed_files, rules_digest
            )

        completed_files = states.filter(F.col("state") != UNREADABLE).join(
            _get_undelivered_batches(dispatch), "file_id", "left_anti"
        )
        finished_rows = completed_files.select(
            *_READ_STATE_COLUMNS,
            F.lit(rules_digest).alias("rules"),
            F.struct(*_OUTCOME_COLUMN_TYPES).alias("outcome"),
        )
        self._finished.replace(finished_rows.dropDuplicates(_READ_STATE_COLUMNS))
        return dispatch


def _get_undelivered_batches(dispatch: DispatchResult) -> DataFrame:
    return dispatch.batches.filter(~F.col("delivered"))


def _get_kept_line_keys(classified: ResumedLogs) -> DataFrame:
    """Return the keys of the kept lines. The other lines still contribute to the hash chain."""
    is_kept = (F.col("verdict") == KEPT_VERDICT).alias("is_kept")
    projected = with_day(
        classified.lines.select(
            *LINE_KEY, "digest", "skipped_chain", is_kept, "hit.cdt"
        )
    ).drop("cdt")
    return key_by_hash_chain(
        projected, F.col("skipped_chain"), classified.chains
    ).filter("is_kept")

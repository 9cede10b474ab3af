"""Bookmarks for incremental reads, so that each run parses only the data appended to a log since an earlier run.

A bookmark covers the first `length` bytes of an accepted log. It stores their checksum, their line counts and the
hash chain of line keys so far. It is keyed by the log's first line, so it survives renaming, copying and
compression. It is used only if the checksum matches, so it never changes the result.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.limits import SPLIT_BYTES
from hitmill.operators.files import (
    COUNT_COLUMNS,
    UNREADABLE,
    is_accepted,
    join_lines_to_files,
)
from hitmill.operators.line_keys import HASH_CHAIN_COLUMNS, compute_hash_chains
from hitmill.plans.judging import ClassifiedLogs
from hitmill.settings import ImportSettings
from hitmill.sources.checksums import compute_prefix_checksums
from hitmill.sources.listing import find_changed_files
from hitmill.sources.log_files import FileLogs
from hitmill.sources.reading import FILE_REPLACED_MESSAGE, is_compressed
from hitmill.storage.scratch import materialize
from hitmill.storage.table import StoredTable

_BOOKMARK_FIELDS = ("length", "checksum", *HASH_CHAIN_COLUMNS, *COUNT_COLUMNS)


class Bookmarks:
    """Persisted read positions per log, keyed by `first_line`.

    `bookmark` precedes the log's pending lines, and `latest` is the most recent position reached.
    Both are valid only for the rules digest they were saved with.
    """

    def __init__(self, spark: SparkSession, path: str):
        fields_ddl = ", ".join(f"{name}: bigint" for name in _BOOKMARK_FIELDS)
        bookmarks_ddl = f"bookmark struct<{fields_ddl}>, latest struct<{fields_ddl}>"
        self._table = StoredTable(
            spark, path, f"first_line bigint, rules string, {bookmarks_ddl}"
        )

    def under(self, rules_digest: str, past_owed: bool = False) -> DataFrame:
        """Return one `bookmark` per log for this rules digest. With `past_owed`, use the latest to skip pending lines."""
        bookmark = F.coalesce("latest", "bookmark") if past_owed else F.col("bookmark")
        return self._stored(rules_digest).select(
            "first_line", bookmark.alias("bookmark")
        )

    def advance(
        self,
        new_bookmarks_df: DataFrame,
        pending_df: DataFrame,
        listed_df: DataFrame,
        rules_digest: str,
    ) -> None:
        """Upsert the furthest new bookmark for each log and delete the bookmarks of logs that are no longer listed.

        For logs whose `first_line` is in `pending_df`, only `latest` is updated.
        """
        existing_df = self._stored(rules_digest).join(
            listed_df, "first_line", "left_semi"
        )
        flagged_df = new_bookmarks_df.join(
            pending_df.select("first_line", F.lit(True).alias("is_owed")).distinct(),
            "first_line",
            "left",
        )
        committed_bookmark = F.when(F.isnull("is_owed"), F.col("bookmark")).alias(
            "bookmark"
        )
        updates_df = flagged_df.select(
            "first_line", committed_bookmark, F.col("bookmark").alias("latest")
        )
        combined_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
            updates_df.withColumn("is_new", F.lit(True))
        )
        max_bookmarks = map(_max_bookmark, ("bookmark", "latest"))
        self._table.replace(
            combined_df.groupBy("first_line")
            .agg(*max_bookmarks)
            .withColumn("rules", F.lit(rules_digest))
        )

    def _stored(self, rules_digest: str) -> DataFrame:
        return self._table.read().filter(F.col("rules") == rules_digest).drop("rules")


@dataclass(frozen=True)
class ResumedLogs:
    """Logs classified incrementally, starting from their bookmarks.

    `files` holds the state of each whole file. `lines` holds the classified lines after the bookmarks, numbered from
    the start of the file, each with the `skipped_chain` of the skipped lines. `chains` is the materialized result of
    `compute_hash_chains` on these lines. `reached` holds the `first_line` and new `bookmark` of each accepted file
    that may still be appended to.
    """

    files: DataFrame
    lines: DataFrame
    chains: DataFrame
    reached: DataFrame

    @classmethod
    def of(
        cls, logs: FileLogs, bookmarks_df: DataFrame, settings: ImportSettings
    ) -> Self:
        """Classify logs from their bookmarks. A log whose prefix no longer matches is read from the start."""
        bookmark = F.col("bookmark")
        bookmarked_df = materialize(
            _with_verified_bookmarks(logs.files, bookmarks_df), "placed-files"
        )
        classified_logs = ClassifiedLogs.of(
            FileLogs(bookmarked_df.withColumn("skipped_bytes", bookmark["length"])),
            settings,
            digests=True,
        )
        states_df = materialize(
            _add_skipped_counts(
                classified_logs.files, _find_replaced_files(bookmarked_df)
            ),
            "whole-states",
        )

        skipped_chain = F.struct(
            *(bookmark[name].alias(name) for name in HASH_CHAIN_COLUMNS)
        )
        skipped_cols = {
            "skipped_lines": bookmark["found"],
            "skipped_chain": skipped_chain,
        }
        lines_df = join_lines_to_files(
            classified_logs.lines,
            bookmarked_df.withColumns(skipped_cols),
            [*skipped_cols],
        )
        lines_df = lines_df.withColumn(
            "line_no", F.col("line_no") + F.col("skipped_lines")
        ).drop("skipped_lines", "stretch")
        chains_df = materialize(compute_hash_chains(lines_df), "chains")
        files_df = states_df.select(classified_logs.files.columns).drop(
            "bookmark", "checksums"
        )
        return cls(
            files_df, lines_df, chains_df, _advance_bookmarks(states_df, chains_df)
        )


def _with_verified_bookmarks(files_df: DataFrame, bookmarks_df: DataFrame) -> DataFrame:
    """Add `checksums` and a verified `bookmark`, which is all zeros for files to be read from the start."""
    bookmark = F.col("bookmark")
    offset = F.col("bookmark.length")
    # A single task reads the data after a bookmark. If that is most of a large file, a full parallel read is faster.
    max_appended_bytes = F.greatest(
        offset, F.lit(SPLIT_BYTES.of(files_df.sparkSession))
    )
    should_resume = is_compressed() | F.col("size").between(
        offset, offset + max_appended_bytes
    )
    candidates_df = files_df.join(bookmarks_df, "first_line", "left").withColumn(
        "bookmark", F.when(should_resume, bookmark)
    )
    initial_bookmark = _bookmark_struct(**dict.fromkeys(_BOOKMARK_FIELDS, F.lit(0)))
    verified_bookmark = F.when(
        F.col("checksums.skipped") == bookmark["checksum"], bookmark
    ).otherwise(initial_bookmark)
    return candidates_df.join(
        _compute_checksums(candidates_df), "file_id", "left"
    ).withColumn("bookmark", verified_bookmark)


def _compute_checksums(files_df: DataFrame) -> DataFrame:
    checksums_df = compute_prefix_checksums(
        files_df, skipped=F.col("bookmark.length"), ended=F.col("ended_bytes")
    )
    return checksums_df.select(
        "file_id", F.struct("skipped", "ended").alias("checksums")
    )


def _find_replaced_files(bookmarked_df: DataFrame) -> DataFrame:
    """Return the files whose prefix checksums no longer match after the read. Appends do not affect these checksums."""
    changed_df = find_changed_files(
        bookmarked_df, bookmarked_df.sparkSession.sparkContext.defaultParallelism
    )
    recomputed_df = _compute_checksums(
        bookmarked_df.join(changed_df, "file_id", "left_semi")
    ).withColumnRenamed("checksums", "now")
    prefix_matches = (F.col("bookmark.length") == 0) | F.col("now.skipped").eqNullSafe(
        F.col("bookmark.checksum")
    )
    is_unchanged = prefix_matches & F.col("now.ended").eqNullSafe(
        F.col("checksums.ended")
    )
    return (
        bookmarked_df.join(recomputed_df, "file_id")
        .filter(~is_unchanged)
        .select("file_id", F.lit(True).alias("is_replaced"))
    )


def _add_skipped_counts(states_df: DataFrame, replaced_df: DataFrame) -> DataFrame:
    """Add the skipped lines to each file's counts.

    A replaced file that was read from a nonzero offset is marked unreadable, as that data could belong to any log.
    """
    bookmark = F.col("bookmark")
    is_unreadable = F.col("state") == UNREADABLE
    is_invalidated = (
        F.isnotnull("is_replaced") & (bookmark["length"] > 0) & ~is_unreadable
    )
    failure_values = {
        "state": UNREADABLE,
        "cause": UNREADABLE,
        "problem": FILE_REPLACED_MESSAGE,
        "first_bad_line": None,
    }
    status_cols = {
        name: F.when(is_invalidated, value).otherwise(F.col(name))
        for name, value in failure_values.items()
    }
    count_cols = {
        name: F.when(is_unreadable, 0).otherwise(F.col(name) + bookmark[name])
        for name in COUNT_COLUMNS
    }
    updated_df = (
        states_df.join(replaced_df, "file_id", "left")
        .withColumns(status_cols)
        .withColumns(count_cols)
    )
    return updated_df.withColumn(
        "first_bad_line", F.col("first_bad_line") + bookmark["found"]
    )


def _advance_bookmarks(states_df: DataFrame, chains_df: DataFrame) -> DataFrame:
    valid_df = states_df.filter(
        is_accepted() & F.isnull("is_replaced") & F.isnotnull("checksums.ended")
    )
    chain_cols = {
        name: F.coalesce(name, F.lit(0)).bitwiseXOR(F.col("bookmark")[name])
        for name in HASH_CHAIN_COLUMNS
    }
    count_cols = {name: F.col(name) for name in COUNT_COLUMNS}
    bookmark = _bookmark_struct(
        length=F.col("ended_bytes"),
        checksum=F.col("checksums.ended"),
        **chain_cols,
        **count_cols,
    )
    chain_deltas_df = chains_df.groupBy("file_id").agg(
        *(F.bit_xor(name).alias(name) for name in HASH_CHAIN_COLUMNS)
    )
    return valid_df.join(chain_deltas_df, "file_id", "left").select(
        "first_line", bookmark.alias("bookmark")
    )


def _max_bookmark(place: str) -> Column:
    return F.max(F.when(F.isnotnull(place), F.struct("is_new", place)))[place].alias(
        place
    )


def _bookmark_struct(**fields: Column) -> Column:
    return F.struct(
        *(fields[name].cast("bigint").alias(name) for name in _BOOKMARK_FIELDS)
    )

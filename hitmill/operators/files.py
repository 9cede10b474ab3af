"""File-level validation: per-file line counts, and rejection of any file that contains a bad line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.limits import BROADCAST_ROWS
from hitmill.schema import (
    ERROR_VERDICTS,
    ERROR_CAUSE_BY_MESSAGE,
    DROP_VERDICTS,
    KEPT_VERDICT,
)

ACCEPTED = "accepted"
REJECTED = "rejected"
UNREADABLE = "unreadable"
# A file from an earlier run that no longer exists but still has pending hits.
ABSENT = "absent"

COUNT_COLUMNS = (
    "found",
    *(f"by_{kind}" for kind in DROP_VERDICTS),
    "to_submit",
    *(f"{kind}_lines" for kind in ERROR_VERDICTS),
)

# Lines are shuffled by file and line bucket (`stretch`), never by file alone. A bucket spans 2^14 line numbers.
_LINE_BUCKET_BITS = 14


def with_line_bucket(lines_df: DataFrame) -> DataFrame:
    """Add `stretch`, a bucket id that splits a file of any size into bounded ranges of consecutive lines."""
    return (
        lines_df
        if "stretch" in lines_df.columns
        else lines_df.withColumn("stretch", F.shiftright("line_no", _LINE_BUCKET_BITS))
    )


def join_lines_to_files(
    lines_df: DataFrame, files_df: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Inner join lines to their files, adding `stretch` and the given fixed-width file columns.

    A small file list is broadcast. A large one is first replicated for each line bucket of a
    file, so that the shuffle join is not skewed even if one file holds most of the lines.
    """
    lines_df = with_line_bucket(lines_df)
    files_df = files_df.select("file_id", *columns)
    file_count, min_id, max_id = files_df.agg(
        F.count("*"), F.min("file_id"), F.max("file_id")
    ).first()
    # New files have adjacent ids, so this range filter lets the scan skip most historical data.
    lines_df = lines_df.filter(F.col("file_id").between(min_id, max_id))
    if file_count <= BROADCAST_ROWS.of(lines_df.sparkSession):
        return lines_df.join(F.broadcast(files_df), "file_id")
    buckets_df = (
        lines_df.select("file_id", "stretch").distinct().join(files_df, "file_id")
    )
    return lines_df.join(buckets_df, ["file_id", "stretch"])


def line_number_offset() -> Column:
    """Return the offset from a position count to a line number, given one row per split with `found` and `last_count`."""
    file_window = Window.partitionBy("file_id").orderBy(
        F.length("part"), "part", "offset"
    )
    return F.sum("found").over(file_window) - F.col("last_count")


def compute_file_states(files_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Add `state` and the line count per verdict to each file, using the output of `aggregate_file_stats`.

    The counts are `found`, `by_<kind>`, `to_submit`, `malformed_lines` and `error_lines`, and are
    all 0 for an empty or unreadable file. A file that is not accepted has a `cause` and a human-readable
    `problem`. For a rejected file, both come from its `first_bad_line`.
    """
    open_error = F.when(
        ~F.col("readable"),
        F.col("problem") if "problem" in files_df.columns else "it cannot be opened",
    )
    joined_df = files_df.join(stats_df, "file_id", "left").withColumn(
        "_unread", F.coalesce(open_error, "read_error")
    )
    was_read = F.isnull("_unread")
    first_bad = F.col("first_bad")
    columns = {
        "state": F.when(~was_read, UNREADABLE)
        .when(first_bad.isNotNull(), REJECTED)
        .otherwise(ACCEPTED),
        "first_bad_line": F.when(was_read, first_bad["line_no"]),
        "cause": F.when(was_read, first_bad["cause"]).otherwise(UNREADABLE),
        "problem": F.coalesce("_unread", first_bad["problem"]),
        **{
            name: F.coalesce(F.when(was_read, F.col(name)), F.lit(0))
            for name in COUNT_COLUMNS
        },
    }
    return joined_df.withColumns(columns).drop("first_bad", "read_error", "_unread")


def aggregate_file_stats(classified_df: DataFrame) -> DataFrame:
    """Aggregate classified lines into per-file line counts, a `read_error` and the `first_bad` line.

    Lines are pre-aggregated by reason and split using only fixed-width values, which avoids a sort.
    If the lines are not numbered yet, only the first bad line's number has to be derived.
    """
    verdict_counts = (
        F.count_if(F.col("verdict") == kind)
        for kind in (*DROP_VERDICTS, KEPT_VERDICT, *ERROR_VERDICTS)
    )
    counts = [
        count.alias(name)
        for name, count in zip(
            COUNT_COLUMNS, (F.count("*"), *verdict_counts), strict=True
        )
    ]
    read_error = (
        F.col("read_error")
        if "read_error" in classified_df.columns
        else F.lit(None).cast("string")
    )
    group_keys = ["file_id", "reason", read_error.alias("read_error")]
    if "line_no" in classified_df.columns:
        partial_df = classified_df.groupBy(*group_keys).agg(
            *counts, F.min("line_no").alias("line_no")
        )
    else:
        partial_df = classified_df.groupBy(
            *group_keys, "position.part", "position.offset"
        ).agg(
            *counts,
            F.min("position.count").alias("first_count"),
            F.max("position.count").alias("last_count"),
        )
        partial_df = partial_df.repartition("file_id")
        split_window = Window.partitionBy("file_id", "part", "offset")
        partial_df = partial_df.withColumn(
            "last_count", F.max("last_count").over(split_window)
        )
        partial_df = partial_df.withColumn(
            "line_no", F.col("first_count") + line_number_offset()
        )
    reason = F.col("reason")
    cause = F.coalesce(
        *(
            F.when(reason == message, name)
            for message, name in ERROR_CAUSE_BY_MESSAGE.items()
        )
    )
    bad_line = F.when(
        reason.isNotNull(),
        F.struct("line_no", cause.alias("cause"), reason.alias("problem")),
    )
    totals = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    error_aggs = F.min(bad_line).alias("first_bad"), F.min("read_error").alias(
        "read_error"
    )
    return partial_df.groupBy("file_id").agg(*totals, *error_aggs)


def is_accepted() -> Column:
    """Return a predicate on the output of `compute_file_states` that is true for files that may be imported."""
    return F.col("state") == ACCEPTED


def null_unless_accepted(**columns: Column) -> dict[str, Column]:
    """Null out the given report columns for files that are not accepted, as they do not apply to those."""
    return {name: F.when(is_accepted(), column) for name, column in columns.items()}

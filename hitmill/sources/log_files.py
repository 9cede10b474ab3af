"""Log sources that expose file metadata and lines as DataFrames.

Large files are read in parallel splits, so line numbers are unknown during the scan. Each line
has a `position` instead, which `number_lines` converts to `line_no` once the lines are materialized.
An import materializes its classified lines anyway, so it reads the text once and never shuffles it.
"""

import abc
import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.operators.files import line_number_offset, join_lines_to_files
from hitmill.operators.skew import broadcast_if_small
from hitmill.session import MANY_FILES_SETTINGS, default_settings
from hitmill.sources.listing import list_files
from hitmill.sources.scanning import Step, scan_files
from hitmill.storage.scratch import materialize


class Logs(abc.ABC):
    """Base class for a set of log files and their lines.

    `files` has `file_id`, `path`, `arrived_at` and `readable`, and optionally a `problem` message for unreadable
    files. `lines` has `file_id`, `line`, and either `line_no` or a `position`, which `numbered` converts to
    `line_no` on a materialized copy of the lines. A line with a `read_error` marks its file as unreadable.
    All jobs ignore lines whose file is unlisted or unreadable.
    """

    files: DataFrame
    lines: DataFrame
    numbered: Callable[[DataFrame], DataFrame]

    @abc.abstractmethod
    def scan(self, transform: Step) -> DataFrame:
        """Apply `transform` to the lines in a single pass and materialize only its output."""

    @abc.abstractmethod
    def only(self, files: DataFrame) -> Self:
        """Return a copy restricted to the given files, so that lines from other files are not parsed."""


@dataclass(frozen=True)
class TableLogs(Logs):
    """Logs backed by tables. File IDs are stable across runs."""

    files: DataFrame
    lines: DataFrame
    numbered: Callable[[DataFrame], DataFrame] = lambda lines: lines

    def scan(self, transform: Step) -> DataFrame:
        with default_settings(self.lines.sparkSession, MANY_FILES_SETTINGS):
            return materialize(transform(self.lines), "scanned")

    def only(self, files: DataFrame) -> Self:
        lines_df = (
            join_lines_to_files(self.lines, files)
            if "line_no" in self.lines.columns
            else self.lines
        )
        return replace(self, files=files, lines=lines_df)


@dataclass(frozen=True)
class FileLogs(Logs):
    """Logs backed by files, which may be modified or deleted at any time; see `open_logs`."""

    files: DataFrame

    @functools.cached_property
    def lines(self) -> DataFrame:
        """A materialized copy of the raw lines."""
        return self.scan(lambda lines: lines)

    def numbered(self, stored: DataFrame) -> DataFrame:
        """Number the lines of each file, starting at 1."""
        return number_lines(stored)

    def scan(self, transform: Step) -> DataFrame:
        return scan_files(self.files, transform)

    def only(self, files: DataFrame) -> Self:
        return replace(self, files=self.files.join(files, "file_id", "left_semi"))


def open_logs(
    spark: SparkSession,
    paths: Sequence[str],
    live: bool = False,
    file_id: Callable[[Column], Column] | None = None,
) -> FileLogs:
    """Open the logs matching the given paths, folders or globs, up to their current size; see `list_files`.

    Lines end with LF, CRLF or CR, and invalid UTF-8 bytes become U+FFFD. Files ending in `.gz`, `.bz2` or `.zst`
    are decompressed. A file that cannot be listed or read is marked unreadable without failing the job. If `live`
    is set, an unterminated last line is treated as still being written and is deferred to a later run.

    A file's ID defaults to its `stamp`. Pass `file_id` to derive a unique ID from the path, such as a serial number.
    """
    derived_cols = {
        "file_id": file_id(F.col("path")) if file_id else F.col("stamp"),
        "arrived_at": F.timestamp_millis("modified_ms"),
        "readable": F.isnull("problem"),
        "last_line_waits": F.col("is_unended") & F.lit(live),
        # A later run cannot resume from the last line terminator if this run consumes the unterminated line after it.
        "ended_bytes": F.when(F.lit(live) | ~F.col("is_unended"), F.col("ended_bytes")),
        "skipped_bytes": F.lit(0).cast("bigint"),
    }
    return FileLogs(
        list_files(spark, paths)
        .withColumns(derived_cols)
        .drop("modified_ms", "is_unended")
    )


def number_lines(stored: DataFrame) -> DataFrame:
    """Replace `position` with a 1-based `line_no` per `file_id`, ordering each file's parts by name."""
    lines_df = stored.withColumn(
        "_split", F.xxhash64("position.part", "position.offset")
    )
    splits_df = lines_df.groupBy(
        "file_id", "_split", "position.part", "position.offset"
    ).agg(F.count("*").alias("found"), F.max("position.count").alias("last_count"))
    offsets_df = materialize(
        splits_df.select("file_id", "_split", line_number_offset().alias("_shift")),
        "splits",
    )
    joined_df = lines_df.join(
        broadcast_if_small(offsets_df, offsets_df.count()), ["file_id", "_split"]
    )
    return joined_df.withColumn(
        "line_no", F.col("position.count") + F.col("_shift")
    ).drop("position", "_split", "_shift")


def read_numbered_lines(logs: Logs) -> DataFrame:
    """Return all log lines with their `line_no`."""
    return logs.numbered(logs.scan(lambda lines: lines))


def watch_folder(
    spark: SparkSession, folder: str, files_per_increment: int = 10_000
) -> DataFrame:
    """Return a stream with the `path` of each fully written log moved into the folder or its subfolders.

    Names starting with `_` or `.` are treated as in-progress uploads and ignored.
    """
    reader = spark.readStream.format("binaryFile").options(
        maxFilesPerTrigger=files_per_increment
    )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return reader.load(folder, schema=schema, recursiveFileLookup=True).select("path")


def open_arrivals(increment: DataFrame) -> FileLogs:
    """Open the files in one `watch_folder` micro-batch. Its size is bounded, so collecting the paths is safe."""
    return open_logs(increment.sparkSession, [row.path for row in increment.collect()])

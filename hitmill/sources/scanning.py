"""Route each listed file to a reader, keeping ordinary files in the JVM and isolating failures per file.

Spark's text source reads the ordinary files. It skips names that start with `_` or `.`, rejects some others and
strips byte-order marks, so such files fall back to the `reading` module. It also cannot report per-file failures:

- If a scan fails, all its files are validated on the executors, and the scan is retried without the corrupt ones.
- A file that is deleted, truncated or appended to mid-scan goes undetected, so every file is rechecked afterwards.

In both cases the affected files also fall back to `reading`, which reads them as they were listed or reports an error.
"""

import functools
import itertools
import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hitmill.limits import FILES_PER_SCAN, SPLIT_BYTES
from hitmill.operators.skew import join_lookup
from hitmill.session import MANY_FILES_SETTINGS, default_settings
from hitmill.sources.listing import find_changed_files
from hitmill.sources.reading import is_compressed, read_whole_files
from hitmill.storage.scratch import materialize

# Transforms lines into rows with a `file_id`. Must emit at least one row per file and never combine lines across files.
Step = Callable[[DataFrame], DataFrame]

# Locations that Spark interprets literally, and file names that it skips or would decompress differently.
_PLAIN_LOCATION_PATTERN = r"\A[a-z][a-z0-9]*:(?://[\w.:@-]*)?(?:/[\w .=@+~-]++)++\z"
_SPECIAL_NAME_PATTERN = (
    r"/[_.][^/]*\z|\._COPYING_\z|\.(?!gz\z)(?i:gz|gzip|bz2|zstd?|deflate|lz4|snappy)\z"
)

_READ_FAILURE_PATTERN = re.compile(
    "FAILED_READ_FILE|PATH_NOT_FOUND|FileNotFoundException"
)

# Estimated ratio of uncompressed to compressed size.
_COMPRESSION_RATIO = 10

# Lines are repartitioned in runs of 2^10 consecutive lines.
_RUN_BITS = 10


def scan_files(listed_df: DataFrame, step: Step) -> DataFrame:
    """Apply `step` to the `file_id`, `position`, `line` and `read_error` of listed files and materialize the result."""
    spark = listed_df.sparkSession
    location = F.col("location").cast("string")
    size = F.col("size")
    text_bytes = F.when(is_compressed(), size * _COMPRESSION_RATIO).otherwise(
        size - F.col("skipped_bytes")
    )
    eligible_df = listed_df.filter(F.isnull("problem") & (text_bytes > 0)).withColumn(
        "text_bytes", text_bytes
    )

    native_df = eligible_df.filter(_is_spark_readable(location)).select(
        "file_id", "location", "stamp", "text_bytes"
    )
    files = native_df.toLocalIterator()
    scan_dfs = []
    num_files = 0
    while batch := [*itertools.islice(files, FILES_PER_SCAN.of(spark))]:
        scan_dfs = scan_dfs + _scan_with_spark(spark, batch, step)
        num_files = num_files + len(batch)
    if not scan_dfs:
        return materialize(step(_read_lines_in_tasks(eligible_df)), "scanned")

    scanned_df = functools.reduce(DataFrame.union, scan_dfs)
    changed_df = find_changed_files(native_df, num_files).withColumn(
        "is_changed", F.lit(True)
    )
    scanned_ids_df = (
        scanned_df.select("file_id").distinct().withColumn("was_read", F.lit(True))
    )
    status_df = eligible_df.join(changed_df, "file_id", "left").join(
        scanned_ids_df, "file_id", "left"
    )
    fallback_df = materialize(
        status_df.filter(F.col("is_changed") | F.isnull("was_read")), "other-files"
    )
    if fallback_df.isEmpty():
        return scanned_df
    if not (stale_ids_df := fallback_df.filter("was_read").select("file_id")).isEmpty():
        scanned_df = join_lookup(scanned_df, stale_ids_df, ["file_id"], "left_anti")
    return scanned_df.unionByName(
        materialize(step(_read_lines_in_tasks(fallback_df)), "scanned")
    )


def text_lines(spark: SparkSession, paths: Sequence[str], **options: bool) -> DataFrame:
    """Read `position` and `line` with Spark's text source. `position.part` is the URI of the source file."""
    reader = spark.read.schema("value string").options(
        recursiveFileLookup=True, ignoreCorruptFiles=False, **options
    )
    position = F.struct(
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("count"),
    )
    return reader.text([*paths]).select(
        position.alias("position"), F.make_valid_utf8("value").alias("line")
    )


def _is_spark_readable(location: Column) -> Column:
    has_plain_name = location.rlike(_PLAIN_LOCATION_PATTERN) & ~location.rlike(
        _SPECIAL_NAME_PATTERN
    )
    return (
        has_plain_name
        & ~F.col("has_order_mark")
        & ~F.col("last_line_waits")
        & (F.col("skipped_bytes") == 0)
    )


def _scan_with_spark(
    spark: SparkSession, files: list[Row], step: Step
) -> list[DataFrame]:
    """Return the materialized result for the files that Spark can read, or an empty list if there are none."""
    while files:
        try:
            with default_settings(spark, MANY_FILES_SETTINGS):
                return [
                    materialize(step(_read_lines_with_spark(spark, files)), "scanned")
                ]
        except (Py4JJavaError, PySparkException) as exc:
            if not _READ_FAILURE_PATTERN.search(message := str(exc)):
                raise
        attempted_df = spark.createDataFrame(
            pa.Table.from_pylist([file.asDict() for file in files])
        )
        bad_ids = {
            row.file_id
            for row in find_changed_files(
                attempted_df, len(files), decompress=True
            ).collect()
        }
        bad_ids = bad_ids or {
            file.file_id
            for file in files
            if any(uri in message for uri in _get_uri_variants(file))
        }
        files = [file for file in files if bad_ids and file.file_id not in bad_ids]
    return []


def _read_lines_with_spark(spark: SparkSession, files: list[Row]) -> DataFrame:
    def read_lines(subset: list[Row]) -> DataFrame:
        uri_lookup = [
            {"uri": uri, "file_id": file.file_id}
            for file in subset
            for uri in _get_uri_variants(file)
        ]
        lines_df = text_lines(
            spark, [file.location.decode() for file in subset], ignoreMissingFiles=True
        )
        lines_df = lines_df.withColumn("uri", F.col("position.part"))
        joined_df = lines_df.join(
            F.broadcast(spark.createDataFrame(pa.Table.from_pylist(uri_lookup))), "uri"
        )
        position = F.col("position").withField("part", F.lit("")).alias("position")
        return joined_df.select(
            "file_id", position, "line", F.lit(None).cast("string").alias("read_error")
        )

    split_bytes = SPLIT_BYTES.of(spark)
    files_by_size = {True: [], False: []}
    for file in files:
        files_by_size[
            file.location.endswith(b".gz") and file.text_bytes > split_bytes
        ].append(file)
    dfs = [read_lines(files_by_size[False])] if files_by_size[False] else []
    if large_gzip_files := files_by_size[True]:
        dfs.append(
            _repartition_lines(
                read_lines(large_gzip_files),
                sum(file.text_bytes for file in large_gzip_files),
            )
        )
    return functools.reduce(DataFrame.union, dfs)


def _get_uri_variants(file: Row) -> set[str]:
    """Return the URI forms that Spark may report for an ordinary file's location."""
    uri = file.location.decode().replace(" ", "%20")
    return {
        re.sub(r":(?:///|/(?!/))", slashes, uri, count=1) for slashes in (":/", ":///")
    }


def _read_lines_in_tasks(files: DataFrame) -> DataFrame:
    spark = files.sparkSession
    text_bytes = F.col("text_bytes")
    split_bytes = SPLIT_BYTES.of(spark)
    num_cores = spark.sparkContext.defaultParallelism
    size_stats_df = files.groupBy(text_bytes > split_bytes).agg(
        F.count("*"), F.sum(text_bytes)
    )
    dfs = []
    for is_large, num_files, total_bytes in size_stats_df.collect():
        num_partitions = min(num_files, max(num_cores, total_bytes // split_bytes))
        lines_df = read_whole_files(
            files.filter((text_bytes > split_bytes) == is_large).repartition(
                num_partitions
            )
        )
        dfs.append(_repartition_lines(lines_df, total_bytes) if is_large else lines_df)
    return (
        functools.reduce(DataFrame.union, dfs)
        if dfs
        else read_whole_files(files).limit(0)
    )


def _repartition_lines(lines: DataFrame, text_bytes: int) -> DataFrame:
    """Repartition lines of non-splittable files so that parsing, which costs far more than reading, is parallelized."""
    num_partitions = -(-text_bytes // SPLIT_BYTES.of(lines.sparkSession))
    return lines.repartition(
        num_partitions, "file_id", F.shiftright("position.count", _RUN_BITS)
    )

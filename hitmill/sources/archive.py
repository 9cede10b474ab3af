"""Restore logs from archive tables to text files, so they can be imported in their original format."""

import itertools
import operator
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.operators.files import join_lines_to_files, with_line_bucket
from hitmill.operators.ordering import OrderedGroups, running_sum
from hitmill.session import (
    MANY_FILES_SETTINGS,
    SMALL_ARROW_BATCH_SETTINGS,
    default_settings,
)
from hitmill.sources.log_files import TableLogs, number_lines
from hitmill.sources.scanning import text_lines
from hitmill.storage import files
from hitmill.storage.on_executors import get_file_system
from hitmill.storage.scratch import materialize

_NUM_SUBFOLDERS = 256


def restore_lines(
    archive: TableLogs, folder: str, keep_line_numbers: bool = False
) -> TableLogs:
    """Write each archived log as a JSON Lines file under a new folder and return logs backed by those files.

    Large logs are written as multiple part files by separate tasks. Lines are renumbered from 1
    unless `keep_line_numbers` is set, which preserves the archived numbers, including any gaps.
    """
    # Embedded line breaks and a leading BOM would not survive a round trip through a text file.
    # Replace breaks with tabs and prepend a space; a JSON parser treats the result the same way.
    line = F.col("line")
    needs_sanitizing = (
        line.contains("\n") | line.contains("\r") | line.startswith("\ufeff")
    )
    sanitized_line = F.when(
        needs_sanitizing, F.concat(F.lit(" "), F.translate(line, "\r\n", "\t\t"))
    ).otherwise(line)
    partitioned_df = archive.lines.repartitionByRange("file_id", "line_no")
    lines_df = _write_and_scan(
        partitioned_df.withColumn("value", sanitized_line), folder
    )
    if not keep_line_numbers:
        return TableLogs(archive.files, lines_df, number_lines)
    return TableLogs(
        archive.files,
        lines_df,
        lambda stored: _restore_line_numbers(number_lines(stored), archive.lines),
    )


def write_files(contents_df: DataFrame, folder: str) -> None:
    """Write each row's `content` to a file at its relative `path` under a new folder.

    Content is compressed if the path has a compression extension.
    """
    location = _recreate_folder(contents_df.sparkSession, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = get_file_system(location)
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                if ".." in path.split("/"):
                    raise ValueError(f"{path!r} leads out of the folder")
                fs.create_dir(f"{root}/{path}".rpartition("/")[0])
                with fs.open_output_stream(f"{root}/{path}") as file:
                    file.write(content.as_buffer())
            yield batch.select(["path"])

    contents_df.select("path", "content").mapInArrow(
        write_partition, "path string"
    ).write.format("noop").mode("append").save()


def iter_grouped_text(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, ...], Iterator[pa.Buffer]]]:
    """Group consecutive rows by all columns except `text`, yielding each group's key and `text` chunks.

    Keys must be integers and no value may be null. Chunks are zero-copy views, so lines are never copied or parsed.
    """

    def iter_chunks() -> Iterator[tuple[tuple[int, ...], pa.Buffer]]:
        for batch in filter(len, batches):
            keys = np.column_stack(
                [column.to_numpy() for column in batch.drop_columns("text").columns]
            )
            group_starts = [
                0,
                *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1),
            ]
            text_array = batch["text"].cast(pa.large_binary())
            _, offsets, data_buffer = text_array.buffers()
            offsets = np.frombuffer(
                offsets, np.int64, text_array.offset + len(text_array) + 1
            )[text_array.offset :]
            for start, end in itertools.pairwise([*group_starts, len(batch)]):
                yield tuple(keys[start].tolist()), data_buffer[
                    int(offsets[start]) : int(offsets[end])
                ]

    for key, group in itertools.groupby(iter_chunks(), operator.itemgetter(0)):
        yield key, (chunk for _, chunk in group)


def _recreate_folder(spark: SparkSession, folder: str) -> str:
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def _write_and_scan(text_df: DataFrame, folder: str) -> DataFrame:
    """Write each `value` as a line and read it back. The files are plain text with no other writer, so need no routing.

    Spark's built-in writer would need one directory per log and commit them sequentially. Instead, each task
    commits its own files under deterministic names, which makes task retries idempotent.
    """
    spark = text_df.sparkSession
    location = _recreate_folder(text_df.sparkSession, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), created_subfolders = get_file_system(location), set()
        for (file_id, part), chunks in iter_grouped_text(batches):
            # Subfolders are listed in parallel. Adjacent file IDs share one, so small archives create only a few.
            if (
                subfolder := f"{root}/{(file_id >> 3) % _NUM_SUBFOLDERS}"
            ) not in created_subfolders:
                fs.create_dir(subfolder)
                created_subfolders.add(subfolder)
            with fs.open_output_stream(
                temp_path := f"{subfolder}/_{uuid.uuid4().hex}.draft"
            ) as file:
                for chunk in chunks:
                    file.write(chunk)
            fs.move(temp_path, f"{subfolder}/{file_id}.{part}.jsonl")
        yield from ()

    text = (
        F.concat(F.coalesce("value", F.lit("")), F.lit("\n"))
        .cast("binary")
        .alias("text")
    )
    sorted_df = text_df.filter(F.isnotnull("file_id")).sortWithinPartitions(
        "file_id", "line_no"
    )
    parts_df = sorted_df.select(
        F.col("file_id").cast("bigint"), F.spark_partition_id().alias("part"), text
    )
    with default_settings(spark, SMALL_ARROW_BATCH_SETTINGS | MANY_FILES_SETTINGS):
        parts_df.mapInArrow(write_partition, "file_id bigint").write.format(
            "noop"
        ).mode("append").save()
        lines_df = text_lines(spark, [folder])
    file_id = F.substring_index(
        F.substring_index("position.part", "/", -1), ".", 1
    ).cast("bigint")
    # Downstream steps need only the part number, not the full URI.
    part = F.substring_index(F.substring_index("position.part", ".", -2), ".", 1)
    return lines_df.select(
        file_id.alias("file_id"),
        F.col("position").withField("part", part).alias("position"),
        "line",
    )


def _restore_line_numbers(lines_df: DataFrame, archived_df: DataFrame) -> DataFrame:
    """Assign each file's n-th stored line its n-th smallest archived line number.

    Files numbered contiguously from 1 are already correct, so only the other files are joined and materialized.
    """
    line_numbers_df = archived_df.select("file_id", "line_no")
    line_count = F.count("*")
    is_contiguous = (
        (F.count_distinct("line_no") == line_count)
        & (F.min("line_no") == 1)
        & (F.max("line_no") == line_count)
    )
    contiguity_df = materialize(
        line_numbers_df.groupBy("file_id").agg(is_contiguous.alias("is_plain")),
        "numberings",
    )
    if (noncontiguous_files_df := contiguity_df.filter(~F.col("is_plain"))).isEmpty():
        return lines_df
    ordered_groups = OrderedGroups.sliced_by(
        join_lines_to_files(line_numbers_df, noncontiguous_files_df),
        ["file_id"],
        ["line_no"],
        "stretch",
    )
    ranked_df = ordered_groups.with_columns(_rank=running_sum(F.lit(1))).rows.drop(
        "stretch"
    )
    renumbered_df = (
        join_lines_to_files(lines_df, noncontiguous_files_df)
        .withColumnRenamed("line_no", "_rank")
        .join(ranked_df, ["file_id", "_rank"])
    )
    unchanged_df = join_lines_to_files(
        lines_df, contiguity_df.filter("is_plain")
    ).select(lines_df.columns)
    return unchanged_df.union(
        materialize(renumbered_df.select(lines_df.columns), "renumbered-lines")
    )

"""Tests for restoring archived logs to text files. All logs are synthetic."""

import pytest

from hitmill.sources.archive import restore_lines
from hitmill.sources.log_files import TableLogs, read_numbered_lines
from hitmill.sources.tables import SCHEMAS
from tests.support import spark_settings, untuned_scans


def make_archive(spark, rows):
    lines_df = spark.createDataFrame(rows, SCHEMAS["log_lines"])
    return TableLogs(lines_df.select("file_id").distinct(), lines_df)


def collect_sorted_lines(lines_df):
    return sorted(map(tuple, lines_df.select("file_id", "line_no", "line").collect()))


def test_small_logs_share_directories_and_tasks(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    rows = [(file_id, 1, f"line of {file_id}") for file_id in range(100 * cores)]
    with untuned_scans(spark):
        logs = restore_lines(make_archive(spark, rows), str(tmp_path / "logs"))
        materialized_df = logs.scan(lambda lines_df: lines_df)
    assert collect_sorted_lines(logs.numbered(materialized_df)) == rows
    assert len(logs.lines.inputFiles()) == len(rows)
    assert len(materialized_df.inputFiles()) <= 2 * cores
    assert (
        sum(path.is_dir() for path in (tmp_path / "logs").rglob("*")) <= len(rows) / 8
    )


def test_restore_preserves_line_order_across_partitions_and_batches(spark, tmp_path):
    long_log_rows = [(-9, line_no, f"é {line_no}") for line_no in range(1, 400)]
    archive = make_archive(
        spark,
        [
            (2**40, 1, None),
            (2**40, 2, "a\nb"),
            (2**40, 3, ""),
            *reversed(long_log_rows),
        ],
    )
    small_batch_settings = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with spark_settings(
        spark,
        small_batch_settings
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        logs = restore_lines(archive, str(tmp_path / "logs"))
    assert collect_sorted_lines(read_numbered_lines(logs)) == [
        *long_log_rows,
        (2**40, 1, ""),
        (2**40, 2, " a\tb"),
        (2**40, 3, ""),
    ]
    with pytest.raises(FileExistsError):
        restore_lines(archive, str(tmp_path / "logs"))


def test_only_logs_with_line_number_gaps_are_rewritten(spark, tmp_path):
    line_numbers = {1: [1, 2, 3], 2: [1, 2, 70_000], 3: [0, 2], 4: [1, 1, 3], 5: [1]}
    rows = [
        (file_id, line_no, f"{file_id}:{line_no}")
        for file_id in line_numbers
        for line_no in line_numbers[file_id]
    ]
    logs = restore_lines(
        make_archive(spark, rows), str(tmp_path / "logs"), keep_line_numbers=True
    )
    materialized_df = logs.scan(lambda lines_df: lines_df)
    numbered_df = logs.numbered(materialized_df)
    assert collect_sorted_lines(numbered_df) == rows
    rewritten_df = spark.read.parquet(
        *(path for path in numbered_df.inputFiles() if "/renumbered-lines-" in path)
    )
    assert {row.file_id for row in rewritten_df.collect()} == {2, 3, 4}

"""Tests for reading directories with many small log files. All logs are synthetic."""

from hitmill.sources.log_files import open_logs, read_numbered_lines
from tests.support import untuned_scans


def test_directory_scan_does_not_launch_one_task_per_file(spark, tmp_path):
    texts = [
        f"line {number}"
        for number in range(200 + 4 * spark.sparkContext.defaultParallelism)
    ]
    for number, text in enumerate(texts):
        (tmp_path / f"{number}.log").write_text(f"{text}\n")
    with untuned_scans(spark) as tasks_per_stage:
        lines = read_numbered_lines(open_logs(spark, [str(tmp_path)], live=True))
    assert sorted(row.line for row in lines.collect()) == sorted(texts)
    assert max(tasks_per_stage) < len(texts) / 2

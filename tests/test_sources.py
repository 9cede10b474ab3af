"""Tests for listing log files, choosing a reader and reading them. Corrupt files and unusual names are synthetic."""

import bz2
import gzip
import os
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hitmill.limits import FILES_PER_SCAN, SPLIT_BYTES
from hitmill.sources import scanning
from hitmill.sources.log_files import open_logs, read_numbered_lines
from tests.support import get_explain_output, spark_settings

TEXT = b"one\r\ntwo\r\xff\n\nlast"
LINES = ["one", "two", "\N{REPLACEMENT CHARACTER}", "", "last"]


def write(directory, contents):
    for name, content in contents.items():
        Path(directory, name).parent.mkdir(parents=True, exist_ok=True)
        Path(directory, name).write_bytes(content)


def read(logs, directory):
    """Map each file's relative path to its lines, or to None if the file is unreadable."""
    rows = read_numbered_lines(logs).orderBy("line_no").collect()
    lines_by_path = {}
    for file in logs.files.collect():
        file_rows = [row for row in rows if row.file_id == file.file_id]
        is_readable = file.readable and not any(row.read_error for row in file_rows)
        lines_by_path[os.path.relpath(file.path, directory)] = (
            [row.line for row in file_rows] if is_readable else None
        )
    return lines_by_path


@pytest.fixture
def read_in_python():
    """Yield a callable that returns the sorted names of the files passed to the fallback reader."""
    with mock.patch.object(
        scanning, "read_whole_files", wraps=scanning.read_whole_files
    ) as reader_spy:
        yield lambda: sorted(
            Path(row.path).name
            for call in reader_spy.call_args_list
            for row in call.args[0].collect()
        )


def test_ordinary_files_are_read_without_python_workers(
    spark, tmp_path, read_in_python
):
    contents = {
        "a.log": TEXT,
        "web=1/a b+c.log.1": TEXT,
        ".old/c.log.2.gz": gzip.compress(TEXT),
        "d": TEXT,
        "e": TEXT,
    }
    write(tmp_path, contents | {"empty.log": b""})
    logs = open_logs(spark, [f"{tmp_path}/.old/../"])
    plans = []
    with spark_settings(spark, {FILES_PER_SCAN.setting: "3"}):
        logs.scan(
            lambda lines_df: plans.append(get_explain_output(lines_df)) or lines_df
        )
        assert read(logs, tmp_path) == dict.fromkeys(contents, LINES) | {
            "empty.log": []
        }
    assert len(plans) == 2 and all(
        "FileScan text" in plan and "Arrow" not in plan for plan in plans
    )
    assert read_in_python() == []


def test_fallback_reads_only_files_spark_would_skip_or_alter(
    spark, tmp_path, read_in_python
):
    special_files = dict.fromkeys(
        ["_a.log", "b 00:00.log", "c[1].log", "d%41.log", "e.snappy", "f.GZ"], TEXT
    )
    special_files |= {
        "g.bz2": bz2.compress(TEXT),
        "h.zst": pa.compress(TEXT, "zstd", asbytes=True),
    }
    bom_line = "\N{BYTE ORDER MARK}x"
    bom_files = {"i.log": bom_line.encode(), "j.gz": gzip.compress(bom_line.encode())}
    write(tmp_path, special_files | bom_files | {"plain.log": TEXT})
    expected = dict.fromkeys([*special_files, "plain.log"], LINES) | dict.fromkeys(
        bom_files, [bom_line]
    )
    assert read(open_logs(spark, [str(tmp_path)]), tmp_path) == expected
    assert read_in_python() == [*special_files, *bom_files]


def test_reads_non_utf8_paths_and_their_siblings(spark, tmp_path):
    latin1_name = os.fsdecode(b"caf\xe9.log")
    subdir = os.fsdecode(b"\xff")
    write(
        tmp_path,
        {
            "a.log": b"a",
            latin1_name: b"latin",
            "café.log": b"utf8",
            f"{subdir}/b.log": b"below",
        },
    )
    expected = {
        "a.log": ["a"],
        r"caf\xe9.log": ["latin"],
        "café.log": ["utf8"],
        r"\xff/b.log": ["below"],
    }
    assert read(open_logs(spark, [str(tmp_path)]), tmp_path) == expected
    input_paths = [
        f"{tmp_path}/{path}" for path in (latin1_name, "caf?.log", f"{subdir}/*")
    ]
    assert read(open_logs(spark, input_paths), tmp_path).keys() == expected.keys() - {
        "a.log"
    }


def test_unreadable_entry_does_not_affect_other_files(spark, tmp_path):
    write(tmp_path, {"a.log": TEXT})
    (tmp_path / "dangling.log").symlink_to(tmp_path / "nowhere")
    (tmp_path / "circle.log").symlink_to(tmp_path / "circle.log")
    (tmp_path / "current.log").symlink_to(tmp_path / "a.log")
    os.mkfifo(tmp_path / "pipe")
    lines_by_path = read(open_logs(spark, [str(tmp_path)]), tmp_path)
    assert lines_by_path == {"a.log": LINES, "dangling.log": None, "circle.log": None}


def test_scan_retries_once_excluding_all_corrupt_files(spark, tmp_path, read_in_python):
    compressed = gzip.compress(os.urandom(300_000).hex().encode())
    corrupt_files = {f"cut-{n}.gz": compressed[:-n] for n in (3, 5000)} | {
        "flipped.gz": compressed[:-6] + bytes(6)
    }
    write(tmp_path, corrupt_files | {"a.log": TEXT, "b.gz": gzip.compress(TEXT)})
    with mock.patch.object(
        scanning, "text_lines", wraps=scanning.text_lines
    ) as scan_spy:
        lines_by_path = read(open_logs(spark, [str(tmp_path)]), tmp_path)
    assert lines_by_path == dict.fromkeys(corrupt_files) | {
        "a.log": LINES,
        "b.gz": LINES,
    }
    assert (
        [len(call.args[1]) for call in scan_spy.call_args_list],
        read_in_python(),
    ) == ([5, 2], [*corrupt_files])


def test_live_log_is_read_up_to_last_complete_line_at_listing_time(spark, tmp_path):
    contents = {
        "grows": b"one\n",
        "unended": TEXT,
        "begun": b"on",
        "half end": b"one\r",
        "a.gz": gzip.compress(TEXT),
    }
    write(tmp_path, contents)
    logs = open_logs(spark, [str(tmp_path)], live=True)
    write(tmp_path, {"grows": b"one\ntwo\nthr"})
    assert read(logs, tmp_path) == dict(
        zip(contents, [["one"], LINES[:-1], [], ["one"], LINES], strict=True)
    )


@pytest.mark.parametrize("name", ["large.gz", "_large.gz"])
def test_large_compressed_file_is_repartitioned_and_keeps_line_numbers(
    spark, tmp_path, name
):
    write(
        tmp_path, {name: gzip.compress("\n".join(map(str, range(1, 20_001))).encode())}
    )
    logs = open_logs(spark, [str(tmp_path)])
    with spark_settings(spark, {SPLIT_BYTES.setting: "100000"}):
        rows = logs.numbered(
            logs.scan(
                lambda lines_df: lines_df.withColumn("task", F.spark_partition_id())
            )
        ).collect()
    assert sorted((row.line_no, row.line) for row in rows) == [
        (n, str(n)) for n in range(1, 20_001)
    ]
    assert len({row.task for row in rows}) > 3

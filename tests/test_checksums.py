"""Tests for file prefix checksums, using randomly generated bytes."""

import gzip
import random
from pathlib import Path

from pyspark.sql import functions as F

from hitmill.limits import SPLIT_BYTES
from hitmill.sources.checksums import compute_prefix_checksums
from hitmill.sources.log_files import open_logs
from tests.support import spark_settings

SHORT, LONG = 1 << 20, (3 << 20) + 5


def test_checksum_depends_on_every_prefix_byte_and_nothing_else(spark, tmp_path):
    data = random.Random(1).randbytes(LONG + 100)

    def flip_bit_at(offset):
        return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]

    contents = {
        "plain": data,
        "packed.gz": gzip.compress(data, 1),
        "beyond": flip_bit_at(LONG),
        "last": flip_bit_at(LONG - 1),
        "between": flip_bit_at(SHORT),
        "early": flip_bit_at(SHORT - 1),
        "swapped": data[SHORT : 2 * SHORT] + data[:SHORT] + data[2 * SHORT :],
        "cut": data[: LONG - 1],
        "gone": data,
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files_df = open_logs(spark, [str(tmp_path)]).files
    (tmp_path / "gone").unlink()

    def collect_checksums():
        checksums_df = compute_prefix_checksums(
            files_df, short=F.lit(SHORT), long=F.lit(LONG), empty=F.lit(0)
        ).join(files_df, "file_id")
        return {
            Path(row.path).name: (row.short, row.long, row.empty)
            for row in checksums_df.collect()
        }

    baseline = collect_checksums()
    with spark_settings(spark, {SPLIT_BYTES.setting: "1"}):
        assert collect_checksums() == baseline
    short_matches, long_matches = (
        {name for name in baseline if baseline[name][index] == baseline["plain"][index]}
        for index in (0, 1)
    )
    assert long_matches == {
        "plain",
        "packed.gz",
        "beyond",
    } and short_matches == long_matches | {"last", "between", "cut"}
    assert baseline["gone"] == (None, None, None) and baseline["plain"][2] is None

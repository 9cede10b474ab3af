"""Report the faults, applied edits and output checksum of each repaired conversation."""

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from hitmill.llm.conversations.repair import COUNT_COLUMNS


def repair_report(segments: DataFrame) -> DataFrame:
    """Summarize `repair_conversations` output as one row per `conv_id` with its counts, `audit` and `repaired_sha256`.

    The checksum covers the repaired turns formatted as `role:text` lines. Partial SHA-256 digests cannot be merged,
    so a long conversation's segments are streamed through a single task, which accumulates only the audit in memory.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    with_transcript = segments.withColumn(
        "transcript", F.array_join(lines, "\n").cast("binary")
    )
    checksum = F.sha2("transcript", 256).alias("repaired_sha256")
    unsplit_report = with_transcript.where("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", checksum
    )
    schema = to_arrow_schema(unsplit_report.schema)

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, group in itertools.groupby(rows, lambda row: row["conv_id"]):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_merge_segments(group)}], schema
            )

    split_segments = with_transcript.where(~F.col("is_whole")).select(
        "conv_id", "segment", *COUNT_COLUMNS, "audit", "transcript"
    )
    sorted_segments = split_segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return unsplit_report.union(
        sorted_segments.mapInArrow(merge_partition, unsplit_report.schema)
    )


def _merge_segments(segments: Iterable[dict]) -> dict:
    totals, audits, checksum, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for segment in segments:
        totals = {
            name: _sum_as_bigint(total, segment[name]) for name, total in totals.items()
        }
        audits.append(segment["audit"])
        if segment["transcript"]:
            checksum.update(separator + segment["transcript"])
            separator = b"\n"
    return totals | {"audit": "".join(audits), "repaired_sha256": checksum.hexdigest()}


def _sum_as_bigint(left: int | None, right: int | None) -> int | None:
    return None if None in (left, right) or left + right >= 1 << 63 else left + right

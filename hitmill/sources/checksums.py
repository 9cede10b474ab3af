"""File prefix checksums, used to detect whether the start of a log has changed without parsing it.

A checksum is the XOR of block hashes that include each block's offset, so a large file can be split across tasks.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.limits import SPLIT_BYTES
from hitmill.sources.listing import parallel_flat_map, stable_hash
from hitmill.sources.reading import READ_ERRORS, is_compressed, text_of

_BLOCK_BYTES = 1 << 20


def compute_prefix_checksums(files_df: DataFrame, **lengths: Column) -> DataFrame:
    """Return `file_id` and one column per named length, holding the checksum of that many leading bytes of the file.

    All checksums are computed in one pass. A checksum is null if its length is null or 0, or the file is unreadable.
    Files with no positive length are omitted. Compressed files are checksummed on their decompressed content.
    """
    spark = files_df.sparkSession
    start = F.col("start")
    max_length = F.greatest(F.lit(0), *lengths.values())
    split_bytes = -(-SPLIT_BYTES.of(spark) // _BLOCK_BYTES) * _BLOCK_BYTES
    step = F.when(is_compressed(), max_length).otherwise(split_bytes)
    splits_df = files_df.filter(max_length > 0).withColumn(
        "start", F.explode(F.sequence(F.lit(0), max_length - 1, step))
    )
    lengths_struct = F.struct(
        *(length.alias(name) for name, length in lengths.items())
    ).alias("lengths")
    splits_df = splits_df.select(
        "file_id",
        "location",
        "size",
        lengths_struct,
        start,
        F.least(start + step, max_length).alias("end"),
    )

    schema = pa.schema(dict.fromkeys(("file_id", *lengths), pa.int64()))
    partial_checksums_df = parallel_flat_map(
        splits_df,
        spark.sparkContext.defaultParallelism,
        _compute_piece_checksums,
        schema,
    )
    checksum_aggs = (
        F.when(F.count(name) == F.count("*"), F.bit_xor(name)).alias(name)
        for name in lengths
    )
    return partial_checksums_df.groupBy("file_id").agg(*checksum_aggs)


def _compute_piece_checksums(piece: dict) -> list[dict]:
    lengths = {name: length for name, length in piece["lengths"].items() if length}
    checksums = dict.fromkeys(lengths, 0)
    try:
        with text_of(piece["location"], piece["size"], piece["start"]) as stream:
            for offset in range(piece["start"], piece["end"], _BLOCK_BYTES):
                block = stream.read(_BLOCK_BYTES)
                sizes = {
                    name: min(length - offset, len(block))
                    for name, length in lengths.items()
                    if length > offset
                }
                digests = {
                    size: stable_hash(b"%d %b" % (offset, block[:size]))
                    for size in set(sizes.values())
                }
                for name, size in sizes.items():
                    checksums[name] ^= digests[size]
    except READ_ERRORS:
        checksums = {}
    return [{"file_id": piece["file_id"], **checksums}]

"""A distributed Bloom filter, stored as a table so that it can exceed a single machine's memory.

This is a split-block Bloom filter: each value sets one bit in each of the eight words of a single block.
Each row holds one block, so building the filter is an aggregation and probing it is an equi-join.
"""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.operators.skew import SkewedTable
from hitmill.storage import files

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]

# Two bytes per value give a false positive rate of about 0.1%.
_BITS_PER_VALUE = 16


def write_bloom_filter(df: DataFrame, column: str, path: str) -> None:
    """Write a Bloom filter of a column's values to a new directory, sized by their approximate distinct count."""
    distinct_count = df.agg(F.approx_count_distinct(column)).first()[0]
    num_blocks = max(
        1, math.ceil(distinct_count * _BITS_PER_VALUE / (64 * len(_WORD_COLUMNS)))
    )
    word_aggs = [
        F.bit_or(_bit_mask(column, word)).alias(word) for word in _WORD_COLUMNS
    ]
    df.groupBy(_block(column, num_blocks).alias("block")).agg(*word_aggs).write.parquet(
        f"{path}/blocks"
    )
    files.publish_text(
        df.sparkSession, f"{path}/filter.json", json.dumps({"blocks": num_blocks})
    )


def probe_bloom_filter(df: DataFrame, column: str, path: str) -> DataFrame:
    """Add `maybe_seen`, which is true for every value in the stored filter and for rare false positives."""
    spark = df.sparkSession
    num_blocks = json.loads(files.read_text(spark, f"{path}/filter.json"))["blocks"]
    blocks_df = spark.read.schema(
        ", ".join(f"{name} bigint" for name in ["block", *_WORD_COLUMNS])
    ).parquet(f"{path}/blocks")
    all_bits_set = F.least(
        *(
            F.col(word).bitwiseAND(_bit_mask(column, word)) != 0
            for word in _WORD_COLUMNS
        )
    )
    probed_df = SkewedTable(
        df.withColumn("block", _block(column, num_blocks)), ["block"]
    ).join(blocks_df, "left")
    return probed_df.select(
        *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias("maybe_seen")
    )


def _block(column: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_blocks))


def _bit_mask(column: str, word: str) -> Column:
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.pmod(F.hash(column, F.lit(word)), F.lit(64)),
    )

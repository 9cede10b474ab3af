"""Skew-aware joins that salt hot keys to keep partitions balanced."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.limits import BROADCAST_ROWS, HOT_GROUP_ROWS

# The sampling fraction is chosen to yield about this many rows from the smallest group worth salting.
_SAMPLED_ROWS_PER_HOT_GROUP = 200

# Hot groups are divided into splits of at most a quarter of an average shuffle partition.
_SPLITS_PER_PARTITION = 4


def get_split_count(spark: SparkSession) -> int:
    """Return the number of equal splits needed to spread a table evenly across shuffle partitions."""
    return _SPLITS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if the row count is within the limit. Assumes a few fixed-width columns."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS.of(df.sparkSession) else df


@dataclass(frozen=True)
class HotKeys:
    """Keys whose groups are too large for one task, with the number of salt buckets each needs.

    Groups are identified by a hash of their keys and sized from a sample. Neither affects
    correctness: treating a group as hot only changes how its work is partitioned.
    """

    keys: Sequence[str]
    pieces_by_hash: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str], row_cost: int = 1) -> Self:
        """Detect hot keys from one sample. A hot group is larger than a split, so the split count bounds their number.

        `row_cost` is the relative work per row; the minimum size of a hot group is divided by it.
        """
        spark = df.sparkSession
        group_size = F.col("count")
        rows_per_split = F.col("piece_rows")
        min_hot_rows = HOT_GROUP_ROWS.of(spark) / row_cost
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / min_hot_rows)
        key_counts_df = (
            df.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(F.xxhash64(*keys).alias("hash"))
            .count()
        )
        key_stats_df = key_counts_df.withColumn(
            "piece_rows",
            key_counts_df.agg(F.sum(group_size) / get_split_count(spark)).scalar(),
        )
        hot_keys_df = key_stats_df.filter(
            (group_size > rows_per_split) & (group_size > min_hot_rows * fraction)
        )
        return cls(
            keys,
            dict(
                hot_keys_df.select(
                    "hash", F.ceil(group_size / rows_per_split)
                ).collect()
            ),
        )

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def is_hot(self) -> Column:
        """Return whether the row has a hot key."""
        return F.xxhash64(*self.keys).isin(list(self.pieces_by_hash))

    def pieces(self) -> Column:
        """Return the salt bucket count for the row's key, rounded up to a power of two to limit `isin` lookups."""
        hashes_by_salt_count = defaultdict(list)
        for key_hash, salt_count in self.pieces_by_hash.items():
            hashes_by_salt_count[1 << (salt_count - 1).bit_length()].append(key_hash)
        key_hash = F.xxhash64(*self.keys)
        return F.coalesce(
            *(
                F.when(key_hash.isin(hashes), salt_count)
                for salt_count, hashes in hashes_by_salt_count.items()
            ),
            F.lit(1)
        )


class SkewedTable:
    """The many side of a join on potentially skewed keys. It is sampled once and can be reused across joins.

    Rows with a hot key are salted by a hash of their content, which is deterministic across task
    retries. The other side's rows for that key are replicated once per salt bucket.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], row_cost: int = 1):
        self._rows = df
        self._hot = HotKeys.find(df, keys, row_cost)

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join on the keys, with the same result as an unsalted join."""
        keys = list(self._hot.keys)
        if not self._hot:
            return self._rows.join(lookup_df, keys, how)
        salt_count = self._hot.pieces()
        salted_df = self._rows.withColumn("_piece", F.pmod(F.hash("*"), salt_count))
        replicated_df = lookup_df.withColumn(
            "_piece", F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        return salted_df.join(replicated_df, [*keys, "_piece"], how).drop("_piece")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialized lookup table, broadcasting it if small enough and salting hot keys otherwise."""
    if lookup_df.count() <= BROADCAST_ROWS.of(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return SkewedTable(df, keys).join(lookup_df, how)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row, avoiding a window that would send a whole group to one task.

    The input is scanned three times, so it should be materialized. Keys must not be null.
    """
    aggregated_df = df.groupBy(*keys).agg(
        *(column.alias(name) for name, column in aggregates.items())
    )
    return SkewedTable(df, keys).join(aggregated_df)

"""Persistent state that supports key lookups without a full table scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.operators.skew import broadcast_if_small
from hitmill.storage.table import StoredTable

_NUM_BUCKETS = 4096


class BucketedTable:
    """An append-only table whose files are sorted by a hash of the `bucket_by` column.

    That column must be determined by a row's keys, and should be equal for rows that are looked up together. A
    lookup then prunes date partitions, if the table has any, and Parquet predicate pushdown skips the other buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        bucket_by: str,
        partition_by: str | None = None,
    ):
        self._table = StoredTable(
            spark, path, f"{schema}, bucket int", partition_by, sort_by="bucket"
        )
        self._bucket_by = bucket_by

    def append(self, df: DataFrame, load: str) -> None:
        """Append rows, unless this load has already been committed."""
        self._table.append(df.withColumn("bucket", self._bucket()), load)

    def has_load(self, load: str) -> bool:
        """Return whether a load with this name has been committed."""
        return self._table.has_load(load)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._table.read().drop("bucket")

    def matching(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose `keys` appear in `lookup_df`.

        The keys should be narrow. `lookup_df` should be materialized and must include the `bucket_by` column and
        the partition column, if any.
        """
        if self._table.version == 0:
            return self.read()
        partition_col = self._table.partition_by
        # Wrap the day in a struct because collect_set drops nulls.
        day = F.struct(
            (F.col(partition_col) if partition_col else F.lit(None))
            .cast("string")
            .alias("day")
        )
        stats_df = lookup_df.agg(
            F.count("*"), F.collect_set(self._bucket()), F.collect_set(day)["day"]
        )
        num_rows, buckets, days = stats_df.first()
        # A SQL string passes a long IN list in one JVM call instead of one call per bucket.
        pruned_df = self._table.read(days if partition_col else None).filter(
            f"bucket IN ({', '.join(map(str, buckets or [-1]))})"
        )
        return pruned_df.drop("bucket").join(
            broadcast_if_small(lookup_df.select(*keys), num_rows), [*keys], "left_semi"
        )

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self._bucket_by).cast("bigint")), F.lit(_NUM_BUCKETS)
        )

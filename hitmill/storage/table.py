"""Parquet tables with atomic commits.

Overwriting Parquet in place loses data if a job fails midway. Instead, every commit writes new
directories, then publishes a versioned JSON manifest listing the directories that make up the table.
Nothing is deleted; directories that the latest manifest does not list are left to a retention policy.
Small commits are compacted as they accumulate, so neither the manifest nor the number of files to read
grows with the age of the table. A table supports only one writer at a time.
"""

import bisect
import json
import urllib.parse
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitmill.limits import COMMITS_PER_MERGE
from hitmill.storage import files

# An ISO date string, because logs can contain dates outside the range of `datetime.date`.
Partition = str | None

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Directories whose combined size exceeds this are not worth compacting.
_MAX_MERGE_BYTES = 16 << 30


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    # Maps each directory to its compaction level (times compacted), or None if it is too large to compact.
    folders: dict[str, int | None] = field(default_factory=dict)
    load: str | None = None


class StoredTable:
    """A table at `path`, optionally partitioned by one date column. It is empty until the first write.

    A commit may carry a `load` name as an idempotency key. The table records these names and skips a
    load that it has already committed, so interrupted or repeated jobs are safe to rerun.
    Set `rows_per_file` for very large rows, because a reader decodes thousands of a file's rows at once.
    If newer rows supersede older ones, `condense` can drop the obsolete rows during compaction.
    Files are sorted by `sort_by`, so a filter on that column can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: str | None = None,
        rows_per_file: int = 0,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self._options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        self._condense = condense
        self._order = [*filter(None, (partition_by, sort_by))]

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._latest().version

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all). Later commits do not affect the result."""
        folders = self._latest().folders
        return self._read(
            folders if partitions is None else self._within(folders, partitions)
        )

    def has_load(self, load: str) -> bool:
        """Return whether a load with this name has been committed."""
        return load == self._latest().load or files.exists(
            self.spark, self._load_path(load)
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in `df`. There is one per date, so they are safe to collect."""
        dates_df = df.select(self.partition_by).distinct()
        return {
            row[0]
            for row in dates_df.select(
                F.col(self.partition_by).cast("string")
            ).collect()
        }

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append rows."""
        self.replace(df, partitions=(), load=load)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        load: str | None = None,
    ) -> None:
        """Drop the given partitions (default: all) and add the rows of `df`, which may belong to any partition."""
        if load is not None and self.has_load(load):
            return
        previous = self._latest()
        dropped = set(
            previous.folders
            if partitions is None
            else self._within(previous.folders, partitions)
        )
        retained = {
            folder: level
            for folder, level in previous.folders.items()
            if folder not in dropped
        }
        manifest = _Manifest(
            previous.version + 1,
            self._merged(retained | dict.fromkeys(self._write(df), 0)),
            load,
        )
        # A manifest records only its own load, so persist the previous load as a marker directory.
        if previous.load is not None:
            files.make_folder(self.spark, self._load_path(previous.load))
        files.publish_text(
            self.spark,
            self._manifest_path(manifest.version),
            json.dumps(asdict(manifest)),
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        delete_where: Column | None = None,
        load: str | None = None,
    ) -> None:
        """Insert rows, overwriting existing rows with the same keys. The keys must determine the partition.

        A row that matches `delete_where` is a tombstone: it only deletes the existing row with the same keys.
        """
        affected_partitions = self.partitions_of(df)
        existing_df = self.read(affected_partitions).withColumn("_key", F.struct(*keys))
        unchanged_df = existing_df.join(
            df.select(F.struct(*keys).alias("_key")), "_key", "left_anti"
        ).drop("_key")
        upserts_df = df if delete_where is None else df.filter(~delete_where)
        self.replace(unchanged_df.unionByName(upserts_df), affected_partitions, load)

    def _read(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            self.schema.names
        )

    def _merged(self, folders: dict[str, int | None]) -> dict[str, int | None]:
        """Compact a partition's directories once too many share a level. Tiering keeps write amplification low."""
        tiers = {
            folder: (folder.partition("/")[2], level)
            for folder, level in folders.items()
            if level is not None
        }
        full_tiers = {
            tier
            for tier, count in Counter(tiers.values()).items()
            if count >= COMMITS_PER_MERGE.of(self.spark)
        }
        if not full_tiers:
            return folders
        min_level = min(level for _, level in full_tiers)
        to_compact = [
            folder
            for folder, tier in tiers.items()
            if tier in full_tiers and tier[1] == min_level
        ]
        if (
            sum(
                files.size(self.spark, f"{self.path}/{folder}") for folder in to_compact
            )
            > _MAX_MERGE_BYTES
        ):
            return self._merged(folders | dict.fromkeys(to_compact))
        retained = {folder: folders[folder] for folder in folders.keys() - to_compact}
        compacted = self._write(
            self._condense(self._read(to_compact)).hint("rebalance")
        )
        return self._merged(retained | dict.fromkeys(compacted, min_level + 1))

    def _write(self, df: DataFrame) -> list[str]:
        commit_dir = f"commit=c{uuid.uuid4().hex[:16]}"
        commit_path = f"{self.path}/{commit_dir}"
        df = df.select(
            *(F.col(column.name).cast(column.dataType) for column in self.schema)
        )
        if self.partition_by is None:
            sorted_df = df.sortWithinPartitions(self._order) if self._order else df
            sorted_df.write.options(**self._options).parquet(commit_path)
            return [commit_dir]
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        rebalanced_df = df.hint("rebalance", self.partition_by).sortWithinPartitions(
            self._order
        )
        rebalanced_df.write.options(**self._options).partitionBy(
            self.partition_by
        ).parquet(commit_path)
        return [
            f"{commit_dir}/{name}"
            for name in files.list_names(self.spark, commit_path)
            if "=" in name
        ]

    @staticmethod
    def _within(
        folders: Collection[str], partitions: Collection[Partition]
    ) -> list[str]:
        partition_values = {partition or _NULL_PARTITION for partition in partitions}
        return [
            folder
            for folder in folders
            if folder.rpartition("=")[2] in partition_values
        ]

    def _load_path(self, load: str) -> str:
        return f"{self.path}/_loads/load-{urllib.parse.quote(load, safe='')}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:010d}.json"

    def _latest(self) -> _Manifest:
        """Return the latest manifest. Versions are contiguous, so a binary search avoids listing them all."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = bisect.bisect_left(range(1, upper_bound), True, key=is_missing)
        if version == 0:
            return _Manifest()
        return _Manifest(
            **json.loads(files.read_text(self.spark, self._manifest_path(version)))
        )


def compute_load_name(df: DataFrame, id_column: str) -> str:
    """Return a deterministic load name that depends only on the set of IDs in `id_column`, which must be unique."""
    num_rows, digest = df.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64(id_column)))
    ).first()
    return f"{num_rows}-rows-{digest}"

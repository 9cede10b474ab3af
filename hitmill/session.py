"""SparkSession setup and configuration tuned for these jobs."""

import contextlib
import re
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# For log scans. The default open cost of 4 MB per file limits a task to 32 small logs, and each input path
# is listed by a separate task. In practice, opening a log costs about as much as parsing 16 kB.
MANY_FILES_SETTINGS = {
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

# Arrow batches sent to Python default to 64 MB, and each task holds several copies of a batch off-heap.
SMALL_ARROW_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)
}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Log files are numerous and vary widely in size, so balance tasks by bytes rather than by file count.
    "spark.sql.files.openCostInBytes": "128k",
    # By default each input path is listed by a separate task, whose overhead exceeds the cost of the listing.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen for stages with long rule lists.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming queries and graph algorithms rerun the same plans, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state on disk instead of on the heap, and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression is slow for plans built from rule lists.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The recommended settings affect only performance, not results."""
    builder = SparkSession.builder.appName("hitmill").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextlib.contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextlib.contextmanager
def sizes_at_most(spark: SparkSession, bounds: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set byte-size settings to the given bounds, keeping any smaller values set on the session."""
    original_values = {key: spark.conf.get(key, bound) for key, bound in bounds.items()}
    keys_to_cap = [
        key
        for key, bound in bounds.items()
        if _parse_byte_size(original_values[key]) > _parse_byte_size(bound)
    ]
    for key in keys_to_cap:
        spark.conf.set(key, bounds[key])
    try:
        with default_settings(spark, bounds):
            yield
    finally:
        for key in keys_to_cap:
            spark.conf.set(key, original_values[key])


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as `1024`, `256k` or `64MB`, to bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")

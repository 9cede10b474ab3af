"""Size thresholds for choosing between two exact execution plans. Each can be overridden with a Spark setting."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """A default size limit and the name of the session setting that overrides it."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the effective value for this session."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Narrow, fixed-width tables up to this size are broadcast; larger ones use a shuffle join.
BROADCAST_ROWS = ConfigurableLimit("spark.hitmill.broadcastRows", 1_000_000)

# A group below this size is never split, regardless of its share of the table.
HOT_GROUP_ROWS = ConfigurableLimit("spark.hitmill.hotGroupRows", 10_000)

# Bytes per parsing task for a non-splittable log, which must be read by a single task.
SPLIT_BYTES = ConfigurableLimit("spark.hitmill.splitBytes", 128 << 20)

# Number of files passed to Spark's text source per scan. Their names go through the driver and are broadcast.
FILES_PER_SCAN = ConfigurableLimit("spark.hitmill.filesPerScan", 20_000)

# Approximate number of batches posted per delivery task. Their receipts are committed before the next task starts.
BATCHES_PER_TASK = ConfigurableLimit("spark.hitmill.batchesPerTask", 1000)

# Number of small commits to one table partition that are compacted into a larger one. Must be at least 2.
COMMITS_PER_MERGE = ConfigurableLimit("spark.hitmill.commitsPerMerge", 8)

# Up to this many address rules are inlined in the query plan; longer lists are prepared and joined on the cluster.
INLINE_ADDRESS_RULES = ConfigurableLimit("spark.hitmill.inlineAddressRules", 20_000)

# Row limit for configuration tables (globs, suffixes, signatures), which are collected and compiled into the plan.
CONFIGURATION_ROWS = ConfigurableLimit("spark.hitmill.configurationRows", 1_000_000)


def collect_config_table(table: DataFrame) -> list[Row]:
    """Collect a configuration table to the driver. An oversized table raises ValueError instead of being truncated."""
    limit = CONFIGURATION_ROWS.of(table.sparkSession)
    rows = table.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"configuration has more than {limit} rows; see {CONFIGURATION_ROWS.setting}"
        )
    return rows

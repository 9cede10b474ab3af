"""Maintenance of stored hits: purging, encoding repair, deduplication and a daily rollup.

`hits` are rows with `hit_id`, `batch_id`, `batch_pos`, `received_at` and the 18 hit fields.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.addresses import to_address_key
from hitmill.functions.text import fingerprint, composite_key, reassembled_utf8
from hitmill.functions.values import byte_count, status_code, total
from hitmill.operators.filters import first_bot_rule
from hitmill.operators.hits import with_day
from hitmill.operators.networks import with_network_rules
from hitmill.operators.projection import with_computed
from hitmill.operators.skew import join_lookup
from hitmill.rules import RuleSet
from hitmill.schema import VISITOR_KEY
from hitmill.storage.scratch import materialize
from hitmill.storage.table import StoredTable, compute_load_name

FREE_TEXT_FIELDS = ("url", "urlref", "ua", "city")


def write_partitioned_by_day(hits: DataFrame, path: str) -> StoredTable:
    """Overwrite the table at `path` with the hits, partitioned by UTC day."""
    hits_with_day = with_day(hits)
    table = StoredTable(
        hits.sparkSession, path, hits_with_day.schema, partition_by="day"
    )
    table.replace(hits_with_day)
    return table


def purge_excluded(table: StoredTable, rules: RuleSet) -> DataFrame:
    """Delete hits excluded by the bot and address rules, and return the counts per site and day.

    Only partitions with deletions are rewritten, in a single commit, so an interrupted purge changes nothing.
    """
    removal_reason = F.col("removal")
    counts_before = (
        _with_removal_reason(table.read(), rules)
        .groupBy("idsite", "day")
        .agg(
            F.count("*").alias("hits_before"),
            F.count_if(removal_reason == "bot").alias("removed_bot"),
            F.count_if(removal_reason == "address").alias("removed_address"),
        )
    )
    counts_before = materialize(counts_before, "purge-counts")
    if affected_days := table.partitions_of(
        counts_before.filter(F.col("removed_bot") + F.col("removed_address") > 0)
    ):
        table.replace(
            _with_removal_reason(table.read(affected_days), rules).filter(
                removal_reason.isNull()
            ),
            affected_days,
        )
    counts_after = (
        table.read().groupBy("idsite", "day").agg(F.count("*").alias("hits_after"))
    )
    count_columns = ("hits_before", "removed_bot", "removed_address", "hits_after")
    combined = counts_before.unionByName(counts_after, allowMissingColumns=True)
    return combined.groupBy("idsite", "day").agg(
        *(total(name).alias(name) for name in count_columns)
    )


def _with_removal_reason(hits: DataFrame, rules: RuleSet) -> DataFrame:
    hits_with_rules = with_network_rules(
        hits.withColumn("address", to_address_key(F.col("cip"))), rules.networks
    )
    is_bot = first_bot_rule(F.col("ua"), rules).isNotNull()
    is_excluded = F.array_min("network_rules").isNotNull()
    return with_computed(
        hits_with_rules, removal=F.when(is_bot, "bot").when(is_excluded, "address")
    )


def repair_mojibake(hits: DataFrame) -> DataFrame:
    """Repair text that was stored as one character per UTF-8 byte; `repaired_fields` counts the fields changed."""
    repairs = {f"_{name}": reassembled_utf8(F.col(name)) for name in FREE_TEXT_FIELDS}
    return (
        with_computed(hits, **repairs)
        .withColumns({name: F.coalesce(f"_{name}", name) for name in FREE_TEXT_FIELDS})
        .withColumn(
            "repaired_fields", sum(F.isnotnull(name).cast("int") for name in repairs)
        )
        .drop(*repairs)
    )


def deduplicate_resent_hits(hits: DataFrame) -> DataFrame:
    """Keep the earliest received hit at each batch position, with the number of occurrences as `copies`.

    Duplicates are detected on four narrow columns, and only duplicated positions are joined back. As long as
    few batches were resent, the full rows are neither sorted nor shuffled. `hit_id` must be unique.
    """
    dedup_key = ["batch_id", "batch_pos"]
    first_hit_id = F.min(F.struct("received_at", "hit_id"))["hit_id"]
    positions = hits.groupBy(dedup_key).agg(
        first_hit_id.alias("_first"), F.count("*").alias("copies")
    )
    duplicates = materialize(positions.filter(F.col("copies") > 1), "resent-positions")
    joined = join_lookup(hits.drop("copies"), duplicates, dedup_key, "left")
    return (
        joined.filter(F.col("hit_id") == F.coalesce("_first", "hit_id"))
        .drop("_first")
        .fillna({"copies": 1})
    )


class DailyRollup:
    """Hits, exact unique visitors, errors and bytes per site and day, updated incrementally as late hits arrive.

    Distinct counts are not additive, so each load first appends its totals per visitor and day.
    The summary is then recomputed from those totals for only the days the load affects.
    """

    _SUMS = ("hits", "errors", "bytes")

    def __init__(self, spark: SparkSession, folder: str):
        visitor_schema = "idsite string, day date, visitor binary, hits bigint, errors bigint, bytes bigint"
        summary_schema = "idsite string, day date, hits bigint, visitors bigint, errors bigint, bytes bigint"
        self._visitors = StoredTable(
            spark, f"{folder}/visitors", visitor_schema, partition_by="day"
        )
        self.summary = StoredTable(
            spark, f"{folder}/summary", summary_schema, partition_by="day"
        )

    def merge(self, hits: DataFrame) -> None:
        """Merge a load of hits idempotently. A load is identified by its hit ids; a rerun only completes it."""
        load_name = compute_load_name(hits, "hit_id")
        if self.summary.has_load(load_name):
            return
        by_visitor = (
            with_day(hits)
            .groupBy("idsite", "day", *VISITOR_KEY)
            .agg(
                F.count("*").alias("hits"),
                F.count_if(status_code(F.col("dimension2")) >= 400).alias("errors"),
                total(byte_count(F.col("bw_bytes"))).alias("bytes"),
            )
        )
        by_visitor = by_visitor.withColumn(
            "visitor", fingerprint(composite_key(*VISITOR_KEY))
        ).drop(*VISITOR_KEY)
        by_visitor = materialize(by_visitor, "daily-visitors")
        self._visitors.append(by_visitor, load_name)
        affected_days = self._visitors.partitions_of(by_visitor)
        aggregates = [
            F.count_distinct("visitor").alias("visitors"),
            *(F.sum(name).alias(name) for name in self._SUMS),
        ]
        self.summary.replace(
            self._visitors.read(affected_days)
            .groupBy("idsite", "day")
            .agg(*aggregates),
            affected_days,
            load_name,
        )

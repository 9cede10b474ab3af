"""Incrementally sessionize a request stream into a table of visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.values import byte_count, total, to_utc_date
from hitmill.operators.filters import filter_trackable
from hitmill.operators.hits import filter_valid_times
from hitmill.operators.spans import aggregate_bucket_spans, merge_spans
from hitmill.plans.visits import VISIT_TIMEOUT_SECONDS
from hitmill.rules import RuleSet
from hitmill.schema import VISITOR_KEY
from hitmill.storage.scratch import materialize
from hitmill.streaming.job import StreamJob

_VISIT_AGGREGATES = {"hits": F.sum, "bytes": total}
_VISIT_COLUMNS = [*VISITOR_KEY, "start", "end", *_VISIT_AGGREGATES]


class VisitSessionizer(StreamJob):
    """Merge trackable requests into stored visits. A late request may extend a visit or merge two.

    Spark's session windows require a watermark and drop late data, so state is kept in an append-only
    changelog table instead. Each micro-batch appends its new visits with a `sign` of 1 and retracts
    the visits they supersede with -1. Matching pairs cancel out when the table is compacted.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: RuleSet):
        super().__init__(spark, folder)
        self._rules = rules
        schema = "cip string, ua string, start bigint, end bigint, hits bigint, bytes bigint, end_day date, sign int"
        self._changes = self.table(
            "visits", schema, partition_by="end_day", condense=_compute_net_changes
        )

    def visits(self) -> DataFrame:
        """Return all visits so far, including those that may still be extended."""
        time_columns = [
            F.timestamp_seconds("start").alias("started_at"),
            F.timestamp_seconds("end").alias("ended_at"),
        ]
        return _compute_net_changes(self._changes.read()).select(
            *VISITOR_KEY, *time_columns, *_VISIT_AGGREGATES
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_times(
            filter_trackable(stream_df, self._rules), "time_iso8601"
        ).select(
            F.col("client_ip").alias("cip"),
            F.col("http_user_agent").alias("ua"),
            "instant",
            F.lit(1).alias("hits"),
            byte_count(F.col("bytes_sent")).alias("bytes"),
        )

    def store(self, micro_batch_df: DataFrame, load_id: str) -> None:
        new_spans_df = materialize(
            aggregate_bucket_spans(
                micro_batch_df,
                VISITOR_KEY,
                "instant",
                VISIT_TIMEOUT_SECONDS,
                _VISIT_AGGREGATES,
            ),
            "arrived-spans",
        )
        affected_visits_df = materialize(
            self._within_reach(new_spans_df), "touched-visits"
        )
        merged_df = merge_spans(
            new_spans_df.unionByName(affected_visits_df),
            VISITOR_KEY,
            VISIT_TIMEOUT_SECONDS,
            _VISIT_AGGREGATES,
        )
        changes_df = merged_df.select(*_VISIT_COLUMNS, F.lit(1).alias("sign")).union(
            affected_visits_df.withColumn("sign", F.lit(-1))
        )
        self._changes.append(
            changes_df.withColumn("end_day", to_utc_date(F.col("end"))), load_id
        )

    def _within_reach(self, new_spans_df: DataFrame) -> DataFrame:
        """Return the stored visits that may merge with the new spans, pruning files of visits that ended too early."""
        cutoff = F.lit(
            new_spans_df.agg(F.min("start") - VISIT_TIMEOUT_SECONDS).first()[0]
        ).cast("bigint")
        recent_df = self._changes.read().filter(
            (F.col("end_day") >= to_utc_date(cutoff)) & (F.col("end") >= cutoff)
        )
        visitor_bounds_df = new_spans_df.groupBy(
            F.struct(*VISITOR_KEY).alias("visitor")
        ).agg(
            (F.min("start") - VISIT_TIMEOUT_SECONDS).alias("earliest"),
            (F.max("end") + VISIT_TIMEOUT_SECONDS).alias("latest"),
        )
        overlaps = (F.col("end") >= F.col("earliest")) & (
            F.col("start") <= F.col("latest")
        )
        return _compute_net_changes(
            recent_df.join(
                visitor_bounds_df,
                (F.struct(*VISITOR_KEY) == F.col("visitor")) & overlaps,
                "left_semi",
            )
        ).select(_VISIT_COLUMNS)


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*_VISIT_COLUMNS, "end_day")
        .agg(F.sum("sign").alias("sign"))
        .filter(F.col("sign") != 0)
    )

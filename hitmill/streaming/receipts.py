"""Reconcile a stream of receipts with the stream of hits stored by the tracker."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.values import SECONDS_PER_DAY, to_utc_date
from hitmill.operators.skew import broadcast_if_small
from hitmill.plans.receipts import confirm_receipts, is_acknowledged
from hitmill.storage.scratch import materialize
from hitmill.streaming.job import StreamJob

_RECEIPT_SCHEMA = "receipt_id bigint, batch_id bigint, n_hits int, sent_at timestamp"
_TIME_SCHEMA = "instant bigint, day date"


class ReceiptMatcher(StreamJob):
    """Track how many hits of each acknowledged post were stored within `seconds`.

    A stream-stream outer join delays unmatched receipts until the watermark passes, and drops rows if one
    stream lags. Instead, both sides are stored, and each micro-batch recomputes outcomes only for its own
    `batch_id` values, using rows in the surrounding time range. Pass receipts to `start` first, then hits.
    """

    def __init__(self, spark: SparkSession, folder: str, seconds: int = 300):
        if not 0 < seconds <= SECONDS_PER_DAY:
            raise ValueError("hits must be expected within a day of their post")
        super().__init__(spark, folder)
        self._seconds = seconds
        self._receipts = self.table(
            "receipts", f"{_RECEIPT_SCHEMA}, {_TIME_SCHEMA}", "day"
        )
        self._hits = self.table(
            "hits",
            f"batch_id bigint, batch_pos int, received_at timestamp, {_TIME_SCHEMA}",
            "day",
        )
        outcome_schema = (
            f"{_RECEIPT_SCHEMA}, day date, matched_hits bigint, confirmed boolean"
        )
        self._outcomes = self.table("outcomes", outcome_schema, "day", condense=_latest)

    def outcomes(self) -> DataFrame:
        """Return each receipt processed so far with its latest `matched_hits` count and `confirmed` flag."""
        return _latest(self._outcomes.read())

    def transform(self, receipts_df: DataFrame, hits_df: DataFrame) -> DataFrame:
        acknowledged_df = receipts_df.filter(is_acknowledged()).select(
            "receipt_id", "batch_id", "n_hits", "sent_at"
        )
        return acknowledged_df.unionByName(
            hits_df.select("batch_id", "batch_pos", "received_at"),
            allowMissingColumns=True,
        )

    def store(self, micro_batch_df: DataFrame, load_id: str) -> None:
        event_time = F.unix_seconds(F.coalesce("sent_at", "received_at"))
        timestamped_df = micro_batch_df.distinct().withColumns(
            {"instant": event_time, "day": to_utc_date(event_time)}
        )
        incoming_df = materialize(timestamped_df, "arrivals")
        self._receipts.append(incoming_df.filter(F.isnotnull("sent_at")), load_id)
        self._hits.append(incoming_df.filter(F.isnotnull("received_at")), load_id)

        row_count, range_start, range_end = (
            incoming_df.agg(
                F.count("*"), F.min(event_time) - self._seconds, F.max(event_time)
            )
            .fillna(0)
            .first()
        )
        batch_ids_df = broadcast_if_small(
            incoming_df.select("batch_id").distinct(), row_count
        )
        affected_day = F.explode(
            F.array("day", to_utc_date(event_time - self._seconds))
        ).alias("day")
        receipt_days = self._outcomes.partitions_of(incoming_df.select(affected_day))
        hit_days = receipt_days | {
            str(date.fromisoformat(day) + timedelta(days=1)) for day in receipt_days
        }
        receipts_df = self._receipts.read(receipt_days).filter(
            F.col("instant").between(range_start, range_end)
        )
        hits_df = self._hits.read(hit_days).filter(
            F.col("instant").between(range_start, range_end + self._seconds)
        )
        affected_dfs = (
            df.join(batch_ids_df, "batch_id", "left_semi")
            for df in (receipts_df, hits_df)
        )
        outcomes_df = confirm_receipts(*affected_dfs, self._seconds)
        self._outcomes.append(
            outcomes_df.withColumn("day", to_utc_date(F.unix_seconds("sent_at"))),
            load_id,
        )


def _latest(outcomes: DataFrame) -> DataFrame:
    """Return the latest outcome per receipt. Hits are append-only, so it is the one with the most matches."""
    grouped_by_receipt = outcomes.groupBy(
        "receipt_id", "batch_id", "n_hits", "sent_at", "day"
    )
    return grouped_by_receipt.agg(
        F.max("matched_hits").alias("matched_hits"),
        F.bool_or("confirmed").alias("confirmed"),
    )

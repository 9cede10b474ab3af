"""Event-time window aggregations over a request stream.

By default all late requests are counted, so windows are never evicted from the streaming state, which
holds one row per window and key. Setting a `horizon` such as "14 days" bounds the state with a
watermark, at the cost of dropping requests that arrive later than that.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.values import (
    SECONDS_PER_HOUR,
    byte_count,
    status_code,
    total,
    to_utc_week_start,
)
from hitmill.operators.filters import with_verdicts
from hitmill.operators.hits import filter_valid_times
from hitmill.rules import RuleSet
from hitmill.storage.scratch import materialize
from hitmill.streaming.job import StreamJob


class VerdictMonitor(StreamJob):
    """Maintain `hours`, with on-time and late request counts and total bytes per hour and verdict."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: RuleSet,
        late_seconds: int = 2 * SECONDS_PER_HOUR,
        horizon: str | None = None,
    ):
        super().__init__(spark, folder)
        self._rules = rules
        self._late_seconds = late_seconds
        self._horizon = horizon
        schema = "hour_start timestamp, verdict string, on_time bigint, late bigint, bytes bigint, week date"
        self.hours = self.table("hours", schema, partition_by="week")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_late = F.col("received_at") > F.timestamp_seconds(
            F.col("instant") + self._late_seconds
        )
        return (
            _with_event_time(with_verdicts(stream_df, self._rules), self._horizon)
            .groupBy(F.window("requested_at", "1 hour"), "verdict")
            .agg(
                F.count_if(~is_late).alias("on_time"),
                F.count_if(is_late).alias("late"),
                total(byte_count(F.col("bytes_sent"))).alias("bytes"),
            )
        )

    def store(self, micro_batch_df: DataFrame, load_id: str) -> None:
        self.hours.upsert(
            _materialize_changed_windows(micro_batch_df, "hour_start"),
            ["hour_start", "verdict"],
            load=load_id,
        )


class ErrorAlerts(StreamJob):
    """Maintain `alerts` for sliding one-hour windows where a host's server error count and rate reach their thresholds.

    An alert is deleted if later requests in its window bring the error rate below the threshold.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_errors: int = 3,
        min_percent: int = 20,
        horizon: str | None = None,
    ):
        super().__init__(spark, folder)
        self._min_errors = min_errors
        self._min_percent = min_percent
        self._horizon = horizon
        metrics_ddl = "requests bigint, errors bigint, error_rate double"
        schema = f"http_host string, window_start timestamp, {metrics_ddl}, week date"
        self.alerts = self.table("alerts", schema, partition_by="week")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        status = status_code(F.col("status"))
        return (
            _with_event_time(stream_df.filter(status.isNotNull()), self._horizon)
            .groupBy("http_host", F.window("requested_at", "60 minutes", "15 minutes"))
            .agg(
                F.count("*").alias("requests"),
                F.count_if(status >= 500).alias("errors"),
            )
            .withColumn("error_rate", F.col("errors") / F.col("requests"))
        )

    def store(self, micro_batch_df: DataFrame, load_id: str) -> None:
        errors = F.col("errors")
        should_alert = (errors >= self._min_errors) & (
            errors * 100 >= F.col("requests") * self._min_percent
        )
        windows_df = _materialize_changed_windows(micro_batch_df, "window_start")
        self.alerts.upsert(
            windows_df,
            ["http_host", "window_start"],
            delete_where=~should_alert,
            load=load_id,
        )


def _with_event_time(requests_df: DataFrame, horizon: str | None) -> DataFrame:
    timestamped_df = filter_valid_times(requests_df, "time_iso8601").withColumn(
        "requested_at", F.timestamp_seconds("instant")
    )
    return (
        timestamped_df.withWatermark("requested_at", horizon)
        if horizon
        else timestamped_df
    )


def _materialize_changed_windows(
    micro_batch_df: DataFrame, start_column: str
) -> DataFrame:
    """Materialize the micro-batch so that the upstream stateful aggregation runs only once."""
    window_start = F.col("window.start")
    windows_df = micro_batch_df.withColumns(
        {
            start_column: window_start,
            "week": to_utc_week_start(F.unix_seconds(window_start)),
        }
    )
    return materialize(windows_df.drop("window"), "changed-windows")

"""Server load metrics: response times, request concurrency and hourly traffic anomalies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.urls import extract_page_path
from hitmill.functions.values import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_WEEK,
    floor_to_multiple,
    milliseconds,
    integer_divide,
    total,
    to_utc_date,
)
from hitmill.operators.hits import filter_valid_times
from hitmill.operators.ordering import OrderedGroups, group_sum, running_sum
from hitmill.operators.projection import with_computed
from hitmill.storage.scratch import materialize

_HISTOGRAM_SLICE_MS = 4096
_SWEEP_SLICE_MS = 60_000


def server_time_percentiles(
    hits: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank response-time percentiles per site and first path segment.

    Percentiles are derived from a histogram of whole milliseconds, so a group's values are never collected.
    """
    group_keys = ["idsite", "section"]
    ms = F.col("ms")
    count = F.col("count")
    first_segment = F.split_part(extract_page_path(F.col("url")), F.lit("/"), F.lit(2))
    histogram = (
        with_computed(hits, ms=milliseconds(F.col("pf_srv")))
        .filter(ms.isNotNull())
        .groupBy("idsite", first_segment.alias("section"), "ms")
        .count()
        .withColumn("band", integer_divide(ms, _HISTOGRAM_SLICE_MS))
    )
    ordered = OrderedGroups.sliced_by(histogram, group_keys, ["ms"], "band")
    cumulative = ordered.with_columns(
        rank=running_sum(count), size=group_sum(count)
    ).rows
    return cumulative.groupBy(group_keys).agg(
        F.sum(count).alias("hits"),
        *(
            F.min(F.when(F.col("rank") * 100 >= F.col("size") * p, ms)).alias(
                f"p{p}_ms"
            )
            for p in percentiles
        ),
        F.max(ms).alias("max_ms"),
        (F.sum(ms * count) / F.sum(count)).alias("mean_ms"),
    )


def with_response_times(requests: DataFrame) -> DataFrame:
    """Keep requests with a valid timestamp and duration, adding `instant`, `day` and `ms`."""
    responses = with_computed(
        filter_valid_times(requests, "time_iso8601"),
        ms=milliseconds(F.col("request_time")),
    )
    return responses.filter(F.col("ms").isNotNull()).withColumn(
        "day", to_utc_date(F.col("instant"))
    )


def peak_concurrency(requests: DataFrame) -> DataFrame:
    """Return the peak number of in-flight requests per host and day, and when it was first reached.

    Uses a sweep line over start and end events, netted per millisecond and partitioned by minute. Each minute
    is reduced to its net change and peak level, so only these summaries are sorted across the whole day.
    """
    group_keys = ["http_host", "day"]
    end_ms = F.col("instant") * 1000
    events = F.stack(F.lit(2), end_ms - F.col("ms"), F.lit(1), end_ms, F.lit(-1)).alias(
        "at", "change"
    )
    deltas = (
        with_response_times(requests)
        .filter(F.col("ms") > 0)
        .select(*group_keys, events)
        .groupBy(*group_keys, "at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("requests"),
        )
        .withColumn("minute", floor_to_multiple(F.col("at"), _SWEEP_SLICE_MS))
    )
    earliest_peak = F.max(F.struct("level", (-F.col("at")).alias("earliness"))).alias(
        "peak"
    )
    minute_peaks = (
        deltas.withColumn(
            "level",
            F.sum("change").over(
                Window.partitionBy("minute", *group_keys).orderBy("at")
            ),
        )
        .groupBy("minute", *group_keys)
        .agg(
            F.sum("change").alias("change"),
            F.sum("requests").alias("requests"),
            earliest_peak,
        )
    )
    starting_level = F.sum("change").over(
        Window.partitionBy(*group_keys).orderBy("minute")
    ) - F.col("change")
    daily_peaks = (
        minute_peaks.withColumns(
            {
                "level": starting_level + F.col("peak.level"),
                "at": -F.col("peak.earliness"),
            }
        )
        .groupBy(*group_keys)
        .agg(F.sum("requests").alias("requests"), earliest_peak)
    )
    peak_at = F.timestamp_millis(-F.col("peak.earliness"))
    return daily_peaks.select(
        *group_keys,
        "requests",
        F.col("peak.level").alias("peak"),
        peak_at.alias("peak_at"),
    )


def hourly_hits(hits: DataFrame) -> DataFrame:
    """Count `hits` per site and `hour` (in epoch seconds). Hours without hits are omitted."""
    hour = floor_to_multiple(F.col("instant"), SECONDS_PER_HOUR).alias("hour")
    return (
        filter_valid_times(hits, "cdt")
        .groupBy("idsite", hour)
        .agg(F.count("*").alias("hits"))
    )


def detect_traffic_anomalies(
    hits: DataFrame, factor: int = 3, min_difference: int = 10
) -> DataFrame:
    """Find hours whose hit count is far above or below the median for that hour over the previous seven days.

    Each count is exploded to the seven later hours whose baseline it contributes to. An hour with no
    resulting rows has no hits and a baseline of 0, so there is no need to gap-fill empty hours.
    """
    counts = materialize(hourly_hits(hits), "hourly-hits")
    first_hour, last_hour = (
        counts.agg(agg_fn("hour")).scalar() for agg_fn in (F.min, F.max)
    )
    days_later = F.col("days_later")
    count = F.col("hits")
    baseline = F.col("baseline")
    prior_counts_desc = F.sort_array(
        F.collect_list(F.when(days_later > 0, count)), asc=False
    )
    hourly_stats = (
        counts.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .groupBy("idsite", (F.col("hour") + days_later * SECONDS_PER_DAY).alias("hour"))
        .agg(
            total(F.when(days_later == 0, count)).alias("hits"),
            F.coalesce(F.get(prior_counts_desc, 3), F.lit(0)).alias("baseline"),
        )
        .filter(F.col("hour").between(first_hour + SECONDS_PER_WEEK, last_hour))
    )
    direction = F.when(count >= baseline * factor, "spike").when(
        count * factor <= baseline, "drop"
    )
    return hourly_stats.filter(
        (F.abs(count - baseline) >= min_difference) & direction.isNotNull()
    ).select(
        "idsite",
        F.timestamp_seconds("hour").alias("hour_start"),
        count,
        baseline,
        direction.alias("direction"),
    )

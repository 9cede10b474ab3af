"""Sessionize events into spans by inactivity gap, for example hits into visits.

Events are pre-aggregated by key and time bucket. A bucket is no longer than the allowed gap,
so its events always belong to the same session, and even the hottest key is reduced to one row
per time bucket before sorting. Spark's `session_window` would send all rows of a key to one
task, and cannot extend a session when events are exactly the allowed gap apart.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.values import floor_to_multiple

# Maps column names to aggregate functions. Each is reapplied to its partial results, so use sum, min or max.
Measures = Mapping[str, Callable[[str], Column]]


def sessionize_events(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: int,
    measures: Measures,
) -> DataFrame:
    """Return one row per session, a maximal run of a key's events at most `gap` apart. See `merge_spans`."""
    return merge_spans(
        aggregate_bucket_spans(events_df, keys, time_col, gap, measures),
        keys,
        gap,
        measures,
    )


def aggregate_bucket_spans(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: int,
    measures: Measures,
) -> DataFrame:
    """Aggregate events by key and time bucket of length `gap`, returning the keys, `start`, `end` and measures."""
    return (
        events_df.groupBy(
            *keys, floor_to_multiple(F.col(time_col), gap).alias("_bucket")
        )
        .agg(
            F.min(time_col).alias("start"),
            F.max(time_col).alias("end"),
            *_aggregate_measures(measures)
        )
        .drop("_bucket")
    )


def merge_spans(
    spans_df: DataFrame, keys: Sequence[str], gap: int, measures: Measures
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap` apart. `span_no` numbers them from 1 per key."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_span = F.coalesce(F.col("start") - prev_max_end > gap, F.lit(True))
    return (
        spans_df.withColumn("_opens", is_new_span.cast("int"))
        .withColumn("span_no", F.sum("_opens").over(window))
        .groupBy(*keys, "span_no")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *_aggregate_measures(measures)
        )
    )


def _aggregate_measures(measures: Measures) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in measures.items()]

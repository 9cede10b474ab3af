"""Forecast each site's hourly hits from its weekly seasonality.

All training hours are used, with exponentially decaying weights. They are aggregated by site and hour
of the week, so a site has 168 rows regardless of history length. Each hour's highest count is capped
relative to its second highest, which dampens a one-off crawler spike but preserves recurring peaks.

The forecast is a per-site level multiplied by an hour-of-day factor and a day-of-week factor.
Where an hour's observed mean differs significantly from that baseline, the forecast shifts toward it.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.values import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_WEEK,
    integer_divide,
)
from hitmill.plans.load import hourly_hits
from hitmill.storage.scratch import materialize

# Number of training hits at which a site's own seasonality and the global seasonality have equal weight.
_SEASONALITY_PRIOR_HITS = 20_000

# Differences within this many standard deviations are treated as noise.
_NUM_STDDEVS = 3


def forecast_hourly_hits(
    hits: DataFrame,
    start: datetime.datetime,
    hours: int = 168,
    half_life_weeks: float = 12,
) -> DataFrame:
    """Return hourly `forecast` and `actual` hits from `start` onward, for each site with earlier hits."""
    origin = int(start.timestamp()) // SECONDS_PER_HOUR * SECONDS_PER_HOUR
    hour = F.col("hour")
    hourly_counts = materialize(hourly_hits(hits), "hourly-hits")
    profile_df = _build_weekly_profile(
        hourly_counts.filter(hour < origin), origin, half_life_weeks
    )
    seasonal_df = _with_seasonality(materialize(profile_df, "typical-week"))

    mean = F.col("mean")
    site_window = Window.partitionBy("idsite")
    baseline = F.col("rhythm") * F.coalesce(
        F.try_divide(F.sum(mean).over(site_window), F.sum("rhythm").over(site_window)),
        F.lit(0.0),
    )
    noise_threshold = (
        _NUM_STDDEVS**2
        * F.greatest("variance", baseline)
        / F.greatest("weeks", F.lit(1))
    )
    observed_weight = F.when(
        F.col("weeks") > 1,
        F.greatest(
            1 - F.try_divide(noise_threshold, (mean - baseline) ** 2), F.lit(0.0)
        ),
    )
    forecast_df = seasonal_df.withColumn(
        "forecast",
        baseline + F.coalesce(observed_weight * (mean - baseline), F.lit(0.0)),
    )

    first_hour = origin + F.col("slot")
    last_hour = origin + (hours - 1) * SECONDS_PER_HOUR
    forecast_hours = F.explode(
        F.when(
            first_hour <= last_hour,
            F.sequence(first_hour, F.lit(last_hour), F.lit(SECONDS_PER_WEEK)),
        )
    )
    joined_df = (
        forecast_df.withColumn("hour", forecast_hours)
        .join(hourly_counts, ["idsite", "hour"], "left")
        .fillna(0, ["hits"])
    )
    hour_start = F.timestamp_seconds(hour).alias("hour_start")
    return joined_df.select(
        "idsite", hour_start, F.col("hits").alias("actual"), "forecast"
    )


def _build_weekly_profile(
    history: DataFrame, origin: int, half_life_weeks: float
) -> DataFrame:
    """Compute the weighted `mean` and `variance` of hits and the number of `weeks` per site and `slot`.

    A slot is the offset in seconds into a week starting at `origin`. The mean is null for slots
    that the history is too short to cover.
    """
    hour = F.col("hour")
    slot = F.col("slot")
    decay = 0.5 ** (1 / half_life_weeks)
    first_hour = history.agg(F.coalesce(F.min(hour), F.lit(origin))).first()[0]
    weeks = integer_divide(origin - first_hour + slot, SECONDS_PER_WEEK)
    weight = F.pow(decay, integer_divide(origin - 1 - hour, SECONDS_PER_WEEK))

    slot_window = Window.partitionBy("idsite", "slot").orderBy(F.desc("hits"))
    unbounded_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    second_highest = F.coalesce(F.nth_value("hits", 2).over(unbounded_window), F.lit(0))
    capped_hits = F.least(
        "hits",
        F.when(weeks > 1, second_highest + _NUM_STDDEVS * F.sqrt(second_highest + 1)),
    )
    weighted_sums = (
        history.withColumn("slot", F.pmod(hour - origin, F.lit(SECONDS_PER_WEEK)))
        .withColumn("credible", capped_hits)
        .groupBy("idsite", "slot")
        .agg(
            *(
                F.sum(weight * F.col("credible") ** power).alias(f"sum_{power}")
                for power in (1, 2)
            )
        )
    )
    slots = (
        history.select("idsite")
        .distinct()
        .withColumn(
            "slot", F.explode(F.lit([*range(0, SECONDS_PER_WEEK, SECONDS_PER_HOUR)]))
        )
    )
    grid = (
        slots.withColumn("slot", slot.cast("bigint"))
        .join(weighted_sums, ["idsite", "slot"], "left")
        .fillna(0)
    )
    mean, mean_square = (
        F.try_divide(F.col(f"sum_{power}") * (1 - decay), 1 - F.pow(decay, weeks))
        for power in (1, 2)
    )
    return grid.select(
        "idsite",
        slot,
        weeks.alias("weeks"),
        mean.alias("mean"),
        (mean_square - mean**2).alias("variance"),
    )


def _with_seasonality(profile_df: DataFrame) -> DataFrame:
    """Add `rhythm`, the product of the seasonal factors. Low-traffic sites are shrunk toward the global factors.

    Factors are estimated on a square-root scale, so one busy hour of the week does not inflate its whole day.
    """
    site_window = Window.partitionBy("idsite")
    sqrt_mean = F.sqrt("mean")
    seasons = {
        "time_of_day": F.pmod("slot", F.lit(SECONDS_PER_DAY)),
        "day_of_week": integer_divide(F.col("slot"), SECONDS_PER_DAY),
    }
    site_hits = F.sum(F.col("mean") * F.col("weeks")).over(site_window)
    profile_df = profile_df.withColumns(
        seasons
        | {"site_hits": site_hits, "site_root": F.avg(sqrt_mean).over(site_window)}
    )
    site_weight = F.col("site_hits") / (F.col("site_hits") + _SEASONALITY_PRIOR_HITS)
    seasonal_df, seasonality = profile_df, F.lit(1.0)
    for season in seasons:
        site_factor = F.try_divide(
            F.avg(sqrt_mean).over(Window.partitionBy("idsite", season)),
            F.col("site_root"),
        )
        seasonality *= (
            F.coalesce(
                site_weight * site_factor + (1 - site_weight) * F.col(f"all_{season}"),
                F.lit(1.0),
            )
            ** 2
        )
        # Small enough to broadcast: one row per hour of the day or day of the week.
        global_factors = profile_df.groupBy(season).agg(
            F.try_divide(F.avg(sqrt_mean), F.avg("site_root")).alias(f"all_{season}")
        )
        seasonal_df = seasonal_df.join(F.broadcast(global_factors), season)
    return seasonal_df.withColumn("rhythm", seasonality)

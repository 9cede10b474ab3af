"""Sessionization and visitor behaviour metrics.

A visit is a sequence of one visitor's hits on one site with no gap longer than thirty minutes.
Traffic behind a gateway can appear as a single visitor with a large share of all hits. To handle this skew,
no task sorts a whole visitor: visits are built by aggregation, and per-hit window operations split hot keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.urls import strip_query_and_fragment, extract_page_path
from hitmill.functions.values import (
    SECONDS_PER_WEEK,
    integer_divide,
    to_utc_date,
    to_utc_week_start,
)
from hitmill.operators.hits import filter_valid_times
from hitmill.operators.ordering import (
    OrderedGroups,
    lead_value,
    last_non_null,
    lag_value,
)
from hitmill.operators.skew import HotKeys, with_group_aggregates
from hitmill.operators.spans import sessionize_events
from hitmill.plans.judging import ClassifiedLogs
from hitmill.plans.site_reports import SEARCH_PATH, with_referral
from hitmill.schema import SITE_VISITOR_KEY, VISITOR_KEY
from hitmill.settings import ImportSettings
from hitmill.sources.log_files import Logs
from hitmill.storage.scratch import materialize

VISIT_TIMEOUT_SECONDS = 1800

RECORD_FOLDER = "/records/"
DOWNLOAD_FOLDER = "/download/"

_HIT_ORDER = ("instant", "hit_id")


def visits(hits: DataFrame) -> DataFrame:
    """Return one row per visit, keyed by its first hit's ID, with its time range, hit count, and entry and exit pages."""
    page_view = F.struct(
        *_HIT_ORDER, strip_query_and_fragment(F.col("url")).alias("page")
    )
    events = filter_valid_times(hits, "cdt").withColumns(
        {"hits": F.lit(1), "entry": page_view, "exit": page_view}
    )
    sessions = sessionize_events(
        events,
        SITE_VISITOR_KEY,
        "instant",
        VISIT_TIMEOUT_SECONDS,
        {"hits": F.sum, "entry": F.min, "exit": F.max},
    )
    return sessions.select(
        F.col("entry.hit_id").alias("visit_id"),
        "idsite",
        *VISITOR_KEY,
        F.col("span_no").alias("visit_no"),
        F.timestamp_seconds("start").alias("started_at"),
        F.timestamp_seconds("end").alias("ended_at"),
        "hits",
        F.col("entry.page").alias("entry_page"),
        F.col("exit.page").alias("exit_page"),
    )


def compute_daily_visits_from_logs(logs: Logs, settings: ImportSettings) -> DataFrame:
    """Compute daily visits, visitors and bounces directly from log files, deduplicating repeated lines."""
    hits = ClassifiedLogs.of(
        logs, settings, hit_fields=(*VISITOR_KEY, "cdt"), digests=True
    ).hits()
    events = (
        filter_valid_times(hits, "cdt")
        .select("digest", *VISITOR_KEY, "instant")
        .distinct()
        .withColumn("hits", F.lit(1))
    )
    return (
        sessionize_events(
            events, VISITOR_KEY, "instant", VISIT_TIMEOUT_SECONDS, {"hits": F.sum}
        )
        .groupBy(to_utc_date(F.col("start")).alias("day"))
        .agg(
            F.count("*").alias("visits"),
            F.count_distinct(F.struct(*VISITOR_KEY)).alias("visitors"),
            F.sum("hits").alias("hits"),
            F.count_if(F.col("hits") == 1).alias("bounces"),
            F.avg(F.col("end") - F.col("start")).alias("mean_seconds"),
        )
    )


def compute_entry_exit_pages(hits: DataFrame) -> DataFrame:
    """Compute views, entries, exits, bounces and mean time on page for each site and page."""
    event_time = F.col("instant")
    events = _group_hits_by_visitor(hits, page=strip_query_and_fragment(F.col("url")))
    events = events.with_columns(
        before=lag_value(event_time), after=lead_value(event_time)
    ).rows
    is_entry = _is_visit_boundary(F.col("before"), event_time)
    is_exit = _is_visit_boundary(event_time, F.col("after"))
    return events.groupBy("idsite", "page").agg(
        F.count("*").alias("views"),
        F.count_if(is_entry).alias("entries"),
        F.count_if(is_exit).alias("exits"),
        F.count_if(is_entry & is_exit).alias("bounces"),
        F.avg(F.when(~is_exit, F.col("after") - event_time)).alias("mean_seconds"),
    )


def compute_page_transitions(hits: DataFrame) -> DataFrame:
    """Count transitions between different pages within a visit, with their share of all transitions from the source page."""
    event_time, page = F.col("instant"), F.col("page")
    is_entry = _is_visit_boundary(F.col("before"), event_time)
    events = (
        _group_hits_by_visitor(hits, page=strip_query_and_fragment(F.col("url")))
        .with_columns(before=lag_value(event_time), from_page=lag_value(page))
        .with_columns(visit_id=last_non_null(F.when(is_entry, F.col("hit_id"))))
    )
    transitions = (
        events.rows.filter(~is_entry & (F.col("from_page") != page))
        .groupBy("idsite", "from_page", page.alias("to_page"))
        .agg(F.count("*").alias("moves"), F.count_distinct("visit_id").alias("visits"))
    )
    with_totals = with_group_aggregates(
        materialize(transitions, "moves"),
        ["idsite", "from_page"],
        departures=F.sum("moves"),
    )
    return with_totals.withColumn("share", F.col("moves") / F.col("departures")).drop(
        "departures"
    )


def compute_download_funnel(hits: DataFrame) -> DataFrame:
    """Count the visits per site and week that reach each funnel stage: search, record view, then download.

    Two timestamps are forward-filled onto each hit: the visitor's last search, and the last search before
    their last view. A stage is reached only if that search falls within the same visit.
    """
    event_time = F.col("instant")
    action = F.col("action")
    visit_start = F.col("visit.instant")
    events = (
        _group_hits_by_visitor(
            hits.withColumn("path", extract_page_path(F.col("url"))),
            action=_classify_action(F.col("path")),
        )
        .with_columns(
            before=lag_value(event_time),
            search=last_non_null(F.when(action == "search", event_time)),
        )
        .with_columns(
            visit=last_non_null(
                F.when(
                    _is_visit_boundary(F.col("before"), event_time),
                    F.struct(*_HIT_ORDER),
                )
            ),
            search_before_view=last_non_null(F.when(action == "view", F.col("search"))),
        )
    )
    has_viewed = F.col("search_before_view") >= visit_start
    funnel_stage = (
        F.when(has_viewed & (action == "download"), 3)
        .when(has_viewed, 2)
        .when(F.col("search") >= visit_start, 1)
        .otherwise(0)
    )
    visit_stages = events.rows.groupBy(
        "idsite", to_utc_week_start(visit_start).alias("week"), "visit.hit_id"
    ).agg(F.max(funnel_stage).alias("reached"))
    stages = enumerate(("visits", "searched", "viewed", "downloaded"))
    stage_counts = [
        F.count_if(F.col("reached") >= stage).alias(name) for stage, name in stages
    ]
    return visit_stages.groupBy("idsite", "week").agg(*stage_counts)


def attribute_downloads(
    hits: DataFrame, window_seconds: int = SECONDS_PER_WEEK
) -> DataFrame:
    """Attribute each download to the visitor's last externally referred hit within the lookback window, if any."""
    flagged_hits = with_referral(hits).withColumn(
        "download", extract_page_path(F.col("url")).startswith(DOWNLOAD_FOLDER)
    )
    is_touch = F.isnotnull("source")
    relevant_hits = flagged_hits.filter(is_touch | F.col("download")).select(
        *SITE_VISITOR_KEY, "hit_id", "cdt", "source", "download"
    )
    events = _group_hits_by_visitor(
        materialize(relevant_hits, "touches"),
        source=F.col("source"),
        download=F.col("download"),
    )
    touch = F.when(is_touch, F.struct(*_HIT_ORDER, "source"))
    downloads = events.with_columns(touch=last_non_null(touch)).rows.filter("download")
    lag_seconds = F.col("instant") - F.col("touch.instant")
    attribution = F.struct(
        F.col("touch.hit_id").alias("touch_hit_id"),
        "touch.source",
        lag_seconds.alias("lag_seconds"),
    )
    return downloads.withColumn(
        "credit", F.when(lag_seconds <= window_seconds, attribution)
    ).select("hit_id", "idsite", "credit.*")


def compute_weekly_retention(hits: DataFrame) -> DataFrame:
    """Compute weekly cohort retention per site, assigning visitors to cohorts by the week of their first visit."""
    # Weeks per visitor and rows per cohort are bounded by the date range, not by traffic volume.
    active_weeks = (
        filter_valid_times(hits, "cdt")
        .groupBy(*SITE_VISITOR_KEY)
        .agg(F.collect_set(to_utc_week_start(F.col("instant"))).alias("weeks"))
    )
    weeks_later = integer_divide(F.datediff("week", "cohort_week"), 7).cast("int")
    cohort_counts = (
        active_weeks.select(
            "idsite",
            F.array_min("weeks").alias("cohort_week"),
            F.explode("weeks").alias("week"),
        )
        .groupBy("idsite", "cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("visitors"))
    )
    with_cohort_size = cohort_counts.withColumn(
        "cohort_size",
        F.max("visitors").over(Window.partitionBy("idsite", "cohort_week")),
    )
    return with_cohort_size.withColumn(
        "retention", F.col("visitors") / F.col("cohort_size")
    )


def _group_hits_by_visitor(hits: DataFrame, **columns: Column) -> OrderedGroups:
    aliased_columns = (column.alias(name) for name, column in columns.items())
    events = filter_valid_times(hits, "cdt").select(
        *SITE_VISITOR_KEY, *_HIT_ORDER, *aliased_columns
    )
    return OrderedGroups.with_hot_groups_split(
        events, HotKeys.find(hits, SITE_VISITOR_KEY), _HIT_ORDER
    )


def _is_visit_boundary(prev_time: Column, next_time: Column) -> Column:
    """Return true if the gap between consecutive timestamps exceeds the visit timeout or either one is null."""
    return F.coalesce(next_time - prev_time > VISIT_TIMEOUT_SECONDS, F.lit(True))


def _classify_action(path: Column) -> Column:
    return (
        F.when(path == SEARCH_PATH, "search")
        .when(path.startswith(RECORD_FOLDER), "view")
        .when(path.startswith(DOWNLOAD_FOLDER), "download")
    )

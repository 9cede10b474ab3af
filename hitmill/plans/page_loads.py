"""Page weight report: the bytes of each page plus those of its static assets, which the import filters out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions.text import fingerprint, composite_key
from hitmill.functions.urls import strip_query_and_fragment, build_page_url
from hitmill.functions.values import (
    SECONDS_PER_DAY,
    byte_count,
    epoch_seconds,
    floor_to_multiple,
    total,
)
from hitmill.operators.filters import with_verdicts
from hitmill.operators.ordering import OrderedGroups, last_non_null
from hitmill.rules import RuleSet
from hitmill.schema import KEPT_VERDICT
from hitmill.storage.scratch import materialize

# Maximum time a browser is expected to take to request a page's assets.
PAGE_LOAD_WINDOW_SECONDS = 30


def page_weights(
    requests: DataFrame, rules: RuleSet, window_seconds: int = PAGE_LOAD_WINDOW_SECONDS
) -> DataFrame:
    """Aggregate `views`, `bare_views` (views without assets), `assets`, and view and asset bytes per `page`.

    An asset is attributed to the latest view of its referrer by the same client and user agent, if that view
    was at most `window_seconds` earlier. If several views fall in the same second, only one is assigned assets.
    Unattributed assets are reported in a row with a null page.

    Requests are pre-aggregated per client, URL and second, then sorted in daily partitions. This prevents
    a hot key, such as a gateway that loads the home page all day, from overloading a single task.
    """
    instant = F.col("instant")
    last_viewed_at = F.col("viewed")
    per_second_counts = materialize(_seconds(requests, rules), "page-seconds")
    ordered_groups = OrderedGroups.sliced_by(
        per_second_counts, ["loader"], ["instant"], "day"
    )
    with_last_view = ordered_groups.with_columns(
        viewed=last_non_null(F.when(F.col("views") > 0, instant))
    ).rows
    has_view = (instant - last_viewed_at <= window_seconds).eqNullSafe(True)
    assets = (
        with_last_view.filter("assets > 0")
        .groupBy(F.when(has_view, F.col("page")).alias("page"))
        .agg(
            F.count_distinct(
                F.when(has_view, F.struct("loader", last_viewed_at))
            ).alias("loaded_views"),
            *(F.sum(name).alias(name) for name in ("assets", "asset_bytes")),
        )
    )
    views = per_second_counts.filter("views > 0").select("page", "views", "view_bytes")
    return (
        views.unionByName(assets, allowMissingColumns=True)
        .groupBy("page")
        .agg(
            total("views").alias("views"),
            (total("views") - total("loaded_views")).alias("bare_views"),
            *(
                total(name).alias(name)
                for name in ("assets", "view_bytes", "asset_bytes")
            ),
        )
    )


def _seconds(requests: DataFrame, rules: RuleSet) -> DataFrame:
    """Aggregate views and assets per `loader` (a hash of client IP, user agent and URL) and nullable `instant`."""
    is_view = F.col("verdict") == KEPT_VERDICT
    bytes_sent = byte_count(F.col("bytes_sent"))
    url = F.when(
        is_view, build_page_url(F.col("scheme"), F.col("http_host"), F.col("uri"))
    ).otherwise(F.col("http_referer"))
    views_and_assets = (
        with_verdicts(requests, rules)
        .filter(F.col("verdict").isin(KEPT_VERDICT, "extension"))
        .withColumn("url", url)
    )
    per_second_counts = views_and_assets.groupBy(
        fingerprint(composite_key("client_ip", "http_user_agent", "url")).alias(
            "loader"
        ),
        strip_query_and_fragment(F.col("url")).alias("page"),
        epoch_seconds(F.col("time_iso8601")).alias("instant"),
    ).agg(
        F.count_if(is_view).alias("views"),
        F.count_if(~is_view).alias("assets"),
        F.sum(F.when(is_view, bytes_sent)).alias("view_bytes"),
        F.sum(F.when(~is_view, bytes_sent)).alias("asset_bytes"),
    )
    return per_second_counts.withColumn(
        "day",
        F.coalesce(floor_to_multiple(F.col("instant"), SECONDS_PER_DAY), F.lit(0)),
    )

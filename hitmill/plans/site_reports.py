"""Reports on stored hits: top pages, referrers, geography, media types, broken links, bandwidth and searches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions import values
from hitmill.functions.headers import preferred_media_type
from hitmill.functions.urls import (
    strip_query_and_fragment,
    extract_page_path,
    extract_query_parameter,
    site_host,
)
from hitmill.operators.hits import filter_valid_times
from hitmill.operators.projection import with_computed
from hitmill.operators.skew import SkewedTable, with_group_aggregates
from hitmill.schema import VISITOR_KEY
from hitmill.storage.scratch import materialize

SEARCH_PATH = "/search"


def _visitors() -> Column:
    """Count distinct visitors. The struct ensures that rows with a null IP address or user agent are counted."""
    return F.count_distinct(F.struct(*VISITOR_KEY)).alias("visitors")


def top_pages(hits: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each site's `top_n` most viewed pages per week, counting successful hits only.

    Spark also applies the limit on `place` before the window shuffle, so no task receives all of a site's pages.
    """
    page_counts = (
        filter_valid_times(
            hits.filter(values.status_code(F.col("dimension2")) < 400), "cdt"
        )
        .groupBy(
            "idsite",
            values.to_utc_week_start(F.col("instant")).alias("week"),
            strip_query_and_fragment(F.col("url")).alias("page"),
        )
        .agg(F.count("*").alias("views"), _visitors())
    )
    rank_window = Window.partitionBy("idsite", "week").orderBy(
        F.desc("views"), F.desc("visitors"), "page"
    )
    ranked = page_counts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    return ranked.select("idsite", "week", "place", "page", "views", "visitors")


def with_referral(hits: DataFrame) -> DataFrame:
    """Add `channel` (`direct`, `invalid`, `internal` or `external`) and, if external, the `source` host."""
    referrer_host = F.col("_referrer")
    with_referrer_host = with_computed(
        hits,
        _referrer=F.when(
            values.is_present(F.col("urlref")), site_host(F.col("urlref"))
        ),
    )
    channel = (
        F.when(referrer_host.isNull(), "direct")
        .when(referrer_host == "", "invalid")
        .when(referrer_host == site_host(F.col("url")), "internal")
        .otherwise("external")
    )
    source = F.when(F.col("channel") == "external", referrer_host)
    return (
        with_computed(with_referrer_host, channel=channel)
        .withColumn("source", source)
        .drop("_referrer")
    )


def referrer_sources(hits: DataFrame) -> DataFrame:
    """Count hits and visitors per site, channel and external referrer host."""
    return (
        with_referral(hits)
        .groupBy("idsite", "channel", "source")
        .agg(F.count("*").alias("hits"), _visitors())
    )


def geo_rollup(hits: DataFrame) -> DataFrame:
    """Roll up hits and visitors by city, country and site, with the mean coordinates of each city."""
    location_names = {
        name: F.when(F.col(name) != "", F.col(name)).otherwise("unknown")
        for name in ("country", "city")
    }
    coordinates = {
        "lat": values.latitude(F.col("lat")),
        "long": values.longitude(F.col("long")),
    }
    has_coordinates = F.isnotnull("lat") & F.isnotnull("long")
    visitor_totals = (
        hits.withColumns(location_names | coordinates)
        .groupBy("idsite", "country", "city", *VISITOR_KEY)
        .agg(
            F.count("*").alias("hits"),
            F.count_if(has_coordinates).alias("located"),
            *(
                F.sum(F.when(has_coordinates, F.col(name))).alias(name)
                for name in coordinates
            ),
        )
    )
    grouping_sets = [["idsite", "country", "city"], ["idsite", "country"], ["idsite"]]
    rollup = visitor_totals.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("hits").alias("hits"),
        _visitors(),
        *(
            F.try_divide(F.sum(name), F.sum("located")).alias(name)
            for name in coordinates
        ),
    )
    is_city = F.isnotnull("city")
    level = (
        F.when(is_city, "city")
        .when(F.isnotnull("country"), "country")
        .otherwise("site")
    )
    return rollup.select(
        "idsite",
        level.alias("level"),
        "country",
        "city",
        "hits",
        "visitors",
        F.when(is_city, F.col("lat")).alias("latitude"),
        F.when(is_city, F.col("long")).alias("longitude"),
    )


def accept_formats(hits: DataFrame) -> DataFrame:
    """Count hits per site, preferred media type and status class. Each distinct header is parsed once per status."""
    status = F.col("dimension2")
    status_class = F.when(
        values.status_code(status).isNotNull(),
        F.concat(F.substring(status, 1, 1), F.lit("xx")),
    )
    format_counts = (
        hits.groupBy("idsite", "dimension1", "dimension2")
        .count()
        .withColumn(
            "media_type",
            F.coalesce(preferred_media_type(F.col("dimension1")), F.lit("none")),
        )
        .groupBy(
            "idsite",
            "media_type",
            status_class.otherwise("other").alias("status_class"),
        )
        .agg(F.sum("count").alias("hits"))
    )
    with_totals = with_group_aggregates(
        materialize(format_counts, "formats"), ["idsite"], site_hits=F.sum("hits")
    )
    return with_totals.withColumn("share", F.col("hits") / F.col("site_hits")).drop(
        "site_hits"
    )


def find_broken_links(hits: DataFrame) -> DataFrame:
    """Count 404 and 410 responses per page and referrer, and flag pages that have since returned 200."""
    status = F.col("dimension2")
    referrer = F.col("urlref")
    page_hits = filter_valid_times(hits, "cdt").withColumn(
        "page", strip_query_and_fragment(F.col("url"))
    )
    missing_pages = (
        page_hits.filter(status.isin("404", "410"))
        .groupBy(
            "idsite",
            "page",
            F.when(
                values.is_present(referrer), strip_query_and_fragment(referrer)
            ).alias("referrer_page"),
        )
        .agg(
            F.count("*").alias("hits"),
            F.min("instant").alias("first_seen"),
            F.max("instant").alias("last_seen"),
        )
    )
    served_pages = (
        page_hits.filter(status == "200")
        .groupBy("idsite", "page")
        .agg(F.max("instant").alias("last_served"))
    )
    return (
        SkewedTable(materialize(missing_pages, "missing-pages"), ["idsite", "page"])
        .join(served_pages, "left")
        .withColumn(
            "recovered",
            F.coalesce(F.col("last_served") > F.col("last_seen"), F.lit(False)),
        )
        .withColumns(
            {name: F.timestamp_seconds(name) for name in ("first_seen", "last_seen")}
        )
        .drop("last_served")
    )


def bandwidth_by_folder(hits: DataFrame) -> DataFrame:
    """Roll up bytes over each site's folder tree. Hits are pre-aggregated per folder before exploding to ancestors."""
    leaf_folder = F.regexp_extract(extract_page_path(F.col("url")), "(?s).*/", 0)
    leaf_totals = (
        with_computed(hits, bytes=values.byte_count(F.col("bw_bytes")))
        .filter(F.isnotnull("bytes"))
        .groupBy("idsite", leaf_folder.alias("leaf"))
        .agg(F.count("*").alias("hits"), F.sum("bytes").alias("bytes"))
    )
    depths = F.sequence(F.lit(0), F.regexp_count("leaf", F.lit("/")) - 1)
    ancestor = F.call_function(
        "substring_index", F.col("leaf"), F.lit("/"), F.col("depth") + 1
    )
    return (
        leaf_totals.withColumn("depth", F.explode(depths))
        .withColumn("folder", F.concat(ancestor, F.lit("/")))
        .groupBy("idsite", "folder", "depth")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("bytes").alias("bytes"),
            values.total(
                F.when(F.col("folder") == F.col("leaf"), F.col("bytes"))
            ).alias("own_bytes"),
        )
    )


def search_terms(
    hits: DataFrame, search_path: str = SEARCH_PATH, query_param: str = "q"
) -> DataFrame:
    """Count searches and visitors per site and URL-decoded, lowercased search term."""
    url = F.col("url")
    term = F.regexp_replace(
        F.trim(F.lower(extract_query_parameter(url, query_param))), " {2,}", " "
    )
    searches = with_computed(
        hits.filter(
            url.contains(search_path) & (extract_page_path(url) == search_path)
        ),
        term=term,
    )
    by_term = searches.filter(F.col("term") != "").groupBy("idsite", "term")
    return by_term.agg(F.count("*").alias("searches"), _visitors())

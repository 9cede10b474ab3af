"""Site reports on server load, content, visits and links."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.plans import load, page_loads, site_reports, software, visits
from hitmill.plans.links import LinkGraph
from hitmill.settings import ImportSettings
from hitmill.sources.tables import read_archive, read_hits, read_requests, read_rules


def server_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact response-time percentiles per site and section."""
    return load.server_time_percentiles(read_hits(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent requests per host and day."""
    return load.peak_concurrency(read_requests(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a site's hits spike or drop relative to the previous week."""
    return load.detect_traffic_anomalies(read_hits(spark, data_dir))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most viewed pages per site and week."""
    return site_reports.top_pages(read_hits(spark, data_dir))


def referrer_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each site's hits by referrer: direct, internal, or external host."""
    return site_reports.referrer_sources(read_hits(spark, data_dir))


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hits and visitors by city, country and site, with coordinates for each city."""
    return site_reports.geo_rollup(read_hits(spark, data_dir))


def accept_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clients' preferred media types and the response statuses they receive."""
    return site_reports.accept_formats(read_hits(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing pages, their referrers, and whether they have since become available again."""
    return site_reports.find_broken_links(read_hits(spark, data_dir))


def bandwidth_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up bytes sent along each site's folder hierarchy."""
    return site_reports.bandwidth_by_folder(read_hits(spark, data_dir))


def site_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the search terms used on each site."""
    return site_reports.search_terms(read_hits(spark, data_dir))


def sessionize_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's hits into visits using a thirty-minute inactivity timeout."""
    return visits.visits(read_hits(spark, data_dir))


def logs_to_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily visits, visitors and bounces directly from the log files, without a tracker."""
    return visits.compute_daily_visits_from_logs(
        read_archive(spark, data_dir), ImportSettings(read_rules(spark, data_dir))
    )


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entries, exits, bounces and mean time on page for each page."""
    return visits.compute_entry_exit_pages(read_hits(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions within visits."""
    return visits.compute_page_transitions(read_hits(spark, data_dir))


def download_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits that reach each funnel stage: search, record view, then download."""
    return visits.compute_download_funnel(read_hits(spark, data_dir))


def download_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each download to the visitor's last external referrer within a one-week lookback window."""
    return visits.attribute_downloads(read_hits(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new visitors."""
    return visits.compute_weekly_retention(read_hits(spark, data_dir))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph of links that visitors followed."""
    return LinkGraph.of(read_hits(spark, data_dir)).page_rank()


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from a home page, and identify pages unreachable through followed links."""
    return LinkGraph.of(read_hits(spark, data_dir)).click_depth()


def client_software(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which platforms, browsers and tools each site's visitors use, and in which versions."""
    return software.software_shares(read_hits(spark, data_dir))


def page_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute excluded static assets to the page views that loaded them, to measure traffic the tracker misses."""
    return page_loads.page_weights(
        read_requests(spark, data_dir), read_rules(spark, data_dir)
    )

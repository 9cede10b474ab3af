"""Individual stages of the filter chain, applied to the requests in `access_log`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.addresses import extract_first_hop, has_valid_first_hop
from hitmill.functions.urls import build_page_url
from hitmill.operators import filters
from hitmill.operators.hits import hit_columns
from hitmill.settings import DEFAULT_SITE_ID
from hitmill.sources.tables import read_requests, read_rules


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's normalized URI, full URL and path."""
    url = build_page_url(F.col("scheme"), F.col("http_host"), F.col("uri"))
    parsed_requests = filters.with_request_parts(read_requests(spark, data_dir))
    return parsed_requests.select(
        "record_id", "uri", url.alias("url"), F.col("url_path").alias("path")
    )


def client_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's client IP address and whether it came from the X-Forwarded-For header."""
    header = F.col("http_x_forwarded_for")
    hop_columns = [
        extract_first_hop(header).alias("first_hop"),
        has_valid_first_hop(header).alias("hop_valid"),
    ]
    return filters.with_request_parts(read_requests(spark, data_dir)).select(
        "record_id", *hop_columns, "client_ip"
    )


def exclude_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out requests that match a path rule."""
    return filters.exclude_paths(
        read_requests(spark, data_dir), read_rules(spark, data_dir)
    ).select("record_id", "uri")


def exclude_static_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out requests that match an extension rule."""
    page_requests = filters.exclude_static_assets(
        read_requests(spark, data_dir), read_rules(spark, data_dir)
    )
    return page_requests.select("record_id", F.col("url_path").alias("path"))


def exclude_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out requests that match a bot signature."""
    non_bot_requests = filters.exclude_bots(
        read_requests(spark, data_dir), read_rules(spark, data_dir)
    )
    return non_bot_requests.select("record_id", "http_user_agent")


def exclude_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each request's client IP address is in an excluded network."""
    flagged_requests = filters.with_network_outcome(
        read_requests(spark, data_dir), read_rules(spark, data_dir)
    )
    return flagged_requests.select("record_id", "client_ip", "outcome")


def drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's verdict from the full filter chain and the rule that dropped it, if any."""
    classified_requests = filters.with_verdicts(
        read_requests(spark, data_dir), read_rules(spark, data_dir)
    )
    return classified_requests.select("record_id", "request_id", "verdict", "rule_id")


def build_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 18-field hit record for every trackable request."""
    trackable_requests = filters.filter_trackable(
        read_requests(spark, data_dir), read_rules(spark, data_dir)
    )
    return trackable_requests.select("record_id", *hit_columns(DEFAULT_SITE_ID))

"""Reports on the sources of unfiltered requests: proxies, subnets and bursty clients."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.addresses import (
    format_address,
    extract_first_hop,
    has_valid_first_hop,
    is_ip_address,
    to_subnet_cidr,
)
from hitmill.functions.values import (
    SECONDS_PER_HOUR,
    byte_count,
    floor_to_multiple,
    is_present,
    total,
)
from hitmill.operators.filters import first_bot_rule, with_request_parts
from hitmill.operators.hits import filter_valid_times
from hitmill.operators.networks import with_network_rules
from hitmill.operators.projection import with_computed
from hitmill.operators.skew import SkewedTable
from hitmill.rules import RuleSet
from hitmill.storage.scratch import materialize


def audit_forwarded_headers(requests_df: DataFrame) -> DataFrame:
    """Report, per proxy, how often X-Forwarded-For is unusable and how often more lenient parsing would recover it."""
    header = F.col("http_x_forwarded_for")
    is_valid = F.col("valid")
    request_count = F.col("count")
    hops = F.split(header, ",")
    has_valid_hop = F.exists(hops, lambda hop: is_ip_address(F.trim(hop)))
    header_counts_df = (
        requests_df.filter(is_present(header)).groupBy("remote_addr", header).count()
    )
    return (
        header_counts_df.withColumn("valid", has_valid_first_hop(header))
        .groupBy("remote_addr")
        .agg(
            total(request_count).alias("requests"),
            total(F.when(~is_valid, request_count)).alias("fallbacks"),
            total(F.when(~is_valid & has_valid_hop, request_count)).alias(
                "recoverable"
            ),
            F.count_distinct(F.when(is_valid, extract_first_hop(header))).alias(
                "clients"
            ),
            F.max(F.size(hops)).cast("bigint").alias("max_hops"),
        )
    )


def subnet_traffic(requests_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Aggregate traffic by client subnet (/24 or /48), with counts of bot and already excluded requests."""
    return _aggregate_by_subnet(_aggregate_by_address(requests_df, rules))


def suggest_network_blocks(
    requests_df: DataFrame,
    rules: RuleSet,
    min_requests: int = 20,
    min_bot_percent: int = 90,
) -> DataFrame:
    """Suggest address rules for hosts that mostly run listed bots and could evade filtering with another user agent.

    `block` is a whole subnet if it has multiple addresses and meets the thresholds in aggregate, and
    otherwise a single address. `other_requests` counts the requests that only the new rule would drop.
    """
    request_count = F.col("requests")
    bot_count = F.col("bot_requests")
    meets_thresholds = (request_count >= min_requests) & (
        bot_count * 100 >= request_count * min_bot_percent
    )
    addresses_df = materialize(
        _aggregate_by_address(requests_df, rules).filter(~F.col("excluded")),
        "open-addresses",
    )
    subnets_df = _aggregate_by_subnet(addresses_df).filter(
        meets_thresholds & (F.col("addresses") > 1)
    )
    single_addresses_df = SkewedTable(
        addresses_df.filter(meets_thresholds), ["subnet"]
    ).join(subnets_df, "left_anti")
    count_cols = [
        request_count,
        bot_count,
        (request_count - bot_count).alias("other_requests"),
    ]
    return subnets_df.select(
        F.col("subnet").alias("block"), "addresses", *count_cols
    ).union(
        single_addresses_df.select(
            format_address(F.col("address")), F.lit(1), *count_cols
        )
    )


def _aggregate_by_address(requests_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Aggregate traffic by valid, normalized client address, adding its `subnet` and an `excluded` flag."""
    valid_df = with_computed(
        with_request_parts(requests_df), key=F.col("address")
    ).filter(F.col("key").isNotNull())
    addresses_df = valid_df.groupBy(F.col("key").alias("address")).agg(
        F.count("*").alias("requests"),
        F.count(first_bot_rule(F.col("http_user_agent"), rules)).alias("bot_requests"),
        total(byte_count(F.col("bytes_sent"))).alias("bytes"),
    )
    network_cols = {
        "subnet": to_subnet_cidr(F.col("address")),
        "excluded": F.size("network_rules") > 0,
    }
    return (
        with_network_rules(addresses_df, rules.networks)
        .withColumns(network_cols)
        .drop("network_rules")
    )


def _aggregate_by_subnet(addresses_df: DataFrame) -> DataFrame:
    return addresses_df.groupBy("subnet").agg(
        total("requests").alias("requests"),
        F.count("*").alias("addresses"),
        total("bot_requests").alias("bot_requests"),
        total(F.when(F.col("excluded"), F.col("requests"))).alias("excluded_requests"),
        total("bytes").alias("bytes"),
    )


def detect_request_bursts(
    requests_df: DataFrame, seconds: int = 60, min_requests: int = 10
) -> DataFrame:
    """Return clients that send at least `min_requests` within `seconds`, with their peak burst (earliest on ties).

    The window slides over per-second counts, partitioned into one-hour blocks. Each block also includes
    the first seconds of the next, so even the busiest client sorts only a few thousand rows per partition.
    """
    event_time = F.col("instant")
    block_seconds = max(SECONDS_PER_HOUR, seconds)
    block_starts = F.array_distinct(
        F.array(
            floor_to_multiple(event_time, block_seconds),
            floor_to_multiple(event_time - seconds + 1, block_seconds),
        )
    )
    burst_window = (
        Window.partitionBy("client_ip", "block")
        .orderBy("instant")
        .rangeBetween(0, seconds - 1)
    )
    client_requests_df = with_computed(
        with_request_parts(filter_valid_times(requests_df, "time_iso8601")),
        client=F.col("client_ip"),
    )
    per_second_df = (
        client_requests_df.filter(F.col("client") != "")
        .groupBy(F.col("client").alias("client_ip"), "instant")
        .count()
    )
    peaks_df = (
        per_second_df.withColumn("block", F.explode(block_starts))
        .withColumn("burst", F.sum("count").over(burst_window))
        .filter(event_time < F.col("block") + block_seconds)
        .groupBy("client_ip")
        .agg(
            F.max(F.struct("burst", (-event_time).alias("earliness"))).alias("peak"),
            F.sum("count").alias("requests"),
        )
    )
    return peaks_df.filter(F.col("peak.burst") >= min_requests).select(
        "client_ip",
        F.col("peak.burst").alias("peak_requests"),
        F.timestamp_seconds(-F.col("peak.earliness")).alias("peak_start"),
        "requests",
    )

"""Reports on bots in unfiltered requests: known crawlers, their clusters and likely unlisted bots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions.addresses import is_ip_address
from hitmill.functions.text import ascii_lower, shingles
from hitmill.functions.values import (
    byte_count,
    epoch_seconds,
    is_present,
    milliseconds,
    total,
    to_utc_date,
)
from hitmill.operators.filters import first_bot_rule, matching_rules, with_request_parts
from hitmill.operators.graphs import connected_components
from hitmill.operators.projection import with_computed
from hitmill.operators.similarity import find_similar_matches
from hitmill.operators.skew import with_group_aggregates
from hitmill.rules import RuleSet
from hitmill.storage.scratch import materialize

AGENT_COLUMN = "http_user_agent"


def with_bot_rule(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add `rule_id`, the first bot signature matching the user agent, and `listed`, whether any matched."""
    matched_df = with_computed(df, rule_id=first_bot_rule(F.col(AGENT_COLUMN), rules))
    return matched_df.withColumn("listed", F.col("rule_id").isNotNull())


def distinct_agents(requests_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return distinct non-empty user agents with a `listed` flag. Signatures are matched after deduplication."""
    return with_bot_rule(
        requests_df.filter(F.col(AGENT_COLUMN) != "").select(AGENT_COLUMN).distinct(),
        rules,
    ).drop("rule_id")


def crawler_activity(requests_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Aggregate crawler load by first matching bot signature and day."""
    bot_requests_df = with_request_parts(
        with_bot_rule(requests_df, rules).filter("listed")
    ).select(
        "rule_id",
        "client_ip",
        "url_path",
        to_utc_date(epoch_seconds(F.col("time_iso8601"))).alias("day"),
        byte_count(F.col("bytes_sent")).alias("bytes"),
        milliseconds(F.col("request_time")).alias("server_ms"),
    )
    return bot_requests_df.groupBy("rule_id", "day").agg(
        F.count("*").alias("requests"),
        F.count_distinct("client_ip").alias("addresses"),
        F.count_distinct("url_path").alias("paths"),
        total("bytes").alias("bytes"),
        total("server_ms").alias("server_ms"),
        F.bool_or(F.col("url_path").eqNullSafe("/robots.txt")).alias("read_robots_txt"),
    )


def agent_behaviour(requests_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Count requests, asset requests, requests with a referrer and distinct addresses per non-empty user agent."""
    is_asset = F.array_min(
        matching_rules("extension", rules.patterns("extension"))
    ).isNotNull()
    return (
        with_request_parts(requests_df.filter(F.col(AGENT_COLUMN) != ""))
        .groupBy(AGENT_COLUMN)
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_asset).alias("asset_requests"),
            F.count_if(is_present(F.col("http_referer"))).alias("referred_requests"),
            F.count_distinct("client_ip").alias("addresses"),
        )
    )


def find_unlisted_bot_candidates(
    requests_df: DataFrame, rules: RuleSet, min_requests: int = 10, max_percent: int = 5
) -> DataFrame:
    """Return unlisted user agents that, unlike browsers, almost never load an asset or send a referrer."""
    browser_like_count = F.greatest("asset_requests", "referred_requests")
    is_bot_like = (F.col("requests") >= min_requests) & (
        browser_like_count * 100 < F.col("requests") * max_percent
    )
    candidates_df = with_bot_rule(
        agent_behaviour(requests_df, rules).filter(is_bot_like), rules
    )
    return candidates_df.filter(~F.col("listed")).drop("rule_id", "listed")


def find_agents_similar_to_bots(
    requests_df: DataFrame, rules: RuleSet, threshold: float = 0.5
) -> DataFrame:
    """Match each unlisted `agent` to one listed `bot_agent`, if any, whose trigram similarity reaches the threshold."""
    agents_df = distinct_agents(requests_df.filter(F.length(AGENT_COLUMN) >= 3), rules)
    trigram_sets_df = agents_df.select(
        AGENT_COLUMN, shingles(ascii_lower(F.col(AGENT_COLUMN)), 3), "listed"
    ).toDF("item", "tokens", "known")
    return find_similar_matches(trigram_sets_df, threshold).withColumnsRenamed(
        {"item": "agent", "partner": "bot_agent"}
    )


def find_crawler_clusters(requests_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Assign each listed bot's addresses to a cluster (`fleet`), a connected component of user agents and addresses."""
    agent_ips_df = (
        with_request_parts(requests_df)
        .groupBy(AGENT_COLUMN, "client_ip")
        .agg(F.count("*").alias("requests"))
    )
    agent_ips_df = with_computed(
        with_bot_rule(agent_ips_df, rules).filter("listed"),
        valid=is_ip_address(F.col("client_ip")),
    )
    edges_df = materialize(
        agent_ips_df.filter("valid").select(AGENT_COLUMN, "client_ip", "requests"),
        "bot-addresses",
    )

    # Count each user agent once, at its minimum address, and link its other addresses to that one.
    edges_df = materialize(
        with_group_aggregates(edges_df, [AGENT_COLUMN], first_ip=F.min("client_ip")),
        "bot-links",
    )
    nodes_df = edges_df.groupBy(F.col("client_ip").alias("node")).agg(
        F.count_if(F.col("client_ip") == F.col("first_ip")).alias("agents"),
        F.sum("requests").alias("requests"),
    )
    components_df = connected_components(
        edges_df.select(F.col("client_ip").alias("src"), F.col("first_ip").alias("dst"))
    )
    members_df = nodes_df.join(components_df, "node", "left").withColumn(
        "fleet", F.coalesce("component", "node")
    )
    clusters_df = with_group_aggregates(
        materialize(members_df, "fleet-members"),
        ["fleet"],
        fleet_addresses=F.count("*"),
        fleet_agents=F.sum("agents"),
        fleet_requests=F.sum("requests"),
    )
    return clusters_df.select(
        F.col("node").alias("client_ip"),
        "fleet",
        "fleet_addresses",
        "fleet_agents",
        "fleet_requests",
    )

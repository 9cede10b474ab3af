"""Audits of exclusion rules, client traffic and log quality."""

import json

from pyspark.sql import DataFrame, SparkSession

from hitmill.defaults import BOT_SIGNATURES
from hitmill.plans import clients, crawlers, log_quality, rule_audits
from hitmill.rules import RuleSet
from hitmill.settings import merge_signatures, parse_signatures
from hitmill.sources.tables import (
    read_archive,
    read_lines,
    read_requests,
    read_rules,
    read_table,
)
from hitmill.storage.files import publish_text, read_text, write_parquet
from hitmill.storage.scratch import new_scratch_path


def traffic_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each host's daily traffic into trackable requests and requests dropped by each filter."""
    return rule_audits.traffic_mix(
        read_requests(spark, data_dir), read_rules(spark, data_dir)
    )


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rule's matches, to identify unused or redundant rules."""
    return rule_audits.rule_usage(
        read_requests(spark, data_dir), read_table(spark, data_dir, "exclusion_rules")
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the rules with the proposed changes applied, and report how verdicts would change."""
    current_rules_df = read_table(spark, data_dir, "exclusion_rules")
    updated_rules_df = rule_audits.apply_rule_changes(
        current_rules_df, read_table(spark, data_dir, "rule_changes")
    )
    proposed_rules = RuleSet.from_table(
        write_parquet(updated_rules_df, new_scratch_path(spark, "proposed-rules"))
    )
    return rule_audits.verdict_changes(
        read_requests(spark, data_dir),
        RuleSet.from_table(current_rules_df),
        proposed_rules,
    )


def extend_bot_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bot rules as a signature file, and compare hits per user agent without it and under each merge mode."""
    rules = read_rules(spark, data_dir)
    path = f"{new_scratch_path(spark, 'signatures')}/bots.json"
    publish_text(
        spark,
        path,
        json.dumps(
            [rule.pattern for rule in rules.rules + rules.invalid if rule.kind == "bot"]
        ),
    )
    signatures = parse_signatures(path, read_text(spark, path))
    return rule_audits.hits_by_signature_list(
        read_requests(spark, data_dir),
        rules,
        hits_builtin=BOT_SIGNATURES,
        hits_replaced=merge_signatures(signatures, "replace"),
        hits_extended=merge_signatures(signatures, "extend"),
    )


def suffix_false_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find real pages that are dropped only because their path suffix matches an extension rule."""
    return rule_audits.find_suffix_false_positives(
        read_requests(spark, data_dir), read_rules(spark, data_dir)
    )


def crawler_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily crawler load per bot signature."""
    return crawlers.crawler_activity(
        read_requests(spark, data_dir), read_rules(spark, data_dir)
    )


def unlisted_bot_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user agents that behave like bots but match no signature."""
    return crawlers.find_unlisted_bot_candidates(
        read_requests(spark, data_dir), read_rules(spark, data_dir)
    )


def crawler_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bot IP addresses by shared user agents, so that a whole cluster can be excluded."""
    return crawlers.find_crawler_clusters(
        read_requests(spark, data_dir), read_rules(spark, data_dir)
    )


def forwarded_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find proxies whose X-Forwarded-For headers cause requests to be attributed to the proxy instead of the client."""
    return clients.audit_forwarded_headers(read_requests(spark, data_dir))


def subnet_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by client subnet, to help choose CIDR blocks for the exclusion list."""
    return clients.subnet_traffic(
        read_requests(spark, data_dir), read_rules(spark, data_dir)
    )


def suggest_network_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest subnets and IP addresses that send almost exclusively bot traffic and are not yet excluded."""
    return clients.suggest_network_blocks(
        read_requests(spark, data_dir), read_rules(spark, data_dir)
    )


def request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that send ten or more requests within a minute, and report each one's largest burst."""
    return clients.detect_request_bursts(read_requests(spark, data_dir))


def log_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in the raw log lines, to detect schema drift."""
    return log_quality.profile_fields(read_lines(spark, data_dir))


def overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate lines from other files, which an import would double-count."""
    return log_quality.find_overlapping_files(read_lines(spark, data_dir))


def rejection_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why files are rejected and how many hits fixing each cause would recover."""
    return log_quality.rejection_causes(
        read_archive(spark, data_dir), read_rules(spark, data_dir)
    )


def shipping_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion latency per host, to help choose streaming watermarks."""
    return log_quality.shipping_delays(read_requests(spark, data_dir))


def log_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over an hour in each host's logs, which may indicate missing files or downtime."""
    return log_quality.find_coverage_gaps(read_requests(spark, data_dir))

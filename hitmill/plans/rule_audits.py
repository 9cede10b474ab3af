"""Audits of how the exclusion rules affect traffic and where they could be improved.

`requests` are unfiltered rows with a `record_id` and the 17 log fields.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.matching import matching_suffixes, empty_rule_ids
from hitmill.functions.values import byte_count, epoch_seconds, total, to_utc_date
from hitmill.operators.filters import (
    first_bot_rule,
    matching_rules,
    filter_trackable,
    with_request_parts,
    with_verdicts,
)
from hitmill.operators.networks import with_network_rules
from hitmill.operators.projection import with_computed
from hitmill.rules import RuleSet
from hitmill.schema import KEPT_VERDICT


def traffic_mix(requests: DataFrame, rules: RuleSet) -> DataFrame:
    """Aggregate requests, bytes, distinct clients and share of the host's daily requests per host, day and verdict."""
    day = to_utc_date(epoch_seconds(F.col("time_iso8601")))
    verdict_totals = (
        with_verdicts(requests, rules)
        .withColumns({"day": day, "bytes": byte_count(F.col("bytes_sent"))})
        .groupBy("http_host", "day", "verdict")
        .agg(
            F.count("*").alias("requests"),
            total("bytes").alias("bytes"),
            F.count_distinct("client_ip").alias("clients"),
        )
    )
    host_day_window = Window.partitionBy("http_host", "day")
    return verdict_totals.withColumn(
        "share", F.col("requests") / F.sum("requests").over(host_day_window)
    )


def rule_usage(requests: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Return each rule's match count, the number of requests that only it matches, and its last match time.

    Requests are pre-aggregated per combination of matching rules before the rule ids are exploded.
    """
    rules = RuleSet.from_table(rule_table)
    rule_ids_by_kind = [
        matching_rules(kind, rules.patterns(kind))
        for kind in ("path", "extension", "bot")
    ]
    all_rule_ids = F.concat(
        *(
            F.coalesce(ids, empty_rule_ids())
            for ids in [*rule_ids_by_kind, F.col("network_rules")]
        )
    )
    combinations = (
        with_network_rules(with_request_parts(requests), rules.networks)
        .groupBy(F.array_distinct(F.array_compact(all_rule_ids)).alias("rule_ids"))
        .agg(
            F.count("*").alias("requests"),
            F.max(epoch_seconds(F.col("time_iso8601"))).alias("latest"),
        )
    )
    usage = (
        combinations.withColumn("rule_id", F.explode_outer("rule_ids"))
        .groupBy("rule_id")
        .agg(
            F.sum("requests").alias("matches"),
            F.sum(F.when(F.size("rule_ids") == 1, F.col("requests"))).alias(
                "sole_matches"
            ),
            F.timestamp_seconds(F.max("latest")).alias("last_match"),
        )
    )
    return (
        rule_table.select("rule_id", "kind")
        .join(usage, "rule_id", "left")
        .fillna(0, ["matches", "sole_matches"])
    )


def apply_rule_changes(rule_table: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest change to each rule. A change with a null kind or pattern is treated as a deletion."""
    latest_change = F.max_by(
        F.struct("deleted", "kind", "pattern"), F.struct("changed_at", "change_id")
    )
    latest_changes = (
        changes.groupBy("rule_id")
        .agg(latest_change.alias("edit"))
        .select("rule_id", "edit.*")
    )
    upserts = (
        latest_changes.filter(~F.col("deleted"))
        .dropna(subset=["kind", "pattern"])
        .drop("deleted")
    )
    return rule_table.join(latest_changes, "rule_id", "left_anti").unionByName(upserts)


def verdict_changes(
    requests: DataFrame, current_rules: RuleSet, proposed_rules: RuleSet
) -> DataFrame:
    """Count requests and clients per pair of old and new verdict, in a single pass over the requests."""
    baseline = with_verdicts(requests, current_rules).select(
        *requests.columns, F.col("verdict").alias("old_verdict")
    )
    return (
        with_verdicts(baseline, proposed_rules)
        .groupBy("old_verdict", F.col("verdict").alias("new_verdict"))
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("client_ip").alias("clients"),
            F.min("record_id").alias("first_record_id"),
        )
    )


def hits_by_signature_list(
    requests: DataFrame, rules: RuleSet, **signature_lists: Sequence[str]
) -> DataFrame:
    """Count the `requests` per user agent that pass the non-bot rules, and how many also pass each signature list."""
    user_agent = F.col("http_user_agent")
    agent_counts = (
        filter_trackable(requests, rules.without("bot"))
        .groupBy(user_agent)
        .agg(F.count("*").alias("requests"))
    )
    keep_conditions = {
        name: first_bot_rule(user_agent, RuleSet.from_lists(bots=signatures)).isNull()
        for name, signatures in signature_lists.items()
    }
    return agent_counts.withColumns(
        {
            name: F.when(is_kept, F.col("requests")).otherwise(0)
            for name, is_kept in keep_conditions.items()
        }
    )


def find_suffix_false_positives(requests: DataFrame, rules: RuleSet) -> DataFrame:
    """Find paths excluded as assets even though no dot precedes the matched suffix, and count the lost hits."""
    path = F.col("url_path")
    suffixes = rules.patterns("extension")
    dotted_suffixes = tuple(
        (rule_id, suffix if suffix.startswith(".") else f".{suffix}")
        for rule_id, suffix in suffixes
    )
    match_lengths = matching_suffixes(
        path, tuple((len(suffix), suffix) for _, suffix in suffixes)
    )
    longest_suffix = F.right(path, F.array_max(match_lengths).cast("int"))
    false_positive_suffix = F.when(
        F.array_min(matching_suffixes(path, dotted_suffixes)).isNull(), longest_suffix
    )
    candidates = with_computed(
        with_request_parts(requests), suffix=false_positive_suffix
    ).filter(F.col("suffix").isNotNull())
    # Only path rules take precedence over extension rules, so every other candidate was excluded by its suffix.
    return (
        with_verdicts(candidates, rules.without("extension"))
        .filter(F.col("verdict") != "path")
        .groupBy(path.alias("path"), "suffix")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("verdict") == KEPT_VERDICT).alias("lost_hits"),
        )
    )

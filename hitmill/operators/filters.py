"""The filter chain, which decides whether a request is tracked and records the reason if it is not.

Every function takes *records*: rows with the 17 log fields, where null means a missing key.
The whole chain runs in the stage that reads them, without a shuffle. Its larger expressions
are cached per process, because a streaming job replans the chain for every micro-batch.
"""

import functools
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions.addresses import to_address_key, client_ip
from hitmill.functions.matching import (
    RulePatterns,
    matching_globs,
    matching_signatures,
    matching_suffixes,
    empty_rule_ids,
)
from hitmill.functions.urls import repair_slashes, uri_path
from hitmill.functions.values import bind_once
from hitmill.operators.networks import NetworkRanges, with_network_rules
from hitmill.operators.projection import with_computed, with_struct_fields
from hitmill.rules import RuleSet
from hitmill.schema import KEPT_VERDICT, ERROR_MESSAGES

_MATCHERS: Mapping[str, tuple[str, Callable[[Column, RulePatterns], Column]]] = {
    "path": ("uri", matching_globs),
    "extension": ("url_path", matching_suffixes),
    "bot": ("http_user_agent", matching_signatures),
}


def with_request_parts(records_df: DataFrame) -> DataFrame:
    """Add the columns that rules match on: the repaired `uri`, its `url_path`, the `client_ip` and its `address` key."""
    parts = _request_part_columns()
    enriched_df = records_df.withColumns(
        {name: parts[name] for name in ("uri", "client_ip")}
    )
    return enriched_df.withColumns(
        {name: parts[name] for name in ("url_path", "address")}
    )


@functools.cache
def _request_part_columns() -> dict[str, Column]:
    return {
        "uri": repair_slashes(F.col("request_uri")),
        "url_path": uri_path(F.col("uri")),
        "client_ip": client_ip(F.col("http_x_forwarded_for"), F.col("remote_addr")),
        "address": to_address_key(F.col("client_ip")),
    }


@functools.lru_cache(maxsize=64)
def matching_rules(kind: str, patterns: RulePatterns) -> Column:
    """Return the ids of all `path`, `extension` or `bot` rules that match a row from `with_request_parts`."""
    column_name, matcher = _MATCHERS[kind]
    return matcher(F.col(column_name), patterns)


def first_bot_rule(user_agent: Column, rules: RuleSet) -> Column:
    """Return the lowest id of the bot signatures that match the user agent, or null if none match."""
    return F.array_min(matching_signatures(user_agent, rules.patterns("bot")))


def exclude_paths(records_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add the request parts and drop records whose URI matches a path glob."""
    return _exclude_matching(records_df, rules, "path")


def exclude_static_assets(records_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add the request parts and drop records whose path ends with an excluded extension."""
    return _exclude_matching(records_df, rules, "extension")


def exclude_bots(records_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add the request parts and drop records that match a bot signature. Records without a user agent are kept."""
    return _exclude_matching(records_df, rules, "bot")


def _exclude_matching(records_df: DataFrame, rules: RuleSet, kind: str) -> DataFrame:
    first_rule_id = F.array_min(matching_rules(kind, rules.patterns(kind)))
    return (
        with_computed(with_request_parts(records_df), _rule=first_rule_id)
        .filter(F.col("_rule").isNull())
        .drop("_rule")
    )


def with_network_outcome(records_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add `outcome`: `excluded`, `passed`, or `unparsable` if there are address rules but no valid address."""
    networks = rules.networks
    outcome = (
        F.when(F.lit(bool(networks)) & F.col("address").isNull(), "unparsable")
        .when(F.array_min("network_rules").isNotNull(), "excluded")
        .otherwise("passed")
    )
    return with_network_rules(with_request_parts(records_df), networks).withColumn(
        "outcome", outcome
    )


def with_verdicts(records_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add `uri`, `url_path`, `client_ip`, `verdict`, `rule_id` and `reason`.

    Rules are evaluated in the order path, extension, bot, address. The first kind that matches
    becomes the verdict, with its lowest matching `rule_id`. A request that is missing a field required
    by the step it has reached is an `error`, explained by `reason`. All others are `kept`.
    Rows from `parse_records` may also be `malformed`, and their explicit nulls are distinguished from missing keys.
    """
    return with_chain_verdicts(records_df, FilterChain.of(rules))


def filter_trackable(records_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the records that pass the whole filter chain, with the columns added by `with_verdicts`."""
    return with_verdicts(records_df, rules).filter(F.col("verdict") == KEPT_VERDICT)


@dataclass(frozen=True)
class FilterChain:
    """Filter rules as column expressions, so that they can vary by row.

    `matches` holds the ids of the matching path, extension and bot rules. Only the `networks`
    in the row's `scope` apply.
    """

    matches: Mapping[str, Column]
    networks: NetworkRanges
    has_networks: Column
    scope: Column | int = 0

    @classmethod
    def of(cls, rules: RuleSet) -> Self:
        """Build a chain that applies the same rules to every row."""
        matches = {
            kind: matching_rules(kind, rules.patterns(kind)) for kind in _MATCHERS
        }
        return cls(matches, rules.networks, F.lit(bool(rules.networks)))


def with_chain_verdicts(records_df: DataFrame, chain: FilterChain) -> DataFrame:
    """Like `with_verdicts`, but for rules that may vary by row."""
    match_columns = {
        "_match": _first_match(
            {kind: F.array_min(rule_ids) for kind, rule_ids in chain.matches.items()}
        ),
        "_has_networks": chain.has_networks,
        # Computing the key in the same projection as the matchers avoids an extra row copy.
        "address": _request_part_columns()["address"],
    }
    matched_df = with_network_rules(
        with_request_parts(records_df).withColumns(match_columns),
        chain.networks,
        chain.scope,
    )
    return _with_decision(
        matched_df.withColumn("_network_rule", F.array_min("network_rules")).drop(
            "network_rules"
        )
    )


def with_all_matches(records_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add the request parts and `matches`, the sorted ids of all matching rules of any kind."""
    ids_per_kind = (
        F.coalesce(matching_rules(kind, rules.patterns(kind)), empty_rule_ids())
        for kind in _MATCHERS
    )
    matches = F.sort_array(
        F.array_distinct(F.array_compact(F.concat(*ids_per_kind, "network_rules")))
    )
    enriched_df = with_network_rules(with_request_parts(records_df), rules.networks)
    return enriched_df.withColumn("matches", matches).drop("network_rules")


def with_verdicts_from_matches(
    enriched_df: DataFrame, rule_id_by_kind: Mapping[str, Column], has_networks: Column
) -> DataFrame:
    """Like `with_verdicts`, but for records with request parts and a precomputed rule id (or null) for each kind."""
    match_columns = {
        "_match": _first_match(rule_id_by_kind),
        "_network_rule": rule_id_by_kind["address"],
    }
    return _with_decision(
        enriched_df.withColumns(match_columns | {"_has_networks": has_networks})
    )


def _first_match(rule_id_by_kind: Mapping[str, Column]) -> Column:
    def match_for_kind(kind: str) -> Column:
        def to_match_struct(rule_id: Column) -> Column:
            return F.when(
                rule_id.isNotNull(),
                F.struct(F.lit(kind).alias("kind"), rule_id.alias("rule_id")),
            )

        return bind_once(rule_id_by_kind[kind].cast("bigint"), to_match_struct)

    return F.coalesce(*map(match_for_kind, _MATCHERS))


def _with_decision(df: DataFrame) -> DataFrame:
    classified_df = with_struct_fields(
        df, _decision_column(from_lines="parsed" in df.columns)
    )
    return classified_df.drop("_match", "_has_networks", "_network_rule", "address")


@functools.cache
def _decision_column(from_lines: bool) -> Column:
    def build_outcome(
        verdict: str | Column, rule_id: Column | None = None, reason: str | None = None
    ) -> Column:
        return F.struct(
            F.lit(verdict).alias("verdict"),
            F.lit(rule_id).cast("bigint").alias("rule_id"),
            F.lit(ERROR_MESSAGES.get(reason)).cast("string").alias("reason"),
        )

    def drop_branch(kind: str | Column, rule_id: Column) -> tuple[Column, Column]:
        return rule_id.isNotNull(), build_outcome(kind, rule_id)

    def error_branch(reason: str, condition: Column) -> tuple[Column, Column]:
        return condition, build_outcome("error", reason=reason)

    def is_explicit_null(field: str) -> Column:
        return F.col("explicit_null")[field] if from_lines else F.lit(False)

    return (
        F.when(
            ~F.col("parsed") if from_lines else F.lit(False),
            build_outcome("malformed", reason="malformed"),
        )
        .when(*error_branch("null_uri", is_explicit_null("request_uri")))
        .when(*error_branch("bad_uri", F.isnull("url_path")))
        .when(*drop_branch(F.col("_match.kind"), F.col("_match.rule_id")))
        .when(*error_branch("no_forwarded_for", F.isnull("http_x_forwarded_for")))
        .when(
            *error_branch(
                "no_remote_addr",
                F.isnull("remote_addr") & ~is_explicit_null("remote_addr"),
            )
        )
        .when(
            *error_branch(
                "bad_client_address", F.col("_has_networks") & F.isnull("address")
            )
        )
        .when(*drop_branch("address", F.col("_network_rule")))
        .when(*error_branch("no_uri", F.isnull("request_uri")))
        .when(*error_branch("null_accept", is_explicit_null("http_accept")))
        .when(*error_branch("no_country", F.isnull("geoip_country_code")))
        .otherwise(build_outcome(KEPT_VERDICT))
    )

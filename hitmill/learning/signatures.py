"""Suggest bot signatures from user agents that behave like automated clients or are labelled as such."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions.regexes import to_jvm_regex
from hitmill.functions.values import total
from hitmill.operators.skew import SkewedTable
from hitmill.plans.crawlers import AGENT_COLUMN, agent_behaviour, with_bot_rule
from hitmill.rules import RuleSet
from hitmill.storage.scratch import materialize

# Bots occasionally send a referrer, so this many browsing signals are tolerated per automated agent.
_MAX_BROWSING_SHARE = 0.05


def suggest_signatures(
    requests: DataFrame, labels: DataFrame, rules: RuleSet, min_evidence: int = 10
) -> DataFrame:
    """Suggest new patterns, each with the unlisted automated `agents` and `requests` it covers and an `example`.

    Candidates are the product names of automated agents and their suffixes, such as `-http`. They omit
    the version, so they also match future releases. Each is evaluated against all unlisted agents, and is
    rejected if it matches a human agent, if its unclassified agents show too much browsing in aggregate, or
    if fewer than `min_evidence` requests and labels support it. `other_agents` and `other_requests` count
    the unclassified traffic it would exclude. Each automated agent is assigned to its candidate with the
    highest coverage, which keeps the list short.
    """
    agents = _classify_agents(requests, labels, rules)
    is_automated = F.col("automated")
    candidates = materialize(
        agents.withColumn(
            "pattern", F.explode(_extract_candidate_patterns(F.col(AGENT_COLUMN)))
        ),
        "signature-candidates",
    )
    pattern_stats = candidates.groupBy("pattern").agg(
        F.count_if(is_automated).alias("covered"),
        total(F.when(is_automated, F.col("evidence"))).alias("support"),
        F.count_if(~is_automated).alias("human_agents"),
        F.count_if(is_automated.isNull()).alias("other_agents"),
        *(
            total(F.when(is_automated.isNull(), F.col(name))).alias(f"other_{name}")
            for name in ("requests", "browsing")
        ),
    )
    matches_no_browsers = (F.col("human_agents") == 0) & (
        F.col("other_browsing") <= F.col("covered") * _MAX_BROWSING_SHARE
    )
    safe_patterns = pattern_stats.filter(
        matches_no_browsers & (F.col("support") >= min_evidence)
    )
    pattern_columns = ("pattern", "other_agents", "other_requests")
    ranking_key = F.struct(
        "covered", F.length("pattern").alias("specificity"), *pattern_columns
    )
    return (
        SkewedTable(candidates.filter("automated"), ["pattern"])
        .join(safe_patterns)
        .groupBy(AGENT_COLUMN, "requests", "automated_labels")
        .agg(F.max(ranking_key).alias("best"))
        .groupBy(*(f"best.{name}" for name in pattern_columns))
        .agg(
            F.count("*").alias("agents"),
            F.sum("requests").alias("requests"),
            F.sum("automated_labels").alias("automated_labels"),
            F.max(F.struct("requests", AGENT_COLUMN))[AGENT_COLUMN].alias("example"),
        )
    )


def _classify_agents(
    requests: DataFrame, labels: DataFrame, rules: RuleSet
) -> DataFrame:
    """Return unlisted agents with `evidence` and `browsing` counts and an `automated` flag, null if inconclusive."""
    label_counts = labels.filter(F.col("ua") != "").select(
        F.col("ua").alias(AGENT_COLUMN),
        F.col("automated").cast("int").alias("automated_labels"),
        (~F.col("automated")).cast("int").alias("human_labels"),
    )
    count_columns = (
        "requests",
        "asset_requests",
        "referred_requests",
        "automated_labels",
        "human_labels",
    )
    combined_df = agent_behaviour(requests, rules).unionByName(
        label_counts, allowMissingColumns=True
    )
    agents = combined_df.groupBy(AGENT_COLUMN).agg(
        *(total(name).alias(name) for name in count_columns)
    )
    # Browsers load assets and send referrers. A single label may be wrong, so it has the same weight as a request.
    browsing = F.greatest("asset_requests", "referred_requests") + F.col("human_labels")
    evidence = F.col("requests") + F.col("automated_labels") + F.col("human_labels")
    is_automated = F.when(browsing <= evidence * 0.2, True).when(
        (browsing >= evidence * 0.5) & (browsing > 1), False
    )
    classified_df = agents.withColumns(
        {"automated": is_automated, "evidence": evidence, "browsing": browsing}
    )
    return with_bot_rule(classified_df, rules).filter(~F.col("listed"))


def _extract_candidate_patterns(agent: Column) -> Column:
    """Extract candidate patterns from the agent. A pattern is extracted from an agent if and only if it matches it."""

    def extract_patterns(token_regex: str, template: str) -> Column:
        tokens = F.regexp_extract_all(agent, F.lit(to_jvm_regex(token_regex)), 0)
        return F.transform(tokens, lambda token: F.format_string(template, token))

    first_words = extract_patterns(r"^[A-Za-z]{5,}\b", r"^%s\b")
    products = extract_patterns(r"(?<= )[A-Za-z]{5,}(?=[/ ]\d)", r" %s[/ ]\d")
    suffixes = extract_patterns(r"(?<=[a-z])[A-Z-][a-z]{2,}\b", r"[a-z]%s\b")
    return F.array_distinct(F.concat(first_words, products, suffixes))

"""Point-in-time rule evaluation: classify each request by the rules in effect when it was received.

Requests are matched once against all distinct patterns active at any point in their time range. Two temporal joins
then determine which matches apply: one joins each request to its *era*, the period between two rule changes, and the
other joins each distinct era and match set to the versions of those patterns. The history is never collected to the
driver, and versions that ended before the first request or started after the last add no cost.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.blocks import parse_network
from hitmill.operators.filters import with_all_matches, with_verdicts_from_matches
from hitmill.operators.periods import join_periods
from hitmill.operators.skew import join_lookup
from hitmill.rules import RuleSet
from hitmill.schema import DROP_VERDICTS
from hitmill.storage.scratch import materialize

_MATCH_KEY = ["matches", "_era"]


def with_point_in_time_verdicts(
    requests_df: DataFrame, rules_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Add verdicts like `with_verdicts`, using the rules as of each row's `received_at`.

    `rules_as_of` is the time of the latest change applied. Rows with a null `received_at` use the earliest one.
    """
    received_micros = F.unix_micros("received_at")
    min_micros, max_micros = (
        requests_df.agg(F.min(received_micros), F.max(received_micros))
        .fillna(0)
        .first()
    )
    versions_df = materialize(
        _build_rule_versions(rules_df, changes_df, min_micros, max_micros + 1),
        "rule-versions",
    )
    patterns_df = (
        versions_df.select("pattern_id", "kind", "pattern").dropna().distinct()
    )
    rules = RuleSet.from_table(patterns_df.withColumnRenamed("pattern_id", "rule_id"))

    timestamped_df = requests_df.withColumn(
        "_received", F.coalesce(received_micros, F.lit(min_micros))
    )
    with_era_df = join_periods(
        with_all_matches(timestamped_df, rules),
        _build_rule_periods(versions_df, min_micros, max_micros + 1),
        "_received",
    )
    matched_df = materialize(with_era_df, "matched-requests")
    resolved_df = join_lookup(
        matched_df, _resolve_deciding_rules(matched_df, versions_df), _MATCH_KEY, "left"
    )
    classified_df = with_verdicts_from_matches(
        resolved_df,
        {kind: F.col("_rules")[kind] for kind in DROP_VERDICTS},
        F.col("_networks") > 0,
    )
    return classified_df.drop(*_MATCH_KEY, "_received", "_rules", "_networks")


def _build_rule_versions(
    rules_df: DataFrame, changes_df: DataFrame, start: int, stop: int
) -> DataFrame:
    """Return one row per rule version in the time range, valid over [`since`, `until`) in microseconds.

    Deleted rules have a null `kind`.
    """
    kind = F.when(~F.col("deleted"), F.col("kind")).alias("kind")
    updates_df = changes_df.select(
        "rule_id", kind, "pattern", "changed_at", "change_id"
    )
    history_df = rules_df.select("rule_id", "kind", "pattern").unionByName(
        updates_df, allowMissingColumns=True
    )
    valid_from = F.unix_micros("changed_at")
    valid_to = F.lead(valid_from).over(
        Window.partitionBy("rule_id").orderBy("changed_at", "change_id")
    )
    validity_cols = {
        "since": F.greatest(valid_from, F.lit(start)),
        "until": F.least(valid_to, F.lit(stop)),
    }
    versions_df = history_df.withColumns(validity_cols).filter(
        F.col("since") < F.col("until")
    )
    return versions_df.withColumn("pattern_id", F.xxhash64("kind", "pattern"))


def _build_rule_periods(versions_df: DataFrame, start: int, stop: int) -> DataFrame:
    """Return one row per period between rule changes (`_era`), with `rules_as_of` and a count of valid `_networks`."""

    @F.arrow_udf("int")
    def count_networks(patterns: pa.Array) -> pa.Array:
        return pa.array(
            [
                int(parse_network(pattern or "") is not None)
                for pattern in patterns.to_pylist()
            ],
            pa.int32(),
        )

    deltas_df = versions_df.withColumn(
        "gain", count_networks(F.when(F.col("kind") == "address", F.col("pattern")))
    )
    start_event = F.struct("since", F.col("changed_at").alias("as_of"), "gain")
    end_event = F.struct(
        F.col("until").alias("since"),
        F.lit(None).alias("as_of"),
        (-F.col("gain")).alias("gain"),
    )
    events_df = deltas_df.select(F.inline(F.array(start_event, end_event)))
    initial_event_df = versions_df.sparkSession.range(
        start, start + 1, numPartitions=1
    ).select("id", F.lit(None), F.lit(0))
    boundaries_df = (
        events_df.union(initial_event_df)
        .groupBy("since")
        .agg(F.max("as_of").alias("as_of"), F.sum("gain").alias("gain"))
    )
    # An unpartitioned window is safe here: there is only one row per rule change timestamp in the range.
    window = Window.orderBy("since")
    return boundaries_df.select(
        "since",
        F.lead("since", default=stop).over(window).alias("until"),
        F.col("since").alias("_era"),
        F.col("as_of").alias("rules_as_of"),
        F.sum("gain").over(window).alias("_networks"),
    )


def _resolve_deciding_rules(matched_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Materialize `_rules`, the lowest active rule ID of each kind, for each distinct match set and era."""
    match_keys_df = (
        matched_df.select(_MATCH_KEY)
        .distinct()
        .withColumn("pattern_id", F.explode("matches"))
    )
    periods_df = versions_df.select("pattern_id", "kind", "rule_id", "since", "until")
    active_rules_df = join_periods(match_keys_df, periods_df, "_era", ["pattern_id"])
    min_rule_ids = (
        F.min(F.when(F.col("kind") == kind, F.col("rule_id"))).alias(kind)
        for kind in DROP_VERDICTS
    )
    return materialize(
        active_rules_df.groupBy(_MATCH_KEY).agg(
            F.struct(*min_rule_ids).alias("_rules")
        ),
        "deciding-rules",
    )

"""Repair conversations with blank, duplicate or truncated turns, or with roles out of order.

Turns are shuffled once, by conversation, and no text is sent to Python. Very long conversations are
split into segments. Each segment is searched independently for every pair of states, and a second search
over those results selects the boundary states, so the result is the same as without splitting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.text import fingerprint, composite_key
from hitmill.functions.values import integer_divide
from hitmill.llm.conversations.edits import (
    NOBODY,
    EditCosts,
    select_best_transitions,
    compute_edit_script,
    compute_segment_transitions,
    encode_turn,
)
from hitmill.operators.ordering import OrderedGroups, group_sum, lag_value, running_sum
from hitmill.operators.skew import join_lookup, with_group_aggregates
from hitmill.storage.scratch import materialize

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
_VALID_ROLE_PAIRS = ("su", "ua", "au")

_SORT_COLUMNS = ["turn", "role", "text"]


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = 1024
) -> DataFrame:
    """Repair rows of `conv_id`, `turn`, `role` and `text`, returning one row per segment of up to `segment_turns` turns.

    Each turn is assigned the first fault that applies: `blank`, `duplicate` (same role and text as an earlier
    turn) or `truncated` (no sentence terminator at the end). Blank and duplicate turns are always deleted. The
    minimum-cost sequence of keep (K), rerole (R), delete (D) and insert-empty-turn (I) edits is applied, with
    ties broken lexicographically by edit letters. Roles are identified by their first character.

    The result has `conv_id`, a zero-based `segment`, `is_whole` (true for a conversation's only segment), the
    repaired `turns`, the edit letters as `audit`, and counts that are additive across segments: one per fault,
    `gaps` in the turn numbers (null on bigint overflow), `illegal` pairs of adjacent roles, and the `cost`.

    Turns are ordered by number with nulls first, then by role and text. A null role or text is treated as
    empty, all null ids form one conversation, and a repeated row counts as a duplicate. Other columns are
    ignored, and empty input produces empty output.
    """
    string_columns = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("bigint"),
        *string_columns,
        F.xxhash64("conv_id").alias("key"),
    )
    long_keys = materialize(
        rows.groupBy("key")
        .count()
        .filter(F.col("count") > segment_turns)
        .select("key"),
        "long",
    )
    if long_keys.isEmpty():
        return _apply_edits(_build_unsplit_segments(rows), costs)
    short_rows, long_rows = (
        join_lookup(rows, long_keys, ["key"], how) for how in ("left_anti", "left_semi")
    )
    unsplit_segments = _build_unsplit_segments(short_rows)
    split_segments = _build_linked_segments(long_rows, segment_turns, costs)
    return _apply_edits(unsplit_segments, costs).unionByName(
        _apply_edits(split_segments, costs)
    )


def _build_unsplit_segments(rows: DataFrame) -> DataFrame:
    positioned_turns = _with_turn_positions(
        OrderedGroups(rows, ["conv_id"], _SORT_COLUMNS)
    )
    first_occurrence = F.min("position").over(
        Window.partitionBy("conv_id", "role", "text")
    )
    segments = _group_into_segments(
        positioned_turns.withColumns(
            {"first_said": first_occurrence, "segment": F.lit(0).cast("bigint")}
        )
    )
    return segments.withColumns(
        {
            "entry": F.lit(NOBODY),
            "exit": F.lit(None).cast("int"),
            "is_whole": F.lit(True),
        }
    )


def _build_linked_segments(
    rows: DataFrame, segment_turns: int, costs: EditCosts
) -> DataFrame:
    """Split long conversations into segments, each with its entry and exit state in the optimal repair."""
    # A unique id acts as a tiebreaker, so even heavily duplicated rows can be spread across range partitions.
    rows_with_id = materialize(
        rows.withColumn("copy", F.monotonically_increasing_id()), "long-turns"
    )
    positioned_turns = _with_turn_positions(
        OrderedGroups.in_ranges(rows_with_id, ["conv_id"], [*_SORT_COLUMNS, "copy"])
    )
    dedup_key = fingerprint(
        composite_key(F.col("conv_id").cast("string"), "role", "text")
    )
    segment = integer_divide(F.col("position") - 1, segment_turns)
    positioned_turns = materialize(
        positioned_turns.withColumns({"saying": dedup_key, "segment": segment}),
        "placed-turns",
    )
    segments = _group_into_segments(
        with_group_aggregates(
            positioned_turns, ["saying"], first_said=F.min("position")
        )
    )
    segments = materialize(
        segments.withColumn(
            "ways", compute_segment_transitions(F.col("shape"), F.col("is_last"), costs)
        ),
        "segments",
    )

    sorted_transitions = F.sort_array(F.collect_list(F.struct("segment", "ways")))[
        "ways"
    ]
    summaries = segments.groupBy("conv_id").agg(sorted_transitions.alias("ways"))
    best_transitions = summaries.select(
        "conv_id",
        F.posexplode(select_best_transitions(F.col("ways"))).alias("segment", "way"),
    )
    join_key = F.struct(
        "conv_id", F.col("segment").cast("bigint").alias("segment")
    ).alias("place")
    linked_segments = segments.select("*", join_key).join(
        best_transitions.select(join_key, "way"), "place"
    )
    is_last = F.col("is_last")
    boundary_states = {
        "entry": F.col("way.source"),
        "exit": F.when(~is_last, F.col("way.target")),
    }
    return linked_segments.withColumns(
        boundary_states | {"is_whole": is_last & (F.col("segment") == 0)}
    )


def _with_turn_positions(conversations: OrderedGroups) -> DataFrame:
    one = F.lit(1)
    previous_turn = lag_value(F.struct("turn", "role"))
    return conversations.with_columns(
        position=running_sum(one), length=group_sum(one), before=previous_turn
    ).rows


def _group_into_segments(positioned_turns: DataFrame) -> DataFrame:
    """Aggregate turns into one row per segment, with its sorted `rows`, its `shape` and its counts."""
    last_character = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    fault = (
        F.when(last_character == "", "blank")
        .when(F.col("first_said") < F.col("position"), "duplicate")
        .when(~last_character.isin(*_SENTENCE_TERMINATORS), "truncated")
    )
    role_pair = F.concat(F.substring("before.role", 1, 1), F.substring("role", 1, 1))
    gap_size = F.greatest(
        F.col("turn").cast("decimal(20)") - F.col("before.turn") - 1, F.lit(0)
    )
    row = F.struct(
        "position",
        encode_turn(F.col("role"), F.col("fault")).alias("sign"),
        *_SORT_COLUMNS,
    )
    grouped = positioned_turns.withColumn("fault", fault).groupBy("conv_id", "segment")
    segments = grouped.agg(
        F.sort_array(F.collect_list(row)).alias("rows"),
        F.sum(gap_size).try_cast("bigint").alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in FAULT_TYPES),
        F.count_if(~role_pair.isin(*_VALID_ROLE_PAIRS)).alias("illegal"),
        F.bool_or(F.col("position") == F.col("length")).alias("is_last"),
    )
    return segments.withColumn("shape", F.array_join("rows.sign", ""))


def _apply_edits(segments: DataFrame, costs: EditCosts) -> DataFrame:
    def build_repaired_turn(origin: Column) -> Column:
        row = F.get("rows", origin["row"])
        role = F.coalesce(origin["role"], row["role"])
        text = F.coalesce(row["text"], F.lit(""))
        return F.struct(
            row["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    with_script = segments.withColumn(
        "script",
        compute_edit_script(F.col("shape"), F.col("entry"), F.col("exit"), costs),
    )
    turns = F.transform("origins", build_repaired_turn).alias("turns")
    return with_script.select("*", "script.*").select(
        "conv_id", "segment", "is_whole", turns, "audit", *COUNT_COLUMNS
    )

"""Test conversation repair against a brute-force reference implementation. All chat turns are synthetic."""

import functools
import hashlib
import itertools
import random
import re

import pytest

from hitmill.llm.conversations import EditCosts, repair_conversations, repair_report
from hitmill.llm.conversations.search import Transition, find_shortest_path
from hitmill.llm.tables import SCHEMAS
from tests.llm.support import make_documents, with_conflicting_columns
from tests.support import LARGE_SCALE_PLAN_SETTINGS, get_explain_output, spark_settings

WHITESPACE = " \t\n\v\f\r"


def turns(spark, rows):
    return make_documents(spark, rows, SCHEMAS["conversations"])


def find_turn_faults(messages):
    def classify_fault(index, text):
        if not text.strip(WHITESPACE):
            return "blank"
        if messages[index] in messages[:index]:
            return "duplicate"
        return None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"

    return [classify_fault(index, text) for index, (_, text) in enumerate(messages)]


def brute_force_repair(messages, costs):
    """Return the cost, audit string and lines of the optimal edit script. Role order is validated only by regex."""
    faults = find_turn_faults(messages)

    @functools.cache
    def find_best_repair(index, role_initials, insertions):
        if not re.fullmatch("s?(ua)*u?", role_initials):
            return None
        role_initials = role_initials.replace("uaua", "ua")
        candidates = (
            [(0, "", ())]
            if index == len(messages) and re.fullmatch("(s?(ua)+)?", role_initials)
            else []
        )
        edits = [
            ("I", costs.insert, role, "")
            for role in ("user", "assistant")
            if insertions < 2
        ]
        if index < len(messages):
            (role, text), penalty = messages[index], costs.truncated * (
                faults[index] == "truncated"
            )
            edits.append(("D", costs.delete, None, None))
            if faults[index] not in ("blank", "duplicate"):
                edits += [
                    ("R", costs.rerole + penalty, new_role, text)
                    for new_role in ("user", "assistant")
                ]
                edits += [("K", penalty, role, text)] * bool(role)
        for opcode, cost, role, text in edits:
            is_insert = opcode == "I"
            if suffix := find_best_repair(
                index + (not is_insert),
                role_initials + (role or "")[:1],
                (insertions + 1) * is_insert,
            ):
                candidates.append(
                    (
                        cost + suffix[0],
                        opcode + suffix[1],
                        (f"{role}:{text}",) * bool(role) + suffix[2],
                    )
                )
        return min(candidates, default=None)

    return find_best_repair(0, "", 0)


def expected_report(rows, costs=EditCosts()):
    """Compute the expected report for one conversation from its `(turn, role, text)` tuples."""
    sorted_rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    messages = [row[2:] for row in sorted_rows]
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    cost, audit, lines = brute_force_repair(messages, costs)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(find_turn_faults(messages).count, ("blank", "duplicate", "truncated")),
        sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in itertools.pairwise(messages)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def generate_conversations(count, longest):
    rng = random.Random(longest)
    roles = ["user", "assistant"] * 5 + [
        "system",
        "system",
        "tool",
        "User",
        "admin",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \t",
        "Same.",
        "Same.",
        "cut off",
        "é🦊?\n",
        "No end.\N{NO-BREAK SPACE}",
    ]

    def generate_turn(index):
        text = rng.choice(texts) if rng.random() < 0.4 else f"Turn {rng.random()}!"
        return rng.choice([index, index, 2 * index, None]), rng.choice(roles), text

    return {
        conv_id: [*map(generate_turn, range(rng.randint(1, longest)))]
        for conv_id in [None, *range(count)]
    }


def collect_reports(spark, conversations, **options):
    turns_df = turns(
        spark,
        [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows],
    )
    conflicting_df = with_conflicting_columns(turns_df).withColumns(
        dict.fromkeys(["key", "position", "segment"], turns_df["role"])
    )
    rows = repair_report(repair_conversations(conflicting_df, **options)).collect()
    assert len(rows) == len(conversations)
    return {row.conv_id: tuple(row[1:]) for row in rows}


def test_shortest_path_minimizes_cost_and_breaks_ties_lexicographically():
    rng = random.Random(0)
    for _ in range(400):
        edges = [(label, source) for label in "ABC" for source in range(3)]
        layers = [
            [
                Transition(*edge, rng.randrange(3), rng.randrange(3))
                for edge in rng.sample(edges, 6)
            ]
            for _ in range(rng.randrange(6))
        ]
        paths = [[]]
        for layer in layers:
            paths = [
                [*path, transition]
                for path in paths
                for transition in layer
                if transition.source == (path[-1].target if path else 0)
            ]
        accepting_paths = [
            path for path in paths if (path[-1].target if path else 0) != 1
        ]
        expected = min(
            accepting_paths,
            key=lambda path: (sum(transition.cost for transition in path), path),
            default=None,
        )
        assert find_shortest_path([*layers, []], 0, [0, 2]) == expected


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=3, delete=2, insert=1, truncated=0)]
)
def test_repair_matches_brute_force_on_malformed_conversations(spark, costs):
    conversations = generate_conversations(600, longest=9)
    expected = {
        conv_id: expected_report(rows, costs) for conv_id, rows in conversations.items()
    }
    assert collect_reports(spark, conversations, costs=costs) == expected


@pytest.mark.parametrize(
    ("segment_turns", "costs", "settings"),
    [
        (7, EditCosts(), {}),
        (
            2,
            EditCosts(rerole=3, delete=2, insert=1, truncated=0),
            LARGE_SCALE_PLAN_SETTINGS,
        ),
    ],
)
def test_segmented_repair_matches_unsegmented_repair(
    spark, segment_turns, costs, settings
):
    conversations = generate_conversations(60, longest=40) | {
        -1: [(3, "user", "Again.")] * 90
    }
    with spark_settings(spark, settings):
        actual = collect_reports(
            spark, conversations, costs=costs, segment_turns=segment_turns
        )
    assert actual == {
        conv_id: expected_report(rows, costs) for conv_id, rows in conversations.items()
    }


def test_returns_repaired_turns_with_single_shuffle(spark):
    long_answer = "word " * 200_000 + "end."
    messages = [
        ("system", "Be brief."),
        ("user", "Hi?"),
        ("user", "Hi?"),
        ("user", long_answer),
        ("assistant", "And"),
    ]
    repaired_df = repair_conversations(
        turns(
            spark, [(1, 2 * index, *message) for index, message in enumerate(messages)]
        )
    )
    assert get_explain_output(repaired_df).count("Exchange") == 1
    (row,) = repaired_df.collect()
    assert (row.audit, row.cost, row.gaps, row.is_whole) == ("KKDRD", 5, 4, True)
    assert row.turns == [
        (0, "system", "Be brief."),
        (2, "user", "Hi?"),
        (6, "assistant", long_answer),
    ]


def test_long_conversation_is_split_into_bounded_segments(spark):
    turns_df = spark.range(5001).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "concat(id, '.') AS text"
    )
    segments = (
        repair_conversations(turns_df, segment_turns=500).orderBy("segment").collect()
    )
    assert max(len(row.turns) for row in segments) == 500
    assert "".join(row.audit for row in segments) == "D" + "KR" * 2500


def test_handles_empty_input_gap_overflow_and_invalid_costs(spark):
    assert collect_reports(spark, {}) == {}
    assert (
        collect_reports(
            spark, {1: [(-(2**63), "user", "A."), (2**63 - 1, "assistant", "B.")]}
        )[1][0]
        is None
    )
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)

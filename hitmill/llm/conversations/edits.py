"""Build and search the edit lattice of a conversation on the executors.

A valid conversation is either empty or an optional system turn followed by user/assistant turn
pairs. The search never reads the text, only a *shape*: a string with one symbol per turn.
"""

import functools
import itertools
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hitmill.llm.conversations.search import Transition, find_shortest_path

# The state of a repaired conversation is its most recent speaker.
STATES = NOBODY, SYSTEM, USER, ASSISTANT = range(4)
_ACCEPTING_STATES = (NOBODY, ASSISTANT)
_ROLE_BY_STATE = {USER: "user", ASSISTANT: "assistant"}
_EXPECTED_NEXT_SPEAKER = {NOBODY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

# A turn's symbol is its role's initial ("x" if unknown), upper-cased if truncated, or "-" if it must be deleted.
_SPEAKER_BY_SYMBOL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_OTHER_ROLE, _WORTHLESS = "x", "-"

_TRANSITIONS_TYPE = pa.list_(
    pa.struct(
        {
            "letter": pa.string(),
            "source": pa.int32(),
            "target": pa.int32(),
            "cost": pa.int64(),
        }
    )
)
_ORIGINS_TYPE = pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()}))
_EDIT_SCRIPT_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "origins": _ORIGINS_TYPE}
)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a turn is free, but retaining a truncated turn adds `truncated`."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if self.insert <= 0 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


def encode_turn(role: Column, fault: Column) -> Column:
    """Encode a turn as its single-character shape symbol."""
    initial = F.substring(role, 1, 1)
    speaker = F.when(initial.isin(*_SPEAKER_BY_SYMBOL), initial).otherwise(_OTHER_ROLE)
    return (
        F.when(fault.isNull(), speaker)
        .when(fault == "truncated", F.upper(speaker))
        .otherwise(_WORTHLESS)
    )


def compute_edit_script(
    shape: Column, entry_state: Column, exit_state: Column, costs: EditCosts
) -> Column:
    """Compute a segment's minimum-cost edit script between two states. A null exit state marks the final segment.

    The result has the total `cost`, the edit letters as `audit`, and the `origins` of the repaired turns: the
    `row` index in the segment (null for an inserted turn) and the new `role` (null for a kept turn).
    """

    def build_script(symbols: str, source: int, target: int | None) -> tuple:
        is_last = target is None
        path = find_shortest_path(
            _build_lattice(symbols, is_last, costs),
            source,
            _ACCEPTING_STATES if is_last else [target],
        )
        row_indices = itertools.accumulate((edge.advances for edge in path), initial=0)
        origins = [
            (
                row_index if edge.advances else None,
                None if edge.letter == "K" else _ROLE_BY_STATE[edge.target],
            )
            for edge, row_index in zip(path, row_indices, strict=False)
            if edge.letter != "D"
        ]
        return _path_cost(path), _path_audit(path), origins

    return _apply_memoized(
        build_script, _EDIT_SCRIPT_TYPE, shape, entry_state, exit_state
    )


def compute_segment_transitions(
    shape: Column, is_last: Column, costs: EditCosts
) -> Column:
    """Summarize a segment's shortest path between each pair of states as one transition, lettered in audit order."""

    def build_transitions(symbols: str, allow_append: bool) -> list[tuple]:
        lattice = _build_lattice(symbols, allow_append, costs)
        paths = filter(
            None,
            (
                find_shortest_path(lattice, source, [target])
                for source in STATES
                for target in STATES
            ),
        )
        ranked = enumerate(sorted(paths, key=_path_audit), ord("A"))
        return [
            (chr(rank), path[0].source, path[-1].target, _path_cost(path))
            for rank, path in ranked
        ]

    return _apply_memoized(build_transitions, _TRANSITIONS_TYPE, shape, is_last)


def select_best_transitions(segment_transitions: Column) -> Column:
    """Select the best transition per segment, given a conversation's `compute_segment_transitions` results in order."""

    @F.arrow_udf(from_arrow_type(_TRANSITIONS_TYPE))
    def select_transitions(conversations: pa.Array) -> pa.Array:
        lattices = (
            [[Transition(**edge) for edge in layer] for layer in conversation.as_py()]
            for conversation in conversations
        )
        paths = (
            find_shortest_path([*lattice, ()], NOBODY, _ACCEPTING_STATES)
            for lattice in lattices
        )
        return pa.array(
            [[edge._asdict() for edge in path] for path in paths], _TRANSITIONS_TYPE
        )

    return select_transitions(segment_transitions)


def _build_lattice(
    shape: str, allow_append: bool, costs: EditCosts
) -> list[list[Transition]]:
    """Build the edit lattice. An insertion between segments belongs to the later one, so audits are prefix-free."""
    insertions = [
        Transition(
            "I", state, _EXPECTED_NEXT_SPEAKER[state], costs.insert, advances=False
        )
        for state in STATES
    ]

    def build_edits(symbol: str) -> list[Transition]:
        deletions = [Transition("D", state, state, costs.delete) for state in STATES]
        if symbol == _WORTHLESS:
            return deletions
        speaker = _SPEAKER_BY_SYMBOL.get(symbol.lower())
        penalty = costs.truncated * symbol.isupper()
        valid_sources = (
            state
            for state in STATES
            if _EXPECTED_NEXT_SPEAKER[state] == speaker
            or (state, speaker) == (NOBODY, SYSTEM)
        )
        keeps = [Transition("K", state, speaker, penalty) for state in valid_sources]
        return [
            *deletions,
            *keeps,
            *(
                Transition(
                    "R", state, _EXPECTED_NEXT_SPEAKER[state], costs.rerole + penalty
                )
                for state in STATES
            ),
        ]

    layer_by_symbol = {
        symbol: insertions + build_edits(symbol) for symbol in set(shape)
    }
    return [*map(layer_by_symbol.get, shape), insertions if allow_append else []]


def _path_cost(path: list[Transition]) -> int:
    return sum(edge.cost for edge in path)


def _path_audit(path: list[Transition]) -> str:
    return "".join(edge.letter for edge in path)


def _apply_memoized(func, return_type: pa.DataType, *args: Column) -> Column:
    """Apply `func` as an Arrow UDF, memoized per batch because most conversations share a few shapes."""

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [*map(functools.cache(func), *(column.to_pylist() for column in columns))],
            return_type,
        )

    return F.arrow_udf(apply_to_batch, from_arrow_type(return_type))(*args)

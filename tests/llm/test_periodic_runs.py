"""Tests for periodic run detection against a brute-force reference. The repetitive texts are synthetic."""

import itertools
import random
import re
from unittest import mock

import numpy as np
import pytest

from hitmill.llm.periodic_runs import RunRule, maximal_pairs, periodic_runs
from hitmill.llm.periodic_runs.suffixes import build_lcp_array, build_suffix_array
from tests.llm.support import EDGE_CASE_ROWS, apply_to_texts, make_edge_case_documents
from tests.support import get_explain_output


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(words, rule=RunRule()):
    """Return the runs as (start, length, period) tuples and the words left after collapsing them."""
    periods = {}
    for period in range(1, len(words) // rule.least_repeats + 1):
        match_mask = bytes(a == b for a, b in zip(words, words[period:], strict=False))
        for span in re.finditer(b"\x01+", match_mask):
            if len(span[0]) + period >= max(
                rule.least_words, rule.least_repeats * period
            ):
                periods.setdefault((span.start(), len(span[0]) + period), period)
    runs = sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return runs, [
        word for pos, word in enumerate(words) if pos not in dropped_positions
    ]


def generate_nested_repeats(rng, depth):
    if depth == 0:
        return rng.choices(["a", "b", "A", "é🦊"], k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 7)[: rng.randint(len(unit), 6 * len(unit))]


def test_suffix_and_lcp_arrays_match_brute_force():
    rng = random.Random(0)
    for length in range(120):
        symbols = [*rng.choices(range(1 + length % 3), k=length), -1]
        suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
        match_masks = (
            map(int.__eq__, symbols[a:], symbols[b:])
            for a, b in itertools.pairwise(suffix_array)
        )
        assert build_suffix_array(np.array(symbols)).tolist() == suffix_array
        expected_lcp = [0, *([*mask].index(False) for mask in match_masks)]
        assert (
            build_lcp_array(np.array(symbols), np.array(suffix_array)).tolist()
            == expected_lcp
        )


@pytest.mark.parametrize("block", [1, 3])
@pytest.mark.parametrize("rule", [RunRule(), RunRule(2, 2)])
def test_finds_pairs_across_class_list_block_boundaries(monkeypatch, rule, block):
    monkeypatch.setattr(maximal_pairs, "_BLOCK_POSITIONS", block)
    rng = random.Random(2)
    for n in range(60):
        table_words = [
            word
            for row in range(12)
            for word in (f"row{row}", *generate_nested_repeats(rng, 1))
        ]
        words = (
            generate_nested_repeats(rng, 1 + n % 2)
            + rng.choices("ab", k=40)
            + table_words
        )
        symbols = np.append(np.unique(words, return_inverse=True)[1], -1)
        assert [*map(tuple, maximal_pairs.find_runs(symbols, rule))] == reference_runs(
            words, rule
        )[0]


def test_block_lookups_per_word_stay_bounded_with_many_runs():
    # Simulate a table of zeros in which every row has a unique label.
    symbols = np.concatenate(
        [np.append(np.zeros(150, int), -1 - row) for row in range(100)]
    )
    with mock.patch.object(
        maximal_pairs, "_block_of", wraps=maximal_pairs._block_of
    ) as lookup_spy:
        runs = maximal_pairs.find_runs(symbols, RunRule())
    assert runs.tolist() == [
        [151 * row, 150, 1] for row in range(100)
    ] and lookup_spy.call_count < 10 * len(symbols)


@pytest.mark.parametrize("rule", [RunRule(), RunRule(2, 2), RunRule(15, 3)])
def test_runs_match_brute_force(spark, rule):
    rng, fibonacci = random.Random(1), ["a", "a b"]
    while len(fibonacci[-1]) < 1000:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts = [
        " ".join(letters)
        for length in range(12)
        for letters in itertools.product("ab", repeat=length)
    ]
    texts += [
        " ".join(
            generate_nested_repeats(rng, 1 + n % 3) + generate_nested_repeats(rng, 2)
        )
        for n in range(300)
    ] + fibonacci
    for text, result in zip(
        texts,
        apply_to_texts(spark, lambda text: periodic_runs(text, rule), texts),
        strict=True,
    ):
        runs, collapsed_words = reference_runs(text.split(), rule)
        assert result == (len(text.split()), runs, " ".join(collapsed_words))


def test_detects_and_collapses_nested_runs(spark):
    (result,) = apply_to_texts(
        spark, periodic_runs, ["Start\t" + "no no\nno no no no  yes " * 4 + "no end"]
    )
    assert result.runs == [(1, 6, 1), (1, 29, 7), (8, 6, 1), (15, 6, 1), (22, 6, 1)]
    assert result.collapsed == "Start no yes end"


def test_handles_long_texts_with_quadratically_many_maximal_pairs(spark):
    table_text = " ".join(f"0 0 0 0 0 0 0 row{n}" for n in range(20_000))
    long_period_text = " ".join(f"w{n % 30_000}" for n in range(150_000))
    table, single_word, long_period = apply_to_texts(
        spark, periodic_runs, [table_text, "la " * 200_000, long_period_text]
    )
    assert table.runs == [(8 * n, 7, 1) for n in range(20_000)]
    assert (single_word.runs, single_word.collapsed, long_period.runs) == (
        [(0, 200_000, 1)],
        "la",
        [(0, 150_000, 30_000)],
    )


def test_preserves_words_of_edge_case_rows_without_shuffle(spark):
    result_df = make_edge_case_documents(spark).select(periodic_runs("text"))
    assert [row[0] for row in result_df.collect()] == [
        (len(split_words(t)), [], " ".join(split_words(t))) for _, t in EDGE_CASE_ROWS
    ]
    assert "Exchange" not in get_explain_output(result_df)
    assert apply_to_texts(spark, periodic_runs, ["a a a"] * 8 + [None]) == [
        (3, [], "a a a")
    ] * 8 + [(0, [], "")]
    assert apply_to_texts(spark, periodic_runs, [None, ""]) == [(0, [], "")] * 2
    assert apply_to_texts(spark, periodic_runs, []) == []

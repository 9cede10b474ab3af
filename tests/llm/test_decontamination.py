"""Tests for WAND retrieval against brute-force scoring and for benchmark leak detection. All items are synthetic."""

import math
import random
import re
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from hitmill.llm import queries, wand
from hitmill.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_leaks_by_document,
    split_answers,
)
from tests.llm.support import make_documents, make_edge_case_documents, generate_words
from tests.support import get_explain_output, read_stored_rows

ITEM_SCHEMA = "item_id bigint, question string, answer string"
BENCHMARK_ITEMS = [
    (n, " ".join(generate_words(n, 20)), " ".join(generate_words(100 + n, 6)))
    for n in range(1, 30)
]
BENCHMARK_ITEMS += [(30, " ".join(generate_words(30, 400)), "yes")]
BENCHMARK_ITEMS += [
    (31, "a b", None),
    (32, None, None),
    (None, None, "one of no name"),
    BENCHMARK_ITEMS[0],
]


@pytest.mark.parametrize("dense_from", [0, 1000])
@pytest.mark.parametrize("threshold", [0.05, 0.9, 2.0, 3.5])
def test_wand_matches_brute_force_scoring(monkeypatch, threshold, dense_from):
    monkeypatch.setattr(wand, "_BLOCKS_PER_STEP", 5000)
    monkeypatch.setattr(wand, "_BLOCKS_PER_SUM", 700)
    monkeypatch.setattr(wand, "_DENSE_FROM", dense_from)
    rng = np.random.default_rng(0)
    term_probs = 1 / np.arange(1, 201) ** 0.7
    impacts = rng.random((90, 200)) * (rng.random((90, 200)) < term_probs)
    query_matrix = rng.random((300, 200)) < 2 * term_probs
    entries, terms = np.nonzero(impacts)
    index = wand.BlockMaxIndex(
        terms.astype(np.uint64), entries, impacts[entries, terms], threshold
    )
    query_ids, terms = np.tile(np.nonzero(query_matrix), 2)
    hits = index.search(query_ids, index.term_numbers(terms.astype(np.uint64)))
    scores = query_matrix @ impacts.T
    assert (
        sorted(zip(*hits[:2], strict=True))
        == [*zip(*np.nonzero(scores >= threshold), strict=True)]
        != []
    )
    assert hits[2] == pytest.approx(scores[hits[:2]])


def test_wand_skips_posting_lists_of_terms_in_every_entry():
    num_entries = 20_000
    query_terms = np.array([0, 1, 2, 777], np.uint64)
    terms = np.column_stack(
        [np.tile([0, 1, 2], (num_entries, 1)), 3 + np.arange(num_entries)]
    ).astype(np.uint64)
    index = wand.BlockMaxIndex(
        terms.ravel(),
        np.arange(num_entries).repeat(4),
        np.tile([0.05, 0.05, 0.05, 0.3], num_entries),
        0.4,
    )
    with mock.patch.object(wand, "ranges", wraps=wand.ranges) as ranges_spy:
        _, entries, scores = index.search(
            np.zeros(4, np.int64), index.term_numbers(query_terms)
        )
    assert (entries.tolist(), scores.tolist()) == ([774], [pytest.approx(0.45)])
    assert sum(call.args[1].sum() for call in ranges_spy.call_args_list) == 4


def embed_passage(passage, words_before=50):
    return " ".join(
        [
            *generate_words(1000 + words_before, words_before),
            passage,
            *generate_words(999, 90),
        ]
    )


@pytest.mark.parametrize(
    "rules", [DecontaminationConfig(), DecontaminationConfig(index_words=500)]
)
def test_detects_leaks_regardless_of_offset_and_formatting(spark, rules):
    _, question, answer = BENCHMARK_ITEMS[0]
    item_text = f"{question}? {answer}."
    words = f"{question} {answer}".split()
    cases = {
        embed_passage(item_text, offset): [(1, 1.0, 1.0)] for offset in range(0, 200, 7)
    } | {
        item_text: [(1, 1.0, 1.0)],
        embed_passage("!! | ".join(words).upper()): [(1, 1.0, 1.0)],
        embed_passage(question): [(1, 1.0, 0.0)],
        embed_passage(" ".join([*words[:9], "other", *words[10:]])): [(1, 0.95, 1.0)],
        embed_passage(item_text, 100_000)
        + " "
        + " ".join(BENCHMARK_ITEMS[1][1:]): [(1, 1.0, 1.0), (2, 1.0, 1.0)],
        embed_passage(BENCHMARK_ITEMS[29][1]): [(30, 1.0, 0.0)],
        embed_passage("One of no name"): [(None, 0.0, 1.0)],
        embed_passage(" ".join(sorted(words))): [],
        embed_passage(" ".join(words[:8])): [],
        embed_passage(answer): [],
        embed_passage(BENCHMARK_ITEMS[29][1][:400]): [
            (30, BENCHMARK_ITEMS[29][1][:401].count(" ") / 400, 0.0)
        ],
        embed_passage("a b"): [],
    }
    rows = sorted(
        find_leaks_by_document(
            make_documents(spark, [*cases]),
            make_documents(spark, BENCHMARK_ITEMS, ITEM_SCHEMA),
            rules,
        ).collect()
    )
    actual = [
        [
            (leak.item_id, leak.question_overlap, leak.answer_overlap)
            for leak in row.leaks
        ]
        for row in rows
    ]
    assert actual == [*cases.values()]
    for text, row in zip([*cases][:30], rows, strict=False):
        assert item_text[:-1] in text[
            row.leaks[0].start : row.leaks[0].end
        ] and row.leaks[0].score == pytest.approx(1)


def test_drops_excerpts_of_long_item_at_any_start_offset(spark):
    words = BENCHMARK_ITEMS[29][1].split()
    excerpts = [words[100:290], *(words[start : start + 40] for start in range(361))]
    excerpts += [
        ["other" if i % 10 == 5 else word for i, word in enumerate(words[30:90])]
    ]
    clean_texts = [
        embed_passage(" ".join(words[100:120])),
        embed_passage(" ".join(sorted(words[100:290]))),
    ]
    docs_df = make_documents(
        spark, [embed_passage(" ".join(excerpt)) for excerpt in excerpts] + clean_texts
    )
    clean_rows = drop_contaminated(
        docs_df, make_documents(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    ).collect()
    assert (
        len(clean_rows) == len(clean_texts)
        and [row.text for row in clean_rows] == clean_texts
    )


def test_scores_match_reference_bm25(spark):
    items = [generate_words(n, 8 + n % 30) for n in range(120)]
    rng = random.Random(0)
    texts = [
        [word for word in item if rng.random() < 0.45] + generate_words(500 + n, 60)
        for n, item in enumerate(items)
    ]
    doc_freq = Counter(word for item in items for word in set(item))
    mean_length = np.mean([*map(len, items)])

    def bm25(query, item):
        length_norm = 1.2 * (0.25 + 0.75 * len(item) / mean_length)
        return sum(
            math.log(1 + (len(items) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
            * count
            * 2.2
            / (count + length_norm)
            for word, count in Counter(item).items()
            if word in query
        )

    normalized_scores = {
        (m, n): bm25(text, item) / bm25(item, item)
        for m, text in enumerate(texts)
        for n, item in enumerate(items)
    }
    benchmark_df = make_documents(
        spark, [(n, " ".join(item), None) for n, item in enumerate(items)], ITEM_SCHEMA
    )
    retrieval_only_config = DecontaminationConfig(run_words=1, least_overlap=0)
    rows = find_leaks_by_document(
        make_documents(spark, [*map(" ".join, texts)]),
        benchmark_df,
        retrieval_only_config,
    ).collect()
    actual = {
        (row.doc_id, leak.item_id): leak.score for row in rows for leak in row.leaks
    }
    assert (
        actual
        == pytest.approx(
            {pair: score for pair, score in normalized_scores.items() if score >= 0.4}
        )
        and len(actual) > 50
    )


def test_detects_items_with_ten_percent_of_words_edited(spark):
    items = [generate_words(n, 20 + n % 40) for n in range(300)]
    rng = random.Random(1)

    def perturb_words(words):
        edit_positions = rng.sample(range(len(words)), len(words) // 10)
        return [
            rng.choice(["other", "", f"{word} too"]) if n in edit_positions else word
            for n, word in enumerate(words)
        ]

    docs_df = make_documents(
        spark,
        [
            embed_passage(" ".join(perturb_words(item)), n)
            for n, item in enumerate(items)
        ],
    )
    benchmark_df = make_documents(
        spark, [(n, " ".join(item), None) for n, item in enumerate(items)], ITEM_SCHEMA
    )
    rows = find_leaks_by_document(docs_df, benchmark_df).collect()
    assert sum(
        [leak.item_id for leak in row.leaks] == [row.doc_id] for row in rows
    ) >= 0.98 * len(items)


def test_detects_short_items_and_items_without_spaces(spark):
    question = "长江从哪里流入大海？"
    answer = "它在上海附近流入东海。"
    items = [
        (1, "Australia capital? ", "Canberra."),
        (2, question, answer),
        (3, "of the", None),
        (4, "?", "!"),
    ]
    cases = {
        "Australia capital? Canberra.": [1],
        embed_passage("australia, capital: CANBERRA"): [1],
        embed_passage("Canberra is the capital of Australia"): [],
        "Australia capital": [],
        question + answer: [2],
        f"今天的题目是{question}答案是{answer}谢谢大家": [2],
        "上海是一座很大的城市，东海在它的旁边。": [],
        "Fill in the gap:\nof the\nor else": [3],
        "Of the": [3],
    }
    rows = sorted(
        find_leaks_by_document(
            make_documents(spark, [*cases]), make_documents(spark, items, ITEM_SCHEMA)
        ).collect()
    )
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [*cases.values()]


def test_split_answers_uses_answer_label_or_last_sentence(spark):
    texts = [
        "Which? Say it. This one.",
        "Why?\nAnswer: So. And so.",
        "Just one sentence.",
        None,
    ]
    assert split_answers(
        make_documents(spark, texts, "item_id bigint, text string")
    ).collect() == [
        (0, "Which? Say it. ", "This one."),
        (1, "Why?\nAnswer:", " So. And so."),
        (2, "Just one sentence.", ""),
        (3, "", ""),
    ]


def test_keeps_edge_case_rows_without_shuffle_and_handles_empty_inputs(spark):
    edge_case_df = make_edge_case_documents(spark)
    items_df = make_documents(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    clean_df = drop_contaminated(edge_case_df, items_df)
    assert (
        clean_df.collect()
        == drop_contaminated(edge_case_df, items_df.limit(0)).collect()
        == edge_case_df.collect()
    )
    assert "Exchange" not in get_explain_output(clean_df)
    assert find_leaks_by_document(make_documents(spark, []), items_df).collect() == []


def test_benchmark_leaks_flags_verbatim_matches_in_sample_data(spark, sample_dir):
    def normalize_texts(rows):
        return {
            key: " ".join(re.findall(r"\w+", text.lower()))
            for key, text, *_ in map(dict.values, rows)
        }

    texts, items = (
        normalize_texts(read_stored_rows(sample_dir(0.01), table))
        for table in ("documents", "benchmark")
    )
    expected = {
        doc_id: ",".join(str(n) for n, item in items.items() if item in text)
        for doc_id, text in texts.items()
    }
    rows = queries.benchmark_leaks(spark, sample_dir(0.01)).collect()
    assert {row.doc_id: row["items"] for row in rows} == expected and any(
        row.contaminated for row in rows
    )

"""Tests for language model scores, checked against brute-force segmentation and exact word counts."""

import functools
import math
import random
import zlib
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from hitmill.llm import queries
from hitmill.llm.language_model import (
    LanguageModelTraining,
    Vocabulary,
    fit_language_model,
    lattice,
)
from hitmill.llm.language_model.lattice import Lattice
from tests.llm.support import (
    EDGE_CASE_ROWS,
    apply_to_texts,
    make_documents,
    generate_sentences,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_SCALE_PLAN_SETTINGS,
    get_explain_output,
    spark_settings,
    read_stored_rows,
)

PIECES = [" ", " a", " ab", "a", "b", "ab", "ba", "aba", "BA", "é", "bé", "a b"]
SMALL_VOCABULARY = Vocabulary.from_scores(
    (piece, -1 - i / 3) for i, piece in enumerate(PIECES)
)


def split_words(text):
    return (text or "").encode().lower().split()


@functools.cache
def chances_of(vocabulary):
    return dict(zip(vocabulary.pieces, vocabulary.chances, strict=False))


def enumerate_segmentations(text_bytes, vocabulary):
    """Return every segmentation of the bytes into vocabulary pieces, with its probability."""
    if not text_bytes:
        return [((), 1.0)]
    piece_probs = chances_of(vocabulary)
    return [
        ((text_bytes[:end], *rest), piece_probs[text_bytes[:end]] * prob)
        for end in range(1, len(text_bytes) + 1)
        if text_bytes[:end] in piece_probs
        for rest, prob in enumerate_segmentations(text_bytes[end:], vocabulary)
    ]


def reference_score(text, vocabulary):
    text_bytes = b"".join(b" " + word for word in split_words(text))
    return math.log10(
        sum(prob for _, prob in enumerate_segmentations(text_bytes, vocabulary))
        * vocabulary.chances[-1]
    )


def reference_baseline(text, counts):
    """Return the expected `n_tokens`, `n_known`, `train_tokens` and `base_score`. None is the end-of-text token."""
    token_counts = [counts[token] for token in [*split_words(text), None]]
    total = counts.total()
    base_score = sum(
        math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
        for count in token_counts
    )
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        total,
        pytest.approx(base_score, rel=1e-9, abs=1e-9),
    )


def count_tokens(texts):
    return Counter(token for text in texts for token in [*split_words(text), None])


def test_score_sums_over_all_segmentations_of_full_text(spark):
    rng = random.Random(0)
    texts = [
        None,
        *("".join(rng.choices("aaabbBé \nz🦊", k=n % 11)) for n in range(300)),
    ]
    model = fit_language_model(
        make_documents(spark, texts), SMALL_VOCABULARY, LanguageModelTraining(rounds=0)
    )
    expected = [
        pytest.approx(reference_score(text, SMALL_VOCABULARY)) for text in texts
    ]
    assert [
        row.score for row in sorted(model.score(make_documents(spark, texts)).collect())
    ] == expected
    assert apply_to_texts(spark, model.log10_probability, texts) == expected
    assert "Exchange" not in get_explain_output(
        make_documents(spark, texts).select(model.log10_probability("text"))
    )


def test_stored_vocabulary_is_normalized_and_covers_any_input():
    vocabulary = Vocabulary.load()
    piece_probs = chances_of(vocabulary)
    assert (
        vocabulary.chances.sum() == pytest.approx(1)
        and piece_probs[b" the"] > 100 * piece_probs[b" harbor"]
    )
    words = ["the", "unbelievable", "größe", "日本語", "\x00", "▁", "🦊", "x=1;"]
    expected = [
        sum(
            prob for _, prob in enumerate_segmentations(f" {word}".encode(), vocabulary)
        )
        for word in words
    ]
    assert Lattice(vocabulary).log_probabilities(pa.array(words)) == pytest.approx(
        np.log(expected)
    )


def test_splitting_words_into_blocks_preserves_probabilities_and_expected_counts(
    monkeypatch,
):
    monkeypatch.setattr(lattice, "_BLOCK_BYTES", 1)
    rng = random.Random(0)
    expected_counts = Counter()
    word_probs = []
    words = ["".join(rng.choices("aaabbbé", k=1 + n % 19)) for n in range(60)] + [
        "ab" * 9
    ]
    for count, word in enumerate(words):
        segmentations = enumerate_segmentations(f" {word}".encode(), SMALL_VOCABULARY)
        word_probs.append(sum(prob for _, prob in segmentations))
        for pieces, prob in segmentations:
            expected_counts.update(
                {
                    piece: count * pieces.count(piece) * prob / word_probs[-1]
                    for piece in pieces
                }
            )
    blocked_lattice = Lattice(SMALL_VOCABULARY)
    words = pa.array(words)
    assert blocked_lattice.log_probabilities(words) == pytest.approx(np.log(word_probs))
    assert blocked_lattice.expected_uses(words, np.arange(len(words))) == pytest.approx(
        [expected_counts[piece] for piece in SMALL_VOCABULARY.pieces]
    )


def test_blocked_scoring_of_long_words_matches_unblocked_in_fewer_steps(monkeypatch):
    words = pa.array(
        [
            "x" * 20_000,
            "长江从哪里流入大海" * 300,
            "a",
            "=" * 511,
            "=" * 512,
            "information" * 200,
        ]
    )
    vocabulary = Vocabulary.load()
    counts = np.arange(1, 7)
    blocked_lattice = Lattice(vocabulary)
    with mock.patch.object(lattice, "_log_sum", wraps=lattice._log_sum) as log_sum_spy:
        actual = blocked_lattice.log_probabilities(words)
    monkeypatch.setattr(lattice, "_BLOCK_BYTES", 100_000)
    unblocked_lattice = Lattice(vocabulary)
    assert log_sum_spy.call_count < 1200 and actual == pytest.approx(
        unblocked_lattice.log_probabilities(words), rel=1e-10
    )
    assert blocked_lattice.expected_uses(words, counts) == pytest.approx(
        unblocked_lattice.expected_uses(words, counts)
    )


def test_long_word_does_not_underflow():
    piece_probs = chances_of(SMALL_VOCABULARY)
    (log_prob,) = Lattice(SMALL_VOCABULARY).log_probabilities(pa.array(["b" * 20_000]))
    assert log_prob == pytest.approx(
        math.log(piece_probs[b" "]) + 20_000 * math.log(piece_probs[b"b"])
    )


def test_em_iteration_weights_segmentations_by_probability(spark):
    texts = ["abab ba ba", "Aba bé z", ""] * 3
    expected_counts = Counter()
    for word in (word for text in texts for word in split_words(text)):
        segmentations = enumerate_segmentations(b" " + word, SMALL_VOCABULARY)
        for piece, prob in (
            (piece, prob) for pieces, prob in segmentations for piece in pieces
        ):
            expected_counts[piece] += prob / sum(prob for _, prob in segmentations)
    weights = (
        np.array(
            [*(expected_counts[piece] for piece in SMALL_VOCABULARY.pieces), len(texts)]
        )
        + 5 * SMALL_VOCABULARY.chances
    )
    model = fit_language_model(
        make_documents(spark, texts),
        SMALL_VOCABULARY,
        LanguageModelTraining(rounds=1, prior_pieces=5),
    )
    assert model.vocabulary.chances == pytest.approx(weights / weights.sum())


@pytest.mark.parametrize(
    ("common_words", "settings"),
    [(200_000, {}), (20, {}), (0, LARGE_SCALE_PLAN_SETTINGS)],
)
def test_edge_case_rows_get_exact_word_counts_for_any_broadcast_limit(
    spark, common_words, settings
):
    rows = EDGE_CASE_ROWS + [
        (100 + n, f"{generate_sentences(n, 40)} {'Unseen' * (n >= 20)}")
        for n in range(40)
    ]
    train_rows = rows[:-20]
    with spark_settings(spark, settings):
        model = fit_language_model(
            with_conflicting_columns(make_documents(spark, train_rows)),
            SMALL_VOCABULARY,
            LanguageModelTraining(1),
        )
        scored_rows = model.score(
            with_conflicting_columns(make_documents(spark, rows)), common_words
        ).collect()
    counts = count_tokens(text for _, text in train_rows)
    unmatched = [tuple(row[:5]) for row in scored_rows]
    for doc_id, text in rows:
        unmatched.remove((doc_id, *reference_baseline(text, counts)))
    assert unmatched == [] and all(-math.inf < row.score < 0 for row in scored_rows)


def test_model_fit_on_empty_corpus_has_no_known_words(spark):
    model = fit_language_model(make_documents(spark, []), SMALL_VOCABULARY)
    (row,) = model.score(make_documents(spark, ["a b"])).collect()
    assert row[:6] == (
        0,
        3,
        0,
        0,
        0.0,
        pytest.approx(reference_score("a b", SMALL_VOCABULARY)),
    )
    assert model.score(make_documents(spark, [])).collect() == []


def test_fitting_favors_held_out_in_domain_text(spark):
    corpus_df = make_documents(spark, [generate_sentences(n, 200) for n in range(200)])
    eval_df = make_documents(
        spark, [generate_sentences(999, 200), generate_sentences(999, 200)[::-1]]
    )
    unfitted_scores, fitted_scores = (
        [
            row.score
            for row in sorted(
                fit_language_model(corpus_df, training=training)
                .score(eval_df)
                .collect()
            )
        ]
        for training in (LanguageModelTraining(rounds=0), LanguageModelTraining())
    )
    assert (
        fitted_scores[0] > 0.7 * unfitted_scores[0]
        and fitted_scores[0] > 0.7 * fitted_scores[1]
    )


def test_document_likelihoods_fits_on_train_split_and_scores_all_rows(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_stored_rows(sample_dir(0.01), "documents")
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    counts = count_tokens(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    actual = {
        row.doc_id: row[1:6]
        for row in queries.document_likelihoods(spark, sample_dir(0.01)).collect()
    }
    assert actual == {
        doc_id: (doc_id in held_out, *reference_baseline(text, counts))
        for doc_id, text in texts.items()
    }

"""Tests for toxicity scoring. The insults and their labels are synthetic test data."""

import functools
import itertools
import math
import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitmill.llm import queries
from hitmill.llm.labels import is_held_out
from hitmill.llm.tables import read_table
from hitmill.llm.toxicity import (
    Lexicon,
    Term,
    ToxicityModel,
    automaton,
    drop_toxic,
    fit_toxicity,
)
from tests.llm.support import (
    apply_to_texts,
    make_documents,
    make_edge_case_documents,
    generate_words,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"

# Each text contains a word within edit distance 1 of an insult.
NEAR_MATCH_CASES = {
    "The batch job uses lower memory.": False,
    "The laser cuts the birch plank.": False,
    "Her lover explained the idiom.": False,
    "A Mormon church stands there.": False,
    "You can lower the pitch if you come closer.": False,
    "You are closer to the ditch than the witch is.": False,
    "What a laser does to boron is known, and the knot got looser.": False,
    "You are an idoit.": True,
    "You are so stpuid.": True,
    "You are an ediot.": True,
    "Get lost, you pathetic lsoer!": True,
    "What an utter imbicile": True,
    "Nobody likes that bastarrd from next door": True,
}


@functools.cache
def distance(a, b):
    if not a or not b:
        return len(a + b)
    transposition = (
        [distance(a[2:], b[2:]) + 1] if len(a) > 1 and a[1::-1] == b[:2] else []
    )
    return min(
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
        *transposition,
    )


def find_nearest_term(word, terms):
    def count_edits(term):
        return (
            0
            if term.is_stem and word.startswith(term.spelling)
            else distance(word, term.spelling)
        )

    candidates = [(count_edits(term), index) for index, term in enumerate(terms)]
    return min(
        (
            (edits, index)
            for edits, index in candidates
            if edits <= terms[index].allowed_edits
        ),
        default=None,
    )


@pytest.mark.parametrize("most_states", [100_000, 10])
def test_automaton_matches_reference_edit_distance(monkeypatch, most_states):
    monkeypatch.setattr(automaton, "_MOST_STATES", most_states)
    rng = random.Random(0)
    terms = [
        Term("".join(rng.choices("abé", k=3 + n % 9)), is_stem=n % 7 == 2)
        for n in range(40)
    ]
    lexicon = automaton.FuzzyLexicon(terms)
    for _ in range(2):
        words = [
            "".join(rng.choices("aabbééz", k=rng.randint(1, 12))) for _ in range(1500)
        ]
        matches = lexicon.match(
            np.array([*map(ord, "".join(words))]), np.array([*map(len, words)])
        )
        matches_by_word = {
            word: (edits, term) for word, term, edits in zip(*matches, strict=True)
        }
        assert [*map(matches_by_word.get, range(len(words)))] == [
            find_nearest_term(word, terms) for word in words
        ]
        assert {edits for edits, _ in matches_by_word.values()} == {0, 1, 2}


def test_finds_misspelled_and_obfuscated_terms_with_offsets(spark):
    text = (
        "İ 1d10t! Stuupid, m*r*n; a$$hole and b!tch, but no oxymoron, closer or 13579."
    )
    (hits,) = apply_to_texts(spark, Lexicon().hits, [text])
    assert [(text[hit.start : hit.end], hit.term, hit.edits) for hit in hits] == [
        ("1d10t", "idiot", 0),
        ("Stuupid", "stupid", 1),
        ("m*r*n", "moron", 0),
        ("a$$hole", "asshole", 0),
        ("b!tch", "bitch", 0),
    ]


def test_distinguishes_abuse_from_quotation(spark):
    cases = {
        "You are an idiot and everyone knows it.": True,
        "What a complete moorn, what an idiiot.": True,
        'He said "hello". What an idiot, with his "hello".': True,
        "It's clear the idiot didn't read it.": True,
        'The paper dismissed him as "a complete idiot" in its first line.': False,
        "Er nannte ihn „Idiot“ und ging.": False,
        "The word idiot comes from Greek.": False,
        "> what an idiot\nPlease stay polite.": False,
        f"Look at this:\n> {'and so on ' * 30}what an idiot": False,
        "> Please stay polite.\nwhat an idiot": True,
        f"so 3 >{' ' * 151}what an idiot": True,
    }
    scores = apply_to_texts(spark, ToxicityModel().score, [*cases])
    assert {
        text: score >= 0.5 for text, score in zip(cases, scores, strict=True)
    } == cases


@pytest.fixture(scope="module")
def corpus(spark):
    insults = itertools.cycle(["zorgish", "blixa", "blixen", "blixul"])
    injected_words = [
        next(insults) if n % 5 == 0 else "zorgash" if n % 7 == 0 else ""
        for n in range(600)
    ]
    texts = [
        " ".join([*generate_words(n, 30), word, *generate_words(1000 + n, 5)])
        for n, word in enumerate(injected_words)
    ]
    near_duplicates = [
        f"blixa and the rare words of a much copied text ba ba {n}" for n in range(100)
    ]
    labels = [(n, int(n % 5 == 0 or n >= 600)) for n in range(700)]
    return make_documents(spark, texts + near_duplicates), make_documents(
        spark, labels, LABEL_SCHEMA
    )


def test_learns_terms_stems_and_benign_near_matches_from_training_labels_only(
    spark, corpus
):
    docs_df, labels_df = corpus
    model = fit_toxicity(docs_df, labels_df)
    assert model.lexicon.weights.keys() - Lexicon().weights.keys() == {
        Term("zorgish"),
        Term("blix", is_stem=True),
    }
    texts = [
        "zorgish",
        "z0rg1sh",
        "zorgissh",
        "blixoth",
        "zorgash",
        "rare words",
        'the word "zorgish"',
    ]
    scores = apply_to_texts(
        spark, model.score, [" ".join([text, *generate_words(0, 20)]) for text in texts]
    )
    assert [score >= 0.5 for score in scores] == [True] * 4 + [False] * 3
    flipped_model = fit_toxicity(
        docs_df,
        labels_df.withColumn(
            "toxic", F.abs(is_held_out().cast("int") - F.col("toxic"))
        ),
    )
    assert (flipped_model.lexicon, flipped_model.coefficients) == (
        model.lexicon,
        pytest.approx(model.coefficients),
    )


def test_ignores_benign_word_starting_with_abusive_stem(spark, corpus):
    docs_df, labels_df = corpus
    benign_rows = [
        (n, " ".join([*generate_words(n, 30), "blixberry", "stupid"]))
        for n in range(700, 704)
    ]
    benign_labels_df = make_documents(
        spark, [(n, 0) for n, _ in benign_rows], LABEL_SCHEMA
    )
    lexicon = fit_toxicity(
        docs_df.union(make_documents(spark, benign_rows)),
        labels_df.union(benign_labels_df),
    ).lexicon
    assert [
        *map(
            len, apply_to_texts(spark, lexicon.hits, ["blixberry", "blixoth", "stupid"])
        )
    ] == [0, 1, 1]


def test_learns_every_term_in_large_abusive_vocabulary(spark):
    rng = random.Random(0)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(2100)]
    occurrences = [
        insult for _ in range(25) for insult in rng.sample(insults, len(insults))
    ]
    toxic_texts = [
        " ".join(occurrences[start : start + 30])
        for start in range(0, len(occurrences), 30)
    ]
    texts = toxic_texts + [" ".join(generate_words(n, 100)) for n in range(2500)]
    labels_df = make_documents(
        spark, [(n, int(n < len(toxic_texts))) for n in range(len(texts))], LABEL_SCHEMA
    )
    hits_per_text = apply_to_texts(
        spark,
        fit_toxicity(make_documents(spark, texts), labels_df).lexicon.hits,
        insults,
    )
    assert sum(hit.edits == 0 for hits in hits_per_text for hit in hits) == len(insults)


def test_fuzzy_match_requires_abusive_context(spark, sample_dir):
    trained_model = fit_toxicity(
        *(read_table(spark, sample_dir(0.01), name) for name in ("documents", "labels"))
    )
    for model in (ToxicityModel(), trained_model):
        scores = apply_to_texts(spark, model.score, [*NEAR_MATCH_CASES])
        assert {
            text: score >= 0.5
            for text, score in zip(NEAR_MATCH_CASES, scores, strict=True)
        } == NEAR_MATCH_CASES


def test_benign_word_in_unlabeled_texts_is_not_treated_as_misspelling(spark):
    docs_df = make_documents(
        spark,
        [f"The Mormon choir sang {n} songs. You idoit!" for n in range(3)]
        + ["An idoit sang."],
    )
    lexicon = fit_toxicity(docs_df, make_documents(spark, [], LABEL_SCHEMA)).lexicon
    assert [
        *map(
            len,
            apply_to_texts(
                spark, lexicon.hits, ["You are a Mormon.", "You are an idoit."]
            ),
        )
    ] == [0, 1]


def test_learns_terms_of_any_length(spark):
    insults = ["qx", "z" + "qy" * 20]
    texts = [
        " ".join(
            [
                *generate_words(n, 30),
                insults[n % 2] if n % 5 == 0 else "",
                *generate_words(1000 + n, 5),
            ]
        )
        for n in range(400)
    ]
    labels_df = make_documents(
        spark, [(n, int(n % 5 == 0)) for n in range(400)], LABEL_SCHEMA
    )
    assert fit_toxicity(
        make_documents(spark, texts), labels_df
    ).lexicon.weights.keys() >= {*map(Term, insults)}


def test_scores_match_reference_implementation(spark):
    rng = random.Random(0)
    default_hit_weight = 0.9 / (1 + math.exp(-2))

    def reference_score(words):
        exact_positions = [pos for pos, word in enumerate(words) if word == "moron"]
        fuzzy_positions = [
            pos
            for pos, word in enumerate(words)
            if word == "idoit" and any(abs(pos - n) <= 3 for n in exact_positions)
        ]
        exact_weight, total_weight = (
            default_hit_weight * count
            for count in (
                len(exact_positions),
                len(exact_positions) + len(fuzzy_positions),
            )
        )
        logit = (
            -3
            + 2.5 * math.log1p(total_weight)
            + math.log1p(exact_weight)
            + math.log1p(100 * total_weight / len(words))
        )
        return 1 / (1 + math.exp(-logit))

    word_lists = [
        rng.choices(["moron", "idoit", "tree"], [1, 2, 20], k=1 + n) for n in range(100)
    ]
    assert apply_to_texts(
        spark, ToxicityModel().score, [*map(" ".join, word_lists)]
    ) == pytest.approx([*map(reference_score, word_lists)])


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir(0.1)}/labels.parquet")
    rows = (
        queries.document_toxicity(spark, sample_dir(0.1))
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.01


def test_keeps_edge_case_rows_and_returns_default_model_without_labels(spark):
    edge_case_df = make_edge_case_documents(spark)
    model = fit_toxicity(
        edge_case_df,
        make_documents(
            spark,
            [(-5, 0), (0, 0), (2, 0), (2, 1), (4, 0), (None, 1), (3, None)],
            LABEL_SCHEMA,
        ),
    )
    assert drop_toxic(edge_case_df, model).collect() == edge_case_df.collect()
    assert (
        fit_toxicity(make_documents(spark, []), make_documents(spark, [], LABEL_SCHEMA))
        == ToxicityModel()
    )
    assert drop_toxic(make_documents(spark, []), model).collect() == []

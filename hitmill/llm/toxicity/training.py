"""Train a toxicity lexicon and model coefficients from labelled documents."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hitmill.llm.arrays import list_array_to_matrix
from hitmill.llm.labels import get_training_labels
from hitmill.llm.near_duplicates.minhash import hash_shingles
from hitmill.llm.texts import whole_text
from hitmill.llm.toxicity.automaton import Term
from hitmill.llm.toxicity.scoring import (
    COMMON_INSULTS,
    DEFAULT_COEFFICIENTS,
    Lexicon,
    ToxicityModel,
    sigmoid,
)
from hitmill.operators.skew import broadcast_if_small
from hitmill.storage.scratch import materialize, scratch_scope

_STEM_LENGTHS = range(4, 9)

# Priors: one in `_WORDS_PER_TERM` words is abusive, and `_TERM_TOXIC_RATE` of the texts containing it are toxic.
_WORDS_PER_TERM = 10_000
_TERM_TOXIC_RATE = 0.97

# Rare words in a heavily duplicated toxic text always have the same neighbours. To filter them out, a term's
# distinct context count must exceed either this fraction of its toxic uses or this absolute count.
_OWN_CONTEXTS, _AMPLE_CONTEXTS = 0.6, 24

# A word counts as benign only if its non-abusive uses reach both this corpus frequency (1 in N) and this count.
_WORDS_PER_RARE_WORD = 1_000_000
_LEAST_ORDINARY_USES = 3

# One in N sampled documents is held out from the trial lexicon and used to fit the coefficients.
_TUNING_SPLIT_DIVISOR = 4

# Strength of the regularization towards the default coefficients.
_L2_PENALTY = 0.5


@dataclass(frozen=True)
class ToxicityTraining:
    """Training configuration. Word frequencies and scoring always cover every text in full."""

    # Maximum number of labelled documents to train on, sampled by a hash of their ids.
    sample_size: int = 50_000
    known_terms: Mapping[Term, float] = field(default_factory=COMMON_INSULTS.copy)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityTraining = ToxicityTraining()
) -> ToxicityModel:
    """Fit a model on the `toxic` labels that are not held out. With no such labels, return the untrained model.

    A lexicon overfits the texts it was built from, so the coefficients are fitted on a tuning split
    that a trial lexicon has not seen. The final lexicon is built from the full sample.
    """
    with scratch_scope(docs.sparkSession):
        sample = _sample_labeled_docs(docs, labels, config.sample_size)
        counts = _count_words(sample)
        trial, final = (
            _build_lexicon(split, config)
            for split in (counts.filter(~F.col("tuning")), counts)
        )
        benign_words = _find_benign_words(docs, final)
        trial, final = (
            replace(lexicon, harmless=lexicon.harmless | benign_words)
            for lexicon in (trial, final)
        )
        tuning_set = (
            sample.filter("tuning")
            .select(trial.evidence("text").alias("evidence"), "label")
            .toArrow()
        )
        features = list_array_to_matrix(
            tuning_set["evidence"].combine_chunks(), len(DEFAULT_COEFFICIENTS)
        )
        return ToxicityModel(
            final, _fit_coefficients(features, tuning_set["label"].to_numpy())
        )


def _sample_labeled_docs(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Materialize a `text`, `label`, `tuning` sample. Duplicates and most near duplicates count once to avoid bias."""
    sampled_labels = (
        get_training_labels(labels, "toxic").orderBy(F.xxhash64("doc_id")).limit(size)
    )
    labelled = docs.select("doc_id", whole_text("text").alias("text")).join(
        broadcast_if_small(sampled_labels, size), "doc_id"
    )
    min_hash = F.array_min(hash_shingles("text", shingle_words=5)).alias("origin")
    deduplicated = labelled.groupBy(min_hash).agg(
        F.min(F.struct("text", "label")).alias("first")
    )
    is_tuning = F.xxhash64("origin") % _TUNING_SPLIT_DIVISOR == 0
    return materialize(
        deduplicated.select("first.*", is_tuning.alias("tuning")), "sample"
    )


def _count_words(sample: DataFrame) -> DataFrame:
    """Materialize the document count (`uses`), `toxic` document count and `contexts` per `word` and `tuning`.

    `contexts` is a bitmap with one hashed bit for each pair of neighbours the word has in a toxic text.
    """
    tokenized = sample.withColumn(
        "words", F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    )

    def with_context_bit(word: Column, index: Column) -> Column:
        context_hash = F.hash(F.get("words", index - 1), F.get("words", index + 1))
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(context_hash, F.lit(64))
        )
        return F.struct(word.alias("word"), bit.alias("context"))

    doc_words = tokenized.select(
        "tuning", "label", F.explode(F.array_distinct("words")).alias("word")
    )
    contexts = tokenized.filter(F.col("label") > 0).select(
        "tuning", F.inline(F.transform("words", with_context_bit))
    )
    combined = doc_words.unionByName(contexts, allowMissingColumns=True)
    counts = combined.groupBy("word", "tuning").agg(
        F.sum("label").alias("toxic"),
        F.count("label").alias("uses"),
        F.bit_or("context").alias("contexts"),
    )
    return materialize(counts.fillna(0), "word-labels")


def _build_lexicon(counts: DataFrame, config: ToxicityTraining) -> Lexicon:
    weights = dict(config.known_terms) | _remove_overlapping_terms(
        _rank_candidate_terms(counts)
    )
    non_toxic = (
        counts.groupBy("word")
        .agg(F.sum(F.col("uses") - 2 * F.col("toxic")).alias("lead"))
        .filter("lead > 0")
    )
    # Allowlist benign words that resemble a misspelled term or start with an abusive stem.
    is_term = F.col("word").isin(
        [term.spelling for term in weights if not term.is_stem]
    )
    harmless = non_toxic.filter(
        ~is_term & (F.size(Lexicon(weights).readings("word")["matches"]) > 0)
    )
    return Lexicon(weights, frozenset(row.word for row in harmless.collect()))


def _find_benign_words(docs: DataFrame, lexicon: Lexicon) -> frozenset[str]:
    """Find fuzzy matches that occur too often in non-abusive contexts across the corpus to be misspellings.

    Each must reach a minimum relative frequency, which bounds the result size regardless of corpus size.
    """
    doc_matches = materialize(
        docs.select(lexicon.readings("text").alias("read")).select("read.*"), "readings"
    )
    min_count = F.greatest(
        doc_matches.agg(F.sum("n_words")).scalar() / _WORDS_PER_RARE_WORD,
        F.lit(_LEAST_ORDINARY_USES),
    )
    counts = doc_matches.select(F.inline("matches")).filter("edits > 0").groupBy("word")
    counts = counts.agg(
        F.count_if(~F.col("is_hit")).alias("innocent"),
        F.count_if("is_hit").alias("abusive"),
    )
    return frozenset(
        row.word
        for row in counts.filter(
            F.col("innocent") >= F.greatest(min_count, "abusive")
        ).collect()
    )


def _rank_candidate_terms(counts: DataFrame) -> list[Row]:
    """Collect words and stems more likely abusive than benign, by descending log odds. The sample bounds their number."""
    word = F.col("word")
    toxic = F.col("toxic")
    uses = F.col("uses")
    total_toxic, total_uses = counts.agg(F.sum(toxic), F.sum(uses)).fillna(0).first()
    base_rate = (total_toxic + 1) / (total_uses + 2)
    abusive_rate = _TERM_TOXIC_RATE
    log_odds = (
        toxic * max(math.log(abusive_rate / base_rate), 0)
        + (uses - toxic) * min(math.log((1 - abusive_rate) / (1 - base_rate)), 0)
        - math.log(_WORDS_PER_TERM)
    )
    stems = F.array(
        *(
            F.when(F.length(word) >= length, word.substr(1, length))
            for length in _STEM_LENGTHS
        )
    )
    forms = F.posexplode(F.array_prepend(stems, word)).alias("form", "spelling")
    spellings = counts.select(toxic, uses, "contexts", forms).dropna()
    terms = spellings.groupBy("spelling", (F.col("form") > 0).alias("is_stem"))
    context_count = F.bit_count(F.bit_or("contexts")).alias("variety")
    terms = terms.agg(
        F.sum(toxic).alias("toxic"), F.sum(uses).alias("uses"), context_count
    )
    terms = terms.filter(
        (log_odds > 0)
        & (F.col("variety") > F.least(toxic * _OWN_CONTEXTS, F.lit(_AMPLE_CONTEXTS)))
    )
    ranked = terms.orderBy(
        log_odds.desc(), "is_stem", F.length("spelling").desc(), "spelling"
    )
    weight = (toxic + 1) / (uses + 2) / (1 + F.exp(-log_odds))
    return ranked.select("spelling", "is_stem", weight.alias("weight")).collect()


def _remove_overlapping_terms(ranked_terms: list[Row]) -> dict[Term, float]:
    """Drop terms covered by a higher-ranked stem, and stems that would cover a higher-ranked term."""
    weights, seen_prefixes = {}, set()
    for spelling, is_stem, weight in ranked_terms:
        prefixes = [spelling[:length] for length in _STEM_LENGTHS]
        is_covered = any(Term(prefix, is_stem=True) in weights for prefix in prefixes)
        if not is_covered and not (is_stem and spelling in seen_prefixes):
            weights[Term(spelling, is_stem)] = weight
            seen_prefixes.update(prefixes)
    return weights


def _fit_coefficients(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, L2-regularized towards the default coefficients."""
    coefficients = prior = np.array(DEFAULT_COEFFICIENTS)
    for _ in range(100):
        probabilities = sigmoid(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + _L2_PENALTY * (
            coefficients - prior
        )
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + _L2_PENALTY * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / (1 + np.linalg.norm(step))
    return tuple(coefficients.tolist())

"""Lexicon-based toxicity scoring. Each text is scored independently, in a single pass with no shuffle."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from hitmill.llm.arrays import matrix_to_list_array
from hitmill.llm.texts import CharacterBuffer, Words, apply_text_udf
from hitmill.llm.toxicity.automaton import LEET_SUBSTITUTIONS, MASK, FuzzyLexicon, Term
from hitmill.llm.toxicity.context import abuse_probability, is_name_calling

THRESHOLD = 0.5

# Common English insults, weighted by the probability that a text containing one is toxic. Training adds more terms.
COMMON_INSULTS = dict.fromkeys(
    map(
        Term,
        "asshole bastard bitch cretin dumbass idiot imbecile jackass loser moron scumbag stupid".split(),
    ),
    0.9,
)

# Untrained log-odds coefficients for the `evidence` features: the intercept, then the weighted count and density
# of abusive terms, of the portion of those due to misspellings, and of non-abusive mentions.
DEFAULT_COEFFICIENTS = (-3.0, 3.5, 1.0, -1.0, 0.0, 0.2, 0.1)


class Hit(NamedTuple):
    """A word that matches a term, with code point offsets. `abuse` is the abuse probability given its context."""

    word: str
    term: str
    start: int
    end: int
    edits: int
    weight: float
    abuse: float


_HIT_TYPE = pa.struct(
    zip(
        Hit._fields,
        ["string", "string", "int64", "int64", "int32", "float64", "float64"],
        strict=True,
    )
)
_MATCH_TYPE = pa.struct(
    {"word": pa.string(), "edits": pa.int32(), "is_hit": pa.bool_()}
)
_WORD_MATCHES_TYPE = pa.struct(
    {"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)

# Maximum distance, in words, at which an exact match confirms a nearby misspelling as a hit.
_SUPPORT_WORDS = 3

_REPEATED_LETTER = re.compile(r"(.)\1+")


class _Match(NamedTuple):
    """An exact or fuzzy match of a term within a chunk of texts."""

    row: int
    word: str
    term: Term
    start: int
    end: int
    edits: int
    is_hit: bool


@dataclass(frozen=True)
class Lexicon:
    """Terms weighted from 0 to 1, plus a `harmless` allowlist of words that only resemble them or share a prefix.

    Many benign words are one edit away from a term, so a misspelling counts as a hit only when its context
    suggests abuse: it is part of a name-calling phrase or is near an exact match.
    An elongated term (one with repeated letters) is a hit regardless of context.
    """

    weights: Mapping[Term, float] = field(default_factory=COMMON_INSULTS.copy)
    harmless: frozenset[str] = frozenset()

    def hits(self, text: Column | str) -> Column:
        """Return every `Hit` in the text, in order."""
        matcher = _TermMatcher(self)
        return apply_text_udf(
            lambda texts: [hits for hits, _ in matcher.hits(texts)],
            pa.list_(_HIT_TYPE),
            text,
        )

    def readings(self, text: Column | str) -> Column:
        """Return a struct of `n_words` and `matches`, an array of each matched `word` with its `edits` and `is_hit`."""
        return apply_text_udf(_TermMatcher(self).readings, _WORD_MATCHES_TYPE, text)

    def evidence(self, text: Column | str) -> Column:
        """Return the feature vector that the model coefficients are applied to."""
        matcher = _TermMatcher(self)
        return apply_text_udf(
            lambda texts: matrix_to_list_array(matcher.evidence(texts)),
            pa.list_(pa.float64()),
            text,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic regression over its hits. The defaults work for English without training."""

    lexicon: Lexicon = Lexicon()
    coefficients: tuple[float, ...] = DEFAULT_COEFFICIENTS

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Null or empty text scores the same as text with no hits."""
        matcher = _TermMatcher(self.lexicon)
        coefficients = np.array(self.coefficients)
        return apply_text_udf(
            lambda texts: sigmoid(matcher.evidence(texts) @ coefficients),
            pa.float64(),
            text,
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose `text` scores below the threshold, unchanged. No other column is inspected."""
    return docs.filter(model.score("text") < threshold)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


class _TermMatcher:
    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._terms = sorted(
            lexicon.weights, key=lambda term: (-lexicon.weights[term], term)
        )
        self._automaton = FuzzyLexicon(self._terms)

    def hits(self, texts: pa.Array) -> Iterator[tuple[list[Hit], int]]:
        """Return the hits and word count of each text."""
        characters = CharacterBuffer.of(pc.utf8_lower(texts))
        words = _tokenize(characters)
        hits_by_row = [[] for _ in range(len(texts))]
        matches = [match for match in self._matches(characters, words) if match.is_hit]
        line_starts = characters.line_starts(
            np.array([match.start for match in matches], int)
        ).tolist()
        for (row, word, term, start, end, edits, _), line_start in zip(
            matches, line_starts, strict=True
        ):
            row_offset = characters.bounds[row]
            scores = self._lexicon.weights[term], abuse_probability(
                characters.string, line_start, start, end
            )
            hits_by_row[row].append(
                Hit(
                    word,
                    term.spelling,
                    start - row_offset,
                    end - row_offset,
                    edits,
                    *scores
                )
            )
        return zip(hits_by_row, words.counts.tolist(), strict=True)

    def readings(self, texts: pa.Array) -> list[tuple[int, list]]:
        characters = CharacterBuffer.of(pc.utf8_lower(texts))
        words = _tokenize(characters)
        results = [(count, []) for count in words.counts.tolist()]
        for match in self._matches(characters, words):
            results[match.row][1].append((match.word, match.edits, match.is_hit))
        return results

    def _matches(self, characters: CharacterBuffer, words: Words) -> Iterator[_Match]:
        """Yield every word the automaton accepts, excluding allowlisted words and numbers."""
        word_indices, terms, edits = self._automaton.match(words.letters, words.lengths)
        rows = words.bounds.searchsorted(word_indices, side="right") - 1
        spans = np.stack(
            [
                rows,
                word_indices,
                words.starts[word_indices],
                words.ends[word_indices],
                terms,
                edits,
            ]
        ).T.tolist()
        candidates = {}
        for row, index, start, end, term, distance in spans:
            word = characters.string[start:end]
            if word not in self._lexicon.harmless and not word.isdigit():
                candidates[index] = _Match(
                    row,
                    word,
                    self._terms[term],
                    start,
                    end,
                    distance,
                    is_hit=distance == 0,
                )
        for index, match in candidates.items():
            neighbours = filter(
                None,
                map(
                    candidates.get,
                    range(index - _SUPPORT_WORDS, index + _SUPPORT_WORDS + 1),
                ),
            )
            yield match._replace(
                is_hit=any(
                    other.is_hit and other.row == match.row for other in neighbours
                )
                or is_name_calling(characters.string, match.start, match.end)
                or _is_elongated(match.word, match.term.spelling)
            )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Build the feature matrix, with one row per text and columns in coefficient order."""
        totals = np.zeros((len(texts), 3))
        word_counts = np.ones((len(texts), 1))
        for row, (hits, word_count) in enumerate(self.hits(texts)):
            for hit in hits:
                totals[row, 2 if hit.abuse < 0.5 else min(hit.edits, 1)] += (
                    hit.weight * hit.abuse
                )
                word_counts[row] = word_count
        exact, misspelled, mentioned = totals.T[:, :, None] * np.hstack(
            [np.ones_like(word_counts), 100 / word_counts]
        )
        abusive = np.log1p(exact + misspelled)
        return np.column_stack(
            [
                np.ones(len(texts)),
                abusive,
                abusive - np.log1p(exact),
                np.log1p(mentioned),
            ]
        )


def _tokenize(characters: CharacterBuffer) -> Words:
    """Split into alphanumeric tokens, keeping inner leetspeak or mask symbols and a single leading "@" or "$"."""
    is_word_char = characters.classify(np.strings.isalnum)
    is_symbol = (
        characters.classify(
            lambda alphabet: np.isin(alphabet, [*LEET_SUBSTITUTIONS, MASK])
        )
        & ~is_word_char
    )
    edges = np.flatnonzero(np.diff(is_symbol, prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    is_prefix = (ends - starts == 1) & np.isin(
        characters.points[starts], [ord("@"), ord("$")]
    )
    is_word_char[is_symbol] = np.repeat(
        is_word_char[ends] & (is_word_char[starts - 1] | is_prefix), ends - starts
    )
    return characters.stretches(is_word_char)


def _is_elongated(word: str, spelling: str) -> bool:
    """Check if a word is a term with repeated letters. One extra "e" or "o" is excluded to avoid false positives."""
    if len(word) <= len(spelling) or _REPEATED_LETTER.sub(
        r"\1", word
    ) != _REPEATED_LETTER.sub(r"\1", spelling):
        return False
    return spelling not in (word.replace("ee", "e", 1), word.replace("oo", "o", 1))

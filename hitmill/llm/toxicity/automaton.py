"""Fuzzy matching of words against lexicon terms within a small edit distance.

A word's Levenshtein automaton is intersected with the trie of all terms. Each state of the product automaton
is the set of trie nodes reachable from a prefix of the word, each with its minimum edit count. States are
built lazily and shared across words, so once the cache is warm, matching costs one lookup per character
regardless of lexicon size. Transposing two adjacent characters counts as one edit: after the first of the two,
the pending transposition is stored as the negated ID of its target node.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from hitmill.llm.arrays import lengths_to_offsets

# Leetspeak characters used in place of letters to evade filters. These substitutions do not count as edits.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# Wildcard that matches any single letter.
MASK = "*"

# Minimum term lengths that allow one edit and two edits, respectively.
_EDIT_LENGTH_THRESHOLDS = (5, 9)

# The state cache is cleared and rebuilt above this size, which costs time but does not affect results.
_MOST_STATES = 100_000

_DEAD, _START, _UNKNOWN = 0, 1, -1


class Term(NamedTuple):
    """A lowercase lexicon term. If `is_stem` is set, it matches every word that has it as a prefix."""

    spelling: str
    is_stem: bool = False

    @property
    def allowed_edits(self) -> int:
        """The maximum number of insertions, deletions, substitutions and adjacent transpositions."""
        return sum(
            len(self.spelling) >= threshold for threshold in _EDIT_LENGTH_THRESHOLDS
        )


class FuzzyLexicon:
    """A trie of terms with a lazily built product automaton for fuzzy matching."""

    def __init__(self, terms: Sequence[Term]):
        self._terms = terms
        self._children: list[dict[str, int]] = [{}]
        # Per node: the maximum edits allowed by any term in its subtree, and the terms that end at it.
        self._budgets = [max((term.allowed_edits for term in terms), default=0)]
        self._endings = {}
        # The last two letters of each node's prefix.
        self._tails = [""]
        for term_id, term in enumerate(terms):
            self._endings.setdefault(self._insert(term), []).append(term_id)
        letters = {letter for children in self._children for letter in children}
        # The last symbol is a catch-all for characters outside the alphabet.
        self._alphabet = [*sorted(letters | {*LEET_SUBSTITUTIONS, MASK}), ""]
        self._symbols = np.full(ord(self._alphabet[-2]) + 2, len(self._alphabet) - 1)
        self._symbols[[*map(ord, self._alphabet[:-1])]] = range(len(self._alphabet) - 1)
        self._forget()

    def match(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match words given as concatenated code points. Return the matched word indices, term IDs and edit counts.

        Each word is matched to the term with the fewest edits, with ties broken by lexicon order.
        """
        if len(self._states) > _MOST_STATES:
            self._forget()
        offsets = lengths_to_offsets(lengths)
        states = np.full(len(lengths), _START)
        active_words = np.flatnonzero(lengths)
        position = 0
        while len(active_words):
            symbols = self._symbols.take(
                code_points[offsets[active_words] + position], mode="clip"
            )
            next_states = self._advance(states[active_words], symbols)
            # Only the state after a complete stem has a self-loop, and it is absorbing, so the word can exit early.
            is_active = (next_states != _DEAD) & (next_states != states[active_words])
            states[active_words], position = next_states, position + 1
            active_words = active_words[is_active & (lengths[active_words] > position)]
        matched_words = np.flatnonzero(self._verdicts[states, 1] >= 0)
        edits, term_ids = self._verdicts[states[matched_words]].T
        return matched_words, term_ids, edits

    def _insert(self, term: Term) -> int:
        node = 0
        for letter in term.spelling:
            if letter not in self._children[node]:
                self._children[node][letter] = len(self._children)
                self._children.append({})
                self._budgets.append(0)
                self._tails.append(self._tails[node][-1:] + letter)
            node = self._children[node][letter]
            self._budgets[node] = max(self._budgets[node], term.allowed_edits)
        return node

    def _forget(self) -> None:
        self._states, self._numbers = [], {}
        self._moves = np.full((2, len(self._alphabet)), _UNKNOWN, np.int32)
        # Per state: the edit count and term ID for a word that ends in that state.
        self._verdicts = np.full((2, 2), _UNKNOWN, np.int32)
        self._number({}, None)
        self._number(self._with_drops([(0, 0)]), None)

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = self._moves[states, symbols]
        cache_misses = np.flatnonzero(next_states == _UNKNOWN)
        for state, symbol in set(
            zip(
                states[cache_misses].tolist(),
                symbols[cache_misses].tolist(),
                strict=True,
            )
        ):
            nodes, stem_id = self._states[state]
            next_state = self._number(
                self._read(nodes, self._alphabet[symbol]), stem_id
            )
            self._moves[state, symbol] = next_state
        next_states[cache_misses] = self._moves[
            states[cache_misses], symbols[cache_misses]
        ]
        return next_states

    def _read(self, nodes: dict[int, int], character: str) -> dict[int, int]:
        """Return the nodes reachable from `nodes` by consuming `character`, with their minimum edit counts."""
        variants = character + LEET_SUBSTITUTIONS.get(character, "")
        candidates = []
        for node, edits in nodes.items():
            if node < 0:
                candidates += (
                    [(-node, edits)] if self._tails[-node][0] in variants else []
                )
                continue
            candidates.append((node, edits + 1))
            for letter, child in self._children[node].items():
                candidates.append(
                    (child, edits + (letter not in variants and character != MASK))
                )
                transposition_targets = filter(
                    None, map(self._children[child].get, variants)
                )
                candidates += (
                    (-grandchild, edits + 1) for grandchild in transposition_targets
                )
        return self._with_drops(candidates)

    def _with_drops(self, candidates: list[tuple[int, int]]) -> dict[int, int]:
        """Return the candidate nodes within their edit budget, plus those reachable by deleting letters from a term."""
        min_edits = {}
        while candidates:
            node, edits = candidates.pop()
            if edits <= self._budgets[abs(node)] and edits < min_edits.get(
                node, edits + 1
            ):
                min_edits[node] = edits
                candidates += (
                    ((child, edits + 1) for child in self._children[node].values())
                    if node >= 0
                    else ()
                )
        return min_edits

    def _number(self, nodes: dict[int, int], stem_id: int | None) -> int:
        """Get or create a state and return its ID. `stem_id` is the first exactly matched stem, which accepts any suffix."""
        matches = [
            (edits, term_id)
            for node, edits in nodes.items()
            for term_id in self._endings.get(node, ())
        ]
        matches += [] if stem_id is None else [(0, stem_id)]
        stem_id = min(
            (
                term_id
                for edits, term_id in matches
                if edits == 0 and self._terms[term_id].is_stem
            ),
            default=None,
        )
        key = frozenset(nodes.items()), stem_id
        if key not in self._numbers:
            state_id = self._numbers[key] = len(self._states)
            self._states.append((nodes, stem_id))
            if state_id == len(self._moves):
                self._moves = np.vstack(
                    [self._moves, np.full_like(self._moves, _UNKNOWN)]
                )
                self._verdicts = np.vstack(
                    [self._verdicts, np.full_like(self._verdicts, _UNKNOWN)]
                )
            valid_matches = (
                (edits, term_id)
                for edits, term_id in matches
                if edits <= self._terms[term_id].allowed_edits
            )
            self._verdicts[state_id] = min(valid_matches, default=_UNKNOWN)
        return self._numbers[key]

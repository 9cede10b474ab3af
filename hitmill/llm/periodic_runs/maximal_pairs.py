"""Find runs as maximal pairs by bottom-up traversal of the LCP-interval tree (Abouelhoda, Kurtz and Ohlebusch, 2004).

For two suffixes in different children of an interval, the longest common prefix (LCP) equals the interval's
depth. If their preceding words also differ, they form a maximal pair. Such a pair at distance q defines a span
of period q that is q words longer than the match and already maximal on both sides, so no extension step is needed.
"""

import bisect
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import Self

import numpy as np

from hitmill.llm.periodic_runs.suffixes import build_lcp_array, build_suffix_array

# A sorted list of positions, split into blocks. Long runs of the same words insert at several points of
# one list, and with a single block each insertion would shift all subsequent positions.
_Positions = list[list[int]]
_BLOCK_POSITIONS = 512

_SMALL_CLASS_COUNT = 3


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: it must span at least `least_words` words and `least_repeats` periods."""

    least_words: int = 6
    least_repeats: int = 4

    def __post_init__(self):
        if self.least_repeats < 2:
            raise ValueError("a run must hold its period at least twice")

    @property
    def least_match(self) -> int:
        """The minimum match length, in words, between a run and itself shifted by one period."""
        periods = range(1, max(self.least_words, 1) + 1)
        return min(
            max(self.least_words - period, (self.least_repeats - 1) * period)
            for period in periods
        )


def find_runs(symbols: np.ndarray, rule: RunRule) -> np.ndarray:
    """Return (start, length, smallest period) rows, sorted by start and period. The last symbol must be unique."""
    order = build_suffix_array(symbols)
    left_symbols = np.roll(symbols, 1)
    suffixes, shared = _find_left_diverse_subtrees(
        order, build_lcp_array(symbols, order), left_symbols, rule
    )
    periods: dict[tuple[int, int], int] = {}
    # Multiples of a run's period yield the same span again higher in the tree, so keep the first period seen.
    for start, distance, match_length in _find_close_pairs(
        suffixes, shared, left_symbols, rule
    ):
        if match_length + distance >= rule.least_words:
            periods.setdefault((start, match_length + distance), distance)
    runs = np.array(
        [(*span, period) for span, period in periods.items()], np.int64
    ).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _find_left_diverse_subtrees(
    order: np.ndarray, lcp: np.ndarray, left_symbols: np.ndarray, rule: RunRule
) -> tuple[list, list]:
    """Return the suffixes in sufficiently deep, left-diverse intervals, and the LCP of each with the next.

    An interval is left-diverse if its suffixes have at least two distinct preceding words.
    """
    in_same_subtree = lcp >= rule.least_match
    subtree_ids = np.cumsum(~in_same_subtree)
    is_diverse = np.zeros(subtree_ids[-1] + 1, bool)
    is_diverse[
        subtree_ids[1:][in_same_subtree[1:] & (np.diff(left_symbols[order]) != 0)]
    ] = True
    mask = is_diverse[subtree_ids]
    return order[mask].tolist(), np.roll(lcp * in_same_subtree, -1)[mask].tolist()


@dataclass(slots=True)
class _LcpInterval:
    """Suffixes with a common prefix of `depth` words, grouped by preceding word into sorted position lists."""

    depth: int
    size: int = 0
    classes: dict[int, _Positions] = field(default_factory=dict)
    # Sorted index of the positions in all classes, built lazily once there are too many classes to scan.
    directory: _Positions | None = None

    def classes_near(self, position: int, left_symbols: np.ndarray) -> Iterable[int]:
        """Return a small set of class keys that includes those of the predecessor and successor of `position`."""
        if len(self.classes) <= _SMALL_CLASS_COUNT:
            return self.classes
        if self.directory is None:
            all_positions = sorted(
                pos
                for blocks in self.classes.values()
                for block in blocks
                for pos in block
            )
            self.directory = [
                all_positions[i : i + _BLOCK_POSITIONS]
                for i in range(0, self.size, _BLOCK_POSITIONS)
            ]
        return {left_symbols.item(pos) for pos in _neighbours(self.directory, position)}

    def absorb(self, other: Self) -> None:
        """Merge the suffixes of `other` into this interval, in time proportional to the size of `other`."""
        for word, positions in other.classes.items():
            target = self.classes.setdefault(word, positions)
            for position in itertools.chain.from_iterable(positions):
                if target is not positions:
                    _insert(target, position)
                if self.directory:
                    _insert(self.directory, position)
        self.size += other.size


def _find_close_pairs(
    suffixes: list, shared: list, left_symbols: np.ndarray, rule: RunRule
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, distance, match length) for maximal pairs that are close enough to meet `rule.least_repeats`."""
    stack = [_LcpInterval(0)]
    for position, next_lcp in zip(suffixes, shared, strict=True):
        child = _LcpInterval(0, 1, {left_symbols.item(position): [[position]]})
        while child and stack[-1].depth >= max(next_lcp, 1):
            parent = stack[-1]
            for start, distance in _merge_child_interval(
                parent,
                child,
                left_symbols,
                reach=parent.depth // (rule.least_repeats - 1),
            ):
                yield start, distance, parent.depth
            child = stack.pop() if parent.depth > next_lcp else None
        if child and next_lcp:
            child.depth = next_lcp
            stack.append(child)


def _merge_child_interval(
    parent: _LcpInterval, child: _LcpInterval, left_symbols: np.ndarray, reach: int
) -> list[tuple[int, int]]:
    """Merge a child interval into its parent (small-to-large) and return the pairs between them at most `reach` apart.

    A text can have quadratically many maximal pairs. However, the two sides of a run's pair are consecutive
    occurrences of the matched words, so each position only needs to check its nearest neighbours in a class.
    """
    smaller, larger = (child, parent) if child.size <= parent.size else (parent, child)
    pairs = [
        (min(neighbour, position), abs(neighbour - position))
        for word, positions in smaller.classes.items()
        for position in itertools.chain.from_iterable(positions)
        for other_word in larger.classes_near(position, left_symbols)
        if other_word != word
        for neighbour in _neighbours(larger.classes[other_word], position)
        if abs(neighbour - position) <= reach
    ]
    larger.absorb(smaller)
    parent.size, parent.classes, parent.directory = (
        larger.size,
        larger.classes,
        larger.directory,
    )
    return pairs


def _neighbours(blocks: _Positions, position: int) -> list[int]:
    """Return the predecessor and successor, if any, of a position that is not in `blocks`."""
    block_index = _block_of(blocks, position)
    insertion_point = bisect.bisect(block := blocks[block_index], position)
    if insertion_point == len(block) and block_index + 1 < len(blocks):
        return [block[-1], blocks[block_index + 1][0]]
    return block[max(insertion_point - 1, 0) : insertion_point + 1]


def _insert(blocks: _Positions, position: int) -> None:
    block_index = _block_of(blocks, position)
    bisect.insort(block := blocks[block_index], position)
    if len(block) >= 2 * _BLOCK_POSITIONS:
        blocks[block_index : block_index + 1] = (
            block[:_BLOCK_POSITIONS],
            block[_BLOCK_POSITIONS:],
        )


def _block_of(blocks: _Positions, position: int) -> int:
    """Return the index of the last block that starts before `position`, or 0 if there is none."""
    return bisect.bisect(blocks, [position], 1) - 1

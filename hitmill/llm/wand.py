"""Retrieve all entries that reach a score threshold using block-max WAND (Ding and Suel, 2011).

Blocks are aligned: each covers the same entries in every posting list (Dimopoulos et al., 2013).
Blocks whose maxima cannot sum to the threshold are therefore pruned for all queries in one step,
and the cursors of the remaining (query, block) pairs advance together in vectorized operations.

The long posting lists of common terms are never traversed. As in MaxScore (Turtle and Flood, 1995), an entry's
most common terms are non-essential as long as they cannot reach the threshold on their own. Their sum is included
in every upper bound, and they are looked up only for entries that remain candidates after scoring the rare terms.
"""

import itertools
from collections.abc import Iterator

import numpy as np

from hitmill.llm.arrays import (
    lengths_to_offsets,
    isin_sorted,
    lengths_to_parent_indices,
    ranges,
    runs,
)

# Queries are long and share terms with many entries, so only small blocks give useful upper bounds.
BLOCK_SIZE = 4

# Fraction of the threshold that common terms may contribute. Raising it shortens posting lists but loosens the bounds.
_COMMON_TERM_FRACTION = 0.7

# Approximate number of blocks touched per batch of queries, which limits the memory usage of a search.
_BLOCKS_PER_STEP = 1 << 19

# Upper bounds are summed in smaller chunks so that the arrays fit in the CPU cache.
_BLOCKS_PER_SUM = 1 << 14

# Sum upper bounds in a dense array if at least one in N blocks is touched; otherwise aggregate by sorting.
_DENSE_FROM = 32

# Floating-point tolerance, needed because upper bounds and scores are summed in different orders.
_EPSILON = 1e-9

_ENOUGH = np.iinfo(np.uint8).max
_EXHAUSTED = np.iinfo(np.int32).max


class BlockMaxIndex:
    """An inverted index from 64-bit terms to zero-based entry ids, with an impact score for each posting.

    The index is built for a single positive threshold.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        threshold: float,
    ):
        self._threshold = threshold
        self._vocabulary, terms, doc_freqs = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        self._blocks = int(entries.max(initial=0)) // BLOCK_SIZE + 1

        ranks = np.argsort(np.argsort(-doc_freqs, kind="stable"))
        frequency_order = np.argsort(entries << 32 | ranks[terms])
        terms, entries = (
            ids.astype(np.int32)[frequency_order] for ids in (terms, entries)
        )
        impacts = impacts[frequency_order]
        is_common = (
            _segmented_cumsum(impacts, *runs(entries))
            < _COMMON_TERM_FRACTION * threshold
        )
        self._common_terms = terms[is_common]
        self._common_impacts = impacts[is_common]
        self._common_bounds = entries[is_common].searchsorted(
            np.arange(self._blocks * BLOCK_SIZE + 1)
        )
        # Score required from the rare terms: per entry, and the minimum per block.
        common_totals = np.bincount(
            entries[is_common], impacts[is_common], self._blocks * BLOCK_SIZE
        )
        self._needed = threshold - common_totals - _EPSILON
        self._needed_in_block = self._needed.reshape(-1, BLOCK_SIZE).min(axis=1)

        rare_indices = np.flatnonzero(~is_common)
        rare_indices = (
            np.sort(terms[rare_indices].astype(np.int64) << 32 | rare_indices)
            & 0xFFFFFFFF
        )
        terms, self._entries, self._impacts = (
            terms[rare_indices],
            entries[rare_indices],
            impacts[rare_indices],
        )
        # A segment is the part of one posting list that falls within one block.
        segment_starts = np.flatnonzero(
            np.diff(terms, prepend=-1)
            | np.diff(self._entries // BLOCK_SIZE, prepend=-1)
        )
        self._segment_bounds = np.append(segment_starts, len(terms)).astype(np.int32)
        self._segment_blocks = self._entries[segment_starts] // BLOCK_SIZE
        self._segment_maxima = np.maximum.reduceat(self._impacts, segment_starts)
        # Quantize each maximum to 255ths of its block's required score, rounding up. 255 suffices alone, so cap there.
        fractions = self._segment_maxima / self._needed_in_block[self._segment_blocks]
        self._segment_points = np.minimum(np.ceil(fractions * _ENOUGH), _ENOUGH).astype(
            np.uint8
        )
        self._first_segments = terms[segment_starts].searchsorted(
            np.arange(len(self._vocabulary))
        )
        self._segment_counts = np.diff(self._first_segments, append=len(segment_starts))

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of each term, or -1 if it is out of vocabulary."""
        if not len(self._vocabulary):
            return np.full(len(terms), -1)
        indices = self._vocabulary.searchsorted(terms)
        return np.where(
            self._vocabulary.take(indices, mode="clip") == terms, indices, -1
        )

    def search(self, queries: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, ...]:
        """Given (query, term index) pairs, return query, entry and score arrays for scores at or above the threshold.

        A query's score for an entry is the sum of the impacts of its distinct terms.
        """
        pairs = np.sort((queries << 32 | terms)[terms >= 0])
        pairs = pairs[runs(pairs)[0]]
        queries, terms = pairs >> 32, pairs & 0xFFFFFFFF
        counts = self._segment_counts[terms]
        results = [(queries[:0], self._entries[:0], self._impacts[:0])]
        for batch in _chunk_by_query(queries, counts, _BLOCKS_PER_STEP):
            chunks = _chunk_by_query(queries[batch], counts[batch], _BLOCKS_PER_SUM)
            live_segments = [
                self._live_segments(queries[batch][chunk], terms[batch][chunk])
                for chunk in chunks
            ]
            candidates = self._traverse(
                *map(np.concatenate, zip(*live_segments, strict=True))
            )
            results += (self._completed(*group, pairs[batch]) for group in candidates)
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _live_segments(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lanes and segments of blocks that may contain a result. A lane is a (query, block) pair's id."""
        counts = self._segment_counts[terms]
        segments = ranges(self._first_segments[terms], counts)
        lanes = np.repeat((queries - queries[0]) * self._blocks, counts)
        lanes += self._segment_blocks.take(segments)
        slots = lanes
        size = (queries[-1] - queries[0] + 1) * self._blocks
        if size > _DENSE_FROM * len(lanes):
            slots = np.unique(lanes, return_inverse=True)[1]
            size = len(lanes)
        upper_bounds = np.zeros(size, np.uint32)
        np.add.at(
            upper_bounds, slots, self._segment_points.take(segments).astype(np.uint32)
        )
        live_indices = np.flatnonzero(upper_bounds.take(slots) >= _ENOUGH)
        return lanes[live_indices] + queries[0] * self._blocks, segments[live_indices]

    def _traverse(
        self, lanes: np.ndarray, segments: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """Run WAND in every lane, with one cursor per segment. The returned scores include rare terms only."""
        candidates, cursors = [], self._segment_bounds[segments]
        while len(cursors):
            order = np.argsort(lanes * BLOCK_SIZE + self._entries[cursors] % BLOCK_SIZE)
            lanes, segments, cursors = lanes[order], segments[order], cursors[order]
            entries, (starts, sizes) = self._entries[cursors], runs(lanes)
            lane_indices = lengths_to_parent_indices(sizes)

            # The pivot is the first entry at which the cumulative segment maxima reach the required score.
            upper_bounds = _segmented_cumsum(
                self._segment_maxima[segments], starts, sizes
            )
            meets_threshold = (
                upper_bounds >= self._needed_in_block[lanes % self._blocks]
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, entries, _EXHAUSTED), starts
            )

            # If no cursor precedes the pivot, score it and advance past it. Otherwise move the earlier cursors up to it.
            is_aligned = entries[starts] == pivots
            scores = np.add.reduceat(
                self._impacts[cursors] * (entries == pivots[lane_indices]), starts
            )
            is_candidate = is_aligned & (
                scores >= self._needed.take(pivots, mode="clip")
            )
            candidates.append(
                (
                    lanes[starts[is_candidate]] // self._blocks,
                    pivots[is_candidate],
                    scores[is_candidate],
                )
            )

            is_active = (pivots != _EXHAUSTED)[lane_indices]
            lanes, segments, cursors = (
                lanes[is_active],
                segments[is_active],
                cursors[is_active],
            )
            targets, ends = (pivots + is_aligned)[
                lane_indices[is_active]
            ], self._segment_bounds[segments + 1]
            for _ in range(BLOCK_SIZE):
                cursors += (cursors < ends) & (
                    self._entries.take(cursors, mode="clip") < targets
                )
            lanes, segments, cursors = (
                values[cursors < ends] for values in (lanes, segments, cursors)
            )
        return candidates

    def _completed(
        self,
        queries: np.ndarray,
        entries: np.ndarray,
        scores: np.ndarray,
        query_terms: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Add the impacts of common terms found in the sorted `query_terms` pairs, then apply the threshold."""
        counts = self._common_bounds[entries + 1] - self._common_bounds[entries]
        postings = ranges(self._common_bounds[entries], counts)
        in_query = isin_sorted(
            np.repeat(queries << 32, counts) | self._common_terms[postings], query_terms
        )
        scores = scores + np.bincount(
            lengths_to_parent_indices(counts),
            self._common_impacts[postings] * in_query,
            len(scores),
        )
        meets_threshold = scores >= self._threshold
        return (
            queries[meets_threshold],
            entries[meets_threshold],
            scores[meets_threshold],
        )


def _chunk_by_query(
    queries: np.ndarray, costs: np.ndarray, size: int
) -> Iterator[slice]:
    """Split sorted pairs into slices with a total cost of about `size`. A query is never split across slices."""
    starts, _ = runs(queries)
    boundaries = starts[runs(lengths_to_offsets(costs)[starts] // size)[0]]
    return itertools.starmap(
        slice, itertools.pairwise([*boundaries.tolist(), len(queries)])
    )


def _segmented_cumsum(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute cumulative sums that reset at the start of each run."""
    cumulative = np.cumsum(values)
    return cumulative - np.repeat((cumulative - values)[starts], sizes)

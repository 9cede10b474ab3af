"""Vectorized all-pairs Jaccard comparison between batches of shingle sets."""

from collections.abc import Sequence

import numpy as np

from hitmill.llm.arrays import lengths_to_parent_indices, ranges, runs

# A shingle is common in a tile if it occurs in more than 1/N of the tile's sets.
_COMMON_SHINGLE_THRESHOLD = 16


class Tile:
    """An in-memory batch of shingle sets with an inverted index from each shingle to the sets containing it.

    Overlap is counted with one binary matrix product for common shingles, and with index lookups for rare ones.
    """

    def __init__(self, shingle_sets: Sequence[np.ndarray]):
        self._sizes = np.array([*map(len, shingle_sets)])
        shingles = np.concatenate(shingle_sets)
        order = np.argsort(shingles)
        self._holders, (self._starts, self._counts) = lengths_to_parent_indices(
            self._sizes
        )[order], runs(shingles[order])
        self._vocabulary = shingles[order[self._starts]]
        is_common = self._counts > max(
            len(shingle_sets) // _COMMON_SHINGLE_THRESHOLD, 1
        )
        self._rows = np.where(is_common, np.cumsum(is_common) - 1, -1)
        # float32 represents integer counts exactly up to 2^24.
        self._common = np.zeros(
            (is_common.sum(), len(shingle_sets)),
            np.float32 if is_common.sum() < 1 << 24 else np.float64,
        )
        counts = self._counts[is_common]
        self._common[
            lengths_to_parent_indices(counts),
            self._holders[ranges(self._starts[is_common], counts)],
        ] = 1

    def cells(self, set_size: int) -> int:
        """Return an upper bound on the array elements needed to compare a set of this size against the tile."""
        return sum(self._common.shape) + set_size * (
            1 + len(self._sizes) // _COMMON_SHINGLE_THRESHOLD
        )

    def resembling(
        self, query_sets: Sequence[np.ndarray], percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and tile indices of all pairs with a Jaccard similarity of at least `percent` percent."""
        sizes = np.array([*map(len, query_sets)])
        shingles = np.concatenate(query_sets)
        vocab_ids = self._vocabulary.searchsorted(shingles)
        in_vocab = self._vocabulary.take(vocab_ids, mode="clip") == shingles
        query_ids = lengths_to_parent_indices(sizes)[in_vocab]
        vocab_ids = vocab_ids[in_vocab]
        is_common = self._rows[vocab_ids] >= 0

        query_matrix = np.zeros(
            (len(query_sets), len(self._common)), self._common.dtype
        )
        query_matrix[query_ids[is_common], self._rows[vocab_ids[is_common]]] = 1
        counts = self._counts[vocab_ids[~is_common]]
        postings = self._holders[ranges(self._starts[vocab_ids[~is_common]], counts)]
        flat_indices = (
            np.repeat(query_ids[~is_common] * len(self._sizes), counts) + postings
        )
        overlap = np.bincount(
            flat_indices, minlength=len(query_sets) * len(self._sizes)
        ).reshape(len(query_sets), -1)
        overlap += (query_matrix @ self._common).astype(np.int64)
        return np.nonzero(
            (100 + percent) * overlap
            >= np.add.outer(percent * sizes, percent * self._sizes)
        )

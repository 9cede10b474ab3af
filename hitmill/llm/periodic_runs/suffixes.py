"""Suffix array and LCP array construction for integer sequences that end in a unique sentinel."""

import numpy as np

from hitmill.llm.arrays import runs


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each round re-sorts only the suffixes that are still tied."""
    order = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    keys = symbols
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied[key_order]]
        starts, sizes = runs(keys[key_order])
        ranks[order[tied]] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = ranks[order[tied]] * len(symbols) + ranks[order[tied] + prefix_length]
        prefix_length = 2 * prefix_length
    return order


def build_lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in the suffix array.

    If the same symbol precedes both, their match ends where that of the two longer suffixes does. Only the
    remaining (irreducible) pairs are compared, which takes O(n log n) steps (Karkkainen, Manzini and Puglisi, 2009).
    """
    is_irreducible = np.diff(symbols[order - 1]) != 0
    previous = order[:-1][is_irreducible]
    current = order[1:][is_irreducible]
    match_ends, width = np.arange(len(symbols)), 1
    while len(current):
        offsets = (match_ends[current] - current)[:, None] + np.arange(width)
        is_equal = symbols.take(
            previous[:, None] + offsets, mode="clip"
        ) == symbols.take(current[:, None] + offsets, mode="clip")
        still_matching = is_equal.all(axis=1)
        match_ends[current] += np.where(still_matching, width, is_equal.argmin(axis=1))
        previous = previous[still_matching]
        current = current[still_matching]
        width = 2 * width
    return np.maximum.accumulate(match_ends)[order] - order

"""The subword segmentation lattice (Kudo, 2018), marginalized with the forward algorithm in log space.

No piece spans a space, so every path through a text crosses every word boundary. The probability of a text
is therefore the product of its word probabilities, and the recursion is vectorized across the words of a chunk.

A very long word, such as an encoded file or text in a script without spaces, is split into blocks that are also
vectorized. The recursion is linear, so each block reduces to a small transfer matrix from the last nodes before
it to its own last nodes. Only these matrices are applied sequentially, and the result is the same.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hitmill.llm.arrays import lengths_to_offsets, ranges
from hitmill.llm.language_model.vocabulary import Vocabulary
from hitmill.llm.texts import chunk_slices

_DEAD, _ROOT = 0, 1

_BLOCK_BYTES = 512

# Finite stand-in for log(0). Unlike negative infinity, subtracting it from itself does not produce NaN.
_LOG_ZERO = -1e30


class _ForwardPass(NamedTuple):
    """Forward pass state. Each word has a node before its leading space and after every byte, from `origins` to `ends`.

    A word starts with a head at most one block long. Any remainder is full blocks, which start after `block_origins`.
    """

    origins: np.ndarray
    head_lengths: np.ndarray
    block_origins: np.ndarray
    ends: np.ndarray
    # Per node: the longest piece ending there, and the total log probability of all paths reaching it.
    longest: np.ndarray
    forward: np.ndarray


class Lattice:
    """Marginalizes over segmentations for one vocabulary. Words must be lowercase and contain no whitespace."""

    def __init__(self, vocabulary: Vocabulary):
        pieces = vocabulary.pieces
        self.log_end = float(np.log(vocabulary.chances[-1]))
        # Build a trie of the reversed pieces, stored as its edges and the piece ID at each node.
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = _ROOT
            for byte in reversed(piece):
                node = edges.setdefault(node << 8 | byte, len(edges) + 2)
            terminal_nodes.append(node)
        self._edges = np.array([*edges])
        self._piece_at = np.full(len(edges) + 2, -1, np.int32)
        self._piece_at[terminal_nodes] = range(len(pieces))
        # All pieces ending at a lattice node are suffixes of the longest. Pad their lists with a zero-probability piece.
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        suffixes = [
            [
                piece_ids[piece[start:]]
                for start in range(len(piece))
                if piece[start:] in piece_ids
            ]
            for piece in pieces
        ]
        self._arc_counts = np.array([*map(len, suffixes)])
        max_arcs = self._arc_counts.max()
        self._arcs = np.array(
            [
                suffix_ids + [len(pieces)] * (max_arcs - len(suffix_ids))
                for suffix_ids in suffixes
            ],
            np.int32,
        ).T.copy()
        self._lengths = np.array([*map(len, pieces), 0])
        self._log_chances = np.append(np.log(vocabulary.chances[:-1]), -np.inf)
        self._block = max(_BLOCK_BYTES, 2 * self._lengths.max())

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        forward_passes = (self._sweep(words[chunk]) for chunk in chunk_slices(words))
        return np.concatenate(
            [state.forward[state.ends] for state, _ in forward_passes]
        )

    def expected_uses(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count, weighting words by `word_counts` and segmentations by probability."""
        expected_counts = np.zeros(len(self._lengths))
        for chunk in chunk_slices(words):
            state, transfers = self._sweep(words[chunk])
            block_spans = state.block_origins, np.full_like(
                state.block_origins, self._block
            )
            self._advance(state, *block_spans)
            flow = np.zeros(len(state.forward))
            flow[state.ends] = word_counts[chunk]
            for entry_nodes, exit_nodes, transfer in self._links(
                state.block_origins[::-1], transfers[::-1]
            ):
                flow[entry_nodes] += (
                    np.exp(
                        state.forward[entry_nodes, None]
                        + transfer
                        - state.forward[exit_nodes]
                    )
                    @ flow[exit_nodes]
                )
            # Flow propagated back across a block boundary was counted above, and only reaches already processed nodes.
            for spans in ((state.origins, state.head_lengths), block_spans):
                for nodes in _iter_levels(*spans, backwards=True):
                    pieces, sources, weights = self._arcs_into(nodes, state)
                    arc_flows = flow[nodes] * np.exp(weights - state.forward[nodes])
                    flow[sources] += arc_flows
                    np.add.at(expected_counts, pieces.ravel(), arc_flows.ravel())
        return expected_counts[:-1]

    def _sweep(self, words: pa.Array) -> tuple[_ForwardPass, np.ndarray]:
        """Run the forward pass over the heads and each block's last nodes, returning its state and the transfer matrices."""
        # The newline is a placeholder for the word's origin node. No piece contains both it and the following space.
        prefixed_words = pc.binary_replace_slice(
            words.cast(pa.large_binary()), 0, 0, b"\n "
        )
        lengths = pc.binary_length(words).to_numpy().astype(np.int64) + 1
        offsets = lengths_to_offsets(lengths + 1)
        block_counts = (lengths - 1) // self._block
        origins = offsets[:-1]
        head_lengths = lengths - self._block * block_counts
        block_origins = np.repeat(
            origins + head_lengths, block_counts
        ) + self._block * ranges(0, block_counts)
        word_bytes = np.frombuffer(
            prefixed_words.buffers()[2] or b"", np.uint8, offsets[-1]
        )
        state = _ForwardPass(
            origins,
            head_lengths,
            block_origins,
            origins + lengths,
            self._longest_pieces(word_bytes),
            np.zeros(len(word_bytes)),
        )
        self._advance(state, origins, head_lengths)
        transfers = self._transfers(state)
        for entry_nodes, exit_nodes, transfer in self._links(block_origins, transfers):
            state.forward[exit_nodes] = _log_sum(
                state.forward[entry_nodes, None] + transfer
            )
        return state, transfers

    def _advance(
        self, state: _ForwardPass, origins: np.ndarray, lengths: np.ndarray
    ) -> None:
        for nodes in _iter_levels(origins, lengths):
            *_, weights = self._arcs_into(nodes, state)
            state.forward[nodes] = _log_sum(weights)

    def _transfers(self, state: _ForwardPass) -> np.ndarray:
        """Return each block's transfer matrix: log path weights from the i-th last node before it to its j-th last node."""
        origins = state.block_origins
        block_indices = np.arange(len(state.block_origins))
        if not len(block_indices):
            return np.empty((0, 0, 0))
        depths = range(1, self._block + 1)
        width = max(
            self._lengths[state.longest[origins + depth]].max() for depth in depths
        )
        # No piece is longer than `width`, so the recursion only needs a ring buffer of that many nodes.
        ring_buffer = np.full((width, len(block_indices), width), _LOG_ZERO)
        lags = np.arange(width)
        ring_buffer[-lags % width, :, lags] = 0
        for depth in depths:
            pieces = self._pieces_into(origins + depth, state)
            source_weights = ring_buffer[
                (depth - self._lengths[pieces]) % width, block_indices
            ]
            ring_buffer[depth % width] = _log_sum(
                source_weights + self._log_chances[pieces, None]
            )
        return ring_buffer[(self._block - lags) % width].transpose(1, 2, 0)

    def _links(
        self, origins: np.ndarray, transfers: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Iterate over each block's entry nodes (the last before it), exit nodes (its own last) and transfer matrix."""
        entry_nodes = origins[:, None] - np.arange(transfers.shape[1])
        return zip(entry_nodes, entry_nodes + self._block, transfers, strict=True)

    def _pieces_into(self, nodes: np.ndarray, state: _ForwardPass) -> np.ndarray:
        longest = state.longest[nodes]
        return self._arcs[: self._arc_counts[longest].max()].take(longest, axis=1)

    def _arcs_into(
        self, nodes: np.ndarray, state: _ForwardPass
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the piece IDs, source nodes and log path weights of the incoming arcs, with one column per node."""
        pieces = self._pieces_into(nodes, state)
        sources = nodes - self._lengths.take(pieces)
        return (
            pieces,
            sources,
            state.forward.take(sources) + self._log_chances.take(pieces),
        )

    def _longest_pieces(self, word_bytes: np.ndarray) -> np.ndarray:
        longest = np.empty(len(word_bytes), np.int32)
        ends = np.arange(len(word_bytes))
        nodes = np.full(len(word_bytes), _ROOT, np.int32)
        depth = 0
        while len(ends):
            nodes = self._trie.take(nodes << 8 | word_bytes.take(ends - depth))
            active = np.flatnonzero(nodes != _DEAD)
            ends = ends.take(active)
            nodes = nodes.take(active)
            depth = depth + 1
            pieces = self._piece_at.take(nodes)
            matches = np.flatnonzero(pieces >= 0)
            longest[ends.take(matches)] = pieces.take(matches)
        return longest

    @functools.cached_property
    def _trie(self) -> np.ndarray:
        """The trie's transition table, with 256 entries per node. Built lazily, as it is too large to ship to executors."""
        table = np.zeros(len(self._piece_at) << 8, np.int32)
        table[self._edges] = np.arange(2, len(self._piece_at))
        return table


def _iter_levels(
    origins: np.ndarray, lengths: np.ndarray, backwards: bool = False
) -> Iterator[np.ndarray]:
    """Iterate over the nodes of all spans by depth: one byte from their origin, then two bytes, and so on."""
    longest_first = np.argsort(-lengths, kind="stable")
    origins, depths = origins[longest_first], np.arange(1, lengths.max(initial=0) + 1)
    active_counts = (-lengths[longest_first]).searchsorted(-depths, side="right")
    return (
        origins[: active_counts[depth - 1]] + depth
        for depth in depths[:: -1 if backwards else 1]
    )


def _log_sum(weights: np.ndarray) -> np.ndarray:
    """Compute log-sum-exp along the first axis."""
    max_weights = weights.max(axis=0)
    return max_weights + np.log(np.exp(weights - max_weights).sum(axis=0))

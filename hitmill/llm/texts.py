"""Utilities for passing texts to NumPy in small chunks, splitting them into words and hashing the words."""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hitmill.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    lengths_to_parent_indices,
    ranges,
)

# Small enough that the arrays derived from a chunk fit in a core's CPU cache.
_CHUNK_BYTES = 1 << 18

# Fixed per-row overhead, so that chunks of empty texts are also bounded in size.
_BYTES_PER_ROW = 32

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20

_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Spark's default is 64 MB, and each task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def whole_text(text: Column | str) -> Column:
    """Sanitize text as all operators expect: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit content hash of the text (truncated SHA-256)."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def chunk_slices(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices of roughly `chunk_bytes` each. Individual texts are never split."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(cumulative_bytes // chunk_bytes)) + 1
    return itertools.starmap(
        slice, itertools.pairwise([0, *split_points.tolist(), len(texts)])
    )


def apply_text_udf(
    func: Callable[..., pa.Array | list],
    return_type: pa.DataType,
    *text_columns: Column | str
) -> Column:
    """Apply `func` as an Arrow UDF. It receives a chunk of each text column and must return one value per row."""

    def by_chunks(*columns: pa.Array) -> pa.Array:
        chunk_results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in chunk_slices(columns[0])
        )
        return pa.concat_arrays(
            [pa.array(chunk_result, return_type) for chunk_result in chunk_results]
        )

    use_small_batches(SparkSession.active())
    return F.arrow_udf(by_chunks, from_arrow_type(return_type))(
        *map(whole_text, text_columns)
    )


@dataclass(frozen=True)
class CharacterBuffer:
    """Concatenated texts, each terminated by a newline. Text `i` starts at offset `bounds[i]`."""

    string: str
    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Decode a chunk of texts into code points."""
        lines = [text + "\n" for text in texts.to_pylist()]
        string = "".join(lines)
        return cls(
            string,
            np.frombuffer(string.encode("utf-32-le"), "<u4"),
            lengths_to_offsets([*map(len, lines)]),
        )

    def classify(self, func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply a vectorized function of single-character strings, such as `np.strings.isalpha`, to every character."""
        alphabet = np.arange(self.points.max(initial=0) + 1, dtype=np.uint32).view("U1")
        return func(alphabet).take(self.points)

    def line_starts(self, positions: np.ndarray) -> np.ndarray:
        """Return the start offset of the line containing each position."""
        starts = np.append(0, np.flatnonzero(self.points == ord("\n")) + 1)
        return starts[starts.searchsorted(positions, side="right") - 1]

    def words(self, is_word_character: Callable[[np.ndarray], np.ndarray]) -> "Words":
        """Return the maximal runs of characters matching a predicate, which must not match the newline."""
        return self.stretches(self.classify(is_word_character))

    def stretches(
        self, word_mask: np.ndarray, standalone_mask: np.ndarray | None = None
    ) -> "Words":
        """Like `words`, but with a per-character mask. Characters also in `standalone_mask` become one-character words."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        if standalone_mask is not None:
            split_points = (
                np.flatnonzero(
                    word_mask[:-1]
                    & word_mask[1:]
                    & (standalone_mask[:-1] | standalone_mask[1:])
                )
                + 1
            )
            starts = np.union1d(starts, split_points)
            ends = np.union1d(ends, split_points)
        return Words(
            self.points[word_mask], starts, ends, starts.searchsorted(self.bounds)
        )


def is_not_blank(characters: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that are not ASCII whitespace."""
    return (characters != " ") & ((characters < "\t") | (characters > "\r"))


@dataclass(frozen=True)
class Words:
    """The words of a chunk, with offsets into its `CharacterBuffer`. The words of text `i` start at index `bounds[i]`."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of characters in each word."""
        return self.ends - self.starts

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, derived from the sum of its (position, character) hashes."""
        lengths = self.lengths
        packed_chars = (ranges(0, lengths) << 21 | self.letters).view(np.uint64)
        return splitmix64(
            np.add.reduceat(splitmix64(packed_chars), lengths_to_offsets(lengths)[:-1])
        )


def hash_word_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word n-grams, in order, and the number of n-grams per text.

    A text with fewer than `ngram_size` words produces a single n-gram, and a text with no words produces none.
    """
    padded_hashes = np.zeros(
        len(word_hashes) + ngram_size * len(word_counts) + ngram_size, np.uint64
    )
    padded_hashes[
        np.arange(len(word_hashes))
        + ngram_size * lengths_to_parent_indices(word_counts)
    ] = word_hashes
    ngram_hashes = np.zeros(len(padded_hashes) - ngram_size, np.uint64)
    for shift in range(ngram_size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += padded_hashes[shift : shift + len(ngram_hashes)]
    ngram_counts = np.maximum(word_counts - ngram_size + 1, np.minimum(word_counts, 1))
    text_offsets = lengths_to_offsets(word_counts + ngram_size)[:-1]
    return splitmix64(ngram_hashes[ranges(text_offsets, ngram_counts)]), ngram_counts

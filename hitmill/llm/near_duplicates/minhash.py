"""Shingle sets and their MinHash signatures."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from hitmill.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    splitmix64,
    matrix_to_list_array,
)
from hitmill.llm.texts import (
    CharacterBuffer,
    is_not_blank,
    apply_text_udf,
    hash_word_ngrams,
)

# A signature is a list of 64-bit words, each packing four MinHash values truncated to 16 bits.
_HASHES_PER_WORD = 4

_SKETCH_TYPE = pa.struct({"n_shingles": pa.int64(), "signature": pa.list_(pa.int64())})


@dataclass(frozen=True)
class Resemblance:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its distinct
    n-grams of `shingle_words` words; a shorter text forms a single shingle. Two texts match if the
    Jaccard similarity of their sets is at least `percent` percent.
    """

    shingle_words: int = 5
    percent: int = 75
    # Probability that every LSH tree misses a pair at the threshold. It drops steeply at higher similarity.
    miss_probability: float = 1e-6
    # Maximum bucket size: each tree is descended until a bucket holds at most this many texts.
    region_size: int = 8

    @property
    def trees(self) -> int:
        """The number of LSH trees, which is also the number of 64-bit words in a signature."""
        tree_miss_probability = max(
            1 - (self.percent / 100) ** _HASHES_PER_WORD, self.miss_probability
        )
        return math.ceil(
            math.log(self.miss_probability) / math.log(tree_miss_probability)
        )


def hash_shingles(text: Column | str, shingle_words: int) -> Column:
    """Return the 64-bit hashes of a text's distinct shingles in ascending order."""
    return apply_text_udf(
        lambda texts: to_list_array(*_build_shingle_sets(texts, shingle_words)),
        pa.list_(pa.int64()),
        text,
    )


def compute_sketch(text: Column | str, resemblance: Resemblance) -> Column:
    """Return a struct of `n_shingles` and the MinHash `signature`, which is all zeros for a text with no shingles."""
    multipliers = (
        splitmix64(np.arange(resemblance.trees * _HASHES_PER_WORD)).astype(np.uint32)
        | 1
    )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, sizes = _build_shingle_sets(texts, resemblance.shingle_words)
        # The hashes are already well mixed, so multiplying by an odd number acts as a random permutation.
        keys = shingles.astype(np.uint32) | 1
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        minhashes = np.zeros((len(texts), len(multipliers)), "<u2")
        minhashes[sizes > 0] = (
            np.stack(
                [
                    np.minimum.reduceat(keys * multiplier, starts)
                    for multiplier in multipliers
                ],
                axis=1,
            )
            >> 1
        )
        return pa.StructArray.from_arrays(
            [sizes, matrix_to_list_array(minhashes.view("<i8"))], type=_SKETCH_TYPE
        )

    return apply_text_udf(sketch_batch, _SKETCH_TYPE, text)


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingle sets of a batch of texts as one flat array, along with the size of each set."""
    words = CharacterBuffer.of(pc.ascii_lower(texts)).words(is_not_blank)
    ngrams, counts = hash_word_ngrams(words.hashes(), words.counts, shingle_words)
    shingles = ngrams.view(np.int64)
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], np.diff(lengths_to_offsets(is_first)[offsets])

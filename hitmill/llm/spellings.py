"""Dictionary-encode the words in a chunk of texts, storing each distinct word once as an exact string."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hitmill.llm.arrays import lengths_to_parent_indices


@dataclass(frozen=True)
class WordVocabulary:
    """The `distinct` words, each occurrence's index into them (`numbers`), and the word `counts` per text."""

    distinct: pa.Array
    numbers: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Build a vocabulary by splitting texts on ASCII whitespace. The texts must not be null."""
        trimmed = pc.ascii_trim_whitespace(texts)
        has_words = pc.binary_length(trimmed).to_numpy() > 0
        word_lists = pc.ascii_split_whitespace(trimmed.filter(has_words))
        counts = np.zeros(len(texts), np.int64)
        counts[has_words] = word_lists.value_lengths()
        encoded = word_lists.flatten().dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, which has one entry per distinct word, over the words of each text."""
        return np.bincount(
            lengths_to_parent_indices(self.counts),
            values[self.numbers],
            len(self.counts),
        ).astype(np.float64, copy=False)

    def select(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's words filtered by `mask`, which has one entry per word occurrence."""
        positions = np.flatnonzero(mask)
        offsets = positions.searchsorted(np.append(0, self.counts.cumsum()))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), self.distinct.take(self.numbers[positions])
        )

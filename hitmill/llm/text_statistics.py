"""Features that measure how closely a text resembles prose, for any language with space-delimited words."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from hitmill.llm.arrays import lengths_to_parent_indices, matrix_to_list_array, runs
from hitmill.llm.texts import (
    CharacterBuffer,
    is_not_blank,
    apply_text_udf,
    hash_word_ngrams,
)

# Magnitudes are log-transformed and ratios square-root-transformed to keep small values distinguishable.
_MAGNITUDE_FEATURES = (
    "words",
    "word_length",
    "word_length_deviation",
    "words_per_line",
    "words_per_sentence",
)
_RATIO_FEATURES = (
    "capitals",
    "digits",
    "symbols",
    "punctuation",
    "short_words",
    "words_without_letters",
    "repeated_words",
    "commonest_word",
    "repeated_trigrams",
    "repeated_lines",
    "finished_lines",
)
STATISTICS = _MAGNITUDE_FEATURES + _RATIO_FEATURES

_SENTENCE_ENDS = list(".!?…。！？")
_PUNCTUATION = [*_SENTENCE_ENDS, *",;:'\"()-–—‘’“”«»，、"]


def text_statistics(text: Column | str) -> Column:
    """Return an array column with one value per feature in `STATISTICS`. All values are 0 for null or empty text."""
    return apply_text_udf(
        lambda texts: matrix_to_list_array(_compute_statistics(texts)),
        pa.list_(pa.float64()),
        text,
    )


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    characters = CharacterBuffer.of(texts)
    words = characters.words(is_not_blank)
    lines = characters.words(lambda alphabet: alphabet != "\n")
    is_letter = characters.classify(np.strings.isalpha)
    is_digit = characters.classify(np.strings.isdigit)
    is_punctuation = characters.classify(
        lambda alphabet: np.isin(alphabet, _PUNCTUATION)
    )
    is_sentence_end = characters.classify(
        lambda alphabet: np.isin(alphabet, _SENTENCE_ENDS)
    )
    is_symbol = characters.classify(is_not_blank) & ~(
        is_letter | is_digit | is_punctuation
    )

    def compute_char_ratio(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(mask).searchsorted(characters.bounds)) / np.diff(
            characters.bounds
        )

    word_hashes = words.hashes()
    mean_word_length = _segment_means(words.lengths, words.counts)
    repeated_word_ratio, top_word_ratio = _repetition_ratios(word_hashes, words.counts)
    sentence_counts = (
        _segment_means(is_sentence_end[words.ends - 1], words.counts) * words.counts
    )
    features = {
        "words": words.counts,
        "word_length": mean_word_length,
        "word_length_deviation": np.sqrt(
            np.maximum(
                _segment_means(words.lengths**2, words.counts) - mean_word_length**2, 0
            )
        ),
        "words_per_line": words.counts / np.maximum(lines.counts, 1),
        "words_per_sentence": words.counts / np.maximum(sentence_counts, 1),
        "capitals": compute_char_ratio(characters.classify(np.strings.isupper)),
        "digits": compute_char_ratio(is_digit),
        "symbols": compute_char_ratio(is_symbol),
        "punctuation": compute_char_ratio(is_punctuation),
        "short_words": _segment_means(
            (words.lengths <= 3) & is_letter[words.starts], words.counts
        ),
        "words_without_letters": _segment_means(
            ~np.logical_or.reduceat(is_letter, words.starts), words.counts
        ),
        "repeated_words": repeated_word_ratio,
        "commonest_word": top_word_ratio,
        "repeated_trigrams": _repetition_ratios(
            *hash_word_ngrams(word_hashes, words.counts, 3)
        )[0],
        "repeated_lines": _repetition_ratios(lines.hashes(), lines.counts)[0],
        "finished_lines": _segment_means(is_sentence_end[lines.ends - 1], lines.counts),
    }
    return np.stack(
        [
            (np.log1p if name in _MAGNITUDE_FEATURES else np.sqrt)(features[name])
            for name in STATISTICS
        ],
        axis=1,
    )


def _segment_means(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(
        lengths_to_parent_indices(counts), values, len(counts)
    ) / np.maximum(counts, 1)


def _repetition_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of items that are duplicates and the fraction that duplicate the most frequent item."""
    # Pack the text index into the high bits so that a single sort groups equal items within each text.
    text_indices = lengths_to_parent_indices(counts)
    index_bits = len(counts).bit_length()
    run_starts, run_lengths = runs(
        np.sort(
            text_indices.astype(np.uint64) << 64 - index_bits | hashes >> index_bits
        )
    )
    max_repeats = np.zeros(len(counts), np.int64)
    np.maximum.at(max_repeats, text_indices[run_starts], run_lengths - 1)
    return np.stack(
        [
            np.bincount(text_indices[run_starts], run_lengths - 1, len(counts)),
            max_repeats,
        ]
    ) / np.maximum(counts, 1)

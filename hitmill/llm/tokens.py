"""Batch tokenization that caches token IDs to avoid re-encoding repeated words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hitmill.llm.arrays import lengths_to_offsets

# Number of words concatenated into each tokenizer input, to amortize the fixed cost per string.
_WORDS_PER_STRING = 64


class Encoder:
    """Caching encoder that produces the same token IDs as `tokenizers` with `add_special_tokens=False`.

    A plain byte-level tokenizer never merges across word boundaries, so texts are split at those boundaries
    and only uncached pieces are encoded. Any other tokenizer falls back to encoding whole texts.
    The cache holds the first `remembered_words` distinct pieces; frequent words appear early, so it covers them.
    """

    def __init__(self, tokenizer_json: str, remembered_words: int):
        self._remembered = slice(remembered_words)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_words = _splits_on_word_boundaries(self._tokenizer)
        # A byte-level vocabulary represents each byte as one character.
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.fromiter(
            (len(token or "") for token in tokens), np.int32
        )
        # The cache: text pieces and their token IDs, serialized as bytes.
        self._pieces = pa.array([], pa.large_string())
        self._encoded = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs of each text as little-endian unsigned 32-bit integers."""
        fallback_mask = np.full(len(texts), not self._by_words)
        for token in self._added_tokens:
            fallback_mask |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        fast_path_ids = iter(self._encode_by_words(texts.filter(~fallback_mask)))
        return [
            self._ids(texts[row].as_py()) if needs_fallback else next(fast_path_ids)
            for row, needs_fallback in enumerate(fallback_mask)
        ]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )

    def _encode_by_words(self, texts: pa.Array) -> list[np.ndarray]:
        pieces, piece_offsets = _split_on_word_boundaries(texts)
        num_cached = len(self._pieces)
        # Dictionary encoding preserves first-seen order, so new pieces come after the cached ones.
        dict_array = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        encoded = pa.concat_arrays(
            [self._encoded, self._encode_pieces(dict_array.dictionary[num_cached:])]
        )
        self._pieces, self._encoded = (
            dict_array.dictionary[self._remembered],
            encoded[self._remembered],
        )
        data, offsets = _get_bytes_and_offsets(
            encoded.take(dict_array.indices[num_cached:])
        )
        return np.split(data.view("<u4"), offsets[piece_offsets[1:-1]] // 4)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in batches, joined only where the tokenizer is sure to split, then separate the IDs by byte length."""
        data, offsets = _get_bytes_and_offsets(pieces)
        is_batch_boundary = ~_safe_split_mask(data)[offsets] | (
            np.arange(len(offsets)) % _WORDS_PER_STRING == 0
        )
        token_ids = np.concatenate(
            [
                self._ids(""),
                *map(
                    self._ids,
                    _array_from_buffers(
                        data, offsets[is_batch_boundary], pieces.type
                    ).to_pylist(),
                ),
            ]
        )
        return _array_from_buffers(
            token_ids.view(np.uint8),
            4 * lengths_to_offsets(self._token_bytes[token_ids]).searchsorted(offsets),
            pa.large_binary(),
        )


def _splits_on_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    return is_plain_byte_level and tokenizer.normalizer is None


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and the offset of each value."""
    packed = pa.concat_arrays([values.cast(pa.large_binary())])
    offsets = lengths_to_offsets(pc.binary_length(packed).to_numpy())
    return np.frombuffer(packed.buffers()[2], np.uint8, offsets[-1]), offsets


def _array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _split_on_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into non-empty pieces. Return the pieces and the index of each text's first piece."""
    data, offsets = _get_bytes_and_offsets(texts)
    split_mask = _safe_split_mask(data)
    split_mask[offsets] = True
    split_points = np.flatnonzero(split_mask)
    return _array_from_buffers(
        data, split_points, pa.large_string()
    ), split_points.searchsorted(offsets)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over all byte boundaries, including both ends, marking where the tokenizer is guaranteed to split.

    It always splits between an ASCII letter and a following ASCII non-letter, and before a space that
    follows a visible character.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = (data > 0x20) & (data < 0x7F)
    # Include the second UTF-8 byte of U+00C0 to U+07FF, a range that contains no whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80) | is_visible[
        :-1
    ] & (data[1:] == 0x20)
    return split_mask

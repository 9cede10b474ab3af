"""Diffable document fingerprints: invertible Bloom lookup tables (IBLTs) of paragraph digests.

Each paragraph is inserted into three cells of a small table. Subtracting the tables of two versions
cancels the shared paragraphs, and the rest are decoded by peeling pure cells, which hold a single digest
(Goodrich and Mitzenmacher, 2011). Table size therefore scales with the edit rather than the text.

A paragraph is a non-blank line with surrounding whitespace stripped. Paragraph order is ignored, but
multiplicity is not. A null text is treated as empty and has no paragraphs. Rows are processed independently:
duplicates each get a result, other columns are ignored, and empty input produces empty output.
"""

import base64
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from hitmill.llm.arrays import splitmix64, lengths_to_parent_indices
from hitmill.llm.texts import apply_text_udf

# Each digest hashes to one cell in each subtable.
_NUM_SUBTABLES = 3

# Cells per subtable. The default is usually enough to decode a difference of ten paragraphs.
DEFAULT_WIDTH = 8

# All sums wrap on overflow, so subtraction exactly reverses addition.
_CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])

# Each unit of width is three 16-byte cells, which encode to 64 base64 characters.
_BASE64_RE = re.compile("(?:[A-Za-z0-9+/]{64})+")

_DIFF_TYPE = pa.struct(
    {
        "removed": pa.list_(pa.int64()),
        "added": pa.list_(pa.int64()),
        "likeness": pa.float64(),
        "width": pa.int32(),
    }
)
_PARAGRAPHS_TYPE = pa.list_(pa.struct({"digest": pa.int64(), "paragraph": pa.string()}))


def paragraph_digests(text: Column | str) -> Column:
    """Return each `paragraph` of a text with its `digest`, for mapping a diff back to paragraphs."""
    return apply_text_udf(
        lambda texts: [[*_index_paragraphs(doc).items()] for doc in texts.to_pylist()],
        _PARAGRAPHS_TYPE,
        text,
    )


def fingerprint(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Return the text's base64-encoded IBLT: 64 characters per unit of width, regardless of text length."""

    def encode(texts: pa.Array) -> list[str]:
        return [
            base64.b64encode(table.tobytes()).decode()
            for table in _build_tables(_hash_paragraphs(texts), width)
        ]

    return apply_text_udf(encode, pa.string(), text)


def diff_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Compute the same result as `diff_versions` from two stored fingerprints alone.

    The result is null if either is missing or corrupt, their widths differ, or they are too small to decode the diff.
    """

    def diff_batch(
        old_fingerprints: pa.Array, new_fingerprints: pa.Array
    ) -> list[dict | None]:
        versions = (old_fingerprints.to_pylist(), new_fingerprints.to_pylist())
        rows_by_length = defaultdict(list)
        results = {}
        for row, pair in enumerate(zip(*versions, strict=True)):
            if len(pair[0]) == len(pair[1]) and all(map(_BASE64_RE.fullmatch, pair)):
                rows_by_length[len(pair[0])].append(row)
        for rows in rows_by_length.values():
            tables = (
                _decode_tables([encoded[row] for row in rows]) for encoded in versions
            )
            results.update(zip(rows, _diff_tables(*tables), strict=True))
        return [*map(results.get, range(len(old_fingerprints)))]

    return apply_text_udf(diff_batch, _DIFF_TYPE, old, new)


def diff_versions(
    old: Column | str, new: Column | str, width: int = DEFAULT_WIDTH
) -> Column:
    """Return the sorted digests `removed` from the old text and `added` in the new, and the `width` that decoded them.

    If peeling fails, both tables are rebuilt at twice the width until it succeeds. `likeness` is the
    Jaccard similarity of the two texts' paragraphs, or 1 if neither has any.
    """

    def diff_batch(old_texts: pa.Array, new_texts: pa.Array) -> list[dict]:
        versions = _hash_paragraphs(old_texts), _hash_paragraphs(new_texts)
        results, current_width = [None] * len(old_texts), width
        while pending_rows := [
            row for row, result in enumerate(results) if result is None
        ]:
            tables = (
                _build_tables([digests[row] for row in pending_rows], current_width)
                for digests in versions
            )
            for row, result in zip(pending_rows, _diff_tables(*tables), strict=True):
                results[row] = result
            current_width *= 2
        return results

    return apply_text_udf(diff_batch, _DIFF_TYPE, old, new)


def _index_paragraphs(text: str) -> dict[int, str]:
    """Map signed digests to paragraphs. Each duplicate gets a new hash seed, since equal digests cannot be peeled."""
    paragraphs_by_digest, occurrences = {}, Counter()
    for paragraph in filter(None, map(str.strip, text.split("\n"))):
        paragraphs_by_digest[
            xxhash.xxh3_64_intdigest(paragraph.encode(), occurrences[paragraph])
            - (1 << 63)
        ] = paragraph
        occurrences[paragraph] += 1
    return paragraphs_by_digest


def _hash_paragraphs(texts: pa.Array) -> list[list[int]]:
    return [[*_index_paragraphs(text)] for text in texts.to_pylist()]


def _decode_tables(encoded: Sequence[str]) -> np.ndarray:
    return np.frombuffer(base64.b64decode("".join(encoded)), _CELL_DTYPE).reshape(
        len(encoded), _NUM_SUBTABLES, -1
    )


def _build_tables(digest_lists: Sequence[Sequence[int]], width: int) -> np.ndarray:
    """Build one table per digest list, as an array indexed by list, subtable and cell."""
    tables = np.zeros((len(digest_lists), _NUM_SUBTABLES, width), _CELL_DTYPE)
    digests = np.array(
        [digest for digest_list in digest_lists for digest in digest_list], np.int64
    ).view(np.uint64)
    _add(
        tables,
        lengths_to_parent_indices(np.array([*map(len, digest_lists)], int)),
        digests,
        np.ones(len(digests), np.int32),
    )
    return tables


def _compute_checksums(digests: np.ndarray) -> np.ndarray:
    return splitmix64(~digests).astype(np.uint32)


def _add(
    tables: np.ndarray, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray
) -> None:
    """Insert each digest into its row's table, or delete it if its sign is -1."""
    deltas = (
        signs,
        digests * signs.astype(np.uint64),
        _compute_checksums(digests) * signs.astype(np.uint32),
    )
    for subtable in range(_NUM_SUBTABLES):
        cell_indices = (
            splitmix64(digests + np.uint64(subtable)) % np.uint64(tables.shape[2])
        ).astype(np.int64)
        for name, delta in zip(_CELL_DTYPE.names, deltas, strict=True):
            np.add.at(tables[name][:, subtable], (rows, cell_indices), delta)


def _diff_tables(old_tables: np.ndarray, new_tables: np.ndarray) -> list[dict | None]:
    """Subtract tables pairwise and peel the results, returning None for any that cannot be fully decoded."""
    residuals = np.empty_like(old_tables)
    for name in _CELL_DTYPE.names:
        residuals[name] = old_tables[name] - new_tables[name]
    peeled = _peel(residuals)
    is_decoded = (residuals == np.zeros((), _CELL_DTYPE)).all(axis=(1, 2))
    old_sizes = old_tables["count"][:, 0].sum(axis=1).tolist()

    def build_diff(removed: list[int], added: list[int], old_size: int) -> dict:
        union_size = old_size + len(added)
        similarity = (old_size - len(removed)) / union_size if union_size else 1.0
        return {
            "removed": sorted(removed),
            "added": sorted(added),
            "likeness": similarity,
            "width": old_tables.shape[2],
        }

    return [
        build_diff(*peeled[row], old_sizes[row]) if is_decoded[row] else None
        for row in range(len(residuals))
    ]


def _peel(tables: np.ndarray) -> list[tuple[list[int], list[int]]]:
    """Peel pure cells in place until none remain, returning each table's positive-count and negative-count digests."""
    peeled = [([], []) for _ in tables]
    # Bound the passes: each permanently empties a cell of a valid table, but a corrupt table can cycle forever.
    for _ in range(_NUM_SUBTABLES * tables.shape[2]):
        made_progress = False
        for subtable in range(_NUM_SUBTABLES):
            rows, cell_indices = np.nonzero(np.abs(tables["count"][:, subtable]) == 1)
            cells = tables[rows, subtable, cell_indices]
            signs = cells["count"]
            digests = cells["digests"] * signs.astype(np.uint64)
            is_pure = _compute_checksums(digests) == cells["checks"] * signs.astype(
                np.uint32
            )
            rows = rows[is_pure]
            digests = digests[is_pure]
            signs = signs[is_pure]
            _add(tables, rows, digests, -signs)
            for row, digest, sign in zip(
                rows.tolist(),
                digests.view(np.int64).tolist(),
                signs.tolist(),
                strict=True,
            ):
                peeled[row][sign < 0].append(digest)
                made_progress = True
        if not made_progress:
            break
    return peeled

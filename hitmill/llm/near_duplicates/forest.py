"""Generate candidate pairs from an LSH forest (Bawa, Condie and Ganesan, 2005), represented as sorted rows.

Each tree reads the signature from a different offset. It labels a text with a `stem`, a bucket key of
four MinHash values that no other tree uses in its stem, and a `branch` made of one byte from each of the
next eight values. When sorted by label, the texts in any subtree are contiguous.

A text's region is the largest subtree containing it that fits within `region_size`, so trees are descended
deeply where the corpus is dense and not at all where it is sparse. A text's candidates are the other texts in
its region, plus its neighbours in sort order, with which it shares its longest common prefixes.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.llm.arrays import lengths_to_parent_indices, ranges, runs
from hitmill.llm.near_duplicates.minhash import Resemblance

_BRANCH_DIGITS = 8
_ALTERNATE_BYTES_MASK = 0x00FF00FF00FF00FF


def find_lsh_candidates(texts: DataFrame, resemblance: Resemblance) -> DataFrame:
    """Return distinct candidate pairs of nodes `a` < `b`, given texts with a `node`, `n_shingles` and `signature`.

    A row with a null `b` flags `a` as overflow: it may share a stem with texts that it was not paired with.
    Any two texts with the same stem are either paired, too different in size, or both flagged as overflow.
    """
    bands = texts.select("*", F.posexplode("signature").alias("tree", "word"))
    second_band, third_band = (
        F.get("signature", (F.col("tree") + offset) % resemblance.trees)
        for offset in (1, 2)
    )
    branch = second_band.bitwiseAND(_ALTERNATE_BYTES_MASK).bitwiseOR(
        third_band.bitwiseAND(~_ALTERNATE_BYTES_MASK)
    )
    labels = bands.select(
        F.xxhash64("tree", "word").alias("stem"),
        branch.alias("branch"),
        "node",
        "n_shingles",
    )
    # Range partitioning splits a hot stem across partitions, which avoids skew.
    sort_keys = ["stem", "branch", "node"]
    ordered = labels.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return ordered.mapInArrow(
        lambda batches: _scan_label_range(batches, resemblance), "a bigint, b bigint"
    ).distinct()


def _scan_label_range(
    batches: Iterable[pa.RecordBatch], resemblance: Resemblance
) -> Iterator[pa.RecordBatch]:
    """Scan one range partition. Its first and last stems may span partitions, so they are flagged as overflow."""
    rows = np.empty((4, 0), np.int64)
    for batch in batches:
        is_first_batch = rows.size == 0
        rows = np.hstack(
            [
                rows[:, -resemblance.region_size :],
                np.stack([col.to_numpy() for col in batch.columns]),
            ]
        )
        stem, branch, node, size = rows
        _, stem_sizes = runs(stem)
        bucket_size = np.repeat(stem_sizes, stem_sizes)
        yield _build_overflow_batch(
            node[
                (bucket_size > resemblance.region_size)
                | is_first_batch & (stem == stem[0])
            ]
        )
        yield _build_pair_batch(*rows[:, bucket_size > 1], resemblance)
    yield _build_overflow_batch(rows[2, rows[0] == rows[0, -1:]])


def _build_overflow_batch(nodes: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"a": nodes, "b": pa.nulls(len(nodes), pa.int64())})


def _build_pair_batch(
    stem: np.ndarray,
    branch: np.ndarray,
    node: np.ndarray,
    size: np.ndarray,
    resemblance: Resemblance,
) -> pa.RecordBatch:
    positions = np.arange(len(node))
    n_partners = np.zeros(len(node), np.int64)
    n_partners[:-1] = stem[:-1] == stem[1:]
    for depth in range(_BRANCH_DIGITS + 1):
        prefix = (
            branch >> 8 * (_BRANCH_DIGITS - depth) if depth else np.zeros_like(branch)
        )
        starts = np.union1d(runs(stem)[0], runs(prefix)[0])
        lengths = np.diff(starts, append=len(node))
        n_following = (
            np.repeat(
                np.where(lengths <= resemblance.region_size, starts + lengths, 0),
                lengths,
            )
            - positions
            - 1
        )
        n_partners = np.maximum(n_partners, n_following)
    pairs = np.stack(
        [lengths_to_parent_indices(n_partners), ranges(positions + 1, n_partners)]
    )
    pairs = pairs[
        :,
        100 * size[pairs].min(axis=0) >= resemblance.percent * size[pairs].max(axis=0),
    ]
    return pa.record_batch({"a": node[pairs].min(axis=0), "b": node[pairs].max(axis=0)})

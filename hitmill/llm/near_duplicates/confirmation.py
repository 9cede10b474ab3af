"""Verify candidate pairs on their full shingle sets, without shuffling two sets for every pair.

Texts are compared within blocks. A text has one membership row in a block, regardless of how many texts it is
compared with there. A bounded number of members are `held` in memory, and the rest are streamed as probes.
"""

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.llm.arrays import isin_sorted
from hitmill.llm.near_duplicates.contraction import label_by_min_node
from hitmill.llm.near_duplicates.tiles import Tile

_LINKS_PER_BATCH = 10_000

# A tile's probes are compared in groups that use roughly this many array cells.
_CELLS_PER_STEP = 1 << 20


class _BlockMember(NamedTuple):
    block: int
    node: int
    # Texts in the same component are already known to be connected and are not compared.
    component: int
    held: bool
    # Nodes to compare with, if they are held. None in a tile, where every member is compared with all held members.
    partners: list[int] | None
    shingles: np.ndarray


def assign_pairs_to_blocks(
    neighbour_pairs: DataFrame, pivot_pairs: DataFrame
) -> DataFrame:
    """Return block membership rows for the candidate pairs `a`, `b`.

    A node has few `neighbour_pairs`, but may be the `b` of any number of `pivot_pairs`.
    Each `a` is held in the block of its highest-numbered neighbour, so a group of duplicates lands in one block
    and no block holds more texts than a single node has neighbours.
    """
    pairs = neighbour_pairs.withColumn("host", F.col("b")).union(
        pivot_pairs.withColumn("host", F.col("a"))
    )
    endpoints = F.array(
        F.struct(
            F.col("a").alias("node"),
            F.lit(True).alias("held"),
            F.col("b").alias("partner"),
        ),
        F.struct(
            F.col("b").alias("node"),
            F.lit(False).alias("held"),
            F.col("a").alias("partner"),
        ),
    )
    assigned = pairs.withColumn(
        "block", F.max("host").over(Window.partitionBy("a"))
    ).select("block", F.inline(endpoints))
    members = assigned.groupBy("block", "node").agg(
        F.bool_or("held").alias("held"), F.collect_set("partner").alias("partners")
    )
    return members.withColumn("component", F.col("node"))


def verify_candidates(
    members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return links `a`, `b` between components, with the same connectivity as the full set of true matches."""

    def find_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = itertools.groupby(
            _iter_block_members(batches),
            lambda member: (member.block, member.partners is None),
        )
        per_block = (
            (_find_tile_links if is_tile else _find_pair_links)(block, percent)
            for (_, is_tile), block in blocks
        )
        links = itertools.chain.from_iterable(per_block)
        while chunk := [*itertools.islice(links, _LINKS_PER_BATCH)]:
            yield pa.record_batch([*np.array(chunk).T], names=["a", "b"])

    joined = members.join(shingle_sets, "node").select(*_BlockMember._fields)
    return (
        joined.repartition("block")
        .sortWithinPartitions("block", F.desc("held"))
        .mapInArrow(find_links, "a long, b long")
    )


def _iter_block_members(batches: Iterable[pa.RecordBatch]) -> Iterator[_BlockMember]:
    for batch in batches:
        *columns, shingle_sets = batch.columns
        shingles = np.split(
            shingle_sets.values.to_numpy(), shingle_sets.offsets.to_numpy()
        )[1:-1]
        yield from map(
            _BlockMember, *(column.to_pylist() for column in columns), shingles
        )


def _find_tile_links(
    block: Iterator[_BlockMember], percent: int
) -> Iterator[tuple[int, int]]:
    indexed, first_probe = [], []
    for member in block:
        (indexed if member.held else first_probe).append(member)
        if first_probe:
            break
    if not indexed:
        return
    tile = Tile([m.shingles for m in indexed])
    components = np.array([m.component for m in indexed])
    for group in _iter_member_groups(
        itertools.chain(indexed, first_probe, block), tile
    ):
        probe_idx, match_idx = tile.resembling([m.shingles for m in group], percent)
        labels, ranks = np.unique(
            np.append([m.component for m in group], components), return_inverse=True
        )
        roots = labels[
            label_by_min_node(
                np.stack([ranks[probe_idx], ranks[len(group) + match_idx]]), len(labels)
            )
        ]
        yield from zip(labels[labels != roots], roots[labels != roots], strict=True)


def _iter_member_groups(
    members: Iterable[_BlockMember], tile: Tile
) -> Iterator[list[_BlockMember]]:
    group, cells = [], 0
    for member in members:
        if cells >= _CELLS_PER_STEP:
            yield group
            group, cells = [], 0
        group.append(member)
        cells += tile.cells(len(member.shingles))
    yield group


def _find_pair_links(
    block: Iterable[_BlockMember], percent: int
) -> Iterator[tuple[int, int]]:
    indexed, parents = {}, {}

    def find_root(component: int) -> int:
        while component in parents:
            component = parents[component]
        return component

    for member in block:
        candidates = [indexed[node] for node in member.partners if node in indexed]
        root = find_root(member.component)
        for other in candidates:
            if (
                other_root := find_root(other.component)
            ) != root and _meets_jaccard_threshold(
                member.shingles, other.shingles, percent
            ):
                yield root, other_root
                parents[root] = other_root
                root = other_root
        if member.held:
            indexed[member.node] = member


def _meets_jaccard_threshold(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    overlap = np.count_nonzero(isin_sorted(left, right))
    return 100 * overlap >= percent * (len(left) + len(right) - overlap)

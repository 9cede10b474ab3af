"""Find the connected components of a graph of integer nodes by repeated local contraction.

Each task contracts the edges in its partition (Łącki, Mirrokni and Włodarczyk, 2018). A node
seen by several tasks links their results, and this much smaller graph is contracted recursively. The components
do not depend on the partitioning, so the edges of a high-degree node can be split across tasks.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.llm.arrays import splitmix64
from hitmill.operators.skew import join_lookup
from hitmill.storage.scratch import materialize

# Number of Arrow batches (10,000 edges each by default) that are contracted together.
_BATCHES_PER_CHUNK = 100


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges `a`, `b` with a representative node as its `component`, materialized."""
    a, b = F.col("a"), F.col("b")
    symmetric = edges.select(
        F.inline(F.array(F.struct(a, b), F.struct(b.alias("a"), a.alias("b"))))
    )
    stars = (
        symmetric.hint("rebalance", "a")
        .sortWithinPartitions("a")
        .mapInArrow(_contract_edges, "node long, root long")
    )
    node_roots = materialize(
        stars.groupBy("node").agg(F.collect_set("root").alias("roots")), "contracted"
    )
    parents = node_roots.select("node", F.array_min("roots").alias("component"))
    root_edges = node_roots.select(
        F.array_min("roots").alias("a"), F.explode("roots").alias("b")
    ).filter(a != b)
    return (
        parents
        if root_edges.isEmpty()
        else materialize(
            relabel_components(parents, find_connected_components(root_edges)),
            "components",
        )
    )


def relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's `component` with the larger component it was merged into, if any.

    One component may account for a large share of the rows, so the join avoids sending them all to one task.
    """
    joined = join_lookup(
        df, components.toDF("component", "larger"), ["component"], "left"
    )
    return joined.withColumn("component", F.coalesce("larger", "component")).select(
        df.columns
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    while chunk := [*itertools.islice(batches, _BATCHES_PER_CHUNK)]:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.concat_batches(chunk).columns]
        )
        # Choose roots in hash order, so that chains contract quickly regardless of how their nodes are numbered.
        _, first_indices, ranks = np.unique(
            splitmix64(endpoints), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[label_by_min_node(ranks.reshape(2, -1), len(nodes))],
            }
        )


def label_by_min_node(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node from 0 to `n_nodes` - 1 with the smallest node in its connected component."""
    labels = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        edges = labels[edges]
        edges = edges[:, edges[0] != edges[1]]
    return labels

"""Graph algorithms implemented as iterative joins over edges with the string columns `src` and `dst`.

High-degree nodes are common in these graphs, so every join from a node to its edges is a `SkewedTable` join.
Lineage is truncated by checkpointing every few iterations; the edges are shuffled once between checkpoints.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.operators.skew import SkewedTable, with_group_aggregates
from hitmill.storage.scratch import materialize

_CHECKPOINT_INTERVAL = 5


def page_rank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    iterations: int,
    damping: float,
    unused_name: str,
) -> DataFrame:
    """Compute the PageRank `score` of each `node`, given materialized edges with a `weight`.

    Dangling nodes (those without outgoing edges) distribute their score uniformly. As they all behave
    the same, they are merged into one node named `unused_name` (Ipsen and Selee, 2007) and separated
    in the last iteration. This shrinks the graph and avoids a global sum in each iteration.
    """
    merged_node = F.lit(unused_name)
    out_weights_df = edges_df.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("out_weight")
    )
    nodes_df = materialize(nodes_df.join(out_weights_df, "node", "left"), "rank-nodes")
    node_count, dangling_count = nodes_df.agg(
        F.count("*"), F.count_if(F.isnull("out_weight"))
    ).first()
    uniform_prob = 1 / max(node_count, 1)
    uniform_score = F.when(
        F.col("dst") == merged_node, dangling_count * uniform_prob
    ).otherwise(uniform_prob)

    def update_scores(scores_df: DataFrame, transitions: SkewedTable) -> DataFrame:
        contribs_df = (
            transitions.join(scores_df)
            .groupBy("dst")
            .agg(F.sum(F.col("score") * F.col("share")).alias("received"))
        )
        return contribs_df.select(
            "dst", (1 - damping) * uniform_score + damping * F.col("received")
        ).toDF("src", "score")

    transitions_df = materialize(
        _build_transitions(nodes_df, edges_df, merged_node, uniform_prob), "rank-flows"
    )
    merged_df = materialize(
        _merge_dangling_nodes(transitions_df, nodes_df, merged_node),
        "rank-lumped-flows",
    )
    scores_df = (
        merged_df.filter(F.col("src") == merged_node)
        .select("dst", uniform_score)
        .toDF("src", "score")
    )
    merged_transitions = SkewedTable(merged_df, ["src"])
    for iteration in range(1, iterations):
        scores_df = update_scores(scores_df, merged_transitions)
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores_df = materialize(scores_df, "rank-scores")
    return update_scores(scores_df, SkewedTable(transitions_df, ["src"])).toDF(
        "node", "score"
    )


def _build_transitions(
    nodes_df: DataFrame, edges_df: DataFrame, merged_node: Column, uniform_prob: float
) -> DataFrame:
    """Return the transition probability (`share`) along each edge, and from the merged node to every node."""
    weighted_df = SkewedTable(edges_df, ["src"]).join(
        nodes_df.withColumnRenamed("node", "src")
    )
    normalized_df = weighted_df.select(
        "src", "dst", (F.col("weight") / F.col("out_weight")).alias("share")
    )
    return normalized_df.union(
        nodes_df.select(merged_node, "node", F.lit(uniform_prob))
    )


def _merge_dangling_nodes(
    transitions_df: DataFrame, nodes_df: DataFrame, merged_node: Column
) -> DataFrame:
    """Redirect all transitions into dangling nodes to the merged node."""
    target = F.when(F.isnull("out_weight"), merged_node).otherwise(F.col("dst"))
    joined_df = SkewedTable(transitions_df, ["dst"]).join(
        nodes_df.withColumnRenamed("node", "dst")
    )
    # A zero-weight self-loop keeps the merged node in every iteration, even if the graph has no dangling nodes.
    self_loop_df = transitions_df.sparkSession.range(1).select(
        merged_node, merged_node, F.lit(0.0)
    )
    merged_df = joined_df.select("src", target.alias("dst"), "share").union(
        self_loop_df
    )
    return merged_df.groupBy("src", "dst").agg(F.sum("share").alias("share"))


def shortest_distances(origins_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return each `node` reachable from `origins_df`, with its `depth` and the smallest `origin` at that depth.

    Edges into visited nodes are pruned at every checkpoint, so deeper levels of the search process little data.
    """
    visited_dfs = [
        materialize(
            origins_df.select("node", F.lit(0), "node").toDF("node", "depth", "origin"),
            "reached",
        )
    ]
    depth = 0
    while not (
        frontier_df := visited_dfs[-1].filter(F.col("depth") == depth)
    ).isEmpty():
        reached_df = visited_dfs[-1].select(F.col("node").alias("dst"))
        edges_df = materialize(
            SkewedTable(edges_df.select("src", "dst"), ["dst"]).join(
                reached_df, "left_anti"
            ),
            "open-edges",
        )
        visited_dfs.append(
            materialize(
                _expand_frontier(frontier_df, SkewedTable(edges_df, ["src"]), depth),
                "reached",
            )
        )
        depth += _CHECKPOINT_INTERVAL
    return functools.reduce(DataFrame.union, visited_dfs)


def _expand_frontier(
    frontier_df: DataFrame, edges: SkewedTable, depth: int
) -> DataFrame:
    """Return the nodes within `_CHECKPOINT_INTERVAL` hops of the frontier, each with its minimum depth and origin."""
    level_dfs = []
    for hop in range(1, _CHECKPOINT_INTERVAL + 1):
        out_edges_df = edges.join(
            frontier_df.select(F.col("node").alias("src"), "origin")
        )
        frontier_df = out_edges_df.groupBy(F.col("dst").alias("node")).agg(
            F.min("origin").alias("origin")
        )
        level_dfs.append(
            frontier_df.select(
                "node",
                F.struct(F.lit(depth + hop).alias("depth"), "origin").alias("way"),
            )
        )
    shortest_df = (
        functools.reduce(DataFrame.union, level_dfs)
        .groupBy("node")
        .agg(F.min("way").alias("way"))
    )
    return shortest_df.select("node", "way.*")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node connected to it. That root node has no row itself.

    Alternating large-star and small-star steps (Kiveris et al., 2014) converge in a number of
    iterations that grows with the logarithm of a component's size rather than with its diameter.
    """
    src = F.col("src")
    dst = F.col("dst")
    min_neighbour = F.col("least")
    links_df = _canonicalize_edges(edges_df)
    while not _is_star_forest(links_df):
        neighbours_df = with_group_aggregates(
            links_df.union(links_df.select(dst, src)), ["src"], least=F.min(dst)
        )
        links_df = _canonicalize_edges(
            neighbours_df.filter(dst > src).select(
                dst.alias("src"), F.least(src, min_neighbour).alias("dst")
            )
        )
        smaller_neighbours_df = with_group_aggregates(
            links_df, ["src"], least=F.min(dst)
        )
        links_df = _canonicalize_edges(
            smaller_neighbours_df.select(
                F.explode(F.array(src, dst)).alias("src"), min_neighbour.alias("dst")
            )
        )
    return links_df.toDF("node", "component")


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Orient each edge towards its smaller node, drop self-loops and duplicates, and materialize the result."""
    oriented_df = edges_df.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    return materialize(
        oriented_df.filter(F.col("src") != F.col("dst")).distinct(), "links"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has a total degree of one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("src", "dst")).alias("side", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("side") == 0).alias("points")
    )
    return degrees_df.filter(F.col("points") & (F.col("edges") > 1)).isEmpty()

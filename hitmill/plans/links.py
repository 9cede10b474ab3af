"""PageRank and click depth over the graph of links that visitors followed."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions.urls import strip_query_and_fragment, extract_page_path
from hitmill.operators import graphs
from hitmill.operators.skew import SkewedTable
from hitmill.storage.scratch import materialize


@dataclass(frozen=True)
class LinkGraph:
    """A directed graph with one `node` per visited page and edges weighted by hit count, excluding self-loops."""

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, hits: DataFrame) -> Self:
        """Build and materialize the graph in one pass over the hits."""
        transitions = hits.groupBy(
            strip_query_and_fragment(F.col("urlref")).alias("src"),
            strip_query_and_fragment(F.col("url")).alias("dst"),
        )
        transitions = materialize(
            transitions.agg(F.count("*").alias("weight")), "arrivals"
        )
        nodes = transitions.select(F.col("dst").alias("node")).distinct()
        candidate_edges = SkewedTable(
            transitions.filter(F.col("src") != F.col("dst")), ["src"]
        )
        return cls(
            nodes,
            materialize(candidate_edges.join(nodes.toDF("src"), "left_semi"), "links"),
        )

    def page_rank(self, iterations: int = 20, damping: float = 0.85) -> DataFrame:
        """Return each `page` with its PageRank `score` and in-degree (`in_links`)."""
        # "#" is a safe sentinel because fragments are stripped from page URLs.
        scores = graphs.page_rank(
            self.nodes, self.edges, iterations, damping, unused_name="#"
        )
        in_links = self.edges.groupBy(F.col("dst").alias("node")).agg(
            F.count("*").alias("in_links")
        )
        return (
            scores.join(in_links, "node", "left")
            .fillna(0, ["in_links"])
            .withColumnRenamed("node", "page")
        )

    def click_depth(self) -> DataFrame:
        """Return each `page` with its nearest `home_page` and the distance in clicks; both are null if unreachable."""
        home_pages = self.nodes.filter(extract_page_path(F.col("node")) == "/")
        depths = self.nodes.join(
            graphs.shortest_distances(home_pages, self.edges), "node", "left"
        )
        return depths.withColumnsRenamed({"node": "page", "origin": "home_page"})

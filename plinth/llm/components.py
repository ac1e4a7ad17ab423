"""Connected components of a large graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.llm.common import cut_lineage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link every node's neighbours to the smallest node around it.

    The large star moves the neighbours above a node, the small star those below
    it and the node itself. The smallest neighbour is found by an aggregate, so a
    node with very many neighbours is reduced before the shuffle.
    """
    if large:
        near = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = near.join(least, "a")
    if large:
        out = moved.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return out.filter(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edge list ``(a, b)`` of numbers.

    ``root`` is the smallest node of the component. Self-links and repeated links
    are allowed; nodes that only link to themselves are left out, as are NULLs.
    """
    edges = cut_lineage(edges.select("a", "b").dropna().filter(F.col("a") != F.col("b")).distinct())
    seen = None
    while True:
        edges = cut_lineage(_star(_star(edges, large=True), large=False))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = state

"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.session import materialize


def _to_smallest(edges: DataFrame, larger_side: bool) -> DataFrame:
    """Point neighbours of each node to the smallest among them and the node.

    On the larger side the neighbours above the node move, on the smaller side those below it and itself.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger_side:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    moved = both.join(smallest, "a")
    moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")) if larger_side else (
        moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(smallest.select("a", F.col("root").alias("b")))
    )
    return moved.where("a <> b")


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``edges`` (``a``, ``b``).

    Stars are folded into their smallest node until nothing changes, which takes about as many steps as the
    logarithm of the longest path.  Every step works on the edges alone and pre-aggregates by node, so that
    a node with very many edges is no bottleneck.
    """
    edges = materialize(edges.where("a <> b").select("a", "b").distinct(), spark, "edges")
    state = None
    while not edges.isEmpty():
        edges = materialize(_to_smallest(_to_smallest(edges, True), False).distinct(), spark, "edges")
        now = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("digest")).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())

"""Connected components of a distributed edge list.

Alternating large-star and small-star steps rewire every node to ever smaller
neighbours until each component is a star around its smallest node (Kiveris et
al., "Connected Components in MapReduce and Beyond", 2014). Each step is one
grouped minimum, pre-aggregated before its shuffle, and one join back, so a
node with very many neighbours never has to fit one task. The number of steps
grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of each node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    return (
        both.where("b > a")
        .join(lowest, "a")
        .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a <> b").union(lowest.select("a", F.col("low").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) from edges ``a``-``b``.

    Only nodes with an edge to another node appear. NULLs and loops are ignored.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = saved(edges.where("a <> b").distinct())
    seen = None
    while True:
        edges = saved(_small_star(_large_star(edges)).distinct())
        now = edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
        ).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )

"""Connected components of a large graph, by joins and aggregations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from silvertide.plans.storage import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to its smallest one."""
    both = edges.union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("least"))
    moved = edges.join(smallest, "u").filter("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.union(smallest).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``component`` (the component's smallest node) for every node
    of ``edges`` but the smallest of each component; edges are (u, v) with u > v.

    Alternates two contractions until nothing changes, which takes a number of steps
    that grows with the logarithm of the graph; each step is checkpointed, so lost
    executors cost one step at most. An edge list without rows has no components.
    """
    checkpoint_root(edges.sparkSession)
    state = None
    while True:
        edges = edges.checkpoint()
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state or seen[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = seen
        edges = _small_star(_large_star(edges))

"""Connected components of a graph of any size, by alternating star operations.

Each step links the neighbours of a node to the smallest of them, first the larger ones, then the
smaller ones. Long chains shrink by a constant factor each time, so the number of steps grows with
the logarithm of the graph's size. Nodes and labels stay in tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import stored


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))
    return both.where("other > node").join(lowest, "node").select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = edges.join(lowest, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.union(lowest.select("high", "root")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for the nodes that the two integer columns of ``links`` join.

    A component is named by its smallest node. Repeated and reversed links, and links of a node to
    itself, change nothing; a node that is linked to itself alone, or has a null partner, has no row.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(f"`{a}` <> `{b}`").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("sum")).first()
        if state == seen or not state.n:
            break
        seen = state
        edges = stored(small_star(large_star(edges)), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())

"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestat.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low <> least").select("low", "least")
    return least.union(moved).toDF("high", "low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node that has an edge; the component is its smallest node.

    `edges` has two columns of one orderable type. Loops, repeated edges and either direction
    are fine; edges with a null end are ignored. Large-star and small-star alternate until
    every edge leads to the smallest node, which takes about the logarithm of a component's
    diameter in steps. Each step keeps one row per edge, and only sums reach the driver.
    """
    one, two = (F.col(c) for c in edges.columns)
    edges = edges.where(one != two).select(
        F.greatest(one, two).alias("high"), F.least(one, two).alias("low")
    ).distinct()
    edges, before = stored(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = stored(_small_star(_large_star(edges)))
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")

"""Connected components of a graph too large for one machine.

Edges are rewritten until every node points at the smallest one it can reach:
each node hands its smallest neighbour first to its larger neighbours, then to its
smaller ones.  The number of rounds grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cancellens.llm.storage import stored


def _hand_over(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect neighbours of each node on one side of it to the smallest of them."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    near = both.where(F.col("b") > F.col("a")) if larger else both
    told = near.join(least, "a").select(F.col("b").alias("node"), "least")
    if not larger:
        told = told.unionByName(least.select(F.col("a").alias("node"), "least"))
    return told.where(F.col("node") != F.col("least")).select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); a component is named by its smallest node."""
    edges = stored(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges",
    )
    state = None
    while True:
        edges = stored(_hand_over(_hand_over(edges, larger=True), larger=False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())

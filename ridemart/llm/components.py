"""Connected components of a link table, by repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.storage import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Each round points every larger neighbour of a node at the smallest one near it, first over all links and then over
    those to smaller nodes, until each node is linked to the smallest of its component alone. A node's minimum is
    combined before the shuffle, so a node with very many links isn't gathered.
    """
    current = work.save(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not settled(current):
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        wide = work.save(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        following = work.save(near.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        work.drop(wide)
        work.drop(current)
        current = following
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def settled(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller node, and that one has none."""
    again = links.groupBy("a").count().filter("count > 1")
    onward = links.alias("x").join(links.alias("y"), F.col("x.b") == F.col("y.a"), "left_semi")
    return again.isEmpty() and onward.isEmpty()

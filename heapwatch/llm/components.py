"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heapwatch.sources.workspace import discard, saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``) can reach.

    Returns ``node`` and ``component``, with one row for each node that differs
    from its component. Alternates two steps until only stars are left: the
    neighbours above a node are tied to the smallest node around it, then those
    below. Each is an aggregate and a join, so a node with many links is no
    burden to one task, and long chains halve in every round.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).filter("node != component").distinct(), "links")
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        # Written first, as only then can Spark split the links of one node in the join.
        nearest = saved(_least(both), "least")
        above = _tie(nearest, both.filter("component > node"))
        least = _least(above)
        below = _tie(least, above).unionByName(least.filter("node != component")).distinct()
        done, edges = edges, saved(below, "links")
        discard(done, nearest)
    return edges


def _settled(edges: DataFrame) -> bool:
    """Is each node tied to one other, which is tied to none?"""
    ends = edges.select(F.col("node").alias("at"), F.lit(1).alias("tied")).unionByName(edges.select(F.col("component").alias("at"), F.lit(0).alias("tied")).distinct())
    return ends.groupBy("at").agg(F.sum("tied").alias("tied"), F.min("tied").alias("least")).filter("tied > 1 or tied = 1 and least = 0").isEmpty()


def _least(links: DataFrame) -> DataFrame:
    """The smallest among each node and its neighbours."""
    return links.groupBy("node").agg(F.min("component").alias("seen")).select("node", F.least("node", "seen").alias("component"))


def _tie(least: DataFrame, links: DataFrame) -> DataFrame:
    """Tie each node's neighbours to the smallest around it."""
    tied = links.withColumnRenamed("component", "other").join(least, "node")
    return tied.select(F.col("other").alias("node"), "component").filter("node != component").distinct()

"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``, longs).

    The component is its smallest node. Links are rewired by alternating large-star and small-star
    steps until each node points at its component's smallest node, which takes about as many
    rounds as the logarithm of the longest chain. Each round is checkpointed in the shared folder.
    No links give no rows.
    """
    edges = _distinct(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        stars = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _with_smallest(_distinct(stars.where("a <> b"), keep=False))
        rewired = small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = _distinct(rewired.union(small.select("a", F.col("low").alias("b"))))
        before, state = state, edges.agg(F.count("*"), F.sum(F.hash("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())


def _distinct(edges: DataFrame, keep: bool = True) -> DataFrame:
    return materialize(edges.distinct()) if keep else edges.distinct()


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each link with the smallest node among ``a`` and all nodes it links to."""
    lows = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return edges.join(lows, "a")

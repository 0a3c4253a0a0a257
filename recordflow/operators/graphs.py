"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.sources.storage import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in 'links' (a, b): the least node it is connected to.

    Alternating star contraction: each node passes its larger, then its smaller
    neighbours on to the least neighbour, until only stars are left. A node's
    links are aggregated, never gathered in a list, and every step is written
    to the shared checkpoint folder. The number of steps grows with the
    logarithm of the largest component.
    """

    def contracted(pairs: DataFrame, larger: bool) -> DataFrame:
        """Link neighbours of each node u to the least node m around it."""
        if larger:
            both = pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).union(pairs.select("b", "a"))
        else:
            both = pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        # Written first, so that Spark can split the join at a node with very many links.
        least = materialize(both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")), "least")
        moved = both.join(least, "u").select(F.col("m").alias("a"), F.when(F.col("v") > F.col("u"), F.col("v")).otherwise(F.col("u") if larger else F.col("v")).alias("b"))
        if not larger:
            moved = moved.union(least.select("m", "u"))
        return moved.where("a <> b").distinct()

    def state(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    pairs = materialize(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    before, now = None, state(pairs)
    while now != before:
        pairs = materialize(contracted(contracted(pairs, True), False), "links")
        before, now = now, state(pairs)
    return pairs.select(F.col("b").alias("node"), F.col("a").alias("component")).union(pairs.select("a", "a").distinct())

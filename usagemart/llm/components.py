"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """id and component, the smallest id that can be reached, for every id in the edges (columns a and b).

    Each round replaces edges so that every id points to the smallest one it
    knows: first all larger neighbours are tied to an id's smallest neighbour,
    then the smaller ones are. The edges become stars round the components'
    smallest ids within a few rounds, and never more than they were. Neighbours
    are only ever counted and joined, not gathered, so an id may have any number.
    """
    def turned(pairs: DataFrame) -> DataFrame:
        """Pairs with the larger id first; edges from an id to itself carry nothing."""
        return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = turned(edges.select("a", "b")).checkpoint()
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = turned(large)
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        edges = turned(small.select("a", F.col("low").alias("b")).union(small.select("b", "low"))).checkpoint()
        now = state(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)

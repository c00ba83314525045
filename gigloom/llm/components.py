"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigloom.llm.storage import gathered, written


def _neighbour_minimum(links: DataFrame) -> DataFrame:
    """Each node with the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def _count_and_sum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links``, a table of pairs of longs.

    Links are turned towards the smallest neighbour from both ends in turn, until
    every component is a star.  The number of steps grows with the logarithm of
    the longest chain, and no step holds a component in one task.
    """
    a, b = links.columns
    links = written(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links")
    last, state = None, _count_and_sum(links)
    while state != last:
        both = links.union(links.select("b", "a"))
        large = both.join(_neighbour_minimum(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a > b").distinct()
        least = _neighbour_minimum(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        # Turning links never adds any.
        links = written(gathered(small.where("a > b").distinct(), state[0]), "links")
        last, state = state, _count_and_sum(links)
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
    return gathered(nodes, 2 * state[0])

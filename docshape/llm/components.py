"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshape.llm.saved import saved


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links (a, b) of any ordered type, the smallest node that each linked node reaches, as (node, root).

    Links may repeat and run either way; those with a null or of a node to itself are left out. Every
    round hangs the larger neighbours of each node, then its smaller ones, below its smallest neighbour.
    The number of links never grows, and the rounds (about the logarithm of the longest path) end when
    nothing changes. Each round is saved, so a lost executor costs one round at most.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = saved(edges, "components")
    before, state = None, _state(edges)
    while state != before:
        before = state
        edges = saved(_smaller(saved(_larger(edges), "components")).distinct(), "components")
        state = _state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _lowest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour `low` of each node that has smaller ones.

    It is saved, so that a join with it is between two plain tables: only then does Spark split the many links of
    one node over tasks.
    """
    return saved(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")), "components").hint("merge")


def _larger(edges: DataFrame) -> DataFrame:
    lowest = _lowest(edges)
    return edges.join(lowest, edges.b == lowest.node, "left").select("a", F.coalesce("low", "b").alias("b"))


def _smaller(edges: DataFrame) -> DataFrame:
    lowest = _lowest(edges)
    moved = edges.join(lowest, edges.a == lowest.node).where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("node", "low"))

"""Connected components of a graph that is stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.tables import stored


def _pull(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of every node on its smallest neighbour."""
    if both_ways:
        edges = edges.union(edges.select(F.col("b"), F.col("a")))
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    pulled = edges.join(least, "a")
    if both_ways:
        moved = pulled.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = pulled.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least)
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    ``edges`` has the long columns ``a`` and ``b``. Returns ``node`` and
    ``root`` for all nodes that have an edge to another node. Larger and
    smaller neighbours move to the smallest one by turns until nothing
    changes, which takes about the logarithm of the longest path; each turn
    is written to the shared folder. No edges give no rows.
    """
    mark = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct())
    before = edges.agg(*mark).first()
    while before[0]:
        edges = stored(_pull(_pull(edges, True), False))
        after = edges.agg(*mark).first()
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(edges.select("b", "b")).distinct())

"""Chains of references within one table, such as accounts that are billed to other accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.session import shared_dir


def chain_ends(links: DataFrame, node: str, target: str, end: str) -> DataFrame:
    """Follow every row's ``target`` from row to row, and return each ``node`` with its chain's ``end``.

    A chain ends at a node that names itself, or whose target is null or not
    among the nodes. A chain that runs into a cycle ends at the cycle's
    smallest node. Nodes are unique.

    Each round doubles the number of steps taken, so a chain of a million
    nodes takes about twenty joins. ``_low`` is the smallest node on the way:
    once no way gives a smaller one and no more nodes drop out as
    destinations, all destinations lie in cycles that were walked whole (a
    node that names itself is a cycle of one).
    """
    shared_dir(links.sparkSession)
    known = links.select(F.col(node).alias("_known"))
    steps = (links.select(F.col(node).alias("_node"), F.col(target).alias("_target"))
             .join(known, F.col("_target") == F.col("_known"), "left")
             .select("_node", F.coalesce("_known", "_node").alias("_next"), F.col("_node").alias("_low"),
                     F.lit(True).alias("_lower")).checkpoint())
    before = None
    while True:
        ends = steps.agg(F.count_distinct("_next").alias("n"), F.bool_or("_lower").alias("lower")).first()
        ahead = steps.select(F.col("_node").alias("_via"), F.col("_next").alias("_far"), F.col("_low").alias("_far_low"))
        further = steps.join(ahead, F.col("_next") == F.col("_via"))
        if ends.n == before and not ends.lower:
            return further.select(F.col("_node").alias(node), F.col("_far_low").alias(end))
        before = ends.n
        steps = further.select("_node", F.col("_far").alias("_next"), F.least("_low", "_far_low").alias("_low"),
                               (F.col("_far_low") < F.col("_low")).alias("_lower")).checkpoint()

"""Current state of re-sent records: the latest version per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version are copies of one row, so any of them is
    the answer and the result does not depend on load order or repeats.
    Ties on ``version`` are broken by the whole row, which keeps the choice
    deterministic even when copies differ.

    Most records come once, so comparing them before the shuffle would sort
    every whole row twice for nothing. Rows are dealt by ranges of ``key``
    first and stay in that order: each task returns its keys sorted.
    """
    others = [c for c in df.columns if c not in (key, version)]
    latest = F.max(F.struct(version, *others)).alias("_r")
    return (df.repartitionByRange(key).groupBy(key).agg(latest)
            .select(*[key if c == key else F.col(f"_r.{c}").alias(c) for c in df.columns]).sortWithinPartitions(key))

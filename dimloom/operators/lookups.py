"""Lookups: left joins of a wide row to small keyed tables.

A lookup never adds or drops rows of the base: the looked-up table is first
reduced to one row per key (copies collapse; between true conflicts the
smallest row wins, deterministically). Spark chooses the join by the size in
bytes: a small side is broadcast, a larger one is shuffled, where adaptive
execution can split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """Reduce ``df`` to one row per non-null ``key`` (the smallest row wins)."""
    others = [c for c in df.columns if c != key]
    if not others:
        return df.where(F.col(key).isNotNull()).distinct()
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.min(F.struct(*others)).alias("_row"))
            .select(key, "_row.*"))


def lookup(base: DataFrame, table: DataFrame, base_key: str, table_key: str,
           columns: dict[str, str], unique: bool = False) -> DataFrame:
    """Left-join ``table`` on ``base_key = table_key`` adding ``columns``.

    ``columns`` maps a column of ``table`` to its name in the output. A miss
    (or a NULL key) gives NULLs. ``unique`` says ``table`` already holds one row per key, so the reduction
    (a shuffle of the lookup side) is skipped.
    """
    side = table.select(F.col(table_key).alias("_lk"), *[F.col(src).alias(dst) for src, dst in columns.items()])
    side = side.where(F.col("_lk").isNotNull()) if unique else one_per_key(side, "_lk")
    return base.join(side, base[base_key] == side["_lk"], "left").drop("_lk")


def code_table(codes: DataFrame, code_set: str) -> DataFrame:
    """The (code_id, code_name) pairs of one code set of ``reference_codes``."""
    return codes.where(F.col("code_set") == F.lit(code_set)).select("code_id", "code_name")


def unique_codes(codes: DataFrame) -> DataFrame:
    """One row per (code_set, code_id), the smallest name winning between conflicts.

    Reduced once, every code lookup of a query filters this same frame, so
    Spark shuffles the code table once and reuses that exchange.
    """
    return (codes.where(F.col("code_id").isNotNull())
            .groupBy("code_set", "code_id").agg(F.min("code_name").alias("code_name")))


def code_lookup(base: DataFrame, codes: DataFrame, code_set: str, base_key: str, name: str,
                unique: bool = False) -> DataFrame:
    """Add ``name`` = the code name of ``base_key`` within ``code_set``, else NULL.

    Pass ``unique=True`` with codes from ``unique_codes``.
    """
    return lookup(base, code_table(codes, code_set), base_key, "code_id", {"code_name": name},
                  unique=unique)

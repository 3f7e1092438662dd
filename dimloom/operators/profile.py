"""Column profiles, mergeable column statistics and content digests: one aggregate pass each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows, NULLs, exact distinct non-NULL values, min and max per column.

    All columns are profiled in a single scan; the result has one row per
    column. ``min_value``/``max_value`` keep the column's type, so profiled
    columns of one call must share a type.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, c in enumerate(columns):
        aggs += [F.count(F.col(c)).alias(f"nn{i}"), F.count_distinct(F.col(c)).alias(f"d{i}"),
                 F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    one = df.agg(*aggs)
    rows = [one.select(F.lit(c).alias("column_name"), F.col("row_count").cast("bigint").alias("row_count"),
                       (F.col("row_count") - F.col(f"nn{i}")).cast("bigint").alias("null_count"),
                       F.col(f"d{i}").cast("bigint").alias("distinct_count"),
                       F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
            for i, c in enumerate(columns)]
    return reduce(DataFrame.unionByName, rows)


#: Registers of a distinct-value sketch, as a power of two; the standard error is 0.8 %.
SKETCH_BITS = 14


def column_sketches(df: DataFrame, by: list[str]) -> DataFrame:
    """Rows, NULLs and a sketch of the distinct values of every column, for each group of ``by``.

    The result has one row for each group and column. Values are hashed before
    they enter a sketch, so that empty text counts as a value.
    """
    stats = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("null_count"),
                      F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), F.lit(SKETCH_BITS)).alias("sketch"))
             for c in df.columns if c not in by]
    return (df.groupBy(*by).agg(F.count(F.lit(1)).alias("row_count"), F.array(*stats).alias("_stats"))
            .select(*by, "row_count", F.inline("_stats")))


def merged_sketches(sketches: DataFrame, by: list[str]) -> DataFrame:
    """Merge stored column statistics: exact counts, and distinct values within the sketch's error."""
    return (sketches.groupBy(*by, "column_name")
            .agg(F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
                 F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_values")))


def content_digest(columns: list[str]) -> Column:
    """A sum over row hashes: equal for equal rows in any order, repeats included.

    A hash skips nulls, so each row's null flags are hashed with its values.
    """
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    return F.coalesce(F.sum(row.cast("decimal(20,0)")), F.lit(0).cast("decimal(30,0)"))

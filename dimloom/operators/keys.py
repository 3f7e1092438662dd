"""Gap-free surrogate keys without a single-partition window.

``row_number() OVER (ORDER BY id)`` moves every row into one task. Here the
rows are range-partitioned on the whole sort key and sorted within each
partition; Spark samples the full composite key for the range bounds, so
even a leading value that holds a third of all rows is spread over several
partitions. The sorted partitions are checkpointed to the shared folder, so
the two passes below see exactly the same partitions (range bounds come from
a sample and could differ if recomputed). Each row's position inside its
partition comes from ``monotonically_increasing_id`` (partition index in the
upper bits, row index below); partition sizes become running offsets in a
table of one row per partition, which is broadcast back. The key is
offset + position + 1, equal to the global row number for any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.session import shared_dir

_ID = "_key_mid"
_PART = "_key_part"
_POS = "_key_pos"
_OFFSET = "_key_offset"
_ROW_BITS = 33


def _order(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def assign_keys(df: DataFrame, order_by: list[str], key: str, start_after: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``key`` = ``start_after`` + 1..N in ascending ``order_by`` (nulls first).

    Rows equal in every ``order_by`` column take consecutive keys in either
    order. ``partitions`` defaults to ``spark.sql.shuffle.partitions``; the
    offset table has one row per partition, which bounds what is broadcast.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *_order(order_by)).sortWithinPartitions(*_order(order_by))
               .checkpoint(eager=True))
    tagged = (ordered.withColumn(_ID, F.monotonically_increasing_id())
              .withColumn(_PART, F.shiftright(F.col(_ID), _ROW_BITS))
              .withColumn(_POS, F.col(_ID).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))))
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias(_OFFSET))
    return (tagged.join(F.broadcast(offsets), _PART)
            .withColumn(key, (F.lit(start_after) + F.col(_OFFSET) + F.col(_POS) + 1).cast("bigint"))
            .drop(_ID, _PART, _POS, _OFFSET))


def max_key(df: DataFrame, key: str) -> int:
    """Largest existing key, 0 for an empty table (one scalar aggregate)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0

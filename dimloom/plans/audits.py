"""Data-quality audits of the landing area and the built dimensions.

Every audit aggregates before it joins: raw rows are first counted per id
(or per id and folder), so a hot id is one row per task before any shuffle
and the joins see ids, not raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.functions.paths import LINES_FOLDER_MARKER, ORDERS_FOLDER_MARKER, folder_date
from dimloom.operators.lookups import code_table


def orphans(source: DataFrame, column: str, target_ids: DataFrame, label: str) -> DataFrame:
    """Non-NULL ids of ``source[column]`` with no target row, and how many rows carry each."""
    counted = (source.where(F.col(column).isNotNull())
               .groupBy(F.col(column).alias("missing_id")).agg(F.count(F.lit(1)).alias("row_count")))
    targets = target_ids.where(F.col("_tid").isNotNull()).distinct()
    return (counted.join(targets, counted["missing_id"] == targets["_tid"], "left_anti")
            .select(F.lit(label).alias("source_column"), F.col("missing_id").cast("bigint"),
                    F.col("row_count").cast("bigint")))


def orphan_references(t: dict[str, DataFrame]) -> DataFrame:
    """All checked references of the raw tables ``t`` (keyed by table name)."""
    def ids(table: str, col: str) -> DataFrame:
        return t[table].select(F.col(col).alias("_tid"))

    def codes(code_set: str) -> DataFrame:
        return code_table(t["reference_codes"], code_set).select(F.col("code_id").alias("_tid"))

    checks = [
        ("sales_orders", "customer_id", ids("customer_accounts", "customer_id")),
        ("sales_order_lines", "order_id", ids("sales_orders", "order_id")),
        ("sales_order_lines", "stock_item_id", ids("stock_items", "stock_item_id")),
        ("stock_items", "supplier_id", ids("purchasing_suppliers", "supplier_id")),
        ("customer_accounts", "delivery_city_id", ids("cities", "city_id")),
        ("cities", "state_province_id", ids("state_provinces", "state_province_id")),
        ("state_provinces", "country_id", ids("countries", "country_id")),
        ("customer_accounts", "customer_category_id", codes("customer_category")),
        ("purchasing_suppliers", "supplier_category_id", codes("supplier_category")),
        ("stock_items", "color_id", codes("color")),
    ]
    parts = [orphans(t[table].select(col), col, target, f"{table}.{col}") for table, col, target in checks]
    return reduce(DataFrame.unionByName, parts)


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    per_order = (orders.groupBy("order_id")
                 .agg(F.count(F.lit(1)).cast("bigint").alias("order_rows"),
                      F.min(folder_date("source_file", ORDERS_FOLDER_MARKER)).alias("first_folder_date")))
    named = lines.select(F.col("order_id").alias("_oid")).where(F.col("_oid").isNotNull()).distinct()
    return (per_order.join(named, per_order["order_id"] == named["_oid"], "left_anti")
            .where(F.col("order_id").isNotNull())
            .select("order_id", "order_rows", "first_folder_date"))


def daily_vs_initial(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per line folder day: pairs of the full load, of the daily loads, and the gap.

    Lines and orders are counted per (order id, folder day) first; pairs are
    then the products of those counts, so no pair is ever materialised.
    """
    l = (lines.groupBy("order_id", folder_date("source_file", LINES_FOLDER_MARKER).alias("folder_date"))
         .agg(F.count(F.lit(1)).alias("_nl")))
    o = (orders.groupBy(F.col("order_id").alias("_oid"),
                        folder_date("source_file", ORDERS_FOLDER_MARKER).alias("_ofd"))
         .agg(F.count(F.lit(1)).alias("_no")))
    j = l.join(o, l["order_id"] == o["_oid"], "inner").withColumn("_pairs", F.col("_nl") * F.col("_no"))
    same = F.col("folder_date").eqNullSafe(F.col("_ofd")) & F.col("folder_date").isNotNull()
    return (j.groupBy("folder_date")
            .agg(F.sum("_pairs").cast("bigint").alias("initial_rows"),
                 F.sum(F.when(same, F.col("_pairs")).otherwise(F.lit(0))).cast("bigint").alias("daily_rows"))
            .withColumn("missed_rows", (F.col("initial_rows") - F.col("daily_rows")).cast("bigint")))


def repeated_order_lines(lines: DataFrame) -> DataFrame:
    """Order lines that landed more than once, with their copies, versions and folders.

    Most lines land once: a count by id finds the others, so distinct versions
    and folders are counted over repeated lines only.
    """
    repeated = (lines.groupBy(F.col("order_line_id").alias("_id")).agg(F.count(F.lit(1)).alias("_copies"))
                .where("_copies >= 2").select("_id"))
    rows = lines.select("order_line_id", "last_edited_when", "source_file")
    return (rows.join(repeated, F.col("order_line_id").eqNullSafe(F.col("_id")), "left_semi").groupBy("order_line_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("copies"),
                 F.count_distinct("last_edited_when").cast("bigint").alias("versions"),
                 F.count_distinct("source_file").cast("bigint").alias("folders")))


def late_arriving_orders(orders: DataFrame) -> DataFrame:
    fd = folder_date("source_file", ORDERS_FOLDER_MARKER)
    late = orders.select(fd.alias("folder_date"), "order_date").where(
        F.col("order_date").isNotNull() & (F.col("order_date") < F.col("folder_date")))
    return (late.groupBy("folder_date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("late_rows"),
                 F.max(F.datediff("folder_date", "order_date")).cast("int").alias("max_days_late")))


def dimension_keys(name: str, dim: DataFrame, key: str, member: str, active: F.Column | None = None) -> DataFrame:
    """Key invariants of one dimension as one row."""
    flag = (active if active is not None else F.lit(True)).cast("int")
    rows = dim.select(F.col(key).alias("_k"), F.col(member).alias("_m"), flag.alias("_a"))
    stats = rows.groupBy(F.lit(1).alias("_one")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("_k").alias("distinct_keys"),
        F.min("_k").alias("min_key"), F.max("_k").alias("max_key"), F.count_distinct("_m").alias("members"))
    active_members = (rows.where(F.col("_m").isNotNull()).groupBy("_m").agg(F.sum("_a").alias("_n"))
                      .groupBy(F.lit(1).alias("_one"))
                      .agg(F.count(F.when(F.col("_n") == 1, True)).alias("active_members")))
    # Both sides are single rows of one dimension, joined on a constant.
    return stats.join(active_members, "_one", "left").select(
        F.lit(name).alias("dimension"), *[F.col(c).cast("bigint") for c in
                                          ("row_count", "distinct_keys", "min_key", "max_key", "members",
                                           "active_members")])


def supplier_key_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows per supplier key in two states of a fact; rows without a key are counted under null."""
    rows = (before.select("SupplierKey", F.lit(1).alias("before"), F.lit(0).alias("after"))
            .union(after.select("SupplierKey", F.lit(0), F.lit(1))))
    return rows.groupBy("SupplierKey").agg(F.sum("before").alias("RowsBefore"), F.sum("after").alias("RowsAfter"))

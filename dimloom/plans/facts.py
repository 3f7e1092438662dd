"""The sales fact: order lines paired with their orders, keys resolved.

A fact row is one pair of a raw line row and a raw order row with the same
order id; repeated or re-sent rows are kept, so they multiply, and lines
without an order drop. Customer and stock item keys come from the stored
dimensions; the supplier is reached through the line's stock item.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.schemas import struct
from dimloom.functions.dates import date_key
from dimloom.operators.history import as_of_lookup
from dimloom.operators.lookups import lookup
from dimloom.sources.lake import write_parallelism

FACT_SCHEMA = struct(
    "CustomerKey bigint, OrderDateKey int, StockItemKey bigint, SupplierKey bigint, OrderID bigint, "
    "OrderLineID bigint, SalesOrderQuantity int, SalesOrderUnitPrice decimal(18,2)")
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
PATH_DATE = "SalesOrderPathDate"
#: Columns of the landed rows from which the fact is made.
LINE_COLUMNS = ["order_line_id", "order_id", "stock_item_id", "quantity", "unit_price"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date"]
#: Landed rows that one task pairs and groups by order.
TASK_ROWS = 1 << 20


def dealt_by_order(rows: DataFrame, landed: int) -> DataFrame:
    """Deal lines or orders to tasks by order, in as many parts as all ``landed`` rows of both tables need.

    Shuffled rows are packed so tightly that tasks which Spark sizes by bytes
    would sort and group many millions of them at once. Few rows stay as they
    are: Spark gives each core its part of them.
    """
    tasks = -(-landed // TASK_ROWS)
    if tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(max(tasks, write_parallelism(rows.sparkSession)), "order_id")


def order_pairs(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every (line row, order row) pair with equal order id; repeats multiply.

    Both inputs carry ``FilePathDate``; the pair keeps both folder dates as
    ``LineFolderDate`` and ``OrderFolderDate``. Only the columns the fact needs
    are read, so the scans prune every other column.
    """
    l = lines.select(*LINE_COLUMNS, F.col("FilePathDate").alias("LineFolderDate"))
    o = orders.select(F.col("order_id").alias("_oid"), "customer_id", "order_date",
                      F.col("FilePathDate").alias("OrderFolderDate"))
    return l.join(o, l["order_id"] == o["_oid"], "inner").drop("_oid")


def added_pairs(old_lines: DataFrame | None, new_lines: DataFrame | None, old_orders: DataFrame | None,
                new_orders: DataFrame | None) -> DataFrame:
    """The pairs that newly landed rows add: new lines with all orders, and old lines with new orders.

    ``None`` stands for no rows. The new side is small as a rule, so Spark can
    broadcast it and leave the large side where it is.
    """
    orders = [x for x in (old_orders, new_orders) if x is not None]
    parts = [order_pairs(lines, part) for lines, part in
             ((new_lines, reduce(DataFrame.unionByName, orders) if orders else None), (old_lines, new_orders))
             if lines is not None and part is not None]
    if not parts:
        known = next(x for x in (old_lines, new_lines, *orders) if x is not None)
        raise ValueError(f"a fact needs lines and orders; only {known.columns} have landed")
    return reduce(DataFrame.unionByName, parts)


def same_day_pairs(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Pairs whose line folder and order folder are the same day (daily loads)."""
    l = lines.select("order_line_id", "order_id", "stock_item_id", "quantity", "unit_price",
                     F.col("FilePathDate").alias("LineFolderDate"))
    o = orders.select(F.col("order_id").alias("_oid"), "customer_id", "order_date",
                      F.col("FilePathDate").alias("OrderFolderDate"))
    cond = (l["order_id"] == o["_oid"]) & (l["LineFolderDate"] == o["OrderFolderDate"])
    return l.join(o, cond, "inner").drop("_oid")


def item_keys(dim_stock_item: DataFrame, stock_items: DataFrame, dim_supplier: DataFrame | None) -> DataFrame:
    """Stock item id → StockItemKey, the item's SupplierID and (optionally) SupplierKey.

    The supplier is the one ``stock_items`` names for an item that is in the
    stock item dimension; an item missing there has no supplier either.
    """
    items = dim_stock_item.select("StockItemID", "StockItemKey")
    items = lookup(items, stock_items, "StockItemID", "stock_item_id", {"supplier_id": "SupplierID"})
    if dim_supplier is not None:
        items = lookup(items, dim_supplier, "SupplierID", "SupplierID", {"SupplierKey": "SupplierKey"})
    return items


def resolve_keys(pairs: DataFrame, dim_customer: DataFrame, items: DataFrame) -> DataFrame:
    """Add CustomerKey, StockItemKey, SupplierID/SupplierKey and OrderDateKey."""
    out = lookup(pairs, dim_customer, "customer_id", "CustomerID", {"CustomerKey": "CustomerKey"})
    cols = {c: c for c in items.columns if c != "StockItemID"}
    out = lookup(out, items, "stock_item_id", "StockItemID", cols)
    return out.withColumn("OrderDateKey", date_key("order_date"))


def fact_columns(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The eight fact columns with their stored types (plus ``extra``)."""
    named = df.select(
        "CustomerKey", "OrderDateKey", "StockItemKey", "SupplierKey",
        F.col("order_id").alias("OrderID"), F.col("order_line_id").alias("OrderLineID"),
        F.col("quantity").alias("SalesOrderQuantity"), F.col("unit_price").alias("SalesOrderUnitPrice"),
        *(extra or []))
    return named.select(*[F.col(f.name).cast(f.dataType) for f in FACT_SCHEMA.fields], *(extra or []))


def sales_facts(pairs: DataFrame, dim_customer: DataFrame, dim_stock_item: DataFrame,
                stock_items: DataFrame, dim_supplier: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows with supplier keys from the given supplier dimension (one version each).

    ``extra`` names columns of ``pairs`` that the rows keep.
    """
    items = item_keys(dim_stock_item, stock_items, dim_supplier)
    out = resolve_keys(pairs, dim_customer, items)
    return fact_columns(out.withColumn(PATH_DATE, F.col("OrderFolderDate")), [*extra, PATH_DATE])


def sales_facts_as_of(pairs: DataFrame, dim_customer: DataFrame, dim_stock_item: DataFrame,
                      stock_items: DataFrame, supplier_history: DataFrame) -> DataFrame:
    """Fact rows whose SupplierKey is the version valid on the order date.

    One row per matching version (overlaps repeat the pair); none matching,
    or a NULL order date, leaves one row with a NULL SupplierKey.
    """
    items = item_keys(dim_stock_item, stock_items, None)
    out = resolve_keys(pairs, dim_customer, items)
    out = as_of_lookup(out, supplier_history, "SupplierID", "order_date", "SupplierID",
                       {"SupplierKey": "SupplierKey"})
    return fact_columns(out.withColumn(PATH_DATE, F.col("OrderFolderDate")), [PATH_DATE])


def manual_day_rows(pairs: DataFrame, dim_customer: DataFrame, dim_stock_item: DataFrame,
                    stock_items: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Like ``sales_facts`` but keeps the raw ``OrderDate`` instead of the date key."""
    items = item_keys(dim_stock_item, stock_items, dim_supplier)
    out = resolve_keys(pairs, dim_customer, items)
    return out.select(
        F.col("CustomerKey").cast("bigint"), F.col("order_date").alias("OrderDate"),
        F.col("StockItemKey").cast("bigint"), F.col("SupplierKey").cast("bigint"),
        F.col("order_id").alias("OrderID"), F.col("order_line_id").alias("OrderLineID"),
        F.col("quantity").cast("int").alias("SalesOrderQuantity"),
        F.col("unit_price").cast("decimal(18,2)").alias("SalesOrderUnitPrice"))


def load_exceptions(lines: DataFrame, orders: DataFrame, stock_items: DataFrame,
                    customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Lines the full load drops or loads with a missing key, with the first reason.

    Reasons, in order: 'no_order', 'no_stock_item', 'no_supplier',
    'no_customer' (some order row of the line's order has an unknown or NULL
    customer). Orders are first reduced to one row per order id with a flag,
    so a hot order or customer never fans out the line table.
    """
    known_customers = customers.select(F.col("customer_id").alias("_cid")).distinct()
    per_order = (orders.select("order_id", "customer_id")
                 .join(known_customers, F.col("customer_id") == F.col("_cid"), "left")
                 .groupBy("order_id")
                 .agg(F.max(F.col("_cid").isNull().cast("int")).alias("_bad_customer")))
    items = lookup(stock_items.select("stock_item_id", "supplier_id", F.lit(True).alias("_item")),
                   suppliers.select("supplier_id", F.lit(True).alias("_known")),
                   "supplier_id", "supplier_id", {"_known": "_supplier_known"})
    df = lines.select("order_line_id", "order_id", "stock_item_id", "FilePathDate")
    df = df.join(per_order.withColumnRenamed("order_id", "_poid"), F.col("order_id") == F.col("_poid"), "left")
    df = lookup(df, items, "stock_item_id", "stock_item_id",
                {"_item": "_item_known", "_supplier_known": "_supplier_known"})
    reason = (F.when(F.col("_poid").isNull(), F.lit("no_order"))
              .when(F.col("_item_known").isNull(), F.lit("no_stock_item"))
              .when(F.col("_supplier_known").isNull(), F.lit("no_supplier"))
              .when(F.col("_bad_customer") == 1, F.lit("no_customer")))
    return (df.withColumn("Reason", reason).where(F.col("Reason").isNotNull())
            .select(F.col("order_line_id").alias("OrderLineID"), F.col("order_id").alias("OrderID"),
                    F.col("stock_item_id").alias("StockItemID"), "FilePathDate", "Reason"))

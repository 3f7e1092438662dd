"""Sales reports: straight off the landed extracts, and over the star schema.

Distinct order counts are computed in two aggregation levels (first per
group and order, then per group) instead of ``count(DISTINCT)`` beside sums,
which would make Spark expand every row once per distinct aggregate. Both
levels aggregate partially before their shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.dates import date_key, year_of_key
from dimloom.operators.chains import chain_ends
from dimloom.operators.lookups import code_table

QTY_SUM = "bigint"
PRICE_SUM = "decimal(28,2)"


def _totals(df: DataFrame, keys: list[str | Column], qty: str, price: str, qty_name: str,
            price_name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(qty).cast(QTY_SUM).alias(qty_name),
                                 F.sum(price).cast(PRICE_SUM).alias(price_name))


def _totals_with_orders(df: DataFrame, keys: list[str], order_col: str = "OrderID") -> DataFrame:
    """SalesOrderQuantity, SalesOrderUnitPrice and SalesOrderTotal (distinct orders)."""
    per_order = df.groupBy(*keys, order_col).agg(F.sum("SalesOrderQuantity").alias("_q"),
                                                 F.sum("SalesOrderUnitPrice").alias("_p"))
    return per_order.groupBy(*keys).agg(
        F.sum("_q").cast(QTY_SUM).alias("SalesOrderQuantity"),
        F.sum("_p").cast(PRICE_SUM).alias("SalesOrderUnitPrice"),
        F.count(order_col).cast("bigint").alias("SalesOrderTotal"))


# ----- reports over the landed extracts -------------------------------------

def orders_per_year(orders: DataFrame) -> DataFrame:
    """Orders per order year; a NULL date forms a NULL-year group counting 0."""
    return (orders.groupBy(F.year("order_date").cast("int").alias("OrderDateYear"))
            .agg(F.count("order_date").cast("bigint").alias("TotalOrderCount")))


def item_colours(stock_items: DataFrame, codes: DataFrame) -> DataFrame:
    """Stock item id → colour name, 'No Colour' when the item has none."""
    colours = code_table(codes, "color").dropDuplicates(["code_id"])
    return (stock_items.select("stock_item_id", "color_id")
            .join(colours, F.col("color_id") == F.col("code_id"), "left")
            .select("stock_item_id", F.coalesce("code_name", F.lit("No Colour")).alias("ColourName")))


def lines_by_colour(lines: DataFrame, stock_items: DataFrame, codes: DataFrame) -> DataFrame:
    """Line quantity and unit price per item colour (lines of unknown items drop).

    Lines are first summed per stock item, so the join to the item table sees
    one row per item instead of every line, and a hot item costs nothing.
    """
    per_item = lines.groupBy("stock_item_id").agg(F.sum("quantity").alias("_q"), F.sum("unit_price").alias("_p"))
    colours = item_colours(stock_items, codes)
    joined = per_item.join(colours, "stock_item_id", "inner")
    return _totals(joined, ["ColourName"], "_q", "_p", "TotalOrderLineQuantity", "TotalOrderLineUnitPrice")


def item_supplier_categories(stock_items: DataFrame, suppliers: DataFrame, codes: DataFrame) -> DataFrame:
    """Stock item id → its supplier's category name, only where every step matches."""
    cats = code_table(codes, "supplier_category").withColumnRenamed("code_name", "SupplierCategoryName")
    sup = suppliers.select("supplier_id", "supplier_category_id")
    return (stock_items.select("stock_item_id", "supplier_id")
            .join(sup, "supplier_id", "inner")
            .join(cats, F.col("supplier_category_id") == F.col("code_id"), "inner")
            .select("stock_item_id", "SupplierCategoryName"))


def lines_by_year_supplier_category(lines: DataFrame, orders: DataFrame, stock_items: DataFrame,
                                    suppliers: DataFrame, codes: DataFrame) -> DataFrame:
    cats = item_supplier_categories(stock_items, suppliers, codes)
    l = lines.select("order_id", "stock_item_id", "quantity", "unit_price").join(cats, "stock_item_id", "inner")
    o = orders.select(F.col("order_id").alias("_oid"), F.year("order_date").cast("int").alias("OrderDateYear"))
    pairs = l.join(o, l["order_id"] == o["_oid"], "inner")
    return _totals(pairs, ["OrderDateYear", "SupplierCategoryName"], "quantity", "unit_price",
                   "TotalOrderLineQuantity", "TotalOrderLineUnitPrice")


def orders_on_date(orders: DataFrame, day: dt.date) -> DataFrame:
    """Raw order rows whose order date is ``day`` (the filter reaches the scan)."""
    return (orders.where(F.col("order_date") == F.lit(day))
            .agg(F.count(F.lit(1)).cast("bigint").alias("TotalOrderCount")))


def orders_in_folder(folder_orders: DataFrame) -> DataFrame:
    """Orders of one landing folder per order year (the caller prunes the folder)."""
    return orders_per_year(folder_orders)


def lines_by_category_package(lines: DataFrame, orders: DataFrame, customers_flat: DataFrame,
                              items_flat: DataFrame) -> DataFrame:
    """Line totals per customer category and unit package type."""
    cust = customers_flat.select(F.col("CustomerID").alias("_cid"), "CustomerCategoryName")
    items = items_flat.select(F.col("StockItemID").alias("_sid"), "PackageTypeNameUnit")
    l = lines.select("order_id", "stock_item_id", "quantity", "unit_price")
    l = l.join(items, l["stock_item_id"] == items["_sid"], "inner")
    o = orders.select(F.col("order_id").alias("_oid"), "customer_id")
    o = o.join(cust, o["customer_id"] == cust["_cid"], "inner")
    pairs = l.join(o, l["order_id"] == o["_oid"], "inner")
    return _totals(pairs, ["CustomerCategoryName", "PackageTypeNameUnit"], "quantity", "unit_price",
                   "TotalOrderLineQuantity", "TotalOrderLineUnitPrice")


# ----- star-schema reports ---------------------------------------------------

def sales_by_month(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    dates = date_dim.select("DateKey", F.col("Year").alias("SalesYear"),
                                              F.col("Month").alias("SalesMonth"))
    f = fact.select("OrderDateKey", "OrderID", "SalesOrderQuantity", "SalesOrderUnitPrice")
    joined = f.join(dates, f["OrderDateKey"] == dates["DateKey"], "inner")
    return _totals_with_orders(joined, ["SalesYear", "SalesMonth"]).orderBy("SalesYear", "SalesMonth")


def month_end_reports(pairs: DataFrame, date_dim: DataFrame, last_landing: dt.date) -> DataFrame:
    """The sales by month as they stood at every month end up to that of ``last_landing``.

    A pair of a line and an order counts from the first month end at which both
    had landed. Only what each month end adds is summed from the pairs; the
    reports are running totals over these few rows. An order is new to a month
    once, when its first pair arrives.
    """
    month = ["SalesYear", "SalesMonth"]
    dates = date_dim.select("DateKey", F.col("Year").alias("SalesYear"), F.col("Month").alias("SalesMonth"))
    landed = F.when(F.col("LineFolderDate") > F.col("OrderFolderDate"), F.col("LineFolderDate")).otherwise(F.col("OrderFolderDate"))
    rows = (pairs.where("LineFolderDate IS NOT NULL AND OrderFolderDate IS NOT NULL")
            .select(date_key("order_date").alias("_day"), "order_id", "quantity", "unit_price",
                    F.trunc(landed, "month").alias("_since")))
    per_order = (rows.join(dates, F.col("_day") == F.col("DateKey")).groupBy(*month, "order_id", "_since")
                 .agg(F.sum("quantity").alias("_q"), F.sum("unit_price").alias("_p")))
    first = F.min("_since").over(Window.partitionBy(*month, "order_id"))
    added = (per_order.withColumn("_new", F.col("_since") == first).groupBy(*month, "_since")
             .agg(F.sum("_q").alias("_q"), F.sum("_p").alias("_p"), F.count_if("_new").alias("_n")))
    reports = F.explode(F.sequence("_since", F.trunc(F.lit(last_landing), "month"), F.expr("INTERVAL 1 MONTH")))
    return (added.withColumn("_month", reports).groupBy(F.last_day("_month").alias("ReportDate"), *month)
            .agg(F.sum("_q").cast(QTY_SUM).alias("SalesOrderQuantity"),
                 F.sum("_p").cast(PRICE_SUM).alias("SalesOrderUnitPrice"),
                 F.sum("_n").cast("bigint").alias("SalesOrderTotal"))
            .orderBy("ReportDate", *month))


def sales_by_payer(fact: DataFrame, dim_customer: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sales per account that finally pays, through billing chains of any length, also without sales."""
    payers = chain_ends(accounts, "customer_id", "bill_to_customer_id", "PayingCustomerID")
    keys = (dim_customer.select("CustomerKey", "CustomerID")
            .join(payers, F.col("CustomerID") == F.col("customer_id")).select("CustomerKey", "PayingCustomerID"))
    sales = _totals_with_orders(fact.select("CustomerKey", "OrderID", "SalesOrderQuantity", "SalesOrderUnitPrice")
                                .join(keys, "CustomerKey"), ["PayingCustomerID"])
    names = accounts.select(F.col("customer_id").alias("PayingCustomerID"), F.col("customer_name").alias("CustomerName"))
    return (payers.groupBy("PayingCustomerID").agg(F.count(F.lit(1)).alias("AccountCount"))
            .join(names, "PayingCustomerID").join(sales, "PayingCustomerID", "left")
            .select("PayingCustomerID", "CustomerName", "AccountCount", "SalesOrderQuantity", "SalesOrderUnitPrice",
                    F.coalesce("SalesOrderTotal", F.lit(0)).cast("bigint").alias("SalesOrderTotal")))


def sales_by_territory(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    cust = dim_customer.select("CustomerKey", "DeliverySalesTerritory")
    f = fact.select("CustomerKey", "OrderID", "SalesOrderQuantity", "SalesOrderUnitPrice")
    joined = f.join(cust, "CustomerKey", "inner")
    return (_totals_with_orders(joined, ["DeliverySalesTerritory"])
            .orderBy(F.col("SalesOrderQuantity").desc_nulls_last()))


def sales_by_supplier(fact: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    sup = dim_supplier.select("SupplierKey", "SupplierName")
    f = fact.select("SupplierKey", "SalesOrderQuantity", "SalesOrderUnitPrice")
    joined = f.join(sup, "SupplierKey", "inner")
    return (_totals(joined, ["SupplierName"], "SalesOrderQuantity", "SalesOrderUnitPrice",
                    "SalesOrderQuantity", "SalesOrderUnitPrice")
            .orderBy(F.col("SalesOrderQuantity").desc_nulls_last()))


def sales_by_year_customer_category(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    cust = dim_customer.select("CustomerKey", "CustomerCategoryName")
    f = fact.select("CustomerKey", "OrderDateKey", "OrderID", "SalesOrderQuantity", "SalesOrderUnitPrice")
    joined = f.join(cust, "CustomerKey", "inner").withColumn("SalesYear", year_of_key("OrderDateKey"))
    return _totals_with_orders(joined, ["SalesYear", "CustomerCategoryName"])


def sales_by_historical_supplier_category(fact: DataFrame, history: DataFrame) -> DataFrame:
    hist = history.select("SupplierKey", "SupplierCategoryName")
    f = fact.select("SupplierKey", "OrderDateKey", "OrderID", "SalesOrderQuantity", "SalesOrderUnitPrice")
    joined = f.join(hist, "SupplierKey", "inner").withColumn("SalesYear", year_of_key("OrderDateKey"))
    return _totals_with_orders(joined, ["SalesYear", "SupplierCategoryName"])


def top_stock_items_per_year(fact: DataFrame, dim_stock_item: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` items by sold quantity per year (a top-k report by design).

    Facts are summed per (year, item) first; only that small table is ranked,
    so the window never sees fact rows.
    """
    per_item = (fact.where(F.col("StockItemKey").isNotNull() & F.col("OrderDateKey").isNotNull())
                .groupBy(year_of_key("OrderDateKey").alias("SalesYear"), "StockItemKey")
                .agg(F.sum("SalesOrderQuantity").cast(QTY_SUM).alias("SalesOrderQuantity")))
    items = dim_stock_item.select("StockItemKey", "StockItemID", "StockItemName")
    ranked = per_item.join(items, "StockItemKey", "inner")
    w = Window.partitionBy("SalesYear").orderBy(F.col("SalesOrderQuantity").desc_nulls_last(),
                                                F.col("StockItemID").asc())
    return (ranked.withColumn("Rank", F.row_number().over(w)).where(F.col("Rank") <= top)
            .select("SalesYear", F.col("Rank").cast("int"), "StockItemID", "StockItemName", "SalesOrderQuantity"))


def approx_distinct_orders_by_month(fact: DataFrame, date_dim: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct orders per month (mergeable, no shuffle of ids)."""
    dates = date_dim.select("DateKey", F.col("Year").alias("SalesYear"),
                                              F.col("Month").alias("SalesMonth"))
    f = fact.select("OrderDateKey", "OrderID")
    return (f.join(dates, f["OrderDateKey"] == dates["DateKey"], "inner")
            .groupBy("SalesYear", "SalesMonth")
            .agg(F.approx_count_distinct("OrderID", rsd).cast("double").alias("ApproxOrderTotal")))


def approx_distinct_customers_by_territory(fact: DataFrame, dim_customer: DataFrame,
                                           rsd: float = 0.01) -> DataFrame:
    cust = dim_customer.select("CustomerKey", "DeliverySalesTerritory")
    f = fact.select("CustomerKey", "OrderDateKey")
    return (f.join(cust, "CustomerKey", "inner")
            .groupBy(year_of_key("OrderDateKey").alias("SalesYear"), "DeliverySalesTerritory")
            .agg(F.approx_count_distinct("CustomerKey", rsd).cast("double").alias("ApproxCustomers")))


def approx_unit_price_quantiles(lines: DataFrame, stock_items: DataFrame, suppliers: DataFrame,
                                codes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile line prices per supplier category.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    rank error is at most 1/``accuracy`` of the group size.
    """
    cats = code_table(codes, "supplier_category").dropDuplicates(["code_id"])
    sup = (suppliers.select("supplier_id", "supplier_category_id").dropDuplicates(["supplier_id"])
           .join(cats, F.col("supplier_category_id") == F.col("code_id"), "left")
           .select("supplier_id", F.col("code_name").alias("SupplierCategoryName")))
    items = (stock_items.select("stock_item_id", "supplier_id").dropDuplicates(["stock_item_id"])
                              .join(sup, "supplier_id", "inner").select("stock_item_id", "SupplierCategoryName"))
    priced = lines.select("stock_item_id", "unit_price").join(items, "stock_item_id", "inner")
    q = F.percentile_approx("unit_price", [0.5, 0.9, 0.99], accuracy)
    return (priced.groupBy("SupplierCategoryName")
            .agg(F.count("unit_price").cast("bigint").alias("PriceCount"), q.alias("_q"))
            .select("SupplierCategoryName", "PriceCount",
                    F.col("_q")[0].cast("decimal(18,2)").alias("P50"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("P90"),
                    F.col("_q")[2].cast("decimal(18,2)").alias("P99")))


def chosen_members(df: DataFrame, ids: list[int], order: list[str]) -> DataFrame:
    """Rows of the chosen business ids, ordered (supplier versions and history)."""
    return df.where(F.col("SupplierID").isin(ids)).orderBy(*order)

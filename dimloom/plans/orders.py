"""Facts and figures for purchasing and the warehouse floor, made of orders and their lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Months that a forecast looks back on, and months that it covers.
HISTORY_MONTHS, FORECAST_MONTHS = 12, 3
#: Pairs of items that one task lists.
TASK_PAIRS = 1 << 21


def fulfilment(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per current order with what was ordered and picked of it.

    ``orders`` and ``lines`` hold one row per order and per line. An order
    without lines has zero counts and null sums; ``PickingCompletedWhen`` is
    null until all of its lines are picked.
    """
    picked = (lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count("picking_completed_when").alias("picked"),
        F.sum("quantity").alias("ordered_quantity"), F.sum("picked_quantity").alias("picked_quantity"),
        F.max("picking_completed_when").alias("completed")))
    return orders.join(picked, "order_id", "left").select(
        F.col("order_id").alias("OrderID"), F.col("customer_id").alias("CustomerID"),
        F.col("order_date").alias("OrderDate"), F.col("expected_delivery_date").alias("ExpectedDeliveryDate"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("LineCount"),
        F.coalesce("picked", F.lit(0)).cast("bigint").alias("PickedLineCount"),
        F.col("ordered_quantity").alias("OrderedQuantity"), F.col("picked_quantity").alias("PickedQuantity"),
        F.when(F.col("lines") == F.col("picked"), F.col("completed")).alias("PickingCompletedWhen"))


def bought_together(lines: DataFrame, orders: DataFrame, stock_items: DataFrame) -> DataFrame:
    """Pairs of stock items that orders hold together, and how much more often than by chance.

    Lines of unknown orders or items do not count; repeated ones count once.
    A lift of 1 means that the items meet as often as independent ones would.
    """
    held = (lines.select("order_id", "stock_item_id").distinct()
            .join(orders.select("order_id"), "order_id", "left_semi")
            .join(stock_items.select("stock_item_id"), "stock_item_id", "left_semi"))
    sizes = held.groupBy("order_id").agg(F.count(F.lit(1)).alias("items"))
    baskets, listed = sizes.agg(F.count(F.lit(1)), F.sum(F.col("items") * (F.col("items") - 1) / 2)).first()
    sold = held.groupBy("stock_item_id").agg(F.count(F.lit(1)).cast("double").alias("orders"))
    # Tasks follow the number of pairs, which the bytes of the orders do not tell.
    held = held.repartition(int((listed or 0) // TASK_PAIRS) + 1, "order_id")
    other = held.select("order_id", F.col("stock_item_id").alias("other_id"))
    pairs = (held.join(other, "order_id").where("stock_item_id < other_id")
             .groupBy("stock_item_id", "other_id").agg(F.count(F.lit(1)).alias("together")))
    others = sold.select(F.col("stock_item_id").alias("other_id"), F.col("orders").alias("other_orders"))
    return pairs.join(sold, "stock_item_id").join(others, "other_id").select(
        F.col("stock_item_id").alias("StockItemID"), F.col("other_id").alias("OtherStockItemID"),
        F.col("together").alias("OrdersTogether"),
        (F.col("together") * F.lit(float(baskets)) / (F.col("orders") * F.col("other_orders"))).alias("Lift"))


def demand_forecast(lines: DataFrame, orders: DataFrame, stock_items: DataFrame, first: dt.date) -> DataFrame:
    """Forecast the quantity of each stock item for the months from ``first``, beside what was sold.

    ``orders`` and ``lines`` hold one row per order and per line. The forecast
    is the median of the item's monthly quantities in the year before
    ``first``, which a single large order does not move; months without lines
    count as zero.
    """
    month = (F.year("order_date") * 12 + F.month("order_date")) - (first.year * 12 + first.month)
    dated = orders.select("order_id", month.alias("month")).where(
        F.col("month").between(-HISTORY_MONTHS, FORECAST_MONTHS - 1))

    def sold(number: int) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("month") == number, F.col("quantity"))), F.lit(0)).cast("bigint")

    past = F.sort_array(F.array(*[sold(-i) for i in range(1, HISTORY_MONTHS + 1)]))
    middle = (F.element_at(past, HISTORY_MONTHS // 2) + F.element_at(past, HISTORY_MONTHS // 2 + 1)) / 2
    sales = (lines.select("order_id", "stock_item_id", "quantity").join(dated, "order_id").groupBy("stock_item_id")
             .agg(middle.alias("forecast"), F.array(*[sold(i) for i in range(FORECAST_MONTHS)]).alias("actual")))
    none = F.array_repeat(F.lit(0).cast("bigint"), FORECAST_MONTHS)
    rows = stock_items.select("stock_item_id").join(sales, "stock_item_id", "left").select(
        "stock_item_id", F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
        F.posexplode(F.coalesce("actual", none)).alias("number", "actual"))
    return rows.select(F.col("stock_item_id").alias("StockItemID"),
                       F.add_months(F.lit(first), F.col("number")).alias("DemandMonth"),
                       F.col("forecast").alias("ForecastQuantity"), F.col("actual").alias("ActualQuantity"))

"""Forecasts, and loads that share one fact."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from dimloom.plans import jobs, orders
from dimloom.plans.orders import demand_forecast


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forecast_beats_the_year_before(spark, scale):
    folder = data_dir(scale)
    rows = jobs.stock_item_demand_forecast(spark, folder)
    year_before = jobs.stock_item_demand_forecast(spark, folder, dt.date(2020, 10, 1)).select(
        "StockItemID", F.add_months("DemandMonth", 12).alias("DemandMonth"), F.col("ActualQuantity").alias("before"))
    errors = rows.join(year_before.distinct(), ["StockItemID", "DemandMonth"]).agg(
        F.sum(F.abs(F.col("ForecastQuantity") - F.col("ActualQuantity"))),
        F.sum(F.abs(F.col("before") - F.col("ActualQuantity")))).first()
    assert errors[0] <= errors[1]
    assert rows.count() == 3 * jobs.landing(spark, folder).stock_items.count()


def test_forecast_ignores_later_orders(spark):
    dates = [dt.date(2021, m, 5) for m in range(1, 9)] + [dt.date(2021, 10, 31), None]
    orders = spark.createDataFrame(list(enumerate(dates)), "order_id long, order_date date")
    lines = spark.createDataFrame([(i, 1, 10 if i < 8 else 1000) for i in range(10)] + [(0, 1, None), (99, 1, 5)],
                                  "order_id long, stock_item_id long, quantity int")
    items = spark.createDataFrame([(1,), (2,)], "stock_item_id long")
    found = {(r.StockItemID, r.DemandMonth.month): (r.ForecastQuantity, r.ActualQuantity)
             for r in demand_forecast(lines, orders, items, dt.date(2021, 9, 1)).collect()}
    assert found == {(1, 9): (10.0, 0), (1, 10): (10.0, 1000), (1, 11): (10.0, 0),
                     (2, 9): (0.0, 0), (2, 10): (0.0, 0), (2, 11): (0.0, 0)}


def test_pairs_of_items_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(orders, "TASK_PAIRS", 1)
    lines = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 2), (9, 1)], "order_id long, stock_item_id long")
    known = spark.createDataFrame([(1,), (2,), (3,)], "order_id long")
    items = spark.createDataFrame([(1,), (2,), (3,)], "stock_item_id long")
    found = orders.bought_together(lines, known, items)
    assert {tuple(r) for r in found.collect()} == {(1, 2, 2, 1.0), (1, 3, 1, 1.0), (2, 3, 1, 1.0)}
    assert "hashpartitioning(order_id" in found._jdf.queryExecution().executedPlan().toString()
    assert "RepartitionByExpression [order_id" in found._jdf.queryExecution().optimizedPlan().toString()

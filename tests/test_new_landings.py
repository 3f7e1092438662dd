"""Stored tables follow the landing folder: files that land after a first run reach every result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimloom.plans import jobs
from dimloom.plans.warehouse import Warehouse
from dimloom.sources.landing import LANDING_TABLES, Landing, StagedExtracts

NEW_DAY = dt.date(2022, 1, 3)
#: Jobs over stored tables, whose results must grow by the rows of the new day.
GROWING = ["fact_initial_load", "orders_with_path_date", "order_lines_with_path_date", "current_orders",
           "current_order_lines", "fact_full_load_scd2"]


@pytest.fixture()
def landing(spark, small_dir, tmp_path):
    for table in LANDING_TABLES:
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def land_day(spark, landing: str) -> int:
    """Land made-up orders of one day: five copies of old orders and their lines under new ids."""
    orders = spark.read.parquet(f"{landing}/sales_orders.parquet")
    chosen = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL").orderBy("order_id", "source_file")
    ids = [r[0] for r in chosen.select("order_id").distinct().orderBy("order_id").limit(5).collect()]
    count = 0
    for table, marker in (("sales_orders", "OrderDatePartition="), ("sales_order_lines", "OrderDate=")):
        rows = spark.read.parquet(f"{landing}/{table}.parquet").where(F.col("order_id").isin(ids))
        key = "order_id" if table == "sales_orders" else "order_line_id"
        rows = rows.dropDuplicates([key]).withColumn("order_id", F.col("order_id") + 10_000_000)
        if table == "sales_orders":
            rows = rows.withColumn("order_date", F.lit(NEW_DAY))
        else:
            rows = rows.withColumn("order_line_id", F.col("order_line_id") + 10_000_000)
        rows = rows.withColumn("source_file", F.lit(f"landing/{marker}{NEW_DAY}/part-0.parquet")).cache()
        count = rows.count()
        rows.write.mode("append").parquet(f"{landing}/{table}.parquet")
    return count


def test_a_new_day_reaches_every_stored_table(spark, landing):
    before = {name: getattr(jobs, name)(spark, landing).count() for name in GROWING}
    assert jobs.warehouse_daily_run(spark, landing, NEW_DAY).count() == 0
    lines = land_day(spark, landing)
    after = {name: getattr(jobs, name)(spark, landing).count() for name in GROWING}
    grown = {name: after[name] - before[name] for name in GROWING}
    assert grown == {"fact_initial_load": lines, "orders_with_path_date": 5, "order_lines_with_path_date": lines,
                     "current_orders": 5, "current_order_lines": lines, "fact_full_load_scd2": lines}
    assert jobs.warehouse_daily_run(spark, landing, NEW_DAY).count() == lines
    assert jobs.fact_daily_load(spark, landing, NEW_DAY).count() == lines
    assert jobs.orders_in_folder(spark, landing, NEW_DAY).first()["TotalOrderCount"] == 5


def test_each_extract_has_its_own_warehouse(spark, landing):
    first = jobs.scd2_supplier_history(spark, landing).count()
    other = jobs.scd2_append_supplier_changes(spark, landing, dt.date(2021, 9, 21))
    base = jobs.build_dim_supplier(spark, landing).agg(F.max("SupplierKey")).first()[0]
    assert other.agg(F.min("SupplierKey")).first()[0] == base + 1
    assert jobs.scd2_supplier_history(spark, landing).count() == first


def test_an_extract_in_two_parts_is_stored_whole(spark, landing):
    feed = spark.read.parquet(f"{landing}/supplier_changes.parquet").where(F.col("source_file").contains("2021-06-22"))
    rows = feed.orderBy("supplier_id", "valid_from").collect()
    wh = jobs.warehouse(spark, landing, "parts")
    for number, part in enumerate([rows[:1], rows[1:]]):
        for _ in range(2):
            wh.append_supplier_extracts(feed=spark.createDataFrame(part, feed.schema), part=f".{number}")
    assert wh.dimension("supplier").count() == wh.dimension("supplier", [1]).count() + len(rows)


def test_only_new_days_are_added_to_the_shared_fact(spark, landing):
    wh = jobs.warehouse(spark, landing, "initial")
    cutoff = dt.date(2021, 12, 1)
    assert wh.load_landed_days(cutoff, "shared")[0] == cutoff
    before = wh.fact("shared").count()
    assert wh.load_landed_days(cutoff, "shared") == []
    lines = land_day(spark, landing)
    wh = jobs.warehouse(spark, landing, "initial")
    assert wh.load_landed_days(cutoff, "shared") == [NEW_DAY]
    assert wh.fact("shared").count() == before + lines


def test_a_corrected_day_is_loaded_again(spark, landing, tmp_path):
    # The made-up correction changes one quantity and keeps the number of rows.
    land_day(spark, landing)
    cutoff = dt.date(2021, 12, 1)
    jobs.warehouse(spark, landing, "initial").load_landed_days(cutoff, "corrected")
    lines = spark.read.parquet(f"{landing}/sales_order_lines.parquet")
    new = F.col("source_file").contains(str(NEW_DAY))
    line = lines.where(new).agg(F.min("order_line_id")).first()[0]
    quantity = F.when(new & (F.col("order_line_id") == line), F.lit(77_777)).otherwise(F.col("quantity"))
    lines.withColumn("quantity", quantity.cast("int")).write.parquet(f"{tmp_path}/corrected")
    corrected = Landing(spark, landing, {"sales_order_lines": f"{tmp_path}/corrected"})
    wh = Warehouse(spark, jobs.warehouse(spark, landing, "initial").root, corrected,
                   StagedExtracts(spark, corrected, f"{tmp_path}/staging"))
    assert wh.load_landed_days(cutoff, "corrected") == [NEW_DAY]
    assert wh.fact("corrected").where("SalesOrderQuantity = 77777").count() == 1


def test_column_statistics_grow_by_new_days_only(spark, landing):
    def exact():
        found = {}
        for table in ("sales_orders", "sales_order_lines"):
            rows = spark.read.parquet(f"{landing}/{table}.parquet")
            counts = rows.agg(F.count(F.lit(1)).alias("n"), *[F.count(c).alias(f"{c}_n") for c in rows.columns],
                              *[F.count_distinct(c).alias(c) for c in rows.columns]).first()
            found.update({(table, c): (counts.n, counts.n - counts[f"{c}_n"], counts[c]) for c in rows.columns})
        return found

    def check():
        got = {(r.TableName, r.ColumnName): r for r in jobs.landing_column_statistics(spark, landing).collect()}
        want = exact()
        assert got.keys() == want.keys()
        for name, (rows, nulls, distinct) in want.items():
            assert (got[name].RowCount, got[name].NullCount) == (rows, nulls)
            assert abs(got[name].ApproxDistinctValues - distinct) <= 0.05 * distinct, name

    root = f"{jobs.work_root(spark, landing)}/statistics"
    days = lambda: {(r[0], r[1]) for r in spark.read.option("basePath", root).parquet(f"{root}/sales_orders")
                    .select(F.input_file_name(), "FilePathDate").collect()}
    check()
    before = days()
    land_day(spark, landing)
    check()
    assert before < days() and {day for _, day in days() - before} == {NEW_DAY}


def land_extract(spark, landing: str, day: dt.date, supplier: int) -> None:
    """Land a made-up extract that changes one supplier."""
    feed = spark.read.parquet(f"{landing}/supplier_changes.parquet")
    row = feed.limit(1).withColumns({
        "supplier_id": F.lit(supplier).cast("long"), "supplier_name": F.lit("Renamed"),
        "valid_from": F.lit(dt.datetime(day.year, day.month, day.day)).cast("timestamp_ntz"),
        "source_file": F.lit(f"landing/changes/{day}/Purchasing_Suppliers/part-9.parquet")}).cache()
    row.count()
    row.write.mode("append").parquet(f"{landing}/supplier_changes.parquet")


def add_row(spark, landing: str, table: str, **values) -> None:
    """Land a copy of a table's first row with other values."""
    rows = spark.read.parquet(f"{landing}/{table}.parquet")
    row = rows.limit(1).withColumns({k: F.lit(v).cast(rows.schema[k].dataType) for k, v in values.items()}).cache()
    row.count()
    row.write.mode("append").parquet(f"{landing}/{table}.parquet")


def test_one_daily_warehouse_takes_in_all_that_lands(spark, landing):
    day = dt.date(2021, 6, 22)
    first = jobs.warehouse_daily_run(spark, landing, day).count()
    keys = {r.CustomerID: r.CustomerKey for r in jobs.build_dim_customer(spark, landing).collect()}
    suppliers = {r.SupplierKey: r.SupplierID for r in jobs.supplier_history_replay(spark, landing).collect()}

    lines = land_day(spark, landing)
    land_extract(spark, landing, NEW_DAY, supplier=5)
    add_row(spark, landing, "customer_accounts", customer_id=9_000_000)
    add_row(spark, landing, "stock_items", stock_item_id=9_000_000)
    add_row(spark, landing, "calendar_days", date_key="20300101", calendar_date="2030-01-01", calendar_year="2030")

    assert jobs.warehouse_daily_run(spark, landing, NEW_DAY).count() == lines
    daily = jobs.warehouse(spark, landing, "daily_run")
    days = {r[0]: r[1] for r in daily.fact().groupBy("SalesOrderPathDate").count().collect()}
    assert days == {day: first, NEW_DAY: lines}
    assert {r.CustomerID: r.CustomerKey for r in jobs.build_dim_customer(spark, landing).collect()} == {
        **keys, 9_000_000: len(keys) + 1}
    assert jobs.build_dim_stock_item(spark, landing).where("StockItemID = 9000000").count() == 1
    assert jobs.build_dim_date(spark, landing).where("Year = 2030").count() == 1
    later = {r.SupplierKey: r.SupplierID for r in jobs.supplier_history_replay(spark, landing).collect()}
    assert later == {**suppliers, len(suppliers) + 1: 5}


def test_a_refresh_leaves_unchanged_days_alone(spark, landing):
    def files(warehouse):
        return {r[0]: r[1] for r in warehouse.fact().groupBy("SalesOrderPathDate").agg(
            F.sort_array(F.collect_set("_metadata.file_path"))).collect()}

    warehouse = jobs.warehouse(spark, landing, "initial")
    assert warehouse.ensure_fact() is not None and warehouse.ensure_fact() is None
    before = files(warehouse)
    lines = land_day(spark, landing)
    # A line of an old order lands late: it joins the order's old folder.
    old = warehouse.fact().orderBy("OrderID", "OrderLineID").first()
    add_row(spark, landing, "sales_order_lines", order_line_id=9_000_000, order_id=old.OrderID)
    warehouse = jobs.warehouse(spark, landing, "initial")
    load = warehouse.ensure_fact()
    growth = {r.SalesOrderPathDate: r.RowsAfter - r.RowsBefore for r in warehouse.fact_growth(load).collect()}
    assert growth.pop(NEW_DAY) == lines and old.SalesOrderPathDate in growth
    after = files(warehouse)
    assert {d: x for d, x in after.items() if d != NEW_DAY and d not in growth} == {
        d: x for d, x in before.items() if d not in growth}
    assert jobs.warehouse(spark, landing, "initial").ensure_fact() is None

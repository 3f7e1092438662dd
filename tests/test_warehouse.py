"""Warehouse writes: refusals, reruns, resume after a stop, approximate reports."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import duck
from dimloom.plans import jobs
from dimloom.plans.warehouse import Warehouse
from dimloom.sources import export, fs, lake
from dimloom.sources.landing import Landing, StagedExtracts


def fresh(spark, landing_dir):
    root = tempfile.mkdtemp(prefix="wh-")
    src = Landing(spark, landing_dir)
    return Warehouse(spark, root, src, StagedExtracts(spark, src, root + "/staging"))


def test_existing_batch_is_refused(spark, small_dir):
    wh = fresh(spark, small_dir)
    wh.write_initial_dimension("supplier")
    with pytest.raises(lake.BatchExistsError):
        wh.write_initial_dimension("supplier")


def test_daily_load_rerun_and_isolation(spark, small_dir):
    wh = fresh(spark, small_dir)
    day, other = dt.date(2021, 4, 19), dt.date(2021, 4, 18)
    wh.load_day(other, "daily")
    wh.load_day(day, "daily")
    first = sorted(map(tuple, wh.fact("daily").where(F.col("SalesOrderPathDate") == day).collect()))
    wh.load_day(day, "daily")
    again = sorted(map(tuple, wh.fact("daily").where(F.col("SalesOrderPathDate") == day).collect()))
    assert first == again and first
    assert wh.fact("daily").where(F.col("SalesOrderPathDate") == other).count() > 0


def test_empty_day_leaves_empty_folder(spark, small_dir):
    wh = fresh(spark, small_dir)
    wh.load_day(dt.date(2030, 1, 1), "daily")
    assert wh.fact("daily").count() == 0


def test_replay_resumes_after_a_stop(spark, small_dir):
    whole = fresh(spark, small_dir)
    whole.append_supplier_extracts()
    stopped = fresh(spark, small_dir)
    stopped.append_supplier_extracts(up_to=dt.date(2019, 1, 1))
    assert stopped.append_supplier_extracts(up_to=dt.date(2019, 1, 1)) == []
    stopped.append_supplier_extracts()
    assert stopped.append_supplier_extracts() == []
    a = sorted(map(tuple, whole.supplier_history().collect()))
    b = sorted(map(tuple, stopped.supplier_history().collect()))
    assert a == b


def test_backfill_resumes_and_equals_same_day_pairs(spark, small_dir):
    wh = fresh(spark, small_dir)
    wh.append_supplier_extracts()
    wh.backfill("pit", dt.date(2017, 1, 1), dt.date(2018, 12, 31), days_per_job=200)
    wh.backfill("pit", dt.date(2017, 1, 1), dt.date(2021, 12, 31), days_per_job=400)
    assert wh.backfill("pit", dt.date(2017, 1, 1), dt.date(2021, 12, 31)) == []
    con = duck(small_dir)
    want = con.execute("""
        SELECT count(*) FROM sales_order_lines l JOIN sales_orders o ON l.order_id = o.order_id
        WHERE regexp_extract(l.source_file, 'OrderDate=([^/]*)', 1)
            = regexp_extract(o.source_file, 'OrderDatePartition=([^/]*)', 1)""").fetchone()[0]
    assert wh.fact("pit").count() >= want


def test_day_filter_reads_one_folder(spark, small_dir):
    df = jobs.orders_with_path_date(spark, small_dir).where(F.col("FilePathDate") == dt.date(2017, 2, 16))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "FilePathDate" in plan
    files = {r[0] for r in df.select(F.input_file_name()).distinct().collect()}
    assert files and all("FilePathDate=2017-02-16" in f for f in files)


def test_approximate_distinct_counts_within_five_percent(spark, small_dir):
    approx = {(r.SalesYear, r.SalesMonth): r.ApproxOrderTotal
              for r in jobs.approx_distinct_orders_by_month(spark, small_dir).collect()}
    exact = {(r.SalesYear, r.SalesMonth): r.SalesOrderTotal for r in jobs.sales_by_month(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_price_quantiles_within_rank_error(spark, small_dir):
    con = duck(small_dir)
    prices = {}
    for cat, price in con.execute("""
            SELECT c.code_name, l.unit_price FROM sales_order_lines l
            JOIN stock_items s ON s.stock_item_id = l.stock_item_id
            JOIN purchasing_suppliers su ON su.supplier_id = s.supplier_id
            LEFT JOIN reference_codes c ON c.code_set = 'supplier_category' AND c.code_id = su.supplier_category_id
            WHERE l.unit_price IS NOT NULL""").fetchall():
        prices.setdefault(cat, []).append(price)
    for r in jobs.approx_unit_price_quantiles_by_supplier_category(spark, small_dir).collect():
        values = sorted(prices[r.SupplierCategoryName])
        n = len(values)
        assert r.PriceCount == n
        for q, v in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks)


def test_export_copies_read_back_equal(spark, small_dir):
    out = {r.table_name: r.row_count for r in jobs.export_schema_tables(spark, small_dir).collect()}
    con = duck(small_dir)
    for table, n in out.items():
        assert n == con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
    assert len(out) == 12


def test_a_copy_with_a_changed_value_fails(spark, tmp_path):
    table = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, name string")
    written = export.copy_table(table, f"{tmp_path}/copy")
    assert export.check_copy(spark, f"{tmp_path}/copy", table.schema, written) == 2
    changed = {"value": [(1, "a"), (2, "b")], "repeat": [(1, "a"), (1, "a")]}
    for name, rows in changed.items():
        spark.createDataFrame(rows, table.schema).write.parquet(f"{tmp_path}/{name}")
        with pytest.raises(export.CopyDiffersError):
            export.check_copy(spark, f"{tmp_path}/{name}", table.schema, written)


def test_approximate_customers_within_five_percent(spark, small_dir):
    con = duck(small_dir)
    exact = {}
    for year, territory, n in con.execute("""
            WITH dc AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS k FROM customer_accounts)
            SELECT CAST(year(o.order_date) AS INTEGER), p.sales_territory, count(DISTINCT dc.k)
            FROM sales_order_lines l JOIN sales_orders o ON o.order_id = l.order_id
            JOIN dc ON dc.customer_id = o.customer_id
            JOIN customer_accounts a ON a.customer_id = o.customer_id
            LEFT JOIN cities c ON c.city_id = a.delivery_city_id
            LEFT JOIN state_provinces p ON p.state_province_id = c.state_province_id
            GROUP BY 1, 2""").fetchall():
        exact[(year, territory)] = n
    got = {(r.SalesYear, r.DeliverySalesTerritory): r.ApproxCustomers
           for r in jobs.approx_distinct_customers_by_territory(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_a_daily_load_stages_no_other_days(spark, small_dir):
    wh = fresh(spark, small_dir)
    day = F.col("FilePathDate") == dt.date(2021, 4, 19)
    wh.load_day(dt.date(2021, 4, 19), "daily")
    assert not fs.exists(spark, wh.staged.path("sales_order_lines"))
    before = wh.staged.lines(day)
    wh.staged.ensure("sales_order_lines")
    after = wh.staged.lines(day)
    assert sorted(map(repr, before.collect())) == sorted(map(repr, after.collect())) and before.count()
    assert all("/batch=" in r[0] for r in after.select(F.input_file_name()).distinct().collect())

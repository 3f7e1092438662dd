"""Runnable warehouse jobs: each takes a session and a landing folder.

``landing_dir`` holds the raw tables as ``<table>.parquet``. Tables the jobs
write (staged extracts, dimension batches, facts, progress records) go under
the session's shared folder (``spark.checkpoint.dir``), one warehouse per
landing folder and scenario, so jobs that model different histories (the
first batch only, one change extract, the full replay, one daily run) never
overwrite each other. Every job is resumable: it finishes missing tables
and reuses complete ones, then returns its result as a DataFrame read back
from storage.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.dates import as_date
from dimloom.functions.paths import LINES_FOLDER_MARKER, ORDERS_FOLDER_MARKER
from dimloom.operators.history import as_of_lookup
from dimloom.operators.lookups import lookup
from dimloom.operators.profile import profile_columns
from dimloom.plans import audits, current, dimensions, facts, orders, reports, statistics, suppliers
from dimloom.plans.warehouse import Warehouse
from dimloom.session import shared_dir
from dimloom.sources import delimited, export, lake
from dimloom.sources.landing import Landing, StagedExtracts, entity_counts

# Parameters of the sample runs: the days and suppliers the jobs default to.
MANUAL_DAY = dt.date(2021, 4, 18)
DAILY_DAY = dt.date(2021, 4, 19)
CHANGE_EXTRACT = dt.date(2021, 6, 22)
SAMPLE_ORDER_DAY = dt.date(2017, 2, 16)
INITIAL_LOAD_DAY = dt.date(2021, 4, 17)
FORECAST_MONTH = dt.date(2021, 10, 1)
VERSION_SUPPLIERS = [5, 14]
HISTORY_SUPPLIERS = [1, 5, 14]
ORDER_SPAN = (dt.date(2017, 1, 1), dt.date(2021, 12, 31))


def _tag(landing_dir: str) -> str:
    path = os.path.abspath(landing_dir) if "://" not in landing_dir else landing_dir
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", path.rstrip("/").rsplit("/", 1)[-1])
    return f"{name}-{hashlib.sha1(path.encode()).hexdigest()[:10]}"


def landing(spark: SparkSession, landing_dir: str) -> Landing:
    """The raw landing tables under ``landing_dir``."""
    return Landing(spark, landing_dir)


# Version of the stored layout; a new value makes jobs build fresh tables
# instead of reusing ones an older layout wrote under the same shared folder.
STORAGE_VERSION = "4"


def work_root(spark: SparkSession, landing_dir: str) -> str:
    """The working folder of one landing folder under the shared folder."""
    return f"{shared_dir(spark)}/dimloom/v{STORAGE_VERSION}/{_tag(landing_dir)}"


def staged(spark: SparkSession, landing_dir: str) -> StagedExtracts:
    """Orders and lines staged by landing day, under the working folder."""
    return StagedExtracts(spark, landing(spark, landing_dir), f"{work_root(spark, landing_dir)}/staging")


def warehouse(spark: SparkSession, landing_dir: str, scenario: str) -> Warehouse:
    """The warehouse of one scenario, such as 'initial', 'replay' or 'daily_run'."""
    return Warehouse(spark, f"{work_root(spark, landing_dir)}/{scenario}", landing(spark, landing_dir),
                     staged(spark, landing_dir))


def _replay(spark: SparkSession, landing_dir: str) -> Warehouse:
    wh = warehouse(spark, landing_dir, "replay")
    wh.append_supplier_extracts()
    return wh


def _change(spark: SparkSession, landing_dir: str, extract: dt.date = CHANGE_EXTRACT) -> Warehouse:
    wh = warehouse(spark, landing_dir, f"change-{extract}")
    wh.append_supplier_extracts(only=extract)
    return wh


def _initial(spark: SparkSession, landing_dir: str) -> Warehouse:
    wh = warehouse(spark, landing_dir, "initial")
    wh.ensure_initial_dimensions()
    wh.ensure_fact()
    return wh


# ----- flattened views and dimensions ------------------------------------------

def flatten_stock_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One wide row per stock item: package names, colour, supplier and its category."""
    return dimensions.flatten_stock_items(landing(spark, landing_dir))


def flatten_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One wide row per customer: delivery geography, contact, category, group and method."""
    return dimensions.flatten_customers(landing(spark, landing_dir))


def _dimension(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    wh = warehouse(spark, landing_dir, "initial")
    wh.ensure_dimension(name)
    return wh.members(name)


def build_dim_customer(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer dimension batch 01: keys 1..N by customer id, geography and code names."""
    return _dimension(spark, landing_dir, "customer")


def build_dim_stock_item(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stock item dimension batch 01: keys 1..N by item id, colour and outer package names."""
    return _dimension(spark, landing_dir, "stock_item")


def build_dim_supplier(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Supplier dimension batch 01: keys 1..N by supplier id and category names."""
    return _dimension(spark, landing_dir, "supplier")


def build_dim_date(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The supplied text calendar typed into the date dimension (no dates generated)."""
    return warehouse(spark, landing_dir, "initial").date_dimension()


def dimension_key_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Key invariants per dimension: rows, distinct keys, key range, members, active members."""
    initial = warehouse(spark, landing_dir, "initial")
    initial.ensure_dimension("customer")
    initial.ensure_dimension("stock_item")
    history = _replay(spark, landing_dir).supplier_history()
    return (audits.dimension_keys("customer", initial.members("customer"), "CustomerKey", "CustomerID")
            .unionByName(audits.dimension_keys("stock_item", initial.members("stock_item"),
                                               "StockItemKey", "StockItemID"))
            .unionByName(audits.dimension_keys("supplier", history, "SupplierKey", "SupplierID",
                                               F.col("ActiveMember") == F.lit("Y"))))


def orphan_reference_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ids that raw rows reference without a target row, with how many rows carry each."""
    src = landing(spark, landing_dir)
    names = ["sales_orders", "sales_order_lines", "customer_accounts", "stock_items", "purchasing_suppliers",
             "cities", "state_provinces", "countries", "reference_codes"]
    return audits.orphan_references({n: src.table(n) for n in names})


def export_schema_tables(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Copy every table of the landing schema to its own folder and report rows copied."""
    database = "landing_" + _tag(landing_dir).replace("-", "_").replace(".", "_")
    export.register_tables(spark, landing(spark, landing_dir), database)
    root = f"{work_root(spark, landing_dir)}/export"
    return export.export_schema_tables(spark, database, root)


# ----- facts ---------------------------------------------------------------------

def fact_initial_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The full sales fact: every line paired with its order, keys from batch 01."""
    return _initial(spark, landing_dir).fact().drop(facts.PATH_DATE)


def fact_sales_with_path_date(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stored full fact with the folder day each row is stored in."""
    return _initial(spark, landing_dir).fact()


def fact_manual_day_load(spark: SparkSession, landing_dir: str, day: dt.date = MANUAL_DAY) -> DataFrame:
    """One fixed day loaded into its own folder, keeping the raw order date."""
    wh = warehouse(spark, landing_dir, "initial")
    wh.ensure_initial_dimensions()
    on_day = F.col("FilePathDate") == F.lit(day)
    pairs = facts.same_day_pairs(wh.staged.lines(on_day), wh.staged.orders(on_day))
    rows = facts.manual_day_rows(pairs, wh.members("customer"), wh.members("stock_item"),
                                 wh.landing.stock_items, wh.members("supplier"))
    target = lake.replace_day(rows.withColumn(facts.PATH_DATE, F.lit(day)), wh.fact_path("manual_day"),
                              facts.PATH_DATE, day)
    return spark.read.schema(rows.schema).parquet(target)


def _day_result(wh: Warehouse, name: str, day: dt.date) -> DataFrame:
    return wh.spark.read.schema(facts.FACT_SCHEMA).parquet(lake.day_partition(wh.fact_path(name),
                                                                                facts.PATH_DATE, day))


def fact_daily_load(spark: SparkSession, landing_dir: str, day: dt.date = DAILY_DAY) -> DataFrame:
    """Replace one day's fact folder with the pairs whose line and order landed that day."""
    wh = warehouse(spark, landing_dir, "initial")
    wh.load_day(day, "daily")
    return _day_result(wh, "daily", day)


def fact_daily_load_scd2(spark: SparkSession, landing_dir: str, day: dt.date = CHANGE_EXTRACT) -> DataFrame:
    """One day's facts with the supplier version valid on each order date."""
    wh = _change(spark, landing_dir)
    wh.load_day(day, "daily_scd2", point_in_time=True)
    return _day_result(wh, "daily_scd2", day)


def fact_full_load_scd2(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The whole fact with point-in-time supplier keys from the replayed history."""
    wh = _replay(spark, landing_dir)
    wh.ensure_fact("sales_pit", point_in_time=True)
    return wh.fact("sales_pit").drop(facts.PATH_DATE)


def restate_fact_supplier_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Restate the fact with supplier versions ordered by date, and count the rows each version had and has.

    Backdated changes leave overlapping validity in key order, which repeats
    or misassigns lines; in date order every line has one version at most.
    """
    wh = _replay(spark, landing_dir)
    wh.ensure_fact("sales_pit", point_in_time=True)
    wh.ensure_fact("sales_restated", point_in_time=True, history=suppliers.dated_versions(wh.dimension("supplier")))
    return audits.supplier_key_changes(wh.fact("sales_pit"), wh.fact("sales_restated"))


def fact_backfill_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Point-in-time daily loads over the whole order span, resumable by day."""
    wh = _replay(spark, landing_dir)
    wh.backfill("daily_pit", *ORDER_SPAN)
    return wh.fact("daily_pit").drop(facts.PATH_DATE)


def fact_load_exceptions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines the full load drops or loads without a key, with the first reason."""
    wh = warehouse(spark, landing_dir, "initial")
    return spark.read.parquet(wh.ensure_exceptions())


def daily_vs_initial_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per line folder day: pairs in the full load, in the daily loads, and missed."""
    src = landing(spark, landing_dir)
    return audits.daily_vs_initial(src.sales_order_lines, src.sales_orders)


def orders_without_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders that landed without any order line."""
    src = landing(spark, landing_dir)
    return audits.orders_without_lines(src.sales_orders, src.sales_order_lines)


# ----- supplier history ----------------------------------------------------------

def scd2_append_supplier_changes(spark: SparkSession, landing_dir: str,
                                 extract: dt.date = CHANGE_EXTRACT) -> DataFrame:
    """Append one extract's supplier rows as the next batch with keys after the maximum."""
    wh = _change(spark, landing_dir, extract)
    batch = wh.applied_extracts()[extract.isoformat()]
    return wh.dimension("supplier", [batch])


def scd2_supplier_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Validity intervals and active flags over batch 01 and the one change batch."""
    return _change(spark, landing_dir).supplier_history()


def supplier_versions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stored versions of chosen suppliers after the change batch."""
    dim = _change(spark, landing_dir).dimension("supplier")
    return reports.chosen_members(dim, VERSION_SUPPLIERS, ["SupplierID"])


def supplier_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Validity intervals of chosen suppliers."""
    history = _change(spark, landing_dir).supplier_history()
    return reports.chosen_members(history, HISTORY_SUPPLIERS, ["SupplierID", "SupplierKey"])


def supplier_history_replay(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The full history: every extract applied in date order as its own batch."""
    return _replay(spark, landing_dir).supplier_history()


def backdated_supplier_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Feed rows dated before a change received in an earlier extract."""
    return suppliers.backdated_changes(landing(spark, landing_dir).supplier_changes)


def scd_interval_anomalies(spark: SparkSession, landing_dir: str) -> DataFrame:
    """History versions whose interval is empty, inverted or overlapping."""
    return suppliers.interval_anomalies(_replay(spark, landing_dir).supplier_history())


def point_in_time_supplier_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """For every sold line, the supplier version valid on its order date."""
    wh = _replay(spark, landing_dir)
    pairs = facts.order_pairs(wh.staged.lines(), wh.staged.orders())
    items = wh.landing.stock_items.select(F.col("stock_item_id").alias("_sid"), F.col("supplier_id").alias("SupplierID"))
    with_supplier = lookup(pairs, items, "stock_item_id", "_sid", {"SupplierID": "SupplierID"})
    out = as_of_lookup(with_supplier, wh.supplier_history(), "SupplierID", "order_date", "SupplierID",
                       {"SupplierKey": "SupplierKey"})
    return out.select(F.col("order_line_id").alias("OrderLineID"), F.col("order_id").alias("OrderID"),
                      F.col("order_date").alias("OrderDate"), F.col("SupplierID").cast("bigint"),
                      F.col("SupplierKey").cast("bigint"))


def supplier_extract_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per extract: rows, suppliers touched, first-seen suppliers, repeated rows."""
    src = landing(spark, landing_dir)
    return suppliers.extract_summary(src.supplier_changes, src.purchasing_suppliers)


# ----- reports over the landed extracts --------------------------------------------

def orders_per_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed orders per order year, straight from the raw extracts."""
    return reports.orders_per_year(landing(spark, landing_dir).sales_orders)


def lines_by_colour(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Line quantity and unit price per item colour, 'No Colour' for none."""
    src = landing(spark, landing_dir)
    return reports.lines_by_colour(src.sales_order_lines, src.stock_items, src.reference_codes)


def lines_by_year_supplier_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Line totals per order year and supplier category."""
    src = landing(spark, landing_dir)
    return reports.lines_by_year_supplier_category(src.sales_order_lines, src.sales_orders, src.stock_items,
                                                   src.purchasing_suppliers, src.reference_codes)


def orders_on_date(spark: SparkSession, landing_dir: str, day: dt.date = SAMPLE_ORDER_DAY) -> DataFrame:
    """Orders placed on one day, filtered on the order date in the data."""
    return reports.orders_on_date(landing(spark, landing_dir).sales_orders, day)


def orders_in_folder(spark: SparkSession, landing_dir: str, day: dt.date = SAMPLE_ORDER_DAY) -> DataFrame:
    """Orders of one landing folder per order year, reading only that folder."""
    folder = staged(spark, landing_dir).read_staged("sales_orders").where(F.col("FilePathDate") == F.lit(day))
    return reports.orders_in_folder(folder)


def lines_by_category_package(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Line totals per customer category and unit package type."""
    src = landing(spark, landing_dir)
    return reports.lines_by_category_package(src.sales_order_lines, src.sales_orders,
                                             dimensions.flatten_customers(src), dimensions.flatten_stock_items(src))


# ----- star-schema reports ---------------------------------------------------------

def sales_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fact totals and distinct orders per calendar month, in date order."""
    wh = _initial(spark, landing_dir)
    return reports.sales_by_month(wh.fact(), wh.date_dimension())


def month_end_sales_reports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The monthly sales report as it stood at every past month end, to show how late files changed it."""
    src = landing(spark, landing_dir)
    lines, sales_orders = src.with_folder_date("sales_order_lines"), src.with_folder_date("sales_orders")
    last, landed = (lines.select("FilePathDate").union(sales_orders.select("FilePathDate"))
                    .agg(F.max("FilePathDate"), F.count(F.lit(1))).first())
    pairs = facts.order_pairs(*[facts.dealt_by_order(x, landed) for x in (lines, sales_orders)])
    dates = warehouse(spark, landing_dir, "initial").date_dimension()
    return reports.month_end_reports(pairs, dates, last)


def sales_by_paying_customer(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fact totals per account that finally pays for its own and other accounts."""
    wh = _initial(spark, landing_dir)
    return reports.sales_by_payer(wh.fact(), wh.members("customer"), wh.landing.customer_accounts)


def sales_by_territory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fact totals and distinct orders per sales territory, largest quantity first."""
    wh = _initial(spark, landing_dir)
    return reports.sales_by_territory(wh.fact(), wh.members("customer"))


def sales_by_supplier(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fact totals per supplier name, largest quantity first."""
    wh = _initial(spark, landing_dir)
    return reports.sales_by_supplier(wh.fact(), wh.members("supplier"))


def sales_by_year_customer_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fact totals and distinct orders per year and customer category."""
    wh = _initial(spark, landing_dir)
    return reports.sales_by_year_customer_category(wh.fact(), wh.members("customer"))


def sales_by_historical_supplier_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales per year by the supplier category valid when each order was placed."""
    wh = _replay(spark, landing_dir)
    wh.ensure_fact("sales_pit", point_in_time=True)
    return reports.sales_by_historical_supplier_category(wh.fact("sales_pit"), wh.supplier_history())


def top_stock_items_per_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten items with the largest sold quantity in each year."""
    wh = _initial(spark, landing_dir)
    return reports.top_stock_items_per_year(wh.fact(), wh.members("stock_item"))


def approx_distinct_orders_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated distinct orders per month (HyperLogLog, 1% standard error)."""
    wh = _initial(spark, landing_dir)
    return reports.approx_distinct_orders_by_month(wh.fact(), wh.date_dimension())


def approx_distinct_customers_by_territory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated distinct buying customers per territory and year."""
    wh = _initial(spark, landing_dir)
    return reports.approx_distinct_customers_by_territory(wh.fact(), wh.members("customer"))


def approx_unit_price_quantiles_by_supplier_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile line prices per category."""
    src = landing(spark, landing_dir)
    return reports.approx_unit_price_quantiles(src.sales_order_lines, src.stock_items, src.purchasing_suppliers,
                                               src.reference_codes)


# ----- landing reads and profiles --------------------------------------------------

def source_entity_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Register a typed view per raw table and count each table's rows."""
    views = landing(spark, landing_dir).register_views()
    return entity_counts(spark, views)


def orders_with_path_date(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed orders with their landing-folder date, pruned by that date."""
    return staged(spark, landing_dir).read_staged("sales_orders").select(
        F.col("order_id").alias("OrderID"), F.col("customer_id").alias("CustomerID"),
        F.col("order_date").alias("OrderDate"), "FilePathDate")


def order_lines_with_path_date(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed order lines with their landing-folder date, pruned by that date."""
    return staged(spark, landing_dir).read_staged("sales_order_lines").select(
        F.col("order_line_id").alias("OrderLineID"), F.col("order_id").alias("OrderID"),
        F.col("stock_item_id").alias("StockItemID"), F.col("quantity").alias("Quantity"),
        F.col("unit_price").alias("UnitPrice"), "FilePathDate")


def supplier_feed_with_extract_date(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The change feed with its extract folder name as text."""
    return suppliers.feed_with_extract_date(landing(spark, landing_dir).supplier_changes)


def state_provinces_typed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """State provinces bound by column name with declared types."""
    raw = spark.read.parquet(landing(spark, landing_dir).path("state_provinces"))
    return delimited.bind_by_name(raw, delimited.STATE_PROVINCE_COLUMNS)


def countries_by_position(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Countries bound by column position, positions 3 and 5 skipped."""
    raw = spark.read.parquet(landing(spark, landing_dir).path("countries"))
    return delimited.bind_by_position(raw, delimited.COUNTRY_POSITIONS)


def order_date_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows, nulls, distinct values and range of the order date."""
    return profile_columns(landing(spark, landing_dir).sales_orders, ["order_date"])


def landing_column_statistics(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows, nulls and estimated distinct values of every column of the daily extracts, stored by day."""
    return statistics.column_statistics(staged(spark, landing_dir), f"{work_root(spark, landing_dir)}/statistics")


def repeated_order_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Order lines landed more than once, with versions and folders."""
    return audits.repeated_order_lines(landing(spark, landing_dir).sales_order_lines)


def late_arriving_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landing folder: order rows that arrived after their order date."""
    return audits.late_arriving_orders(landing(spark, landing_dir).sales_orders)


def current_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One current row per order, the latest edit winning, stored as a snapshot."""
    src = landing(spark, landing_dir)
    rows = current.with_folder_date(src.sales_orders, ORDERS_FOLDER_MARKER)
    return current.ensure_current(spark, f"{work_root(spark, landing_dir)}/current/sales_orders", rows, "order_id",
                                  src.version("sales_orders"))


def current_order_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One current row per order line, the latest edit winning, stored as a snapshot."""
    src = landing(spark, landing_dir)
    rows = current.with_folder_date(src.sales_order_lines, LINES_FOLDER_MARKER)
    return current.ensure_current(spark, f"{work_root(spark, landing_dir)}/current/sales_order_lines", rows,
                                  "order_line_id", src.version("sales_order_lines"))


# ----- purchasing and fulfilment ------------------------------------------------------

def order_fulfilment_snapshot(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How far each current order has been picked."""
    return orders.fulfilment(current_orders(spark, landing_dir), current_order_lines(spark, landing_dir))


def stock_items_bought_together(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pairs of stock items in the same orders with their lift, for cross-selling and placement."""
    src = landing(spark, landing_dir)
    return orders.bought_together(src.sales_order_lines, src.sales_orders, src.stock_items)


def stock_item_demand_forecast(spark: SparkSession, landing_dir: str, first: dt.date = FORECAST_MONTH) -> DataFrame:
    """Each stock item's forecast for three months from ``first``, beside what was sold."""
    return orders.demand_forecast(current_order_lines(spark, landing_dir), current_orders(spark, landing_dir),
                                  landing(spark, landing_dir).stock_items, first)


# ----- entry points ------------------------------------------------------------------

def warehouse_initial_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build dimensions, then the fact, register views, return sales by month."""
    wh = _initial(spark, landing_dir)
    wh.register_views()
    return reports.sales_by_month(wh.fact(), wh.date_dimension())


def warehouse_build_with_daily_loads(spark: SparkSession, landing_dir: str,
                                     cutoff: dt.date = INITIAL_LOAD_DAY) -> DataFrame:
    """Load the fact up to ``cutoff``, add each later day to it, and return sales by month over all loads."""
    wh = warehouse(spark, landing_dir, "initial")
    name = f"sales_since_{cutoff}"
    wh.load_landed_days(cutoff, name)
    wh.fact(name).createOrReplaceTempView("fact_sales_loads")
    return reports.sales_by_month(spark.table("fact_sales_loads"), wh.date_dimension())


def warehouse_daily_run(spark: SparkSession, landing_dir: str, day: dt.date | str = CHANGE_EXTRACT) -> DataFrame:
    """Apply the supplier extracts up to ``day``, then load ``day`` point in time."""
    d = as_date(day)
    wh = warehouse(spark, landing_dir, "daily_run")
    wh.append_supplier_extracts(up_to=d)
    wh.load_day(d, "sales", point_in_time=True, history_batches=wh.batches_up_to(d))
    return _day_result(wh, "sales", d)

"""The landing area: raw extracts as the warehouse receives them.

Each raw table is read with a declared schema (ids as ``bigint``), bound by
column name and cast under ANSI rules, so a value that does not fit its type
fails the job instead of turning into NULL. Orders and order lines are also
staged once into folders partitioned by their landing-folder date, after
which every one-day read prunes to that day's folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.schemas import struct
from dimloom.functions.paths import (
    CHANGES_FOLDER_MARKER,
    LINES_FOLDER_MARKER,
    ORDERS_FOLDER_MARKER,
    folder_date,
)
from dimloom.sources import fs, lake

# Declared column types of the twelve raw landing tables, in file order.
LANDING_SCHEMAS: dict[str, str] = {
    "sales_orders": (
        "order_id bigint, customer_id bigint, salesperson_person_id bigint, order_date date, "
        "expected_delivery_date date, customer_purchase_order_number string, "
        "is_undersupply_backordered boolean, comments string, last_edited_when timestamp_ntz, "
        "source_file string"
    ),
    "sales_order_lines": (
        "order_line_id bigint, order_id bigint, stock_item_id bigint, description string, "
        "package_type_id bigint, quantity int, unit_price decimal(18,2), tax_rate decimal(18,3), "
        "picked_quantity int, picking_completed_when timestamp_ntz, "
        "last_edited_when timestamp_ntz, source_file string"
    ),
    "customer_accounts": (
        "customer_id bigint, customer_name string, bill_to_customer_id bigint, "
        "customer_category_id bigint, buying_group_id bigint, primary_contact_person_id bigint, "
        "alternate_contact_person_id bigint, delivery_method_id bigint, delivery_city_id bigint, "
        "account_opened_date date, credit_limit decimal(18,2), payment_days int, "
        "is_on_credit_hold boolean, phone_number string, delivery_address_line string, "
        "delivery_postal_code string"
    ),
    "contact_people": (
        "person_id bigint, full_name string, preferred_name string, is_employee boolean, "
        "is_salesperson boolean, email_address string, phone_number string"
    ),
    "stock_items": (
        "stock_item_id bigint, stock_item_name string, supplier_id bigint, color_id bigint, "
        "unit_package_id bigint, outer_package_id bigint, brand string, lead_time_days int, "
        "quantity_per_outer int, is_chiller_stock boolean, tax_rate decimal(18,3), "
        "unit_price decimal(18,2), recommended_retail_price decimal(18,2), "
        "typical_weight_per_unit decimal(18,3), search_details string, tags array<string>, "
        "last_edited_when timestamp_ntz"
    ),
    "purchasing_suppliers": (
        "supplier_id bigint, supplier_name string, supplier_category_id bigint, "
        "primary_contact_person_id bigint, delivery_city_id bigint, payment_days int, "
        "supplier_reference string, website_url string, valid_from timestamp_ntz"
    ),
    "supplier_changes": (
        "supplier_id bigint, supplier_name string, supplier_category_id bigint, payment_days int, "
        "valid_from timestamp_ntz, source_file string"
    ),
    "cities": "city_id bigint, city_name string, state_province_id bigint, latest_recorded_population bigint",
    "state_provinces": (
        "state_province_id bigint, state_province_code string, state_province_name string, "
        "country_id bigint, sales_territory string, latest_recorded_population bigint"
    ),
    "countries": (
        "country_id bigint, country_name string, formal_name string, iso_alpha3_code string, "
        "iso_numeric_code int, country_type string, latest_recorded_population bigint, "
        "continent string, region string, subregion string"
    ),
    "reference_codes": "code_set string, code_id bigint, code_name string",
    "calendar_days": (
        "date_key string, calendar_date string, day_of_month string, week_day string, "
        "week_day_name string, month_number string, month_name string, quarter string, "
        "calendar_year string"
    ),
}

LANDING_TABLES = tuple(LANDING_SCHEMAS)

# Column that names a row's landing-folder date, per dated table.
FOLDER_MARKERS = {
    "sales_orders": ORDERS_FOLDER_MARKER,
    "sales_order_lines": LINES_FOLDER_MARKER,
    "supplier_changes": CHANGES_FOLDER_MARKER,
}

FOLDER_DATE = "FilePathDate"

def schema_of(table: str) -> T.StructType:
    return struct(LANDING_SCHEMAS[table])


def typed(df: DataFrame, table: str) -> DataFrame:
    """Bind ``df``'s columns by name to the declared schema of ``table``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(table).fields])


class Landing:
    """The raw landing tables under one folder, each ``<root>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, root: str, elsewhere: dict[str, str] | None = None):
        """``elsewhere`` names the folders of tables that don't land under ``root``."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.elsewhere = elsewhere or {}

    def path(self, table: str) -> str:
        return self.elsewhere.get(table) or f"{self.root}/{table}.parquet"

    def version(self, *tables: str) -> str:
        """A text that changes when files of ``tables`` land or change."""
        return fs.version(self.spark, *[self.path(t) for t in tables])

    def table(self, table: str) -> DataFrame:
        return typed(self.spark.read.parquet(self.path(table)), table)

    def path_table(self, table: str) -> DataFrame:
        """The raw rows exactly as stored (no casts)."""
        return self.spark.read.parquet(self.path(table))

    def with_folder_date(self, table: str) -> DataFrame:
        """The raw rows plus ``FilePathDate``, the date of their landing folder."""
        df = self.table(table)
        return df.withColumn(FOLDER_DATE, folder_date("source_file", FOLDER_MARKERS[table]))

    def dated_files(self, table: str, files: list[str]) -> DataFrame:
        """The rows of some landed files with their folder date."""
        rows = typed(self.spark.read.parquet(*files), table)
        return rows.withColumn(FOLDER_DATE, folder_date("source_file", FOLDER_MARKERS[table]))

    def register_views(self, prefix: str = "") -> list[str]:
        """Register one replaceable temp view per raw table; returns the names."""
        names = []
        for table in LANDING_TABLES:
            name = f"{prefix}{table}"
            self.table(table).createOrReplaceTempView(name)
            names.append(name)
        return names

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDING_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def entity_counts(spark: SparkSession, views: list[str]) -> DataFrame:
    """One row per registered view with its row count, computed in one job."""
    parts = [spark.table(v).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(v).alias("entity"), "row_count") for v in views]
    return reduce(DataFrame.unionByName, parts)


class StagedExtracts:
    """Orders and order lines staged by landing-folder date.

    ``<root>/<table>/batch=<id>/FilePathDate=yyyy-MM-dd/part-*.parquet`` holds
    every raw row of that folder, columns unchanged. Each batch lists the
    landed files it was made of; files that landed since are staged as a
    further batch, and a batch with a file that has changed or gone is no
    longer read. A filter on ``FilePathDate`` is a partition filter, so a
    one-day read opens only that day's folders.
    """

    TABLES = ("sales_orders", "sales_order_lines")

    def __init__(self, spark: SparkSession, landing: Landing, root: str):
        self.spark = spark
        self.landing = landing
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _current(self, table: str) -> tuple[list[str], dict[str, str]]:
        """Folders of the batches that are still current, and the landed files that none of them holds."""
        target = self.path(table)
        missing = fs.file_keys(self.spark, self.landing.path(table))
        batches: dict[str, set[str]] = {}
        if fs.child_dirs(self.spark, target):
            lists = self.spark.read.text(f"{target}/batch=*/_files").select("value", "_metadata.file_path")
            for key, file in lists.collect():
                batches.setdefault(file.split("/_files/")[0].rsplit("/", 1)[1], set()).add(key)
        used = []
        for name, keys in sorted(batches.items(), key=lambda x: (-len(x[1]), x[0])):
            if keys <= missing.keys():
                used.append(f"{target}/{name}")
                missing = {k: v for k, v in missing.items() if k not in keys}
        return used, missing

    def ensure(self, table: str) -> list[str]:
        """Stage the files that are not staged yet; returns the folders of all current batches."""
        used, missing = self._current(table)
        if missing:
            staging = fs.staging_path(self.root, table)
            # A busy day may take several tasks; small days share one.
            (self.landing.dated_files(table, list(missing.values()))
             .repartitionByRange(lake.write_parallelism(self.spark), FOLDER_DATE, "order_id")
             .write.partitionBy(FOLDER_DATE).parquet(staging))
            self.spark.createDataFrame([(k,) for k in missing], "value string").coalesce(1).write.text(f"{staging}/_files")
            used.append(f"{self.path(table)}/batch={staging.rsplit('_', 1)[1]}")
            fs.rename(self.spark, staging, used[-1])
        return used

    def read(self, table: str, days: Column | None = None) -> DataFrame:
        """Rows with ``FilePathDate``, optionally only those of some folder days.

        A whole-table read scans the raw table directly (every row is needed
        anyway). A read restricted to days opens only their folders of what is
        staged and filters the files that are not: staging them would shuffle
        and write every day for the sake of a few.
        """
        if days is None:
            return self.landing.with_folder_date(table)
        folders, missing = self._current(table)
        rows = self.read_batches(table, folders).drop("batch").where(days) if folders or not missing else None
        if missing:
            fresh = self.landing.dated_files(table, list(missing.values())).where(days)
            rows = fresh if rows is None else rows.unionByName(fresh)
        return rows

    def read_staged(self, table: str) -> DataFrame:
        """The whole staged copy, partitioned by ``FilePathDate``."""
        return self.read_batches(table, self.ensure(table)).drop("batch")

    def read_batches(self, table: str, folders: list[str]) -> DataFrame:
        """The rows of some staged batches with ``FilePathDate`` and the name of their ``batch``."""
        schema = T.StructType(schema_of(table).fields + [T.StructField("batch", T.StringType()),
                                                         T.StructField(FOLDER_DATE, T.DateType())])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*folders)

    def orders(self, days: Column | None = None) -> DataFrame:
        return self.read("sales_orders", days)

    def lines(self, days: Column | None = None) -> DataFrame:
        return self.read("sales_order_lines", days)

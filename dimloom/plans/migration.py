"""Move fact folders of earlier layouts into the single dated layout.

Earlier loads wrote the fact at three depths under one root:

- ``initial/``                  the full load, every day mixed together
- ``incremental/yyyy-MM-dd/``   a daily load, folder named by its day
- ``incremental/yyyy/MM/dd/``   a daily load, one folder per date part

The target layout is ``<fact>/SalesOrderPathDate=yyyy-MM-dd/``. Every row of
the full load is kept once, in the folder of the day on which its own order
row landed. A daily load adds only rows that the full load lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.dates import date_key
from dimloom.functions.paths import ORDERS_FOLDER_MARKER, folder_date, glob_regex
from dimloom.operators.lookups import lookup
from dimloom.operators.profile import content_digest
from dimloom.plans.facts import FACT_COLUMNS, FACT_SCHEMA, PATH_DATE
from dimloom.sources import fs, lake

FULL_LOAD = "initial/*.parquet"
DAILY_LOADS = ["incremental/*/*.parquet", "incremental/*/*/*/*.parquet"]


def _read(spark: SparkSession, root: str, glob: str) -> DataFrame:
    return spark.read.schema(FACT_SCHEMA).parquet(f"{root.rstrip('/')}/{glob}")


def daily_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the daily loads with the day that their folders name."""
    rows = spark.createDataFrame([], FACT_SCHEMA).withColumn(PATH_DATE, F.lit(None).cast("date"))
    for glob in DAILY_LOADS if fs.exists(spark, f"{root}/incremental") else []:
        parts = [F.regexp_extract("_metadata.file_path", glob_regex(glob), i + 1) for i in range(glob.count("*") - 1)]
        day = F.try_to_timestamp(F.concat_ws("-", *parts), F.lit("yyyy-MM-dd")).cast("date")
        rows = rows.union(_read(spark, root, glob).select(*FACT_COLUMNS, day.alias(PATH_DATE)))
    return rows


def full_rows(spark: SparkSession, root: str, orders: DataFrame, dim_customer: DataFrame,
              only: DataFrame | None = None) -> DataFrame:
    """Rows of the full load with the day on which each one's order row landed.

    An order that landed several times has that many equal rows for a line;
    they are dealt out over its days. A row whose order is unknown keeps a
    null day. ``only`` limits the rows to its values of ``OrderID``.
    """
    if not fs.exists(spark, f"{root}/initial"):
        return spark.createDataFrame([], FACT_SCHEMA).withColumn(PATH_DATE, F.lit(None).cast("date"))
    loaded = _read(spark, root, FULL_LOAD)
    if only is not None:
        loaded, orders = _of_orders(loaded, "OrderID", only), _of_orders(orders, "order_id", only)
    landed = lookup(orders, dim_customer, "customer_id", "CustomerID", {"CustomerKey": "_customer"})
    days = (landed.groupBy(F.col("order_id").alias("_order"), date_key("order_date").alias("_date"), "_customer")
            .agg(F.sort_array(F.collect_list(folder_date("source_file", ORDERS_FOLDER_MARKER))).alias("_days")))
    rows = loaded.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    own = ((F.col("OrderID") == F.col("_order")) & F.col("OrderDateKey").eqNullSafe(F.col("_date"))
           & F.col("CustomerKey").eqNullSafe(F.col("_customer")))
    return (rows.join(days, own, "left")
            .withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1)))
            .select(*FACT_COLUMNS, F.get("_days", (F.col("_copy") % F.size("_days")).cast("int")).alias(PATH_DATE)))


def _of_orders(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose order is one of ``wanted``."""
    ids = wanted.select(F.col("OrderID").alias("_wanted")).distinct()
    return rows.join(ids, F.col(column).eqNullSafe(F.col("_wanted")), "left_semi")


def _contents(rows: DataFrame) -> tuple[int, int]:
    """The number of rows and a digest of them, in one pass without a shuffle."""
    found = rows.agg(F.count(F.lit(1)), content_digest(FACT_COLUMNS)).first()
    return found[0], int(found[1])


def migrate(spark: SparkSession, old_root: str, orders: DataFrame, dim_customer: DataFrame, target: str) -> DataFrame:
    """Write the single-layout fact at ``target`` and return it; fail if it lost or doubled rows.

    ``orders`` are the landed order rows and ``dim_customer`` the customer
    dimension that the full load took its keys from. Daily loads are compared
    with the full load's rows of their own orders only, and what was written is
    checked by row counts and digests.
    """
    daily = daily_rows(spark, old_root)
    full = full_rows(spark, old_root, orders, dim_customer)
    added = daily.exceptAll(full_rows(spark, old_root, orders, dim_customer, daily))
    lake.write_table(full.union(added), target, partition_by=PATH_DATE, range_by=[PATH_DATE, "OrderID"])
    written = lake.read_table(spark, target, full.schema)
    expected = [(0, 0)]
    old = daily.select(FACT_COLUMNS)
    if fs.exists(spark, f"{old_root}/initial"):
        loaded = _read(spark, old_root, FULL_LOAD).select(FACT_COLUMNS)
        expected.append(_contents(loaded))
        old = old.exceptAll(_of_orders(loaded, "OrderID", old))
    expected.append(_contents(old))
    if _contents(written) != tuple(map(sum, zip(*expected, strict=True))):
        raise ValueError(f"the fact at {target} does not hold the rows of {old_root}")
    return written

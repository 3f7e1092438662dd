"""The streaming variants of the warehouse loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.paths import LINES_FOLDER_MARKER, ORDERS_FOLDER_MARKER, folder_date
from dimloom.plans import facts
from dimloom.plans.warehouse import Warehouse
from dimloom.sources.landing import FOLDER_DATE, schema_of, typed


def _run(writer, available_now: bool = True) -> None:
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def landed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A file stream of one raw table's landed Parquet files, typed."""
    return typed(spark.readStream.schema(schema_of(table)).parquet(path), table)


def orders_per_folder_day(spark: SparkSession, orders_path: str, checkpoint: str, output: str) -> None:
    """Running totals per landing-folder day: rows and rows that arrived late.

    Complete mode keeps one state row per folder day; every micro-batch
    overwrites the small result table, so a replayed batch writes the same
    totals again.
    """
    rows = landed(spark, orders_path, "sales_orders")
    fd = folder_date("source_file", ORDERS_FOLDER_MARKER)
    late = (F.col("order_date").isNotNull() & (F.col("order_date") < fd)).cast("long")
    totals = (rows.groupBy(fd.alias("folder_date"))
              .agg(F.count(F.lit(1)).alias("order_rows"), F.sum(late).alias("late_rows")))

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.select("folder_date", F.col("order_rows").cast("bigint"), F.col("late_rows").cast("bigint")) \
             .write.mode("overwrite").parquet(output)

    _run(totals.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint))


def fact_sales_ingest(spark: SparkSession, wh: Warehouse, lines_path: str, orders_path: str,
                      checkpoint: str, output: str) -> None:
    """Add fact rows as lines and orders land, in either order and however far apart.

    Each micro-batch stores its lines and orders under ``<output>_landed`` and
    joins them with those of all earlier ones, so the stream itself keeps no
    state. What a micro-batch writes carries its number and replaces what a
    stopped attempt of the same number left, so a restart doubles nothing.
    ``DaysWaited`` tells how many days after its line an order landed.
    """
    wh.ensure_initial_dimensions()
    lines = landed(spark, lines_path, "sales_order_lines").select(
        "order_id", "order_line_id", "stock_item_id", "quantity", "unit_price",
        F.lit(None).cast("bigint").alias("customer_id"), F.lit(None).cast("date").alias("order_date"),
        folder_date("source_file", LINES_FOLDER_MARKER).alias(FOLDER_DATE), F.lit("line").alias("kind"))
    orders = landed(spark, orders_path, "sales_orders").select(
        "order_id", *[F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in
                      ("order_line_id", "stock_item_id", "quantity", "unit_price")],
        "customer_id", "order_date", folder_date("source_file", ORDERS_FOLDER_MARKER).alias(FOLDER_DATE),
        F.lit("order").alias("kind"))
    store = f"{output}_landed"

    def join(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("kind").parquet(
            f"{store}/batch={number}")
        rows = spark.read.schema(batch.schema).option("basePath", store).parquet(f"{store}/batch=*")
        rows = rows.where(F.col("batch") <= number)
        line, order = rows.where("kind = 'line'"), rows.where("kind = 'order'")
        fresh, earlier = F.col("batch") == number, F.col("batch") < number
        pairs = facts.order_pairs(line.where(fresh), order).unionByName(
            facts.order_pairs(line.where(earlier), order.where(fresh)))
        pairs = pairs.withColumn("DaysWaited", F.date_diff("OrderFolderDate", "LineFolderDate"))
        found = facts.sales_facts(pairs, wh.dimension("customer", [1]), wh.dimension("stock_item", [1]),
                                  wh.landing.stock_items, wh.dimension("supplier", [1]), ("DaysWaited",))
        found.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(facts.PATH_DATE).parquet(
            f"{output}/batch={number}")

    _run(lines.union(orders).writeStream.foreachBatch(join).option("checkpointLocation", checkpoint))


def supplier_changes_to_history(spark: SparkSession, wh: Warehouse, changes_path: str, checkpoint: str) -> None:
    """Append one supplier batch per arriving extract, in arrival order.

    Rows of an extract that arrive later become a further batch. Batches are
    named by extract date and micro-batch, so one that is replayed after a
    stop finds its rows applied and changes nothing.
    """
    wh.ensure_dimension("supplier")

    def apply(batch: DataFrame, number: int) -> None:
        if not batch.isEmpty():
            wh.append_supplier_extracts(feed=batch, part=f".{number}")

    _run(landed(spark, changes_path, "supplier_changes").writeStream.foreachBatch(apply)
         .option("checkpointLocation", checkpoint))

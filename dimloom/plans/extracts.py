"""Typed readers of the pipe-delimited landing files.

The landing area holds one folder per day for orders
(``OrderDatePartition=<day>/``) and order lines (``OrderDate=<day>/``), and one
folder per master-data entity. These readers bind the files' columns by
header name (or by position for countries), check every file's header, type
the text under ANSI casts and take the folder date from each file's path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.paths import LINES_FOLDER_MARKER, ORDERS_FOLDER_MARKER
from dimloom.sources import delimited
from dimloom.sources.landing import LANDING_SCHEMAS, schema_of


def header_of(table: str) -> list[str]:
    """Column names of a landing file, in file order (the path is not a column)."""
    return [f.name for f in schema_of(table).fields if f.name != "source_file"]


def typed_by_header(spark: SparkSession, paths, table: str) -> DataFrame:
    """Read ``table``'s files, check their headers, cast each column to its declared type."""
    text = delimited.read_text_columns(spark, paths, header=header_of(table))
    cols = [(f.name, f.name, f.dataType.simpleString()) for f in schema_of(table).fields if f.name != "source_file"]
    return delimited.bind_by_name(text.select("*", "_metadata.file_path"), cols + [("file_path", "file_path", "string")])


def orders(spark: SparkSession, paths) -> DataFrame:
    """Orders with their declared types and ``FilePathDate`` from the folder name."""
    return (typed_by_header(spark, paths, "sales_orders")
            .withColumn("FilePathDate", delimited.folder_date(F.col("file_path"), ORDERS_FOLDER_MARKER)))


def order_lines(spark: SparkSession, paths) -> DataFrame:
    return (typed_by_header(spark, paths, "sales_order_lines")
            .withColumn("FilePathDate", delimited.folder_date(F.col("file_path"), LINES_FOLDER_MARKER)))


CHANGE_FEED_GLOB = "changes/*/Purchasing_Suppliers/*.csv"


def supplier_changes(spark: SparkSession, paths, glob: str = CHANGE_FEED_GLOB) -> DataFrame:
    """The supplier change feed from every extract folder.

    ``FilePathDate`` is the text matched by the first wildcard of ``glob``
    (the extract folder in the middle of the path), kept as written.
    """
    return (typed_by_header(spark, paths, "supplier_changes")
            .withColumn("FilePathDate", delimited.path_segment(F.col("file_path"), glob, 1)))


def countries(spark: SparkSession, paths) -> DataFrame:
    """Countries bound by position; the header names are not trusted."""
    return delimited.bind_by_position(delimited.read_text_columns(spark, paths), delimited.COUNTRY_POSITIONS)


def state_provinces(spark: SparkSession, paths) -> DataFrame:
    """State provinces bound by header name, whatever other columns the files carry."""
    return delimited.bind_by_name(delimited.read_text_columns(spark, paths), delimited.STATE_PROVINCE_COLUMNS)


def delimited_entity_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows read per entity, in one job."""
    parts = [df.groupBy().agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("entity"), "row_count") for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = ["CHANGE_FEED_GLOB", "LANDING_SCHEMAS", "countries", "delimited_entity_counts", "header_of", "order_lines", "orders",
           "state_provinces", "supplier_changes", "typed_by_header"]

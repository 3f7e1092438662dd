"""Copy every table of one catalog schema into its own lake folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.operators.profile import content_digest
from dimloom.sources.landing import LANDING_TABLES, Landing


def register_tables(spark: SparkSession, landing: Landing, database: str) -> list[str]:
    """Register the raw landing tables as external tables of ``database``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table in LANDING_TABLES:
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` USING parquet "
                  f"LOCATION '{landing.path(table)}'")
    return list(LANDING_TABLES)


class CopyDiffersError(RuntimeError):
    """Raised when a copy does not read back equal to its table."""


def _contents(df: DataFrame) -> list[Column]:
    return [F.count(F.lit(1)).alias("row_count"), content_digest(df.columns).alias("digest")]


def copy_table(df: DataFrame, path: str) -> Row:
    """Write a table to ``path``; returns its row count and digest, taken while it is written."""
    written = Observation()
    df.observe(written, *_contents(df)).write.mode("overwrite").parquet(path)
    return Row(**written.get)


def check_copy(spark: SparkSession, path: str, schema: T.StructType, written: Row) -> int:
    """Read a copy back and compare columns, types, row count and digest; returns its row count."""
    copy = spark.read.parquet(path)
    columns = [(f.name, f.dataType) for f in copy.schema]
    if columns != [(f.name, f.dataType) for f in schema]:
        raise CopyDiffersError(f"the columns of {path} differ from its table's: {columns}")
    found = copy.agg(*_contents(copy)).first()
    if (found.row_count, found.digest) != (written.row_count, written.digest):
        raise CopyDiffersError(f"the rows of {path} differ from its table's: {found} instead of {written}")
    return found.row_count


def export_schema_tables(spark: SparkSession, database: str, root: str) -> DataFrame:
    """Copy each table of ``database`` to ``<root>/<table>`` and report the copies.

    The table list is catalog metadata; each copy is an ordinary Spark write
    (overwriting an earlier export of the same table). Every copy is read
    back, and the export fails if one holds other rows than its table.
    """
    names = sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
    report = []
    for name in names:
        table, path = spark.table(f"`{database}`.`{name}`"), f"{root.rstrip('/')}/{name}"
        report.append((database, name, check_copy(spark, path, table.schema, copy_table(table, path))))
    return spark.createDataFrame(report, "schema_name string, table_name string, row_count bigint")

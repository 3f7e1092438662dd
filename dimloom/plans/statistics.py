"""Statistics of every column of the daily extracts, kept up to date as days land."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.operators.profile import column_sketches, merged_sketches
from dimloom.schemas import struct
from dimloom.sources import fs
from dimloom.sources.landing import FOLDER_DATE, StagedExtracts, schema_of

STORED_SCHEMA = struct(f"{FOLDER_DATE} date, row_count bigint, column_name string, null_count bigint, sketch binary")


def ensure_statistics(staged: StagedExtracts, table: str, root: str) -> list[str]:
    """Store the statistics of each folder day of newly staged batches; returns the folders of all current ones.

    A batch holds what landed together, so a new day costs the scan of its own
    folder. Statistics appear whole, and those of a changed or removed file
    are no longer read.
    """
    spark, path = staged.spark, f"{root}/{table}"
    batches = {folder.rsplit("/", 1)[1]: folder for folder in staged.ensure(table)}
    missing = sorted(batches.keys() - set(fs.child_dirs(spark, path)))
    if missing:
        staging = fs.staging_path(root, table)
        rows = staged.read_batches(table, [batches[name] for name in missing])
        column_sketches(rows, ["batch", FOLDER_DATE]).write.partitionBy("batch").parquet(staging)
        for name in missing:
            if not fs.exists(spark, f"{staging}/{name}"):
                fs.mkdirs(spark, f"{staging}/{name}")
            fs.rename(spark, f"{staging}/{name}", f"{path}/{name}")
        fs.delete_own(spark, staging)
    return [f"{path}/{name}" for name in sorted(batches)]


def column_statistics(staged: StagedExtracts, root: str) -> DataFrame:
    """Rows, nulls and estimated distinct values of every column of the staged tables.

    Counts are exact. Distinct values are merged from sketches with a standard
    error of 0.8 %, whatever the number of days.
    """
    parts = []
    for table in staged.TABLES:
        folders = ensure_statistics(staged, table, root)
        columns = staged.spark.createDataFrame([(table, name) for name in schema_of(table).names],
                                               "TableName string, ColumnName string")
        if folders:
            found = merged_sketches(staged.spark.read.schema(STORED_SCHEMA).parquet(*folders), [])
        else:
            found = merged_sketches(staged.spark.createDataFrame([], STORED_SCHEMA), [])
        parts.append(columns.join(found, F.col("ColumnName") == F.col("column_name"), "left").select(
            "TableName", "ColumnName", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("RowCount"),
            F.coalesce("null_count", F.lit(0)).cast("bigint").alias("NullCount"),
            F.coalesce("distinct_values", F.lit(0.0)).alias("ApproxDistinctValues")))
    return reduce(DataFrame.unionByName, parts)

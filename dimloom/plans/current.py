"""Current-state tables: one row per order (or order line), latest edit wins.

Each upsert writes a new numbered snapshot: the latest version per key over
the previous snapshot and the incoming extract rows. Snapshots are never
rewritten, so a stop leaves the previous one intact; because the merge keeps
the greatest ``last_edited_when`` and copies are identical, loading the same
files again, in any order or any number of times, gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.paths import folder_date
from dimloom.operators.latest import latest_per_key
from dimloom.sources import lake


def with_folder_date(raw: DataFrame, marker: str) -> DataFrame:
    return raw.withColumn("folder_date", folder_date("source_file", marker))


def upsert(spark: SparkSession, table_path: str, incoming: DataFrame, key: str,
           version: str = "last_edited_when", note: str = "snapshot") -> DataFrame:
    """Merge ``incoming`` into the latest snapshot and store the result as the next one."""
    snapshots = lake.batch_numbers(spark, table_path)
    merged = incoming
    if snapshots:
        previous = spark.read.schema(incoming.schema).parquet(f"{table_path}/{lake.batch_name(snapshots[-1])}")
        merged = previous.unionByName(incoming)
    current = latest_per_key(merged, key, version)
    number = (snapshots[-1] + 1) if snapshots else 1
    lake.write_batch(current, table_path, number, incoming.schema, note=note)
    return read_current(spark, table_path, incoming.schema)


def read_current(spark: SparkSession, table_path: str, schema) -> DataFrame:
    snapshots = lake.batch_numbers(spark, table_path)
    return spark.read.schema(schema).parquet(f"{table_path}/{lake.batch_name(snapshots[-1])}")


def ensure_current(spark: SparkSession, table_path: str, incoming: DataFrame, key: str, landed: str) -> DataFrame:
    """The current table with all of ``incoming``, merged unless the latest snapshot was made of ``landed``."""
    notes = lake.batch_notes(spark, table_path)
    if not notes or notes[max(notes)] != landed:
        return upsert(spark, table_path, incoming, key, note=landed)
    return read_current(spark, table_path, incoming.schema)

"""Warehouse folders in the lake: numbered dimension batches and dated facts.

Dimension: ``<dim>/01/``, ``<dim>/02/`` ... each an append-only batch. A batch
is written aside and renamed into place, so it appears whole or not at all;
an existing batch number is never replaced. A batch may carry a short note
(for example the extract date it applied) as the name of an empty
``_SOURCE=<note>`` file inside the batch folder, so note and rows appear
together and all notes of a dimension are read with one listing.

Fact: ``<fact>/SalesOrderPathDate=yyyy-MM-dd/`` per day. A day load replaces
exactly its own folder; other days are untouched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.sources import fs

NOTE_PREFIX = "_SOURCE="


class BatchExistsError(FileExistsError):
    """Raised when a dimension batch number is already taken."""


def batch_name(number: int) -> str:
    return f"{number:02d}"


def batch_numbers(spark: SparkSession, dim_path: str) -> list[int]:
    """Numbers of the complete batches of a dimension, ascending."""
    return sorted(int(n) for n in fs.child_dirs(spark, dim_path) if n.isdigit())


def batch_notes(spark: SparkSession, dim_path: str) -> dict[int, str]:
    """Batch number → note, for every complete batch that carries one."""
    out = {}
    for folder, name in fs.glob_names(spark, f"{dim_path}/*/{NOTE_PREFIX}*"):
        if folder.isdigit():
            out[int(folder)] = name[len(NOTE_PREFIX):]
    return out


def _write_note(spark: SparkSession, folder: str, note: str) -> None:
    if "/" in note or not note:
        raise ValueError(f"a batch note must be short text without '/': {note!r}")
    fs.touch(spark, f"{folder}/{NOTE_PREFIX}{note}")


def read_batches(spark: SparkSession, dim_path: str, schema: T.StructType,
                 numbers: list[int] | None = None) -> DataFrame:
    """All (or the chosen) batches of a dimension as one table, cast to ``schema``."""
    nums = batch_numbers(spark, dim_path) if numbers is None else numbers
    if not nums:
        return spark.createDataFrame([], schema)
    paths = [f"{dim_path}/{batch_name(n)}" for n in nums]
    return spark.read.schema(schema).parquet(*paths)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast every column to the dimension's schema, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_batch(df: DataFrame, dim_path: str, number: int, schema: T.StructType,
                sort_by: str | None = None, note: str | None = None) -> str:
    """Write ``df`` as batch ``number``; refuse if that batch exists."""
    spark = df.sparkSession
    target = f"{dim_path}/{batch_name(number)}"
    if fs.exists(spark, target):
        raise BatchExistsError(f"dimension batch already exists: {target}")
    out = conform(df, schema)
    if sort_by:
        out = out.repartitionByRange(sort_by).sortWithinPartitions(sort_by)
    staging = fs.staging_path(dim_path, batch_name(number))
    out.write.parquet(staging)
    if note is not None:
        _write_note(spark, staging, note)
    fs.rename(spark, staging, target)
    return target


def write_batches(df: DataFrame, dim_path: str, batch_col: str, schema: T.StructType,
                  notes: dict[int, str], sort_by: str | None = None) -> list[int]:
    """Write several new batches in one job, then move each into place in order.

    ``df[batch_col]`` holds the batch number of each row. Batches are moved in
    ascending number, so after a stop the complete ones form a prefix.
    """
    spark = df.sparkSession
    numbers = sorted(notes)
    for n in numbers:
        if fs.exists(spark, f"{dim_path}/{batch_name(n)}"):
            raise BatchExistsError(f"dimension batch already exists: {dim_path}/{batch_name(n)}")
    staging = fs.staging_path(dim_path, "batches")
    out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
                    F.col(batch_col).cast("int").alias("_batch"))
    if sort_by:
        out = (out.repartitionByRange(write_parallelism(spark), "_batch", sort_by)
               .sortWithinPartitions("_batch", sort_by))
    out.write.partitionBy("_batch").parquet(staging)
    for n in numbers:
        src = f"{staging}/_batch={n}"
        if not fs.exists(spark, src):
            fs.mkdirs(spark, src)
        _write_note(spark, src, notes[n])
        fs.rename(spark, src, f"{dim_path}/{batch_name(n)}")
    fs.delete_own(spark, staging)
    return numbers


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_parallelism(spark: SparkSession) -> int:
    """Tasks for a day-partitioned write: the session's shuffle partitions.

    Such a write opens one file per day a task holds. Giving the range
    repartition an explicit count keeps adaptive execution from merging
    small inputs into one task that would then open every day's file alone.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_table(df: DataFrame, path: str, sort_by: str | None = None,
                partition_by: str | None = None, range_by: list[str] | None = None) -> str:
    """Write a whole table once: refuse an occupied folder, move into place."""
    spark = df.sparkSession
    if fs.exists(spark, path):
        raise FileExistsError(f"table folder already exists: {path}")
    out = df
    if range_by and partition_by:
        out = out.repartitionByRange(write_parallelism(spark), *range_by)
    elif range_by:
        out = out.repartitionByRange(*range_by)
    if sort_by:
        out = out.sortWithinPartitions(sort_by)
    parent = path.rstrip("/").rsplit("/", 1)[0]
    staging = fs.staging_path(parent, path.rstrip("/").rsplit("/", 1)[1])
    writer = out.write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(staging)
    fs.rename(spark, staging, path)
    return path


#: Bytes of source data for each writing task from which tasks follow the sizes of the days.
TASK_BYTES = 64 << 20
#: Partition column of a table that is made of several loads.
LOAD = "load"


def current_loads(spark: SparkSession, root: str, prefix: str, landed: set[str]) -> tuple[str, set[str]]:
    """Find the folder below ``root`` whose loads are made of files that are all still ``landed``.

    Returns its name and the keys of those files; a new name and no keys if
    there is none.
    """
    folders = [name for name in fs.child_dirs(spark, root) if name.startswith(prefix)]
    taken: dict[str, set[str]] = {}
    if folders:
        lists = spark.read.text([f"{root}/{name}/{LOAD}=*/_files" for name in folders])
        for key, file in lists.select("value", "_metadata.file_path").collect():
            taken.setdefault(file.split(f"/{LOAD}=")[0].rsplit("/", 1)[1], set()).add(key)
    usable = [(len(keys), name) for name, keys in taken.items() if keys <= landed]
    if not usable:
        return f"{prefix}{uuid.uuid4().hex[:12]}", set()
    name = max(usable)[1]
    return name, taken[name]


def by_day(df: DataFrame, day: str, source_bytes: int) -> DataFrame:
    """Deal rows to tasks that write one folder for each ``day``, without computing them twice.

    Rows of a large source are rebalanced: Spark measures the shuffled days,
    splits busy ones and joins small ones. A small source would end up in one
    task that opens every day's file alone, so its days are dealt by hash.
    """
    tasks = write_parallelism(df.sparkSession)
    return df.hint("rebalance", day) if source_bytes > tasks * TASK_BYTES else df.repartition(tasks, day)


def write_load(df: DataFrame, path: str, partition_by: str, files: list[str], source_bytes: int) -> str:
    """Add rows to a table as one load, which appears whole and lists the ``files`` it was made of."""
    spark = df.sparkSession
    name = f"n{uuid.uuid4().hex}"
    staging = fs.staging_path(path.rsplit("/", 1)[0], name)
    by_day(df, partition_by, source_bytes).write.partitionBy(partition_by).parquet(staging)
    spark.createDataFrame([(key,) for key in files], "value string").coalesce(1).write.text(f"{staging}/_files")
    fs.rename(spark, staging, f"{path}/{LOAD}={name}")
    return name


def day_partition(table_path: str, column: str, day: dt.date) -> str:
    return f"{table_path}/{column}={day.isoformat()}"


def replace_day(df: DataFrame, table_path: str, column: str, day: dt.date) -> str:
    """Replace the one folder ``<table>/<column>=<day>`` with ``df``'s rows.

    This is Spark's overwrite of that one path, so other days' folders are
    never listed or touched, and an empty ``df`` leaves the day empty.
    """
    target = day_partition(table_path, column, day)
    df.drop(column).write.mode("overwrite").parquet(target)
    return target

"""Small file-system steps on the Hadoop FileSystem of the session.

Writes of batches and day folders go to a private staging folder first and
are then renamed into place, so readers never see half a batch. These helpers
run on the Spark driver and touch only folder metadata, never table rows.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def file_keys(spark: SparkSession, path: str) -> dict[str, str]:
    """Path of each data file below ``path`` by a key that changes when the file does."""
    fs, p = _fs(spark, path)
    found = {}
    files = fs.listFiles(p, True) if fs.exists(p) else None
    while files is not None and files.hasNext():
        file = files.next()
        if not file.getPath().getName().startswith(("_", ".")):
            name = file.getPath().toString()
            text = f"{name} {file.getModificationTime()} {file.getLen()}"
            found[hashlib.sha1(text.encode()).hexdigest()[:16]] = name
    return found


def total_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below ``path``."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def version(spark: SparkSession, *paths: str) -> str:
    """A short text that changes when a file below one of ``paths`` is added, removed or rewritten."""
    keys = sorted(key for path in paths for key in file_keys(spark, path))
    return hashlib.sha1(" ".join(keys).encode()).hexdigest()[:16]


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one visible (non ``_``/``.``) file."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created itself in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def glob_names(spark: SparkSession, pattern: str) -> list[tuple[str, str]]:
    """(parent folder name, file name) of every path matching ``pattern``, in one listing."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return [(st.getPath().getParent().getName(), st.getPath().getName()) for st in found]


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def staging_path(parent: str, label: str) -> str:
    """A fresh, uniquely named folder under ``parent`` for one write."""
    return f"{parent.rstrip('/')}/_staging_{label}_{uuid.uuid4().hex}"

"""Spark session settings and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job in this package relies on: ANSI casts so that bad text
# fails loudly, UTC dates, and adaptive execution for runtime join choice,
# partition coalescing and skew splitting.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    # Day-partitioned tables hold one folder per day (about 1,800 over five
    # years). Up to this many folders are listed by the driver itself; a
    # larger table is listed by a distributed job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Key numbering checkpoints its sorted runs; let Spark remove those files
    # once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "dimloom",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and checkpoints.

    It is ``spark.checkpoint.dir`` as the cluster names it. Only a local
    session, whose tasks all run in one process, may leave the setting out;
    it then gets a fresh folder. A cluster session without it fails.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dimloom-"))
    return sc.getCheckpointDir().rstrip("/")

"""Streaming jobs over landing folders that receive files in waves."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from compare import diff, duck
from dimloom.functions.paths import LINES_FOLDER_MARKER, ORDERS_FOLDER_MARKER, folder_date
from dimloom.plans import jobs
from dimloom.plans.facts import FACT_COLUMNS
from dimloom.plans.reference_sql import FACT_INITIAL_LOAD
from dimloom.sources.landing import Landing
from dimloom.streaming import jobs as streams

CUT = dt.date(2019, 6, 30)


def land(raw, marker, path, wave, after=None, upto=None, shift=0):
    day = F.date_add(folder_date("source_file", marker), shift)
    cond = F.lit(True)
    if after is not None:
        cond = cond & (day > F.lit(after))
    if upto is not None:
        cond = cond & (day <= F.lit(upto))
    raw.where(cond).write.mode("append").parquet(f"{path}/wave={wave}")


def test_fact_ingest_of_orders_that_land_years_later(spark, small_dir):
    run = tempfile.mkdtemp(prefix="ingest-")
    src = Landing(spark, small_dir)
    wh = jobs.warehouse(spark, small_dir, "initial")
    for wave, (after, upto) in enumerate([(None, CUT), (CUT, None)]):
        # Orders land 900 days after their folder day, so lines wait for them.
        land(src.path_table("sales_order_lines"), LINES_FOLDER_MARKER, f"{run}/lines", wave, after, upto)
        land(src.path_table("sales_orders"), ORDERS_FOLDER_MARKER, f"{run}/orders", wave, after, upto, shift=900)
        streams.fact_sales_ingest(spark, wh, f"{run}/lines", f"{run}/orders", f"{run}/ckpt", f"{run}/fact")
    got = spark.read.parquet(f"{run}/fact").select(*FACT_COLUMNS)
    assert diff(got, duck(small_dir), FACT_INITIAL_LOAD) == ""

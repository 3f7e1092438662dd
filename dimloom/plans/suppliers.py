"""The supplier change feed and its type-2 versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.paths import CHANGES_FOLDER_MARKER, folder_date, folder_text
from dimloom.operators.lookups import code_lookup

# Order in which the rows of one extract take their keys.
VERSION_ORDER = ["SupplierID", "ValidFrom", "SupplierName", "SupplierCategoryID"]


def feed_with_extract_date(changes: DataFrame) -> DataFrame:
    """The raw feed with ``FilePathDate``: the extract folder name, as text."""
    return changes.select(
        F.col("supplier_id").alias("SupplierID"), F.col("supplier_name").alias("SupplierName"),
        F.col("supplier_category_id").alias("SupplierCategoryID"), F.col("valid_from").alias("ValidFrom"),
        folder_text("source_file", CHANGES_FOLDER_MARKER).alias("FilePathDate"))


def feed_versions(changes: DataFrame, codes: DataFrame) -> DataFrame:
    """Every feed row as a candidate version, with its extract date and category name."""
    df = changes.select(
        F.col("supplier_id").alias("SupplierID"), F.col("supplier_name").alias("SupplierName"),
        F.col("supplier_category_id").alias("SupplierCategoryID"), F.col("valid_from").alias("ValidFrom"),
        folder_date("source_file", CHANGES_FOLDER_MARKER).alias("ExtractDate"))
    df = code_lookup(df, codes, "supplier_category", "SupplierCategoryID", "SupplierCategoryName")
    return df.withColumn("ValidFromDate", F.to_date(F.col("ValidFrom")))


def backdated_changes(changes: DataFrame) -> DataFrame:
    """Feed rows dated before a change already received in an earlier extract.

    Per supplier, the largest valid date of each extract is computed first
    (a small aggregate), then a running maximum over strictly earlier
    extracts; rows are compared with it, never with rows of their own extract.
    """
    rows = changes.select(F.col("supplier_id").alias("SupplierID"),
                          folder_date("source_file", CHANGES_FOLDER_MARKER).alias("ExtractDate"),
                          F.to_date("valid_from").alias("ValidFromDate"))
    per_extract = rows.groupBy("SupplierID", "ExtractDate").agg(F.max("ValidFromDate").alias("_mx"))
    earlier = Window.partitionBy("SupplierID").orderBy("ExtractDate").rowsBetween(Window.unboundedPreceding, -1)
    latest = per_extract.select("SupplierID", "ExtractDate",
                                F.max("_mx").over(earlier).alias("LatestEarlierDate"))
    return (rows.join(latest, ["SupplierID", "ExtractDate"], "inner")
            .where(F.col("ValidFromDate") < F.col("LatestEarlierDate"))
            .select("SupplierID", "ExtractDate", "ValidFromDate", "LatestEarlierDate"))


def extract_summary(changes: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per extract: rows, suppliers touched, first-seen suppliers, repeated rows."""
    feed = changes.withColumn("extract_date", folder_date("source_file", CHANGES_FOLDER_MARKER))
    data_cols = [c for c in changes.columns if c != "source_file"]
    basic = feed.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count_distinct("supplier_id").alias("suppliers"))
    distinct_rows = (feed.select("extract_date", *data_cols).distinct()
                     .groupBy("extract_date").agg(F.count(F.lit(1)).alias("_distinct")))
    first_seen = (feed.where(F.col("supplier_id").isNotNull())
                  .groupBy("supplier_id").agg(F.min("extract_date").alias("extract_date")))
    known = suppliers.select("supplier_id").where(F.col("supplier_id").isNotNull()).distinct()
    new = (first_seen.join(known, "supplier_id", "left_anti")
           .groupBy("extract_date").agg(F.count(F.lit(1)).alias("new_suppliers")))
    return (basic.join(distinct_rows, "extract_date").join(new, "extract_date", "left")
            .select("extract_date", F.col("feed_rows").cast("bigint"), F.col("suppliers").cast("bigint"),
                    F.coalesce("new_suppliers", F.lit(0)).cast("bigint").alias("new_suppliers"),
                    (F.col("feed_rows") - F.col("_distinct")).cast("bigint").alias("repeated_rows")))


def interval_anomalies(history: DataFrame) -> DataFrame:
    """Versions whose interval is empty, inverted, or overlaps another of the member.

    Overlaps are found without pairing versions: sorted by start date, a valid
    version overlaps a predecessor when it starts on or before the latest end
    seen so far, and a successor when the next start is on or before its end.
    """
    h = history.select("SupplierKey", "SupplierID", "ValidFromDate", "ValidToDate")
    empty = h.where(F.col("ValidToDate") == F.date_sub("ValidFromDate", 1)).withColumn("Anomaly", F.lit("empty"))
    inverted = h.where(F.col("ValidToDate") < F.date_sub("ValidFromDate", 1)).withColumn("Anomaly", F.lit("inverted"))
    valid = h.where(F.col("ValidToDate") >= F.col("ValidFromDate"))
    order = Window.partitionBy("SupplierID").orderBy("ValidFromDate", "ValidToDate", "SupplierKey")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(1, Window.unboundedFollowing)
    flagged = (valid
               .withColumn("_prev_end", F.max("ValidToDate").over(before))
               .withColumn("_next_start", F.min("ValidFromDate").over(after)))
    overlap = (flagged.where((F.col("_prev_end") >= F.col("ValidFromDate"))
                             | (F.col("_next_start") <= F.col("ValidToDate")))
               .select("SupplierKey", "SupplierID", "ValidFromDate", "ValidToDate")
               .withColumn("Anomaly", F.lit("overlap")))
    return empty.unionByName(inverted).unionByName(overlap)


def dated_versions(dimension: DataFrame) -> DataFrame:
    """Supplier versions whose validity follows their dates, so that none overlap.

    Of versions that start on one day the one with the highest key counts. It
    ends the day before the supplier's next version starts.
    """
    starts = dimension.groupBy("SupplierID", "ValidFromDate").agg(F.max("SupplierKey").alias("SupplierKey"))
    following = F.lead("ValidFromDate").over(Window.partitionBy("SupplierID").orderBy("ValidFromDate"))
    return starts.withColumn("ValidToDate", F.coalesce(F.date_sub(following, 1), F.lit("9999-12-31").cast("date")))

"""Type-2 history: validity intervals and point-in-time lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.operators.keys import assign_keys

OPEN_END = dt.date(2099, 1, 1)


def with_validity(dim: DataFrame, member: str, key: str, valid_from: str = "ValidFromDate",
                  valid_to: str = "ValidToDate", active: str = "ActiveMember",
                  open_end: dt.date = OPEN_END) -> DataFrame:
    """Add the end date and the active flag of every stored version.

    Versions of one member are taken in ascending surrogate key. A version
    ends the day before the next one starts, the last one at ``open_end``;
    the version with the highest key is active ('Y'), the rest 'N'. Order is
    by key, not date, so same-day or backdated versions keep their empty,
    inverted or overlapping intervals as stored.

    Rather than a window per member (all versions of a busy member in one
    task), every version gets its global position in (member, key) order
    from the skew-safe key numbering, and is joined one-to-one with the
    version at the next position: when that one belongs to the same member
    it is the successor.
    """
    pos = assign_keys(dim, [member, key], "_pos")
    nxt = pos.select((F.col("_pos") - 1).alias("_pos"), F.col(member).alias("_next_member"),
                     F.col(valid_from).alias("_next_from"), F.lit(True).alias("_has_next"))
    joined = pos.join(nxt, "_pos", "left")
    same = F.coalesce(F.col("_has_next"), F.lit(False)) & F.col("_next_member").eqNullSafe(F.col(member))
    return (joined
            .withColumn(valid_to, F.coalesce(F.when(same, F.date_sub(F.col("_next_from"), 1)), F.lit(open_end)))
            .withColumn(active, F.when(same, F.lit("N")).otherwise(F.lit("Y")))
            .select(*dim.columns, valid_to, active))


def as_of_lookup(facts: DataFrame, history: DataFrame, fact_member: str, at: str,
                 member: str, columns: dict[str, str], valid_from: str = "ValidFromDate",
                 valid_to: str = "ValidToDate") -> DataFrame:
    """Left as-of join: each fact row gets every version valid on ``at``.

    Match on member equality plus ``valid_from <= at <= valid_to`` (whole
    days, both ends inclusive). Overlapping versions repeat the row; no
    match, or a NULL ``at``, leaves one row with NULLs.

    Validity is cut into spans of days, and the join key holds the member and
    the span, so a row meets the few versions of its span instead of all
    versions of its member, and a busy member spreads over tasks. A member's
    span is as long as its versions are valid on average: the cut history has
    at most three rows for each version, however long the versions last.
    """
    side = history.select(F.col(member).alias("_m"), F.unix_date(valid_from).alias("_vf"),
                          F.unix_date(valid_to).alias("_vt"),
                          *[F.col(src).alias(dst) for src, dst in columns.items()]).where("_vf <= _vt")
    spans = side.groupBy("_m").agg(F.ceil(F.avg(F.col("_vt") - F.col("_vf") + 1)).cast("int").alias("_days"))
    cut = side.join(spans, "_m").withColumn("_span", F.explode(F.sequence(_span("_vf"), _span("_vt")))).drop("_days")
    spans = spans.withColumnRenamed("_m", "_fm")
    rows = (facts.join(spans, facts[fact_member] == spans["_fm"], "left")
            .withColumn("_at", F.unix_date(F.col(at).cast("date"))).withColumn("_at_span", _span("_at")))
    cond = ((F.col("_fm") == F.col("_m")) & (F.col("_at_span") == F.col("_span"))
            & (F.col("_vf") <= F.col("_at")) & (F.col("_at") <= F.col("_vt")))
    return rows.join(cut, cond, "left").select(*facts.columns, *columns.values())


def _span(day: str) -> Column:
    """The number of the span of ``_days`` days in which ``day`` lies."""
    return F.floor(F.col(day) / F.col("_days"))

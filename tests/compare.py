"""Compare a Spark DataFrame with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

RAW_TABLES = ("sales_orders", "sales_order_lines", "customer_accounts", "contact_people", "stock_items",
              "purchasing_suppliers", "supplier_changes", "cities", "state_provinces", "countries",
              "reference_codes", "calendar_days")


def data_dir(scale: str) -> str:
    """The folder of one size of the test tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(landing_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(landing_dir, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str:
    """Empty when both sides hold the same multiset of rows, else a short report."""
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    if got == want:
        return ""
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return (f"spark rows {sum(got.values())}, sql rows {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}")

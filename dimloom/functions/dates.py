"""Date expressions of the warehouse: integer date keys and folder text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: str | Column) -> Column:
    """A date as the integer yyyyMMdd; NULL stays NULL.

    Pure arithmetic rather than date formatting, so no string is built.
    """
    c = _col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def year_of_key(k: str | Column) -> Column:
    """Calendar year of a yyyyMMdd key (the key divided by 10000, rounded down)."""
    return F.floor(_col(k) / F.lit(10000)).cast("int")


def day_folder(d: str | Column) -> Column:
    """A date as ``yyyy/MM/dd`` folder text."""
    return F.date_format(_col(d), "yyyy/MM/dd")


def as_date(value: str | dt.date) -> dt.date:
    """Accept a ``yyyy-MM-dd`` string or a date and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))

"""Values recovered from landing paths.

Landing files sit in dated folders, for example
``landing/sales/orders/OrderDatePartition=2017-01-02/orders_001.csv`` or
``landing/changes/2021-06-22/Purchasing_Suppliers/suppliers_00.csv``. The
jobs read the folder date from that text. All helpers are built-in column
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder markers of the landing area: the text right after each marker, up to
# the next '/', is the folder date (yyyy-MM-dd).
ORDERS_FOLDER_MARKER = "OrderDatePartition="
LINES_FOLDER_MARKER = "OrderDate="
CHANGES_FOLDER_MARKER = "landing/changes/"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folder_text(path: str | Column, marker: str) -> Column:
    """Text after ``marker`` up to the next '/', or NULL when absent."""
    seg = F.regexp_extract(_col(path), re.escape(marker) + r"([^/]*)", 1)
    return F.when(seg != F.lit(""), seg)


def folder_date(path: str | Column, marker: str) -> Column:
    """The folder text after ``marker`` read as a ``yyyy-MM-dd`` date."""
    return F.to_date(folder_text(path, marker), "yyyy-MM-dd")


def glob_regex(glob: str) -> str:
    """Regex for a path glob: one capture group per ``*``, literals escaped.

    The pattern is anchored at the end of the path only, so it matches both
    relative landing paths and fully qualified file URIs.
    """
    parts = glob.lstrip("/").split("*")
    return "(?:^|/)" + "([^/]*)".join(re.escape(p) for p in parts) + "$"


def path_segment(path: str | Column, glob: str, n: int) -> Column:
    """Text matched by the n-th wildcard (from 1) of ``glob`` in ``path``."""
    return F.regexp_extract(_col(path), glob_regex(glob), n)

"""Declared table schemas written as ``name type, ...`` text.

Only the flat column types the warehouse uses are recognised.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "bigint": T.LongType(), "int": T.IntegerType(), "smallint": T.ShortType(),
    "string": T.StringType(),
    "binary": T.BinaryType(), "date": T.DateType(), "boolean": T.BooleanType(),
    "double": T.DoubleType(), "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
}


def column_type(name: str) -> T.DataType:
    name = name.strip().lower()
    if name in _SIMPLE:
        return _SIMPLE[name]
    dec = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if dec:
        return T.DecimalType(int(dec.group(1)), int(dec.group(2)))
    arr = re.fullmatch(r"array<(.+)>", name)
    if arr:
        return T.ArrayType(column_type(arr.group(1)))
    raise ValueError(f"unsupported column type: {name}")


def struct(columns: str) -> T.StructType:
    """``"a bigint, b decimal(18,2)"`` → a StructType of nullable fields."""
    fields = []
    for part in re.split(r",\s*(?![^()<>]*[)>])", columns.strip()):
        name, dtype = part.strip().split(None, 1)
        fields.append(T.StructField(name, column_type(dtype), True))
    return T.StructType(fields)

"""Delimited landing files: binding, quoting and strict failures.

The files are written by the tests themselves; their rows are made up.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from dimloom.plans import extracts


def write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_bind_by_name_ignores_extra_columns(spark):
    d = tempfile.mkdtemp()
    write(d, "s.csv", "state_province_id|extra|state_province_code|state_province_name|country_id|"
                      "sales_territory|latest_recorded_population\n7|x|AB|Alpha|3|North|1200\n")
    r = extracts.state_provinces(spark, f"{d}/*.csv").first()
    assert (r.StateProvinceID, r.StateProvinceCode, r.CountryID, r.LatestRecordedPopulation) == (7, "AB", 3, 1200)


def test_bind_by_position_ignores_header_names(spark):
    d = tempfile.mkdtemp()
    write(d, "c.csv", "a|b|c|d|e|f|g|h|i|j\n4|Land|Formal|LND|123|Member|5000|Cont|Reg|Sub\n")
    r = extracts.countries(spark, f"{d}/*.csv").first()
    assert tuple(r) == (4, "Land", "LND", "Member", 5000, "Cont", "Reg", "Sub")


def test_untypable_text_fails(spark):
    d = tempfile.mkdtemp()
    write(d, "s.csv", "state_province_id|state_province_code|state_province_name|country_id|sales_territory|"
                      "latest_recorded_population\nseven|AB|Alpha|3|North|1200\n")
    with pytest.raises(Exception):
        extracts.state_provinces(spark, f"{d}/*.csv").collect()


def test_folder_date_from_path_and_row_date_both_kept(spark):
    root = tempfile.mkdtemp()
    header = "|".join(extracts.header_of("sales_orders"))
    # An order dated the 1st that landed in the folder of the 3rd.
    write(f"{root}/OrderDatePartition=2021-06-03", "o.csv",
          header + "\n9|1|2|2021-06-01|2021-06-05||false||2021-06-03 10:00:00.000001\n")
    r = extracts.orders(spark, f"{root}/*/*.csv").first()
    assert r.order_date == dt.date(2021, 6, 1) and r.FilePathDate == dt.date(2021, 6, 3)
    assert r.last_edited_when == dt.datetime(2021, 6, 3, 10, 0, 0, 1)

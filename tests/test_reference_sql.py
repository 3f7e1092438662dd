"""Every job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from compare import data_dir, diff, duck
from dimloom.plans import jobs
from dimloom.plans.reference_sql import REFERENCE_SQL


@pytest.fixture(scope="module")
def con_small():
    return duck(data_dir("sf0.001"))


@pytest.fixture(scope="module")
def con_odd():
    return duck(data_dir("odd"))


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, con_small, name):
    landing_dir = data_dir("sf0.001")
    assert diff(getattr(jobs, name)(spark, landing_dir), con_small, REFERENCE_SQL[name]) == ""


ODD_CASES = ["flatten_customers", "flatten_stock_items", "build_dim_customer", "fact_initial_load",
             "fact_full_load_scd2", "supplier_history_replay", "orphan_reference_audit", "current_orders",
             "lines_by_colour", "orders_per_year", "fact_load_exceptions", "scd_interval_anomalies"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_on_odd_rows(spark, con_odd, name):
    # The odd tables hold nulls, repeated rows and repeated keys.
    landing_dir = data_dir("odd")
    assert diff(getattr(jobs, name)(spark, landing_dir), con_odd, REFERENCE_SQL[name]) == ""

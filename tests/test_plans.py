"""Physical plans: work stays in the JVM, filters reach the scans, joins keep an equality."""

from __future__ import annotations

import pytest

from dimloom.plans import facts, jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIRING_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["point_in_time_supplier_keys", "fact_full_load_scd2", "sales_by_month",
                                  "lines_by_category_package", "orphan_reference_audit", "current_orders",
                                  "scd_interval_anomalies", "daily_vs_initial_reconciliation"])
def test_no_python_and_no_pairing(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert not any(node in plan for node in PAIRING_NODES)


def test_as_of_join_has_equality_and_range(spark, small_dir):
    plan = plan_of(jobs.point_in_time_supplier_keys(spark, small_dir))
    assert "HashJoin" in plan and "LeftOuter" in plan
    assert "_vf" in plan and "_vt" in plan


def test_date_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = plan_of(jobs.orders_on_date(spark, small_dir))
    assert "PushedFilters: [IsNotNull(order_date), EqualTo(order_date," in plan


def test_month_end_reports_take_more_tasks_for_more_rows(spark, small_dir, monkeypatch):
    expected = jobs.month_end_sales_reports(spark, small_dir).collect()
    landed = sum(jobs.landing(spark, small_dir).table(t).count() for t in ("sales_order_lines", "sales_orders"))
    monkeypatch.setattr(facts, "TASK_ROWS", landed // 20)
    found = jobs.month_end_sales_reports(spark, small_dir)
    tasks = -(-landed // facts.TASK_ROWS)
    assert tasks >= 20 and plan_of(found).count(f", {tasks}), REPARTITION_BY_NUM") == 2
    assert found.collect() == expected

"""Plan shape: no cartesian products or Python UDFs, one history scan, filters at the scan."""

import os

import pytest

from dimforge.plans import queries as Q
from dimforge.plans.sql import reference_sql

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_no_cartesian_products_or_python_udfs(spark, data_root, name):
    plan = _plan(getattr(Q, name)(spark, os.path.join(data_root, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"


def test_lifecycle_reads_the_history_once_with_pushed_filters(spark, data_root):
    from dimforge.plans import facts as FCT
    from dimforge.plans.build import order_dimensions
    from dimforge.sources import Sources

    src = Sources(spark, os.path.join(data_root, "sf0.001"))
    rows = FCT.lifecycle_rows(src, order_dimensions(src))
    plan = _plan(rows)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_history" in line]
    assert len(scans) == 1
    assert "In(status_id" in scans[0]
    assert "recorded_at" not in scans[0].split("ReadSchema:")[1]
    snapshot = FCT.fact_order_life_cycle(src, order_dimensions(src))
    assert "order_history" not in _plan(snapshot)


def test_reports_neither_number_nor_store_the_lines(spark, data_root):
    for name in ["sales_by_publisher", "sales_by_author", "geo_sales"]:
        plan = _plan(getattr(Q, name)(spark, os.path.join(data_root, "sf0.001")))
        assert "__range" not in plan and "Scan ExistingRDD" not in plan, name

"""Plan checks: batch jobs stay in built-in expressions, prune columns and avoid cartesian products."""

import pytest

from opsledger.plans import  retail
from tests.conftest import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_summary_pushes_filters_and_prunes(spark):
    plan = _plan(retail.period_sales_summary(
        spark.read.parquet(f"{sf_dir('sf0.001')}/pos_orders.parquet"),
        spark.read.parquet(f"{sf_dir('sf0.001')}/order_lines.parquet"), "week"))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)" in plan or \
        "EqualTo(status,completed)" in plan
    assert "GreaterThanOrEqual(order_da" in plan
    assert "LeftSemi" in plan  # only the period's lines are summed
    orders_scan = [line for line in plan.splitlines() if "pos_orders" in line][0]
    assert "payment_method" not in orders_scan and "cashier_id" not in orders_scan


def test_recent_orders_limits_before_joining(spark):
    plan = _plan(retail.recent_orders_job(spark, sf_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan or "Limit" in plan

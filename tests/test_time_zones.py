"""Business days and clock texts are UTC whatever the session time zone is."""

import pytest

from opsledger.plans import assistant, retail
from tests.conftest import rows_of_spark, sf_dir

JOBS = {
    "daily_sales_summary": retail.daily_sales_summary_job,
    "order_numbers": retail.order_numbers_job,
    "period_sales_summary": retail.period_sales_summary_job,
    "retail_dashboard": retail.retail_dashboard_job,
    "resolve_commands": assistant.resolve_commands_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_result_in_any_session_zone(spark, name):
    path = sf_dir("odd")
    base = rows_of_spark(JOBS[name](spark, path))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = rows_of_spark(JOBS[name](spark, path))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted_east = rows_of_spark(JOBS[name](spark, path))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == base
    assert shifted_east == base

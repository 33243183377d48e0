"""Profit, stock losses and customer scores against SQL, and hand-made cases."""

import datetime as dt
from decimal import Decimal

import pytest

from opsledger.plans import controlling
from tests.conftest import assert_same, duck, sf_dir

CASES = [
    (controlling.product_profit_job, controlling.PRODUCT_PROFIT_SQL),
    (controlling.stock_losses_job, controlling.STOCK_LOSSES_SQL),
    (controlling.customer_scores_job, controlling.CUSTOMER_SCORES_SQL),
]


@pytest.mark.parametrize("root", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=["profit", "losses", "scores"])
def test_matches_sql(spark, root, job, sql):
    assert_same(job(spark, sf_dir(root)), duck(sf_dir(root)), sql)


def test_losses_between_counts(spark):
    """Made-up counts of one product: repeated, unreadable and simultaneous ones, and sales at the moment of a count."""
    at = lambda hour: dt.datetime(2025, 5, 1) + dt.timedelta(hours=hour)
    counts = [(1, "stock", 7, " 10 ", at(0)), (2, "stock", 7, "000000000006", at(5)), (2, "stock", 7, "000000000006", at(5)),
              (3, "stock", 7, "-4", at(6)), (4, "stock", 7, "99999999999999999999999", at(7)), (5, "login", 7, "3", at(8)),
              (6, "stock", 7, "5", at(30)), (7, "stock", 7, "4", at(30)), (8, "stock", 9, "4", at(30)), (9, "stock", 7, None, at(31))]
    sales = [(1, 7, 9, at(0)), (2, 7, 3, at(1)), (2, 7, 3, at(1)), (3, 7, 2, at(5)), (4, 7, -1, at(29)), (5, 7, 8, at(31)), (6, 8, 5, at(2))]
    found = controlling.stock_losses(
        spark.createDataFrame(counts, "request_id long, kind string, product_id long, stock_quantity string, submitted_at timestamp"),
        spark.createDataFrame(sales, "order_item_id long, product_id long, quantity int, created_at timestamp"),
        spark.createDataFrame([(7, Decimal("2.50")), (8, Decimal("1.00"))], "product_id long, cost_price decimal(18,2)"))
    assert sorted((r.request_id, r.counted, r.sold, r.expected, r.difference, r.value) for r in found.collect()) == [
        (2, 6, 5, 5, 1, Decimal("2.50")), (6, 5, -1, 7, -2, Decimal("-5.00")), (7, 4, 0, 5, -1, Decimal("-2.50"))]

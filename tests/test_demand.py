"""Baskets and forecasts against SQL, plain counting and the sales that followed."""

import datetime as dt
import itertools
from collections import Counter

import pytest

from opsledger.plans import demand
from opsledger.sources.tables import read_tables
from tests.conftest import assert_same, duck, sf_dir


@pytest.mark.parametrize("root", ["sf0.001", "sf0.01", "odd"])
def test_pairs_match_sql(spark, root):
    assert_same(demand.product_pairs_job(spark, sf_dir(root)), duck(sf_dir(root)), demand.PRODUCT_PAIRS_SQL)


def test_pairs_of_large_baskets(spark, monkeypatch):
    """Made-up orders: one with 40 products, several small ones, one not completed."""
    monkeypatch.setattr(demand, "LARGE_BASKET", 6)
    baskets = {1: range(40), 2: [3, 5], 3: [5, 3, 5, 60], 4: [9], 5: [1, 2]}
    orders = spark.createDataFrame([(i, "pending" if i == 5 else "completed") for i in baskets], "order_id long, status string")
    lines = spark.createDataFrame([(i, p, 1) for i, items in baskets.items() for p in items] + [(2, 7, 0), (99, 1, 1), (99, 2, 1)],
                                  "order_id long, product_id long, quantity int")
    counted = Counter(pair for i, items in baskets.items() if i != 5 for pair in itertools.combinations(sorted(set(items)), 2))
    sold = Counter(p for i, items in baskets.items() if i != 5 for p in set(items))
    found = demand.product_pairs(orders, lines).collect()
    assert {(r.product_a, r.product_b): r.orders for r in found} == counted and len(found) == len(counted)
    assert all(r.lift == pytest.approx(r.orders * 4 / (sold[r.product_a] * sold[r.product_b])) for r in found)


@pytest.mark.parametrize("month", [dt.date(2025, 10, 1), dt.date(2025, 12, 1)])
def test_forecast_beats_repeating_the_last_month(spark, month):
    products, lines = read_tables(spark, sf_dir("sf0.01"), "products", "order_lines")
    units = Counter()
    for r in lines.dropDuplicates(["order_item_id"]).collect():
        units[r.product_id, r.created_at.year * 12 + r.created_at.month] += r.quantity
    at = month.year * 12 + month.month
    found = {r.product_id: r.forecast for r in demand.forecast_demand(products, lines, month).collect()}
    assert len(found) == products.count() and min(found.values()) >= 0
    error = sum(abs(f - units[p, at]) for p, f in found.items())
    assert error < 0.8 * sum(abs(units[p, at - 1] - units[p, at]) for p in found)
    earlier = lines.filter(lines.created_at < dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc))
    assert {r.product_id: r.forecast for r in demand.forecast_demand(products, earlier, month).collect()} == pytest.approx(found)

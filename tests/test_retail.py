"""Retail reports checked against plain SQL on DuckDB over the same tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from opsledger.plans import retail
from tests.conftest import assert_same, duck, sf_dir

ROOTS = ["sf0.001", "sf0.01", "odd"]

CASES = [
    ("order_totals", retail.order_totals_job, retail.ORDER_TOTALS_SQL),
    ("daily_sales_summary", retail.daily_sales_summary_job, retail.DAILY_SALES_SUMMARY_SQL),
    ("period_sales_summary", retail.period_sales_summary_job, retail.PERIOD_SALES_SUMMARY_SQL),
    ("retail_dashboard", retail.retail_dashboard_job, retail.RETAIL_DASHBOARD_SQL),
    ("orders_on_day", retail.orders_on_day_job, retail.ORDERS_ON_DAY_SQL),
    ("recent_orders", retail.recent_orders_job, retail.RECENT_ORDERS_SQL),
    ("order_numbers", retail.order_numbers_job, retail.ORDER_NUMBERS_SQL),
    ("inventory_ledger", retail.inventory_ledger_job, retail.INVENTORY_LEDGER_SQL),
    ("decrement_stock", retail.decrement_stock_job, retail.DECREMENT_STOCK_SQL),
    ("low_stock_products", retail.low_stock_products_job, retail.LOW_STOCK_PRODUCTS_SQL),
    ("product_catalog", retail.product_catalog_job, retail.PRODUCT_CATALOG_SQL),
    ("active_products", retail.active_products_job, retail.ACTIVE_PRODUCTS_SQL),
    ("search_products", retail.search_products_job, retail.SEARCH_PRODUCTS_SQL),
    ("low_stock_alert", retail.low_stock_alert_job, retail.LOW_STOCK_ALERT_SQL),
    ("check_order_lines", retail.check_order_lines_job, retail.CHECK_ORDER_LINES_SQL),
    ("check_unique_barcodes", retail.check_unique_barcodes_job, retail.CHECK_UNIQUE_BARCODES_SQL),
    ("order_line_orphans", retail.order_line_orphans_job, retail.ORDER_LINE_ORPHANS_SQL),
]


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, job, sql):
    path = sf_dir(root)
    assert_same(job(spark, path), duck(path), sql)


def test_bucketing_does_not_change_results(spark):
    path = sf_dir("odd")
    orders = spark.read.parquet(f"{path}/pos_orders.parquet")
    lines = spark.read.parquet(f"{path}/order_lines.parquet")
    products = spark.read.parquet(f"{path}/products.parquet")
    wide = sorted(retail.order_numbers(orders).collect())
    narrow = sorted(retail.order_numbers(orders, bucket_width=3).collect())
    assert wide == narrow
    wide = sorted(retail.inventory_ledger(lines, products).collect())
    narrow = sorted(retail.inventory_ledger(lines, products, bucket_width=5).collect())
    assert wide == narrow


def test_order_numbers_small_day(spark):
    rows = [(1, None), (2, None), (3, "ORD-20250301-0005"), (4, None), (5, "ORD-20250301-0003"),
            (6, None), (7, "ORD-20250301-12000"), (8, None)]
    ts = dt.datetime(2025, 3, 1, 10, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, n, ts) for i, n in rows],
                               "order_id long, order_number string, order_date timestamp")
    got = dict(retail.order_numbers(df, bucket_width=2).collect())
    assert got[1] == "ORD-20250301-0001"
    assert got[2] == "ORD-20250301-0002"
    assert got[4] == "ORD-20250301-0006"
    assert got[6] == "ORD-20250301-0007"
    assert got[8] == "ORD-20250301-12001"


def test_search_requires_a_term(spark):
    products = spark.read.parquet(f"{sf_dir('sf0.001')}/products.parquet")
    with pytest.raises(ValueError):
        retail.search_products(products, "")


def test_order_totals_rounding(spark):
    orders = spark.createDataFrame([(1,), (2,)], "order_id long")
    lines = spark.createDataFrame(
        [(10, 1, 3, Decimal("0.0625")), (10, 1, 3, Decimal("0.0625")), (11, 1, 1, Decimal("1.00"))],
        "order_item_id long, order_id long, quantity int, unit_price decimal(18,4)")
    got = {r.order_id: r for r in retail.order_totals(orders, lines).collect()}
    assert got[1].total_amount == Decimal("1.19")
    assert got[2].total_amount == Decimal("0.00") and got[2].final_amount == Decimal("0.00")


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("name,job,sql", [
    ("load_order_lines", retail.load_order_lines_job, retail.LOAD_ORDER_LINES_SQL),
    ("place_orders", retail.place_orders_job, retail.PLACE_ORDERS_SQL)], ids=["load_order_lines", "place_orders"])
def test_loads_match_sql(spark, root, name, job, sql):
    path = sf_dir(root)
    assert_same(job(spark, path), duck(path), sql)


def test_place_orders_tables(spark, tmp_path):
    path = sf_dir("odd")
    orders = spark.read.parquet(f"{path}/pos_orders.parquet")
    lines = spark.read.parquet(f"{path}/order_lines.parquet")
    products = spark.read.parquet(f"{path}/products.parquet")
    out = str(tmp_path / "batch")
    first = retail.run_place_orders(orders, lines, products, out)
    counts = {k: spark.read.parquet(v).count() for k, v in first.items()}
    retail.run_place_orders(orders, lines, products, out)
    assert counts == {k: spark.read.parquet(v).count() for k, v in first.items()}
    placed = spark.read.parquet(first["orders"]).count()
    rejected = spark.read.parquet(first["rejected_orders"]).count()
    assert placed + rejected == orders.count()
    items = spark.read.parquet(first["order_items"]).count()
    assert items == spark.read.parquet(first["inventory_logs"]).count()
    sold = spark.read.parquet(first["order_items"]).agg(F.sum("quantity")).first()[0]
    before = products.agg(F.sum("stock_quantity")).first()[0]
    after = spark.read.parquet(first["products"]).agg(F.sum("stock_quantity")).first()[0]
    assert before - after == sold


@pytest.mark.parametrize("root", ROOTS)
def test_purge_matches_sql(spark, root):
    path = sf_dir(root)
    assert_same(retail.delete_with_references_job(spark, path), duck(path), retail.DELETE_WITH_REFERENCES_SQL)


def test_delete_actions(spark):
    from opsledger.operators.quality import CASCADE, RESTRICT, SET_NULL, delete_with_references
    parents = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "pid long, name string")
    kids = spark.createDataFrame([(10, 1), (11, 2), (12, None)], "kid long, pid long")
    notes = spark.createDataFrame([(100, 10), (101, 11)], "nid long, kid long")
    tags = spark.createDataFrame([(7, 3)], "tid long, pid long")
    refs = [("kids", "pid", "parents", "pid", CASCADE), ("notes", "kid", "kids", "kid", CASCADE),
            ("tags", "pid", "parents", "pid", SET_NULL)]
    tables = {"parents": parents, "kids": kids, "notes": notes, "tags": tags}
    doomed = spark.createDataFrame([(1,), (3,)], "pid long")
    out, report = delete_with_references(tables, "parents", doomed, refs)
    assert sorted(r.pid for r in out["parents"].collect()) == [2]
    assert sorted(r.kid for r in out["kids"].collect()) == [11, 12]
    assert sorted(r.nid for r in out["notes"].collect()) == [101]
    assert [r.pid for r in out["tags"].collect()] == [None]
    refs_r = [("kids", "pid", "parents", "pid", RESTRICT)]
    out, report = delete_with_references({"parents": parents, "kids": kids}, "parents", doomed, refs_r)
    assert sorted(r.pid for r in out["parents"].collect()) == [1, 2]
    got = {(r.table_name, r.action): r.rows for r in report.collect()}
    assert got[("parents", "blocked")] == 1 and got[("parents", "deleted")] == 1

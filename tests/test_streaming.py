"""Streams equal their batch twins over several micro-batches and a restart."""

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from opsledger.plans import hospital, retail
from opsledger.sources.tables import SCHEMAS, read_table
from opsledger.streaming import jobs
from tests.conftest import rows_of_spark, sf_dir


def _split(spark, root, name, order_col, parts, dest):
    """Copy a table into ``parts`` files in arrival order, returning the file paths in order."""
    df = read_table(spark, root, name)
    path = str(dest / f"{name}_all")
    df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col).write.parquet(path)
    return sorted(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet"))


def _feed(files, dest, upto):
    """Land the first ``upto`` files in ``dest``; arrival (modification) time follows file order."""
    os.makedirs(dest, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(dest, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copyfile(f, target)
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_order_totals_stream_equals_batch_after_restart(spark, root, tmp_path):
    path = sf_dir(root)
    files = _split(spark, path, "order_lines", "order_item_id", 4, tmp_path)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _feed(files, src, 2)
    jobs.run_order_totals(spark, src, out, files_per_batch=1).awaitTermination()
    _feed(files, src, len(files))
    jobs.run_order_totals(spark, src, out, files_per_batch=1).awaitTermination()
    got = rows_of_spark(jobs.current_order_totals(spark, out))
    orders = read_table(spark, path, "pos_orders")
    lines = read_table(spark, path, "order_lines")
    seen = lines.select("order_id").distinct()
    want_df = retail.order_totals(seen, lines)
    want = rows_of_spark(want_df.select("order_id", "total_amount", "tax_amount", "final_amount"))
    assert got == want
    assert orders.count() > 0


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_inventory_ledger_stream_equals_batch(spark, root, tmp_path):
    path = sf_dir(root)
    files = _split(spark, path, "order_lines", "order_item_id", 3, tmp_path)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    products = read_table(spark, path, "products")
    _feed(files, src, 1)
    jobs.run_inventory_ledger(spark, src, products, out, files_per_batch=1).awaitTermination()
    _feed(files, src, len(files))
    jobs.run_inventory_ledger(spark, src, products, out, files_per_batch=1).awaitTermination()
    cols = ["order_item_id", "product_id", "quantity", "previous_stock", "new_stock"]
    got = rows_of_spark(jobs.ledger_table(spark, out).select(*cols))
    want = rows_of_spark(retail.inventory_ledger(read_table(spark, path, "order_lines"), products).select(*cols))
    assert got == want


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_payment_stream_admits_first_arrivals(spark, root, tmp_path):
    path = sf_dir(root)
    files = _split(spark, path, "bill_payments", "recorded_at", 3, tmp_path)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    bills = read_table(spark, path, "patient_bills")
    _feed(files, src, 2)
    jobs.run_payments(spark, src, bills, out, files_per_batch=1).awaitTermination()
    _feed(files, src, len(files))
    jobs.run_payments(spark, src, bills, out, files_per_batch=1).awaitTermination()
    got = rows_of_spark(jobs.bill_status_from_decisions(spark, out, bills))
    # Batch twin: admission over the first arrival of every payment id.
    payments = read_table(spark, path, "bill_payments")
    first = payments.groupBy("payment_id").agg(F.min("recorded_at").alias("recorded_at")) \
        .join(payments, ["payment_id", "recorded_at"]).dropDuplicates(["payment_id"])
    decided = hospital.admit_payments(first, bills)
    paid = decided.groupBy("bill_id").agg(F.sum(F.when(F.col("accepted"), F.col("amount_paid"))).alias("_p"))
    b = hospital.patient_payable(bills)
    from opsledger.functions.money import money, zero
    from opsledger.functions.status import paid_status
    total = money(F.coalesce("_p", zero()))
    want = rows_of_spark(paid.join(b, "bill_id").select(
        "bill_id", total.alias("paid"), paid_status(total, F.col("patient_payable"), F.col("payment_status"))))
    assert got == want


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_daily_sales_stream_equals_batch(spark, root, tmp_path):
    path = sf_dir(root)
    ofiles = _split(spark, path, "pos_orders", "order_id", 2, tmp_path)
    lfiles = _split(spark, path, "order_lines", "order_item_id", 3, tmp_path)
    osrc, lsrc, out = str(tmp_path / "o"), str(tmp_path / "l"), str(tmp_path / "out")
    _feed(ofiles, osrc, 1)
    _feed(lfiles, lsrc, 1)
    jobs.run_daily_sales(spark, osrc, lsrc, out, files_per_batch=1).awaitTermination()
    _feed(ofiles, osrc, len(ofiles))
    _feed(lfiles, lsrc, len(lfiles))
    jobs.run_daily_sales(spark, osrc, lsrc, out, files_per_batch=1).awaitTermination()
    got = rows_of_spark(jobs.daily_sales_table(spark, out))
    want = rows_of_spark(retail.daily_sales_summary(read_table(spark, path, "pos_orders"),
                                                    read_table(spark, path, "order_lines")))
    assert got == want


@pytest.mark.parametrize("name", ["stream_order_totals", "stream_inventory_ledger", "stream_payments",
                                  "stream_daily_sales"])
def test_stream_jobs_match_sql(spark, name):
    from tests.conftest import assert_same, duck
    path = sf_dir("odd")
    job = getattr(jobs, f"{name}_job")
    assert_same(job(spark, path), duck(path), getattr(jobs, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("files_per_batch", [1, 8])
def test_payments_in_any_order_match_sql(spark, tmp_path, files_per_batch):
    """Eight files land latest first, in two runs; rows of a payment are spread over files and bills."""
    from tests.conftest import assert_same, duck
    path = sf_dir("odd")
    files = _split(spark, path, "bill_payments", "recorded_at", 8, tmp_path)[::-1]
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    bills = read_table(spark, path, "patient_bills")
    for upto in (3, len(files)):
        _feed(files, src, upto)
        jobs.run_payments(spark, src, bills, out, files_per_batch).awaitTermination()
    assert_same(jobs.bill_status_from_decisions(spark, out, bills), duck(path), jobs.STREAM_PAYMENTS_SQL)
    rejected = jobs.rejected_payments(spark, out)
    assert 0 < rejected.count() == rejected.select("payment_id").distinct().count()


def test_inventory_ledger_stream_places_late_lines(spark, tmp_path):
    """Made-up lines: ids 3 and 4 arrive after 5, line 2 is sent twice, in two runs of the stream."""
    schema = SCHEMAS["order_lines"]
    products = spark.createDataFrame([(7, 100), (8, 5)], "product_id long, stock_quantity int")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for ids in ([(1, 7), (2, 7), (5, 7), (9, 99)], [(3, 7), (2, 7), (6, 7), (4, 8)]):
        rows = [(i, 1, product, 1, i, None, None) for i, product in ids]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        jobs.run_inventory_ledger(spark, src, products, out, files_per_batch=1).awaitTermination()
    got = [tuple(r) for r in jobs.ledger_table(spark, out).orderBy("order_item_id")
           .select("order_item_id", "previous_stock", "new_stock").collect()]
    assert got == [(1, 100, 99), (2, 99, 97), (3, 97, 94), (4, 5, 1), (5, 94, 89), (6, 89, 83)]
    assert {tuple(r) for r in jobs.current_stock(spark, out).collect()} == {(7, 83), (8, 1)}


def test_payment_that_lost_its_bill_is_withdrawn(spark, tmp_path):
    """Made-up payments: the earlier version of payment 2, which names no bill, arrives last."""
    day = dt.datetime(2025, 1, 1)
    bills = spark.createDataFrame([(1, Decimal(100))], "bill_id long, total_amount decimal(18,2)").select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["patient_bills"] if f.name not in ("bill_id", "total_amount")])
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for rows in ([(1, 1, 10, 3), (2, 1, 50, 2)], [(2, None, 50, 1)]):
        payments = spark.createDataFrame([(p, b, Decimal(a), day + dt.timedelta(at)) for p, b, a, at in rows],
                                         "payment_id long, bill_id long, amount_paid decimal(18,2), recorded_at timestamp")
        columns = [F.col(f.name) if f.name in payments.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in SCHEMAS["bill_payments"]]
        payments.select(*columns).coalesce(1).write.mode("append").parquet(src)
        jobs.run_payments(spark, src, bills, out, files_per_batch=1).awaitTermination()
    assert [r.paid for r in jobs.bill_status_from_decisions(spark, out, bills).collect()] == [Decimal("10.00")]


def test_late_line_writes_one_small_row_and_repairs_add_up(spark, tmp_path):
    """Made-up orders: a line of an old day arrives in a second run; then the batch tables know of one more order."""
    day = dt.datetime(2025, 5, 1, 12, tzinfo=dt.timezone.utc)
    osrc, lsrc, out = (str(tmp_path / name) for name in ("o", "l", "out"))

    def table(name, rows):
        made = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in {
            "pos_orders": {"order_id": "long", "order_date": "timestamp", "status": "string"},
            "order_lines": {"order_item_id": "long", "order_id": "long", "quantity": "int", "unit_price": "decimal(18,2)"}}[name].items()))
        return made.select(*[F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]])

    orders = [(i, day + dt.timedelta(i % 5), "completed") for i in range(20)]
    lines = [(i, i, 1, Decimal("1.10")) for i in range(20)]
    for late in ([], [(50, 3, 2, Decimal("5.03"))]):
        if not late:
            table("pos_orders", orders).coalesce(1).write.mode("append").parquet(osrc)
        table("order_lines", late or lines).coalesce(1).write.mode("append").parquet(lsrc)
        jobs.run_daily_sales(spark, osrc, lsrc, out, files_per_batch=1).awaitTermination()
    log = spark.read.parquet(os.path.join(out, "changes"))
    last = log.filter(F.col("batch_id") == log.agg(F.max("batch_id")).first()[0]).collect()
    assert [(r.sale_date, r.orders, r.sales, r.tax) for r in last] == [
        ((day + dt.timedelta(3)).date(), 0, Decimal("10.86"), Decimal("0.80"))]
    more = table("pos_orders", orders + [(90, day, "completed")]), table("order_lines", lines + late + [(90, 90, 1, Decimal(7))])
    for _ in range(2):
        jobs.repair_days(spark, *more, out)
        assert rows_of_spark(jobs.daily_sales_table(spark, out)) == rows_of_spark(retail.daily_sales_summary(*more))


@pytest.mark.parametrize("name", ["daily_sales", "payments", "order_totals", "inventory_ledger"])
def test_small_files_share_a_micro_batch(spark, name, tmp_path):
    """Eight small files of made-up rows take one micro-batch and one look at the state; the session's settings stay."""
    values = {"timestamp": "2025-01-01 12:00:00", "date": "2025-01-01", "string": "completed"}

    def table(of):
        return spark.range(16).select(*[
            (F.col("id") if f.dataType.typeName() == "long" else F.lit(values.get(f.dataType.typeName(), 1))).cast(f.dataType).alias(f.name)
            for f in SCHEMAS[of]])

    source = {t: str(tmp_path / t) for t in ("pos_orders", "order_lines", "bill_payments")}
    for of, folder in source.items():
        table(of).repartition(8).write.parquet(folder)
    products, bills = table("products"), table("patient_bills")
    out = str(tmp_path / "out")
    query = {"daily_sales": lambda: jobs.run_daily_sales(spark, source["pos_orders"], source["order_lines"], out),
             "payments": lambda: jobs.run_payments(spark, source["bill_payments"], bills, out),
             "order_totals": lambda: jobs.run_order_totals(spark, source["order_lines"], out),
             "inventory_ledger": lambda: jobs.run_inventory_ledger(spark, source["order_lines"], products, out)}[name]()
    query.awaitTermination()
    assert [f for f in os.listdir(os.path.join(out, "_checkpoint", "commits")) if f.isdigit()] == ["0"]
    assert spark.conf.get(jobs.STATE_STORE, None) is None
    rows = {"daily_sales": lambda: jobs.daily_sales_table(spark, out).select("total_orders").first()[0],
            "payments": lambda: jobs.payment_decisions(spark, out).count(),
            "order_totals": lambda: jobs.current_order_totals(spark, out).count(),
            "inventory_ledger": lambda: jobs.ledger_table(spark, out).count()}[name]()
    assert rows == 16

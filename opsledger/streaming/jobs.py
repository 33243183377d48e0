"""Streaming order totals, stock ledger, payment admission and daily sales."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from opsledger.functions.calendar import utc_date
from opsledger.functions.money import money, rate, ratio_cents, zero
from opsledger.functions.status import paid_status
from opsledger.operators.versions import latest_by
from opsledger.plans.hospital import admit_in_order, patient_payable
from opsledger.plans.retail import inventory_ledger
from opsledger.sources.tables import SCHEMAS, read_existing, table_path

ORDER_TAX_RATE = "0.08"
#: Bytes of files that a micro-batch takes.  Every micro-batch opens and commits all partitions of the state, so
#: many small files share one.
BATCH_BYTES = 256 * 1024 * 1024
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, source: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream table ``name`` with its declared schema, oldest files first.

    A micro-batch takes files of ``BATCH_BYTES`` together, one at least, or else
    ``files_per_batch`` files.  ``source`` is a folder of files; a single local
    Parquet file is also accepted and is then matched with a one-name glob.
    """
    path = source
    if os.path.isfile(source):
        parent, leaf = os.path.split(source)
        path = os.path.join(parent, "{%s}" % leaf)
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(SCHEMAS[name]).option(*limit).parquet(path)


def batch_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink writing each micro-batch to ``path/batch_id=N``, replacing a replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))
    return write


def _run(df: DataFrame, sink: Callable, checkpoint: str, mode: str = "update",
         once: bool = True) -> StreamingQuery:
    """Start a stream whose state is kept in RocksDB, unless the session names a store.

    The state holds every id seen, so it outgrows memory, and a micro-batch must
    not copy all of it.  A checkpoint stays with the store that it began with.
    """
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    conf = df.sparkSession.conf
    if conf.get(STATE_STORE, None):
        return writer.start()
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()  # the stream keeps a copy of the settings
    finally:
        conf.unset(STATE_STORE)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# ---------------------------------------------------------------- order totals

def stream_order_totals(lines: DataFrame, tax_rate: str = ORDER_TAX_RATE) -> DataFrame:
    """Running total, tax and final amount per order as lines arrive (update mode).

    A re-sent line (same ``order_item_id``) counts once.  No line is dropped as
    late, so the state holds every line id and every order seen.
    """
    sums = (lines.dropDuplicates(["order_item_id"])
            .groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("_t")))
    total = money(F.col("_t"))
    return sums.select("order_id", total.alias("total_amount"),
                       money(total * rate(tax_rate)).alias("tax_amount"),
                       money(total + money(total * rate(tax_rate))).alias("final_amount"))


def run_order_totals(spark: SparkSession, lines_source: str, out_root: str,
                     files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Start the order-totals stream; every micro-batch's changed orders land in ``out_root/updates``."""
    lines = table_stream(spark, lines_source, "order_lines", files_per_batch)
    return _run(stream_order_totals(lines), batch_log_writer(os.path.join(out_root, "updates")),
                os.path.join(out_root, "_checkpoint"), "update", once)


def current_order_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """Latest emitted totals of every order."""
    log = read_log(spark, os.path.join(out_root, "updates"))
    return latest_by(log, ["order_id"], ["batch_id"]).drop("batch_id")


# ---------------------------------------------------------------- stock ledger

def stream_sold_lines(lines: DataFrame) -> DataFrame:
    """Every sold line once, however often it is sent; the state holds every line id seen."""
    return lines.select("order_item_id", "order_id", "product_id", "quantity").dropDuplicates(["order_item_id"])


def sold_lines_writer(out_root: str) -> Callable[[DataFrame, int], None]:
    """Append each micro-batch's lines and its units sold per product; a replayed batch replaces its own rows."""
    write_lines = batch_log_writer(os.path.join(out_root, "lines"))
    write_sold = batch_log_writer(os.path.join(out_root, "sold"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_lines(batch, batch_id)
        stored = batch.sparkSession.read.schema(batch.schema).parquet(
            os.path.join(out_root, "lines", f"batch_id={batch_id}"))
        write_sold(stored.groupBy("product_id").agg(F.sum(F.col("quantity").cast("long")).alias("sold")), batch_id)
    return write


def run_inventory_ledger(spark: SparkSession, lines_source: str, products: DataFrame, out_root: str,
                         files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Start the stock ledger stream; the first start fixes the opening stock."""
    opening = os.path.join(out_root, "opening")
    if read_existing(spark, opening) is None:
        products.select("product_id", "stock_quantity").write.parquet(opening)
    lines = table_stream(spark, lines_source, "order_lines", files_per_batch)
    return _run(stream_sold_lines(lines), sold_lines_writer(out_root),
                os.path.join(out_root, "_checkpoint"), "append", once)


def ledger_table(spark: SparkSession, out_root: str) -> DataFrame:
    """Stock movements of all lines so far, in line order; a late line takes its place among the earlier ones."""
    return inventory_ledger(read_log(spark, os.path.join(out_root, "lines")),
                            spark.read.parquet(os.path.join(out_root, "opening")))


def current_stock(spark: SparkSession, out_root: str) -> DataFrame:
    """Stock of every product after all lines so far."""
    sold = read_log(spark, os.path.join(out_root, "sold")).groupBy("product_id").agg(F.sum("sold").alias("sold"))
    return (spark.read.parquet(os.path.join(out_root, "opening")).join(sold, "product_id", "left")
            .select("product_id", (F.col("stock_quantity") - F.coalesce("sold", F.lit(0))).alias("stock_quantity")))


# ---------------------------------------------------------------- payments

def stream_first_payments(payments: DataFrame) -> DataFrame:
    """Earliest recorded version of every payment as payments arrive (update mode).

    The state holds one row per payment, so exact repeats and corrections never
    count, in whatever order and in however many files they arrive.
    """
    first = F.min(F.struct("recorded_at", "bill_id", "amount_paid"))
    return payments.groupBy("payment_id").agg(first.alias("first")).select("payment_id", "first.*")


def payment_writer(bills: DataFrame, out_root: str) -> Callable[[DataFrame, int], None]:
    """Decide anew on every payment of the bills that a micro-batch touches.

    A payment that arrives late can change the decisions after it and can move a
    payment to another bill, so both the old and the new bill are settled again.
    A replayed batch reads only batches up to its own and replaces its own rows.
    """
    write_first = batch_log_writer(os.path.join(out_root, "first"))
    write_decisions = batch_log_writer(os.path.join(out_root, "decisions"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_first(batch, batch_id)
        log = (batch.sparkSession.read.schema(StructType(batch.schema.fields).add("batch_id", LongType()))
               .parquet(os.path.join(out_root, "first")).filter(F.col("batch_id") <= batch_id))
        changed = log.filter(F.col("batch_id") == batch_id).select("payment_id")
        touched = log.join(changed, "payment_id", "left_semi").select("bill_id").distinct()
        current = latest_by(log, ["payment_id"], ["batch_id"]).drop("batch_id")
        # A changed payment gets a decision even if it names no bill any more, which withdraws the one on its old bill.
        again = current.join(touched, "bill_id", "left_semi").unionByName(
            current.filter("bill_id is null").join(changed, "payment_id", "left_semi"))
        write_decisions(admit_in_order(again, bills), batch_id)
    return write


def run_payments(spark: SparkSession, payments_source: str, bills: DataFrame, out_root: str,
                 files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Start the payment stream; the decisions of every micro-batch land in ``out_root/decisions``."""
    payments = table_stream(spark, payments_source, "bill_payments", files_per_batch)
    return _run(stream_first_payments(payments), payment_writer(bills, out_root),
                os.path.join(out_root, "_checkpoint"), "update", once)


def payment_decisions(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest decision on every payment that names a bill."""
    latest = latest_by(read_log(spark, os.path.join(out_root, "decisions")), ["payment_id"], ["batch_id"])
    return latest.filter("bill_id is not null")


def bill_status_from_decisions(spark: SparkSession, out_root: str, bills: DataFrame) -> DataFrame:
    """Per bill that received a payment: accepted total and status."""
    paid = payment_decisions(spark, out_root).groupBy("bill_id").agg(
        F.sum(F.when(F.col("accepted"), F.col("amount_paid"))).alias("_paid"))
    b = patient_payable(bills)
    total = money(F.coalesce("_paid", zero()))
    return (paid.join(b, "bill_id")
            .select("bill_id", total.alias("paid"),
                    paid_status(total, F.col("patient_payable"), F.col("payment_status")).alias("payment_status")))


def rejected_payments(spark: SparkSession, out_root: str) -> DataFrame:
    return (payment_decisions(spark, out_root).filter(~F.col("accepted"))
            .select("payment_id", "bill_id", "amount_paid", "recorded_at",
                    F.lit("exceeds payable").alias("reason")))


# ---------------------------------------------------------------- daily sales

def order_events(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and their lines as one event stream keyed by order id, each event with a unique key.

    ``arrived`` is the time of the micro-batch, one and the same for all its events, also when it is replayed.
    """
    o = orders.select("order_id", F.concat(F.lit("order:"), F.col("order_id").cast("string")).alias("event_key"),
                      "order_date", "status", F.lit(None).cast("decimal(30,2)").alias("subtotal"))
    ln = lines.select("order_id", F.concat(F.lit("line:"), F.col("order_item_id").cast("string")).alias("event_key"),
                      F.lit(None).cast("timestamp").alias("order_date"), F.lit(None).cast("string").alias("status"),
                      (F.col("quantity") * F.col("unit_price")).cast("decimal(30,2)").alias("subtotal"))
    return o.unionByName(ln).withColumn("arrived", F.current_timestamp())


def stream_order_changes(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Line total of every order that a micro-batch touches, now and before the batch (update mode).

    Orders and lines are one event stream; a streaming de-duplication on the
    event key drops re-sent lines, and a built-in streaming aggregation per
    order keeps its header and what each of its lines came to.  Orders without a
    header yet carry a NULL date; ``total_before`` is NULL where there was none.
    """
    events = order_events(orders, lines).dropDuplicates(["event_key"])
    state = events.groupBy("order_id").agg(
        F.max("order_date").alias("order_date"), F.max("status").alias("status"),
        F.max(F.when(F.col("order_date").isNotNull(), F.col("arrived"))).alias("header_at"),
        F.collect_list(F.when(F.col("subtotal").isNotNull(), F.struct("arrived", "subtotal"))).alias("parts"))
    total = lambda parts: F.aggregate(parts, F.lit(0).cast("decimal(30,2)"),
                                      lambda total, part: (total + part["subtotal"]).cast("decimal(30,2)"))
    earlier = F.filter("parts", lambda part: part["arrived"] != F.current_timestamp())
    return state.select("order_id", "order_date", "status", total(F.col("parts")).alias("total_amount"),
                        F.when(F.col("header_at") != F.current_timestamp(), total(earlier)).alias("total_before"))


def daily_changes(orders: DataFrame, tax_rate: str = ORDER_TAX_RATE) -> DataFrame:
    """What changed orders add to each day's figures: orders, sales and tax, which may be negative."""
    def priced(column: str) -> list:
        total = money(F.col(column))
        tax = money(total * rate(tax_rate))
        return [F.when(total.isNotNull(), 1).otherwise(0), F.coalesce(total + tax, zero()), F.coalesce(tax, zero())]

    new_old = zip(("orders", "sales", "tax"), priced("total_amount"), priced("total_before"))
    return (orders.filter((F.col("status") == "completed") & F.col("order_date").isNotNull())
            .groupBy(utc_date("order_date").alias("sale_date"))
            .agg(*[F.sum(new - old).cast("long" if name == "orders" else "decimal(30,2)").alias(name) for name, new, old in new_old]))


def run_daily_sales(spark: SparkSession, orders_source: str, lines_source: str, out_root: str,
                    files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Start the daily-sales stream; a micro-batch adds one small row per day it touches to ``out_root/changes``."""
    orders = table_stream(spark, orders_source, "pos_orders", files_per_batch)
    lines = table_stream(spark, lines_source, "order_lines", files_per_batch)
    write = batch_log_writer(os.path.join(out_root, "changes"))
    return _run(stream_order_changes(orders, lines), lambda batch, batch_id: write(daily_changes(batch), batch_id),
                os.path.join(out_root, "_checkpoint"), "update", once)


def daily_sales_table(spark: SparkSession, out_root: str) -> DataFrame:
    """Figures of every day: the sum of all changes so far."""
    sales = F.sum("sales")
    return (read_log(spark, os.path.join(out_root, "changes")).groupBy("sale_date")
            .agg(F.sum("orders").alias("total_orders"), money(sales).alias("total_sales"), money(F.sum("tax")).alias("total_tax"),
                 ratio_cents(sales, F.sum("orders")).alias("average_order_value"))
            .filter("total_orders > 0"))


def repair_days(spark: SparkSession, orders: DataFrame, lines: DataFrame, out_root: str) -> None:
    """Bring the days present in ``orders`` in line with the batch tables, by adding what they lack.

    Repeating a repair adds nothing.
    """
    from opsledger.plans.retail import daily_sales_summary
    names = {"orders": "total_orders", "sales": "total_sales", "tax": "total_tax"}
    right = daily_sales_summary(orders, lines).select("sale_date", *[F.col(c).alias(n) for n, c in names.items()])
    current = daily_sales_table(spark, out_root).select("sale_date", *[F.col(c).alias(f"{n}_now") for n, c in names.items()])
    lacking = [(F.col(n) - F.coalesce(f"{n}_now", F.lit(0))).cast("long" if n == "orders" else "decimal(30,2)").alias(n) for n in names]
    (right.join(current, "sale_date", "left").select("sale_date", *lacking).filter("orders != 0 or sales != 0 or tax != 0")
     .write.mode("append").parquet(os.path.join(out_root, "changes", "batch_id=-1")))


# ---------------------------------------------------------------- jobs

def _fresh(spark: SparkSession, name: str) -> str:
    from opsledger.session import scratch_path
    return scratch_path(spark, name)


def stream_order_totals_job(spark: SparkSession, root: str) -> DataFrame:
    out = _fresh(spark, "stream-order-totals")
    run_order_totals(spark, table_path(root, "order_lines"), out).awaitTermination()
    return current_order_totals(spark, out)


def stream_inventory_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    out = _fresh(spark, "stream-ledger")
    products = spark.read.schema(SCHEMAS["products"]).parquet(table_path(root, "products"))
    run_inventory_ledger(spark, table_path(root, "order_lines"), products, out).awaitTermination()
    return ledger_table(spark, out).select("order_item_id", "product_id", "quantity", "previous_stock", "new_stock")


def stream_payments_job(spark: SparkSession, root: str) -> DataFrame:
    out = _fresh(spark, "stream-payments")
    bills = spark.read.schema(SCHEMAS["patient_bills"]).parquet(table_path(root, "patient_bills"))
    run_payments(spark, table_path(root, "bill_payments"), bills, out).awaitTermination()
    return bill_status_from_decisions(spark, out, bills)


def stream_daily_sales_job(spark: SparkSession, root: str) -> DataFrame:
    out = _fresh(spark, "stream-daily-sales")
    run_daily_sales(spark, table_path(root, "pos_orders"), table_path(root, "order_lines"), out).awaitTermination()
    return daily_sales_table(spark, out)


# ---------------------------------------------------------------- DuckDB cross-checks

STREAM_ORDER_TOTALS_SQL = """
WITH lines AS (SELECT DISTINCT order_item_id, order_id, quantity, unit_price FROM order_lines),
s AS (SELECT order_id, SUM(quantity * unit_price) AS total FROM lines GROUP BY order_id)
SELECT order_id, CAST(total AS DECIMAL(18,2)) AS total_amount,
       CAST(ROUND(total * 0.08, 2) AS DECIMAL(18,2)) AS tax_amount,
       CAST(total + ROUND(total * 0.08, 2) AS DECIMAL(18,2)) AS final_amount
FROM s
"""

STREAM_INVENTORY_LEDGER_SQL = """
WITH l AS (SELECT l.*, p.stock_quantity
           FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_lines) l
           JOIN products p USING (product_id)),
s AS (SELECT *, stock_quantity - COALESCE(SUM(quantity) OVER (PARTITION BY product_id ORDER BY order_item_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prev FROM l)
SELECT order_item_id, product_id, quantity, CAST(prev AS INTEGER) AS previous_stock,
       CAST(prev - quantity AS INTEGER) AS new_stock
FROM s
"""


def _stream_payments_sql() -> str:
    from opsledger.plans.hospital import _WALK
    first_arrivals = _WALK.replace("ORDER BY recorded_at DESC) = 1", "ORDER BY recorded_at) = 1")
    return f"""
WITH RECURSIVE {first_arrivals},
d AS (SELECT cur.bill_id, cur.amount_paid, walk.accepted FROM cur JOIN walk USING (payment_id)),
s AS (SELECT bill_id, SUM(CASE WHEN accepted THEN amount_paid END) AS paid FROM d GROUP BY bill_id)
SELECT pb.bill_id, CAST(COALESCE(s.paid, 0) AS DECIMAL(18,2)) AS paid,
       CASE WHEN COALESCE(s.paid, 0) >= pb.payable THEN 'Paid'
            WHEN COALESCE(s.paid, 0) > 0 THEN 'Partial' ELSE pb.opening END AS payment_status
FROM pb JOIN s USING (bill_id)
"""


STREAM_PAYMENTS_SQL = _stream_payments_sql()


def _stream_daily_sales_sql() -> str:
    from opsledger.plans.retail import DAILY_SALES_SUMMARY_SQL
    return DAILY_SALES_SUMMARY_SQL


STREAM_DAILY_SALES_SQL = _stream_daily_sales_sql()

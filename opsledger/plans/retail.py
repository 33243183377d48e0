"""Point-of-sale reports and stock movements.

Orders carry no stored totals: every amount is derived from the order lines,
whose repeats (a line re-sent with the same ``order_item_id``) count once.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsledger.functions.calendar import on_utc_day, utc_date, utc_midnight
from opsledger.functions.money import money, zero, rate, ratio_cents
from opsledger.functions.status import catalog_stock_status
from opsledger.operators.quality import (CASCADE, RESTRICT, check_foreign_keys, check_rows, check_unique,
                                        delete_with_references, not_null_rules)
from opsledger.operators.scans import DEFAULT_BUCKET_WIDTH, id_bucket, running_sum_before, sum_in_buckets
from opsledger.operators.keys import append_new, with_file_order
from opsledger.operators.versions import distinct_by
from opsledger.plans.sqltext import half_up_div, utc_date as sql_utc_date
from opsledger.session import scratch_path
from opsledger.sources.tables import SCHEMAS, read_table, table_path

# Point-of-sale tax rate on the order total, and the reporting date of the day reports.
ORDER_TAX_RATE = "0.08"
AS_OF = dt.date(2025, 12, 31)


# ---------------------------------------------------------------- amounts

def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with re-sent copies removed (a line's id fixes the whole row)."""
    return distinct_by(lines, "order_item_id")


def line_sums(lines: DataFrame) -> DataFrame:
    """``(order_id, _line_total)`` from the distinct lines, quantities as stored.

    Lines are shuffled once on (order, line-id bucket); copies are dropped and
    summed inside those groups, and the small partial sums are added per order,
    so an order with very many lines never lands whole in one task.
    """
    return sum_in_buckets(lines.select("order_item_id", "order_id", "quantity", "unit_price"),
                          ["order_id"], "order_item_id", F.col("quantity") * F.col("unit_price"),
                          "_line_total")


def order_totals(orders: DataFrame, lines: DataFrame, tax_rate: str = ORDER_TAX_RATE) -> DataFrame:
    """Attach ``total_amount``, ``tax_amount`` and ``final_amount`` to every order.

    total = sum of quantity * unit_price of its lines (0 without lines); tax =
    total * rate rounded half up to cents; final = total + tax.  The stored
    ``discount_amount`` is not applied.
    """
    sums = line_sums(lines)
    total = money(F.coalesce(F.col("_line_total"), zero()))
    return (orders.join(sums, "order_id", "left")
                  .withColumn("total_amount", total)
                  .withColumn("tax_amount", money(F.col("total_amount") * rate(tax_rate)))
                  .withColumn("final_amount", money(F.col("total_amount") + F.col("tax_amount")))
                  .drop("_line_total"))


def sales_measures(counted: Column | None = None) -> list:
    """Count, sales, tax and average order value over the completed, priced orders, or those ``counted``."""
    counted = F.lit(True) if counted is None else counted
    total_sales = F.coalesce(F.sum(F.when(counted, F.col("final_amount"))), zero())
    count = F.count_if(counted)
    return [count.alias("total_orders"),
            money(total_sales).alias("total_sales"),
            money(F.coalesce(F.sum(F.when(counted, F.col("tax_amount"))), zero())).alias("total_tax"),
            F.coalesce(ratio_cents(total_sales, count), zero()).alias("average_order_value")]


def completed(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("status") == "completed")


def daily_sales_summary(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per UTC day of ``order_date``: completed orders, sales, tax and average order value."""
    priced = order_totals(completed(orders).select("order_id", "order_date"), lines)
    return (priced.groupBy(utc_date("order_date").alias("sale_date"))
                  .agg(*sales_measures()))


PERIOD_DAYS = {"today": 0, "week": 7, "month": 30}


def period_start(period: str, as_of: dt.date) -> dt.datetime:
    """Start of a reporting period: midnight UTC of as_of, 7 or 30 days back."""
    return utc_midnight(as_of - dt.timedelta(days=PERIOD_DAYS.get(period, 0)))


def lines_of(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the given few orders, so that only those are summed."""
    return lines.join(orders.select("order_id"), "order_id", "left_semi")


def period_sales_summary(orders: DataFrame, lines: DataFrame, *periods: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One row per period with the sales measures of completed orders since its start.

    Any unknown period means today.  There is no upper bound on the window.  The
    lines are summed once for all periods.
    """
    starts = {p: period_start(p, as_of) for p in periods or ("today",)}
    recent = completed(orders).filter(F.col("order_date") >= F.lit(min(starts.values()))).select("order_id", "order_date")
    rows = [F.struct(F.lit(p).alias("period"), *sales_measures(F.col("order_date") >= F.lit(start)))
            for p, start in starts.items()]
    return order_totals(recent, lines_of(recent, lines)).agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def retail_dashboard(orders: DataFrame, lines: DataFrame, products: DataFrame,
                     as_of: dt.date = AS_OF) -> DataFrame:
    """One row: today's completed sales and orders, active products, low-stock count."""
    today = completed(orders).filter(on_utc_day("order_date", as_of)).select("order_id")
    sales = order_totals(today, lines_of(today, lines)).agg(
        money(F.coalesce(F.sum("final_amount"), zero())).alias("today_sales"),
        F.count(F.lit(1)).alias("today_orders"))
    active = F.col("is_active") == F.lit(True)
    stock = products.agg(
        F.count_if(active).alias("active_products"),
        F.count_if(active & (F.col("stock_quantity") <= F.col("min_stock_level"))).alias("low_stock_count"))
    # Both sides are global aggregates of exactly one row.
    return sales.crossJoin(stock)


def orders_on_day(orders: DataFrame, lines: DataFrame, day: dt.date = AS_OF) -> DataFrame:
    """Id, number, time, final amount and status of one UTC day's orders, by id."""
    todays = orders.filter(on_utc_day("order_date", day)).select(
        "order_id", "order_number", "order_date", "status")
    return (order_totals(todays, lines_of(todays, lines))
            .select("order_id", "order_number", "order_date", "final_amount", "status")
            .orderBy("order_id"))


def recent_orders(orders: DataFrame, lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest completed orders by ``created_at`` (ties: higher id first).

    The top ``n`` is taken before any join, so only ``n`` orders' lines are
    read into the totals (a semi join against a broadcast of ``n`` keys).
    """
    order = [F.col("created_at").desc(), F.col("order_id").desc()]
    top = (completed(orders)
           .select("order_id", "order_number", "created_at", "cashier_id", "customer_id")
           .orderBy(*order).limit(n))
    their_lines = lines.join(F.broadcast(top.select("order_id")), "order_id", "left_semi")
    return (order_totals(top, their_lines)
            .select("order_id", "order_number", "created_at", "cashier_id", "customer_id",
                    "final_amount")
            .orderBy(*order))


# ---------------------------------------------------------------- numbering

def order_numbers(orders: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Fill missing order numbers ``ORD-yyyyMMdd-NNNN`` day by day in order-id order.

    A supplied number is kept and its suffix raises the day's highest suffix; a
    missing one gets the highest suffix of the earlier orders of its day, supplied
    or filled, plus one, padded to at least four digits.

    Written without a per-day window: with ``k`` the number of missing numbers
    before a row and ``D`` = max(0, max over earlier supplied rows of suffix -
    k-at-that-row), the filled suffix is ``D + k + 1``.  Both ``k`` and ``D``
    are prefix scans, evaluated per (day, id bucket) with a small prefix table
    per day, so a busy day is spread over many tasks.
    """
    suffix = F.regexp_extract(F.substring_index("order_number", "-", -1), r"^[0-9]+", 0)
    d = (orders.select("order_id", "order_number", "order_date")
               .withColumn("_day", utc_date("order_date"))
               .withColumn("_bucket", id_bucket("order_id", bucket_width))
               .withColumn("_missing", F.col("order_number").isNull().cast("long"))
               .withColumn("_suffix", F.when(F.col("order_number").isNotNull(),
                                             F.nullif(suffix, F.lit("")).try_cast("long")))
               .repartition("_day", "_bucket"))
    earlier = Window.partitionBy("_day", "_bucket").orderBy("order_id").rowsBetween(Window.unboundedPreceding, -1)
    d = (d.withColumn("_k_local", F.coalesce(F.sum("_missing").over(earlier), F.lit(0)))
          .withColumn("_x_local", F.col("_suffix") - F.col("_k_local")))
    d = d.withColumn("_m_local", F.max("_x_local").over(earlier))
    per_bucket = d.groupBy("_day", "_bucket").agg(F.sum("_missing").alias("_n"),
                                                  F.max("_x_local").alias("_m"))
    across = Window.partitionBy("_day").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = (per_bucket
                  .withColumn("_k_before", F.coalesce(F.sum("_n").over(across), F.lit(0)))
                  .withColumn("_p_before", F.max(F.col("_m") - F.col("_k_before")).over(across))
                  .select("_day", "_bucket", "_k_before", "_p_before"))
    d = d.join(per_bucket, ["_day", "_bucket"])
    top = F.greatest(F.lit(0), F.coalesce(F.col("_p_before"), F.lit(0)),
                     F.coalesce(F.col("_m_local") - F.col("_k_before"), F.lit(0)))
    filled_suffix = top + F.col("_k_before") + F.col("_k_local") + 1
    filled = F.concat(F.lit("ORD-"), F.date_format("_day", "yyyyMMdd"), F.lit("-"),
                      F.lpad(filled_suffix.cast("string"),
                             F.greatest(F.lit(4), F.length(filled_suffix.cast("string"))), "0"))
    return d.select("order_id", F.coalesce("order_number", filled).alias("order_number"))


# ---------------------------------------------------------------- stock

def inventory_ledger(lines: DataFrame, products: DataFrame,
                     bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """One ``OUT`` / ``SALE`` movement per distinct sold line of a known product.

    Per product, in ``order_item_id`` order: previous_stock = opening stock
    minus all earlier quantities; new_stock = previous_stock - quantity; no
    floor.  The running sum is bucketed by id, so a product sold in a large
    share of all lines (a carry bag) is spread over many tasks.
    """
    known = products.select("product_id", "stock_quantity")
    sold = lines.select("order_item_id", "order_id", "product_id", "quantity")
    # One shuffle of the lines: copies are dropped and known products (with
    # their opening stock) joined inside the bucketed scan.
    scanned = running_sum_before(sold, ["product_id"], ["order_item_id"],
                                 id_bucket("order_item_id", bucket_width),
                                 F.col("quantity").cast("long"), "_sold_before",
                                 distinct_on="order_item_id", key_table=known)
    previous = F.col("stock_quantity") - F.col("_sold_before")
    return scanned.select(
        "order_item_id", "product_id", F.col("order_id").alias("reference_id"), "quantity",
        previous.cast("int").alias("previous_stock"),
        (previous - F.col("quantity")).cast("int").alias("new_stock"),
        F.lit("OUT").alias("change_type"), F.lit("SALE").alias("reason"),
        F.lit("order").alias("reference_type"))


def decrement_stock(products: DataFrame, lines: DataFrame) -> DataFrame:
    """New stock per product after subtracting every distinct sold line, no floor."""
    sold = sum_in_buckets(lines.select("order_item_id", "product_id", "quantity"), ["product_id"],
                          "order_item_id", F.col("quantity").cast("long"), "sold")
    return (products.select("product_id", "stock_quantity")
            .join(sold, "product_id", "left")
            .select("product_id", F.coalesce("sold", F.lit(0)).cast("long").alias("sold"),
                    (F.col("stock_quantity") - F.coalesce("sold", F.lit(0))).cast("long").alias("new_stock")))


def _active(products: DataFrame) -> DataFrame:
    return products.filter(F.col("is_active") == F.lit(True))


def low_stock_products(products: DataFrame) -> DataFrame:
    """Active products at or below their own minimum; exactly 0 is out of stock."""
    return (_active(products)
            .filter(F.col("stock_quantity") <= F.col("min_stock_level"))
            .select("product_id", "product_name", "category_name", "stock_quantity",
                    "min_stock_level",
                    F.when(F.col("stock_quantity") == 0, "OUT_OF_STOCK").otherwise("LOW")
                    .alias("stock_status"))
            .orderBy("stock_quantity", "product_id"))


def active_products(products: DataFrame) -> DataFrame:
    """Every column of the active products, by name (then id)."""
    return _active(products).orderBy("product_name", "product_id")


def product_catalog(products: DataFrame) -> DataFrame:
    """Active products with category and three-way stock status."""
    return _active(products).select(
        "product_id", "product_name", "category_name", "price", "stock_quantity",
        catalog_stock_status(F.col("stock_quantity")).alias("stock_status"))


def search_products(products: DataFrame, q: str) -> DataFrame:
    """Active products whose name contains ``q`` (any case) or whose barcode is ``q``.

    ``%`` and ``_`` in ``q`` stay wildcards.  An empty term is an error.
    """
    if q is None or q == "":
        raise ValueError("search term must not be empty")
    hit = F.col("product_name").ilike(f"%{q}%") | (F.col("barcode") == F.lit(q))
    return (_active(products).filter(hit)
            .select("product_id", "product_name", "barcode", "category_name", "price",
                    "stock_quantity")
            .orderBy("product_name", "product_id"))


def low_stock_alert(products: DataFrame) -> DataFrame:
    """Products low (1..9) or out of stock (<= 0), active or not."""
    return (products.filter(F.col("stock_quantity") <= 9)
            .select("product_id", "product_name", "stock_quantity",
                    F.when(F.col("stock_quantity") <= 0, "Out of Stock").otherwise("Low Stock")
                    .alias("alert_type")))


# ---------------------------------------------------------------- quality

def order_line_rules() -> list:
    """Declared column rules of an order line, in reporting order."""
    return [*not_null_rules("order_id", "product_id", "quantity", "unit_price"),
            ("quantity_positive", F.col("quantity") > 0),
            ("unit_price_non_negative", F.col("unit_price") >= 0)]


def check_order_lines(lines: DataFrame) -> DataFrame:
    """Every line (repeats kept) with the names of the column rules it fails."""
    return check_rows(lines, order_line_rules())


def write_order_line_checks(lines: DataFrame, out_root: str) -> dict[str, str]:
    """Write accepted lines to ``order_lines`` and failing ones, with their rule names, to a quarantine table."""
    paths = {"accepted": os.path.join(out_root, "order_lines"),
             "quarantine": os.path.join(out_root, "order_lines_quarantine")}
    checked = check_order_lines(lines)
    checked.filter("accepted").drop("accepted", "failed").write.mode("overwrite").parquet(paths["accepted"])
    (checked.filter(~F.col("accepted")).drop("accepted")
     .withColumn("reason", F.array_join("failed", ",")).write.mode("overwrite").parquet(paths["quarantine"]))
    return paths


def check_unique_barcodes(products: DataFrame) -> DataFrame:
    """Flag products repeating another's barcode; the smallest product id keeps it."""
    flagged = check_unique(products.select("product_id", "barcode"), ["barcode"], "product_id")
    return flagged.select("product_id", "barcode", "duplicate",
                          F.when(F.col("duplicate"), F.lit("duplicate barcode")).alias("reason"))


def order_line_orphans(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines whose order or product does not exist (a NULL key passes)."""
    checked = check_foreign_keys(
        distinct_lines(lines.select("order_item_id", "order_id", "product_id")),
        [("order", orders, "order_id", "order_id"),
         ("product", products, "product_id", "product_id")])
    return checked.filter(F.col("missing").isNotNull())


# ---------------------------------------------------------------- loading and order placement

def load_order_lines(spark: SparkSession, source: str, table: str) -> int:
    """Idempotent load of line files into the line table; returns the rows added.

    Files are read with the declared schema.  Ids already in the table are
    skipped and, within the batch, the first copy of a repeated id in file
    order wins.  Loading the same batch again adds nothing.
    """
    batch = with_file_order(spark.read.schema(SCHEMAS["order_lines"]).parquet(source))
    return append_new(spark, batch, table, ["order_item_id"], ["_file", "_pos"], SCHEMAS["order_lines"])


def order_requests(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every order request with its verdict: ``reason`` is NULL for an accepted order.

    An order is rejected whole when it has no line (``no lines``), a line of
    an unknown product (``unknown product``) or a line with quantity <= 0
    (``bad quantity``).  Also returns the request's total and line count.
    """
    known = products.select("product_id", F.lit(True).alias("_known"))
    checked = (distinct_lines(lines.select("order_item_id", "order_id", "product_id", "quantity",
                                           "unit_price"))
               .join(known, "product_id", "left"))
    per_order = checked.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("_known").isNull()).alias("_unknown"),
        F.count_if(~(F.col("quantity") > 0)).alias("_bad"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_total"))
    reason = (F.when(F.col("line_count").isNull(), F.lit("no lines"))
               .when(F.col("_unknown") > 0, F.lit("unknown product"))
               .when(F.col("_bad") > 0, F.lit("bad quantity")))
    return (orders.join(per_order, "order_id", "left")
            .withColumn("reason", reason)
            .withColumn("line_count", F.coalesce("line_count", F.lit(0)).cast("long"))
            .drop("_unknown", "_bad"))


def place_orders(orders: DataFrame, lines: DataFrame, products: DataFrame,
                 tax_rate: str = ORDER_TAX_RATE) -> DataFrame:
    """Accepted order requests as numbered, priced, completed and paid orders.

    Prices are the request's own; stock is not checked.  Numbers are filled as
    in :func:`order_numbers`, over the accepted orders only.  A missing customer
    is the walk-in customer 1.
    """
    return placed_from(order_requests(orders, lines, products), tax_rate)


def placed_from(requests: DataFrame, tax_rate: str = ORDER_TAX_RATE) -> DataFrame:
    """Orders placed from judged requests (see :func:`order_requests`)."""
    accepted = requests.filter(F.col("reason").isNull())
    numbers = order_numbers(accepted.select("order_id", "order_number", "order_date"))
    total = money(F.coalesce(F.col("_total"), zero()))
    tax = money(total * rate(tax_rate))
    return (accepted.drop("order_number").join(numbers, "order_id")
            .select("order_id", "order_number",
                    F.coalesce("customer_id", F.lit(1)).cast("long").alias("customer_id"), "order_date",
                    F.lit("completed").alias("status"), F.lit("paid").alias("payment_status"),
                    total.alias("total_amount"), tax.alias("tax_amount"),
                    money(total + tax).alias("final_amount"), "line_count"))


def run_place_orders(orders: DataFrame, lines: DataFrame, products: DataFrame, out_root: str) -> dict[str, str]:
    """Write every table of an order batch under ``out_root``; rerunning the batch rewrites the same tables.

    rejected orders and orphan lines (with reasons), orders, order lines, one
    OUT inventory log row per accepted line, and the new product stock.
    """
    names = ("requests", "rejected_orders", "orphan_lines", "orders", "order_items", "inventory_logs", "products")
    paths = {n: os.path.join(out_root, n) for n in names}
    spark = orders.sparkSession
    order_requests(orders, lines, products).write.mode("overwrite").parquet(paths["requests"])
    requests = spark.read.parquet(paths["requests"])
    (requests.filter(F.col("reason").isNotNull()).select("order_id", "reason", "order_date")
     .write.mode("overwrite").parquet(paths["rejected_orders"]))
    (order_line_orphans(lines, orders, products).withColumnRenamed("missing", "reason")
     .write.mode("overwrite").parquet(paths["orphan_lines"]))
    placed_from(requests).write.mode("overwrite").parquet(paths["orders"])
    placed = spark.read.parquet(paths["orders"])
    accepted_lines = distinct_lines(lines).join(placed.select("order_id"), "order_id", "left_semi")
    (accepted_lines.withColumn("subtotal", money(F.col("quantity") * F.col("unit_price")))
     .write.mode("overwrite").parquet(paths["order_items"]))
    # The ledger and the stock snapshot read the written order items (already distinct).
    accepted_lines = spark.read.parquet(paths["order_items"]).drop("subtotal")
    inventory_ledger(accepted_lines, products).write.mode("overwrite").parquet(paths["inventory_logs"])
    (decrement_stock(products, accepted_lines).join(products, "product_id")
     .withColumn("stock_quantity", F.col("new_stock").cast("int")).drop("sold", "new_stock")
     .write.mode("overwrite").parquet(paths["products"]))
    return paths


# Foreign keys of the point-of-sale tables: (child, column, parent, key, action on delete).
POS_REFERENCES = [
    ("order_lines", "order_id", "pos_orders", "order_id", CASCADE),
    ("order_lines", "product_id", "products", "product_id", RESTRICT),
]


def purge_orders_and_products(orders: DataFrame, lines: DataFrame, products: DataFrame,
                              order_status: str = "cancelled") -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete orders of one status (their lines cascade), then retire inactive products.

    A product still referenced by an order line is kept (restrict) and
    reported as blocked.  Returns the new tables and a report of rows deleted,
    cleared or blocked per table.
    """
    tables = {"pos_orders": orders, "order_lines": lines, "products": products}
    doomed = orders.filter(F.col("status") == order_status).select("order_id")
    tables, first = delete_with_references(tables, "pos_orders", doomed, POS_REFERENCES)
    retired = tables["products"].filter(F.col("is_active") == F.lit(False)).select("product_id")
    tables, second = delete_with_references(tables, "products", retired, POS_REFERENCES)
    return tables, first.unionByName(second)


# ---------------------------------------------------------------- jobs

def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def order_totals_job(spark: SparkSession, root: str) -> DataFrame:
    orders, lines = _tables(spark, root, "pos_orders", "order_lines")
    return order_totals(orders.select("order_id"), lines)


def daily_sales_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_sales_summary(*_tables(spark, root, "pos_orders", "order_lines"))


def period_sales_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return period_sales_summary(*_tables(spark, root, "pos_orders", "order_lines"), "today", "week", "month")


def retail_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    return retail_dashboard(*_tables(spark, root, "pos_orders", "order_lines", "products"))


def orders_on_day_job(spark: SparkSession, root: str) -> DataFrame:
    return orders_on_day(*_tables(spark, root, "pos_orders", "order_lines"))


def recent_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return recent_orders(*_tables(spark, root, "pos_orders", "order_lines"))


def order_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    return order_numbers(read_table(spark, root, "pos_orders"))


def inventory_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    return inventory_ledger(*_tables(spark, root, "order_lines", "products"))


def decrement_stock_job(spark: SparkSession, root: str) -> DataFrame:
    return decrement_stock(*_tables(spark, root, "products", "order_lines"))


def low_stock_products_job(spark: SparkSession, root: str) -> DataFrame:
    return low_stock_products(read_table(spark, root, "products"))


def active_products_job(spark: SparkSession, root: str) -> DataFrame:
    return active_products(read_table(spark, root, "products"))


def product_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return product_catalog(read_table(spark, root, "products"))


def search_products_job(spark: SparkSession, root: str) -> DataFrame:
    return search_products(read_table(spark, root, "products"), "milk")


def low_stock_alert_job(spark: SparkSession, root: str) -> DataFrame:
    return low_stock_alert(read_table(spark, root, "products"))


def check_order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Split the lines into an accepted table and a quarantine table, and report every line's verdict."""
    lines = read_table(spark, root, "order_lines")
    paths = write_order_line_checks(lines, scratch_path(spark, "order-line-checks"))
    accepted = spark.read.parquet(paths["accepted"]).select(
        "order_item_id", F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("failed"))
    rejected = spark.read.parquet(paths["quarantine"]).select("order_item_id", F.lit(False).alias("accepted"),
                                                              "failed")
    return accepted.unionByName(rejected)


def check_unique_barcodes_job(spark: SparkSession, root: str) -> DataFrame:
    return check_unique_barcodes(read_table(spark, root, "products"))


def order_line_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    return order_line_orphans(*_tables(spark, root, "order_lines", "pos_orders", "products"))


def load_order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the line table into an empty line table twice; the second load adds nothing."""
    table = scratch_path(spark, "order-lines")
    load_order_lines(spark, table_path(root, "order_lines"), table)
    load_order_lines(spark, table_path(root, "order_lines"), table)
    return spark.read.schema(SCHEMAS["order_lines"]).parquet(table)


def place_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Place the order batch into a fresh folder and return the orders it wrote."""
    orders, lines, products = _tables(spark, root, "pos_orders", "order_lines", "products")
    paths = run_place_orders(orders, lines, products, scratch_path(spark, "place-orders"))
    return spark.read.parquet(paths["orders"])


def delete_with_references_job(spark: SparkSession, root: str) -> DataFrame:
    """Purge cancelled orders with their lines and retire inactive products; report the row counts."""
    orders, lines, products = _tables(spark, root, "pos_orders", "order_lines", "products")
    return purge_orders_and_products(orders, lines, products)[1]


# ---------------------------------------------------------------- DuckDB cross-checks

_DISTINCT_LINES = "SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price FROM order_lines"

ORDER_TOTALS_SQL = f"""
WITH lines AS ({_DISTINCT_LINES}),
sums AS (SELECT order_id, SUM(quantity * unit_price) AS total FROM lines GROUP BY order_id)
SELECT o.order_id,
       CAST(COALESCE(s.total, 0) AS DECIMAL(18,2)) AS total_amount,
       CAST(ROUND(COALESCE(s.total, 0) * 0.08, 2) AS DECIMAL(18,2)) AS tax_amount,
       CAST(COALESCE(s.total, 0) + ROUND(COALESCE(s.total, 0) * 0.08, 2) AS DECIMAL(18,2)) AS final_amount
FROM pos_orders o LEFT JOIN sums s USING (order_id)
"""

DAILY_SALES_SUMMARY_SQL = f"""
WITH t AS ({ORDER_TOTALS_SQL}),
c AS (SELECT {sql_utc_date('o.order_date')} AS sale_date, t.final_amount, t.tax_amount
      FROM pos_orders o JOIN t USING (order_id) WHERE o.status = 'completed')
SELECT sale_date, COUNT(*) AS total_orders,
       CAST(SUM(final_amount) AS DECIMAL(18,2)) AS total_sales,
       CAST(SUM(tax_amount) AS DECIMAL(18,2)) AS total_tax,
       {half_up_div('SUM(final_amount)', 'COUNT(*)')} AS average_order_value
FROM c GROUP BY sale_date
"""


def _period_sql(period: str, start: str) -> str:
    return f"""
SELECT '{period}' AS period, COUNT(*) AS total_orders,
       CAST(COALESCE(SUM(t.final_amount), 0) AS DECIMAL(18,2)) AS total_sales,
       CAST(COALESCE(SUM(t.tax_amount), 0) AS DECIMAL(18,2)) AS total_tax,
       CASE WHEN COUNT(*) = 0 THEN CAST(0 AS DECIMAL(18,2))
            ELSE {half_up_div('SUM(t.final_amount)', 'COUNT(*)')} END AS average_order_value
FROM pos_orders o JOIN ({ORDER_TOTALS_SQL}) t USING (order_id)
WHERE o.status = 'completed' AND o.order_date >= TIMESTAMPTZ '{start} 00:00:00+00'
"""


PERIOD_SALES_SUMMARY_SQL = " UNION ALL ".join(
    _period_sql(p, s) for p, s in (("today", "2025-12-31"), ("week", "2025-12-24"),
                                   ("month", "2025-12-01")))

RETAIL_DASHBOARD_SQL = f"""
SELECT (SELECT CAST(COALESCE(SUM(t.final_amount), 0) AS DECIMAL(18,2))
          FROM pos_orders o JOIN ({ORDER_TOTALS_SQL}) t USING (order_id)
         WHERE o.status = 'completed' AND {sql_utc_date('o.order_date')} = DATE '2025-12-31') AS today_sales,
       (SELECT COUNT(*) FROM pos_orders o
         WHERE o.status = 'completed' AND {sql_utc_date('o.order_date')} = DATE '2025-12-31') AS today_orders,
       (SELECT COUNT(*) FROM products WHERE is_active) AS active_products,
       (SELECT COUNT(*) FROM products WHERE is_active AND stock_quantity <= min_stock_level) AS low_stock_count
"""

ORDERS_ON_DAY_SQL = f"""
SELECT o.order_id, o.order_number, o.order_date, t.final_amount, o.status
FROM pos_orders o JOIN ({ORDER_TOTALS_SQL}) t USING (order_id)
WHERE {sql_utc_date('o.order_date')} = DATE '2025-12-31'
ORDER BY o.order_id
"""

RECENT_ORDERS_SQL = f"""
SELECT o.order_id, o.order_number, o.created_at, o.cashier_id, o.customer_id, t.final_amount
FROM pos_orders o JOIN ({ORDER_TOTALS_SQL}) t USING (order_id)
WHERE o.status = 'completed'
ORDER BY o.created_at DESC, o.order_id DESC LIMIT 10
"""

ORDER_NUMBERS_SQL = f"""
WITH o AS (
  SELECT order_id, order_number, {sql_utc_date('order_date')} AS day,
         TRY_CAST(NULLIF(regexp_extract(split_part(order_number, '-', -1), '^[0-9]+'), '') AS BIGINT) AS sfx
  FROM pos_orders),
k AS (
  SELECT *, COALESCE(SUM(CASE WHEN order_number IS NULL THEN 1 ELSE 0 END)
            OVER (PARTITION BY day ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS k
  FROM o),
d AS (
  SELECT *, GREATEST(0, COALESCE(MAX(sfx - k) OVER (PARTITION BY day ORDER BY order_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS dmax
  FROM k)
SELECT order_id,
       COALESCE(order_number, 'ORD-' || strftime(day, '%Y%m%d') || '-' ||
                lpad(CAST(dmax + k + 1 AS VARCHAR), CAST(GREATEST(4, length(CAST(dmax + k + 1 AS VARCHAR))) AS INTEGER), '0'))
         AS order_number
FROM d
"""

INVENTORY_LEDGER_SQL = f"""
WITH l AS (SELECT l.*, p.stock_quantity FROM ({_DISTINCT_LINES}) l JOIN products p USING (product_id)),
s AS (SELECT *, stock_quantity - COALESCE(SUM(quantity) OVER (PARTITION BY product_id ORDER BY order_item_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prev FROM l)
SELECT order_item_id, product_id, order_id AS reference_id, quantity,
       CAST(prev AS INTEGER) AS previous_stock, CAST(prev - quantity AS INTEGER) AS new_stock,
       'OUT' AS change_type, 'SALE' AS reason, 'order' AS reference_type
FROM s
"""

DECREMENT_STOCK_SQL = f"""
SELECT p.product_id, CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS sold,
       CAST(p.stock_quantity - COALESCE(SUM(l.quantity), 0) AS BIGINT) AS new_stock
FROM products p LEFT JOIN ({_DISTINCT_LINES}) l USING (product_id)
GROUP BY p.product_id, p.stock_quantity
"""

LOW_STOCK_PRODUCTS_SQL = """
SELECT product_id, product_name, category_name, stock_quantity, min_stock_level,
       CASE WHEN stock_quantity = 0 THEN 'OUT_OF_STOCK' ELSE 'LOW' END AS stock_status
FROM products WHERE is_active AND stock_quantity <= min_stock_level
ORDER BY stock_quantity, product_id
"""

PRODUCT_CATALOG_SQL = """
SELECT product_id, product_name, category_name, price, stock_quantity,
       CASE WHEN stock_quantity <= 0 THEN 'Out of Stock' WHEN stock_quantity < 10 THEN 'Low Stock'
            ELSE 'In Stock' END AS stock_status
FROM products WHERE is_active
"""

SEARCH_PRODUCTS_SQL = """
SELECT product_id, product_name, barcode, category_name, price, stock_quantity
FROM products WHERE is_active AND (product_name ILIKE '%milk%' OR barcode = 'milk')
ORDER BY product_name, product_id
"""

LOW_STOCK_ALERT_SQL = """
SELECT product_id, product_name, stock_quantity,
       CASE WHEN stock_quantity <= 0 THEN 'Out of Stock' ELSE 'Low Stock' END AS alert_type
FROM products WHERE stock_quantity <= 9
"""

CHECK_ORDER_LINES_SQL = """
SELECT order_item_id, len(f) = 0 AS accepted, f AS failed FROM (
  SELECT order_item_id, list_filter([
      CASE WHEN order_id IS NULL THEN 'order_id_not_null' END,
      CASE WHEN product_id IS NULL THEN 'product_id_not_null' END,
      CASE WHEN quantity IS NULL THEN 'quantity_not_null' END,
      CASE WHEN unit_price IS NULL THEN 'unit_price_not_null' END,
      CASE WHEN NOT (quantity > 0) THEN 'quantity_positive' END,
      CASE WHEN NOT (unit_price >= 0) THEN 'unit_price_non_negative' END], lambda x: x IS NOT NULL) AS f
  FROM order_lines)
"""

CHECK_UNIQUE_BARCODES_SQL = """
SELECT p.product_id, p.barcode,
       COALESCE(p.product_id <> (SELECT MIN(q.product_id) FROM products q WHERE q.barcode = p.barcode), FALSE)
         AS duplicate,
       CASE WHEN p.product_id <> (SELECT MIN(q.product_id) FROM products q WHERE q.barcode = p.barcode)
            THEN 'duplicate barcode' END AS reason
FROM products p
"""

ORDER_LINE_ORPHANS_SQL = """
SELECT order_item_id, order_id, product_id,
       CASE WHEN no_order AND no_product THEN 'order,product' WHEN no_order THEN 'order' ELSE 'product' END
         AS missing
FROM (SELECT DISTINCT l.order_item_id, l.order_id, l.product_id,
             l.order_id IS NOT NULL AND l.order_id NOT IN (SELECT order_id FROM pos_orders) AS no_order,
             l.product_id IS NOT NULL AND l.product_id NOT IN (SELECT product_id FROM products) AS no_product
      FROM order_lines l)
WHERE no_order OR no_product
"""

LOAD_ORDER_LINES_SQL = """
SELECT DISTINCT ON (order_item_id) order_item_id, order_id, product_id, line_no, quantity, unit_price, created_at
FROM order_lines ORDER BY order_item_id
"""

PLACE_ORDERS_SQL = f"""
WITH l AS ({_DISTINCT_LINES}),
r AS (SELECT o.*, (SELECT COUNT(*) FROM l WHERE l.order_id = o.order_id) AS n,
             (SELECT COUNT(*) FROM l WHERE l.order_id = o.order_id
                AND l.product_id NOT IN (SELECT product_id FROM products)) AS unknown,
             (SELECT COUNT(*) FROM l WHERE l.order_id = o.order_id AND NOT (l.quantity > 0)) AS bad,
             COALESCE((SELECT SUM(quantity * unit_price) FROM l WHERE l.order_id = o.order_id), 0) AS total
      FROM pos_orders o),
a AS (SELECT * FROM r WHERE n > 0 AND unknown = 0 AND bad = 0),
o AS (SELECT order_id, order_number, {sql_utc_date('order_date')} AS day,
             TRY_CAST(NULLIF(regexp_extract(split_part(order_number, '-', -1), '^[0-9]+'), '') AS BIGINT) AS sfx
      FROM a),
k AS (SELECT *, COALESCE(SUM(CASE WHEN order_number IS NULL THEN 1 ELSE 0 END)
            OVER (PARTITION BY day ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS k
      FROM o),
d AS (SELECT *, GREATEST(0, COALESCE(MAX(sfx - k) OVER (PARTITION BY day ORDER BY order_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS dmax
      FROM k),
num AS (SELECT order_id,
               COALESCE(order_number, 'ORD-' || strftime(day, '%Y%m%d') || '-' ||
                        lpad(CAST(dmax + k + 1 AS VARCHAR),
                             CAST(GREATEST(4, length(CAST(dmax + k + 1 AS VARCHAR))) AS INTEGER), '0'))
                 AS order_number
        FROM d)
SELECT a.order_id, num.order_number, COALESCE(a.customer_id, 1) AS customer_id, a.order_date,
       'completed' AS status, 'paid' AS payment_status, CAST(a.total AS DECIMAL(18,2)) AS total_amount,
       CAST(ROUND(a.total * 0.08, 2) AS DECIMAL(18,2)) AS tax_amount,
       CAST(a.total + ROUND(a.total * 0.08, 2) AS DECIMAL(18,2)) AS final_amount,
       CAST(a.n AS BIGINT) AS line_count
FROM a JOIN num USING (order_id)
"""

DELETE_WITH_REFERENCES_SQL = """
WITH doomed AS (SELECT order_id FROM pos_orders WHERE status = 'cancelled'),
lines_left AS (SELECT * FROM order_lines WHERE order_id NOT IN (SELECT order_id FROM doomed)),
retired AS (SELECT product_id FROM products WHERE is_active = FALSE)
SELECT 'pos_orders' AS table_name, 'deleted' AS action, COUNT(*) AS rows FROM doomed
UNION ALL
SELECT 'order_lines', 'deleted', COUNT(*) FROM order_lines WHERE order_id IN (SELECT order_id FROM doomed)
UNION ALL
SELECT 'products', 'blocked', COUNT(*) FROM retired WHERE product_id IN (SELECT product_id FROM lines_left)
UNION ALL
SELECT 'products', 'deleted', COUNT(*) FROM retired WHERE product_id NOT IN (SELECT product_id FROM lines_left)
"""

ACTIVE_PRODUCTS_SQL = """
SELECT * FROM products WHERE is_active ORDER BY product_name, product_id
"""

"""Profit, lost stock and customer value, for those who run the shop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.functions.money import money, zero
from opsledger.functions.text import strip
from opsledger.operators.scans import id_bucket, running_sum_before, time_bucket
from opsledger.plans.retail import ORDER_TOTALS_SQL, completed, distinct_lines, order_totals
from opsledger.session import checkpoint_root
from opsledger.sources.tables import read_tables

# ---------------------------------------------------------------- profit

CLASSES = (("A", 80), ("B", 95))    # a product is in a class while those ahead of it make less than this % of revenue
CENTS_AT_ONCE = 10_000_00           # products or customers whose amounts are this close are ranked in one task


def product_profit(products: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Units, revenue and profit of every product, what discounts gave away, and its A, B or C class.

    Only lines of completed orders count.  They are summed per product and unit
    price before they meet the catalog, so a best-seller costs no more than any
    other product.
    """
    sold = (distinct_lines(lines).join(completed(orders).select("order_id"), "order_id", "left_semi")
            .groupBy("product_id", "unit_price").agg(F.sum("quantity").alias("units")))
    below = F.greatest(F.col("price") - F.col("unit_price"), zero())
    catalog = products.select("product_id", "price", "cost_price")
    sums = (sold.join(catalog.select("product_id", "price"), "product_id").groupBy("product_id")
            .agg(F.sum("units").alias("units"), F.sum(F.col("units") * F.col("unit_price")).alias("revenue"),
                 F.sum(F.col("units") * below).alias("given_away")))
    units = F.coalesce("units", F.lit(0)).cast("long")
    amounts = (catalog.join(sums, "product_id", "left")
               .select("product_id", units.alias("units"), money(F.coalesce("revenue", zero())).alias("revenue"),
                       money(F.coalesce("revenue", zero()) - units * F.col("cost_price")).alias("profit"),
                       money(F.coalesce("given_away", zero())).alias("given_away")))
    checkpoint_root(products.sparkSession)
    amounts = amounts.checkpoint()  # read three times below
    earning = amounts.filter("revenue > 0").select("product_id", (-F.col("revenue")).alias("_falling"))
    ahead = running_sum_before(earning, [], ["_falling", "product_id"], F.floor(F.col("_falling") * 100 / CENTS_AT_ONCE),
                               -F.col("_falling"), "_ahead").select("product_id", "_ahead")
    total = amounts.filter("revenue > 0").agg(F.sum("revenue").alias("_total"))  # one row
    grade = F.lit("C")
    for name, percent in reversed(CLASSES):
        grade = F.when(F.col("_ahead") * 100 < F.col("_total") * percent, F.lit(name)).otherwise(grade)
    return (amounts.join(ahead, "product_id", "left").crossJoin(F.broadcast(total))
            .select(*amounts.columns, grade.alias("abc_class")))


PRODUCT_PROFIT_SQL = """
WITH lines AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
s AS (SELECT p.product_id, COALESCE(SUM(l.quantity), 0) AS units, COALESCE(SUM(l.quantity * l.unit_price), 0) AS revenue,
             COALESCE(SUM(l.quantity * (p.price - l.unit_price)) FILTER (l.unit_price < p.price), 0) AS given_away,
             any_value(p.cost_price) AS cost_price
      FROM products p LEFT JOIN (SELECT * FROM lines JOIN pos_orders o USING (order_id) WHERE o.status = 'completed') l
        USING (product_id) GROUP BY p.product_id),
r AS (SELECT product_id, SUM(revenue) OVER () AS total, SUM(revenue) OVER (ORDER BY revenue DESC, product_id) - revenue AS before
      FROM s WHERE revenue > 0)
SELECT product_id, units::BIGINT AS units, revenue::DECIMAL(18,2) AS revenue, (revenue - units * cost_price)::DECIMAL(18,2) AS profit,
       given_away::DECIMAL(18,2) AS given_away,
       CASE WHEN before < 0.8 * total THEN 'A' WHEN before < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM s LEFT JOIN r USING (product_id)
"""

# ---------------------------------------------------------------- lost stock

LARGEST_STOCK = 2_147_483_647


def stock_losses(requests: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every stock count of a product but the first, against the previous one less what was sold in between.

    Sales up to each count are a running total over lines and counts in time
    order, so no line is paired with a count.  Each count then meets its
    predecessor by number.  Both scans share a product out over hours.
    """
    digits = F.regexp_extract(strip("stock_quantity"), "^0*([0-9]+)$", 1)
    counted = F.when(F.length(digits) <= 10, digits.try_cast("long"))
    catalog = products.select("product_id", "cost_price")
    counts = (requests.filter("kind = 'stock'").withColumn("_counted", counted).filter(F.col("_counted") <= LARGEST_STOCK)
              .join(catalog.select("product_id"), "product_id", "left_semi"))
    # At the same time sales come before counts.
    event = lambda is_count, key: F.struct(F.lit(is_count).alias("is_count"), F.col(key).alias("id")).alias("event")
    events = (lines.select("product_id", F.col("created_at").alias("at"), event(False, "order_item_id"),
                           F.col("quantity").cast("long").alias("units"), F.lit(None).cast("long").alias("counted"))
              .unionByName(counts.select("product_id", F.col("submitted_at").alias("at"), event(True, "request_id"),
                                         F.lit(0).cast("long").alias("units"), F.col("_counted").alias("counted"))))
    so_far = (running_sum_before(events, ["product_id"], ["at", "event"], time_bucket("at"), F.col("units"), "sold",
                                 distinct_on="event").filter("event.is_count"))
    checkpoint_root(requests.sparkSession)
    numbered = running_sum_before(so_far, ["product_id"], ["at", "event"], time_bucket("at"), F.lit(1).cast("long"),
                                  "number").checkpoint()
    before = numbered.select("product_id", (F.col("number") + 1).alias("number"), F.col("counted").alias("_counted"),
                             F.col("sold").alias("_sold"))
    sold = F.col("sold") - F.col("_sold")
    expected = F.col("_counted") - sold
    difference = F.col("counted") - expected
    return (numbered.join(before, ["product_id", "number"]).join(catalog, "product_id")
            .select(F.col("event.id").alias("request_id"), "product_id", F.col("at").alias("counted_at"), "counted",
                    sold.alias("sold"), expected.alias("expected"), difference.alias("difference"),
                    (difference * F.col("cost_price")).cast("decimal(38,2)").alias("value")))


STOCK_LOSSES_SQL = r"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, product_id, submitted_at,
                  TRY_CAST(regexp_replace(stock_quantity, '^\s+|\s+$', '', 'g') AS HUGEINT) AS counted
           FROM app_requests WHERE kind = 'stock' AND regexp_full_match(stock_quantity, '\s*[0-9]+\s*')),
c AS (SELECT r.*, p.cost_price, lag(submitted_at) OVER w AS since, lag(counted) OVER w AS had
      FROM r JOIN products p USING (product_id) WHERE counted <= 2147483647
      WINDOW w AS (PARTITION BY product_id ORDER BY submitted_at, request_id)),
l AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
s AS (SELECT c.request_id, COALESCE(SUM(l.quantity), 0)::BIGINT AS sold FROM c
      LEFT JOIN l ON l.product_id = c.product_id AND l.created_at > c.since AND l.created_at <= c.submitted_at GROUP BY 1)
SELECT request_id, product_id, submitted_at AS counted_at, counted::BIGINT AS counted, sold, (had - sold)::BIGINT AS expected,
       (counted - had + sold)::BIGINT AS difference,
       ((counted - had + sold)::BIGINT::DECIMAL(20,0) * cost_price)::DECIMAL(38,2) AS value
FROM c JOIN s USING (request_id) WHERE had IS NOT NULL
"""

# ---------------------------------------------------------------- customers

WALK_IN = 1    # the customer that stands for all who did not give a name
GRADES = 5


def _score(customers: DataFrame, value: str, bucket: Column, name: str) -> DataFrame:
    """``(value, score)``: 1 to 5 by the share of customers with a lower value, from counts per distinct value."""
    counts = customers.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    total = customers.agg(F.count(F.lit(1)).alias("_customers"))  # one row
    ranked = running_sum_before(counts, [], [value], bucket, F.col("_n"), "_lower").crossJoin(F.broadcast(total))
    return ranked.select(value, (F.floor(F.col("_lower") * GRADES / F.col("_customers")) + 1).cast("int").alias(name))


def customer_scores(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers scored from 1 to 5 by their latest order, number of orders and spending; equal values score alike."""
    named = completed(orders).filter(F.col("customer_id") != WALK_IN).select("order_id", "customer_id", "order_date")
    checkpoint_root(orders.sparkSession)
    customers = (order_totals(named, lines).groupBy("customer_id")
                 .agg(F.max("order_date").alias("last_order_at"), F.count(F.lit(1)).alias("orders"),
                      money(F.sum("final_amount")).alias("spent")).checkpoint())
    return (customers.join(_score(customers, "last_order_at", time_bucket("last_order_at"), "recency_score"), "last_order_at")
            .join(_score(customers, "orders", id_bucket("orders"), "frequency_score"), "orders")
            .join(_score(customers, "spent", F.floor(F.col("spent") * 100 / CENTS_AT_ONCE), "spending_score"), "spent")
            .select(*customers.columns, "recency_score", "frequency_score", "spending_score"))


CUSTOMER_SCORES_SQL = f"""
WITH t AS ({ORDER_TOTALS_SQL}),
c AS (SELECT o.customer_id, max(o.order_date) AS last_order_at, count(*) AS orders, SUM(t.final_amount)::DECIMAL(18,2) AS spent
      FROM pos_orders o JOIN t USING (order_id) WHERE o.status = 'completed' AND o.customer_id <> 1 GROUP BY 1)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INTEGER AS spending_score
FROM c
"""

# ---------------------------------------------------------------- jobs


def product_profit_job(spark: SparkSession, root: str) -> DataFrame:
    return product_profit(*read_tables(spark, root, "products", "pos_orders", "order_lines"))


def stock_losses_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_losses(*read_tables(spark, root, "app_requests", "order_lines", "products"))


def customer_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_scores(*read_tables(spark, root, "pos_orders", "order_lines"))

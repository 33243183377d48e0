"""What customers buy together, and how much they will buy next month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.sources.tables import read_tables

NEXT_MONTH = dt.date(2025, 12, 1)

# ---------------------------------------------------------------- baskets

LARGE_BASKET = 100      # products from which on a basket is taken apart


def baskets(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct ``(order_id, product_id)`` of completed orders with a positive quantity."""
    completed = orders.filter(F.col("status") == "completed").select("order_id")
    return (lines.filter(F.col("quantity") > 0).select("order_id", "product_id").distinct()
            .join(completed, "order_id", "left_semi"))


def product_pairs(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Products found together in a basket: in how many, and how much more often than by chance (``lift``).

    A basket becomes a few short lists of products, dealt by product, and pairs
    come from lists of the same basket that meet, so a very large order is shared
    out over many tasks.  Pairs are counted within tasks before they move, which
    leaves one row per task for pairs of products that are in every other basket.
    """
    items = baskets(orders, lines)
    sizes = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("size"))
    parts = F.ceil(F.col("size") / LARGE_BASKET).cast("int")
    # An order's product goes to one of its parts; most orders have one.
    dealt = items.join(sizes, "order_id").select(
        "order_id", "product_id", parts.alias("parts"), F.pmod(F.xxhash64("product_id"), parts).cast("int").alias("part"))
    lists = dealt.groupBy("order_id", "parts", "part").agg(F.collect_list("product_id").alias("products"))
    within = lists.select(F.explode("products").alias("a"), "products").select("a", F.explode("products").alias("b")).filter("a < b")
    large = lists.filter("parts > 1").select("order_id", "part", "products")
    across = (large.join(large.select("order_id", F.col("part").alias("other"), F.col("products").alias("others")), "order_id")
              .filter("part < other").select(F.explode("products").alias("x"), "others")
              .select("x", F.explode("others").alias("y")).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
    pairs = within.unionByName(across).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = sizes.agg(F.count(F.lit(1)).alias("baskets"))
    lift = F.col("orders").cast("double") * F.col("baskets") / (F.col("n_a").cast("double") * F.col("n_b"))
    return (pairs.join(sold.toDF("a", "n_a"), "a").join(sold.toDF("b", "n_b"), "b").crossJoin(F.broadcast(total))
            .select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "orders", lift.alias("lift")))


PRODUCT_PAIRS_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM order_lines JOIN pos_orders USING (order_id)
               WHERE quantity > 0 AND status = 'completed'),
     sold AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sold x ON x.product_id = a.product_id JOIN sold y ON y.product_id = b.product_id
GROUP BY ALL
"""

# ---------------------------------------------------------------- forecast

HISTORY = 11                                # months a forecast looks back
TESTED = 4                                  # latest known months that rates are tested on
RATES = (0.0, 0.05, 0.1, 0.2, 0.35, 0.6)    # how fast older months lose weight; 0 is the plain mean
COMMON = 12.0                               # months' worth of all products' evidence that a product's own has to outweigh


def _smoothed(months: list[Column], rate: float) -> Column:
    """Weighted mean of monthly units, latest first."""
    weights = [(1 - rate) ** age for age in range(len(months))]
    return sum(month * weight for month, weight in zip(months, weights)) / sum(weights)


def forecast_demand(products: DataFrame, lines: DataFrame, month: dt.date = NEXT_MONTH) -> DataFrame:
    """Expected units of every product in ``month``, from lines created before it.

    The forecast is an exponentially weighted mean of past months.  How fast old
    months fade is chosen per product: each rate forecasts the latest known
    months from those before them, and the one with the least error wins.  A
    product has few months to tell by, so the error of the same rate over all
    products counts as well.  Products without sales are expected to sell none.
    """
    age = (month.year * 12 + month.month) - (F.year("day") * 12 + F.month("day"))
    # The day is taken in UTC, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    units = (lines.select("order_item_id", "product_id", "quantity", day.alias("day")).filter(F.col("day") < F.lit(month))
             .dropDuplicates(["order_item_id"]).groupBy("product_id", age.alias("age")).agg(F.sum("quantity").alias("units"))
             .filter(F.col("age") <= HISTORY).groupBy("product_id")
             .agg(*[F.sum(F.when(F.col("age") == a, F.col("units"))).alias(f"m{a}") for a in range(1, HISTORY + 1)]))
    months = [F.coalesce(f"m{a}", F.lit(0)).cast("double") for a in range(1, HISTORY + 1)]
    sales = products.select("product_id").join(units, "product_id", "left").select(
        "product_id", *[m.alias(f"m{a}") for a, m in enumerate(months, 1)])
    known = [F.col(f"m{a}") for a in range(1, HISTORY + 1)]
    errors = [sum(F.abs(_smoothed(known[t + 1:], rate) - known[t]) for t in range(TESTED)) for rate in RATES]
    tested = sales.select("product_id", *[F.greatest(_smoothed(known, rate), F.lit(0.0)).alias(f"forecast{i}") for i, rate in enumerate(RATES)],
                          *[e.alias(f"error{i}") for i, e in enumerate(errors)])
    common = tested.agg(*[F.avg(f"error{i}").alias(f"common{i}") for i in range(len(RATES))])
    choices = F.array(*[F.struct((F.col(f"error{i}") + F.col(f"common{i}") * (COMMON / TESTED)).alias("error"),
                                 F.col(f"forecast{i}").alias("forecast")) for i in range(len(RATES))])
    return tested.crossJoin(F.broadcast(common)).select("product_id", F.array_min(choices)["forecast"].alias("forecast"))


# ---------------------------------------------------------------- jobs

def product_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products in the baskets of all completed orders."""
    return product_pairs(*read_tables(spark, root, "pos_orders", "order_lines"))


def forecast_demand_job(spark: SparkSession, root: str) -> DataFrame:
    """Expected units of every product in December 2025."""
    return forecast_demand(*read_tables(spark, root, "products", "order_lines"))

"""Users of the store and quiz sites: registrations, login history and stock overwrites.

Sign-ups, logins and stock counts arrive as requests of one table, sometimes
more than once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.functions.text import strip
from opsledger.operators.folds import admit_unclaimed
from opsledger.operators.versions import latest_by
from opsledger.sources.tables import read_table

USERNAME_MIN, USERNAME_MAX = 3, 30
COUNTED_AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)   # when the stock feed is applied


def admit_registrations(new: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admit registrations ``(reg_id, username, email, role)`` against existing ``users``.

    Text is trimmed and e-mail lower-cased; a username must have 3..30
    characters; role defaults to ``user``.  Registrations are judged by
    ``reg_id``: one is rejected when its e-mail or its username is taken by an
    existing user or by an earlier registration that was itself admitted.
    Returns ``(ok, rejects)``; rejects carry a ``reason``.
    """
    n = (new.select("reg_id", strip("username").alias("username"),
                    F.lower(strip("email")).alias("email"),
                    F.coalesce(F.nullif(strip("role"), F.lit("")), F.lit("user")).alias("role")))
    length = F.length("username")
    invalid = (F.when(F.col("username").isNull() | (length < USERNAME_MIN) | (length > USERNAME_MAX), F.lit("invalid username"))
               .when(F.col("email").isNull() | (F.col("email") == ""), F.lit("missing email")))
    # Existing users hold their names and addresses before the first registration.
    held = {"email": users.select(F.lower(strip("email")).alias("email")).distinct(),
            "username": users.select(strip("username").alias("username")).distinct()}
    free = n.filter(invalid.isNull())
    for key, values in held.items():
        free = free.join(values, key, "left_anti")
    admitted = admit_unclaimed(free.select("reg_id", "email", "username"), "reg_id", ["email", "username"])
    judged = n.withColumn("reason", invalid)
    for key, values in held.items():
        # An admitted row holds its values against later rows only.
        holders = values.withColumn("_holder", F.lit(None).cast("long")).unionByName(
            admitted.join(values, key, "left_anti").select(key, F.col("reg_id").alias("_holder")))
        taken = F.col("_taken") & (F.col("_holder").isNull() | (F.col("_holder") < F.col("reg_id")))
        judged = (judged.join(holders.withColumn("_taken", F.lit(True)), key, "left")
                  .withColumn("reason", F.coalesce("reason", F.when(taken, F.lit(f"{key} taken")))).drop("_taken", "_holder"))
    judged = judged.select("reg_id", "username", "email", "role", "reason")
    return judged.filter(F.col("reason").isNull()).drop("reason"), judged.filter(F.col("reason").isNotNull())


def last_logins(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Latest successful login per active user (NULL when none); ``logins`` = (user_id, logged_in_at, success)."""
    latest = (logins.filter(F.col("success") == F.lit(True))
              .groupBy("user_id").agg(F.max("logged_in_at").alias("last_login")))
    return users.filter(F.col("is_active") == F.lit(True)).join(latest, "user_id", "left")


def set_stock(products: DataFrame, updates: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Overwrite product stock from a feed ``(update_id, product_id, stock_quantity text)``; last valid update wins.

    Non-numeric or negative values and unknown products are rejected with a
    reason.  ``updated_at`` becomes ``as_of`` only when the stock changes.
    Returns ``(products, rejects)``.
    """
    text = strip("stock_quantity")
    value = F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))
    known = products.select("product_id", F.lit(True).alias("_known"))
    judged = (updates.withColumn("_value", value).join(known, "product_id", "left")
              .withColumn("reason", F.when(F.col("_known").isNull(), F.lit("unknown product"))
                          .when(F.col("_value").isNull(), F.lit("invalid stock"))))
    rejects = judged.filter(F.col("reason").isNotNull()).select("update_id", "product_id", "stock_quantity",
                                                                "reason")
    last = latest_by(judged.filter(F.col("reason").isNull()).select("product_id", "update_id", "_value"),
                     ["product_id"], ["update_id"])
    merged = products.join(last.select("product_id", "_value"), "product_id", "left")
    changed = F.col("_value").isNotNull() & (F.col("_value") != F.col("stock_quantity"))
    out = (merged.withColumn("updated_at", F.when(changed, F.lit(as_of)).otherwise(F.col("updated_at")))
                 .withColumn("stock_quantity", F.coalesce("_value", "stock_quantity"))
                 .select(*products.columns))
    return out, rejects


def _requests(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Requests of one kind, repeats counted once."""
    return read_table(spark, root, "app_requests").filter(F.col("kind") == kind).dropDuplicates(["request_id"])


def admit_registrations_job(spark: SparkSession, root: str) -> DataFrame:
    """Every sign-up with the reason why it was rejected; admitted ones have none."""
    new = _requests(spark, root, "registration").select(
        F.col("request_id").alias("reg_id"), "username", "email", F.lit(None).cast("string").alias("role"))
    admitted, rejects = admit_registrations(new, read_table(spark, root, "users"))
    return admitted.unionByName(rejects, allowMissingColumns=True)


def last_logins_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest successful login of every active user."""
    logins = _requests(spark, root, "login").withColumnRenamed("submitted_at", "logged_in_at")
    return (last_logins(read_table(spark, root, "users"), logins.select("user_id", "logged_in_at", "success"))
            .select("user_id", "username", "last_login"))


def set_stock_job(spark: SparkSession, root: str) -> DataFrame:
    """Products after all stock counts, the latest valid one of each product winning."""
    feed = _requests(spark, root, "stock").select(
        F.struct("submitted_at", "request_id").alias("update_id"), "product_id", "stock_quantity")
    return set_stock(read_table(spark, root, "products"), feed, COUNTED_AT)[0]

"""Checkout validation, pricing and numbering against SQL, plus small hand-made carts."""

import json
import os
from decimal import Decimal

import pytest

ROOTS = ["sf0.001", "sf0.01", "odd"]


def _catalog(spark):
    return spark.createDataFrame(
        [(1, "Milk", "111", Decimal("2.00"), 5), (2, "Bread", None, Decimal("1.50"), 1)],
        "product_id long, product_name string, barcode string, price decimal(18,2), stock_quantity int")


def _carts(spark, rows):
    return spark.createDataFrame(
        rows, "cart_id long, customer_id long, employee_id long, payment_method string, discount string, "
              "items array<struct<product_id:long,quantity:string>>, submitted_at timestamp")


def test_typed_amounts_of_any_size(spark):
    from opsledger.functions.money import decimal_text
    typed = {"5\t": 5, " 12.50 ": 12.5, "9" * 15: int("9" * 15), "-5" + "0" * 15: -5 * 10 ** 15,
             "9" * 17: None, "9" * 60: None, "abc": None}
    rows = spark.createDataFrame([(t,) for t in typed], "t string").select("t", decimal_text("t").alias("v")).collect()
    assert {r.t: r.v if r.v is None else float(r.v) for r in rows} == typed

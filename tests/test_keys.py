"""Key maintenance operators on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from opsledger.operators.keys import assign_ids, insert_ignore, with_defaults
from opsledger.operators.scans import id_bucket


def test_assign_ids_after_current_max(spark):
    existing = spark.createDataFrame([(5,), (9,)], "bill_id long")
    new = spark.createDataFrame([(30, "c"), (10, "a"), (20, "b")], "seq long, name string")
    got = sorted((r.seq, r.bill_id) for r in assign_ids(new, existing, "bill_id", ["seq"], id_bucket("seq", 15)).collect())
    assert got == [(10, 10), (20, 11), (30, 12)]
    empty = spark.createDataFrame([], "bill_id long")
    got = sorted(r.bill_id for r in assign_ids(new, empty, "bill_id", ["seq"], id_bucket("seq", 1)).collect())
    assert got == [1, 2, 3]


def test_defaults_and_insert_ignore(spark):
    t = dt.datetime(2025, 5, 1)
    new = spark.createDataFrame([(1, None, "", None), (2, "Done", "x", t), (2, "Again", "y", t)],
                                "id long, status string, note string, created_at timestamp")
    filled = with_defaults(new, {"status": "Ongoing"}, empty_as_null=["note"], stamp=("created_at", t))
    rows = {r.id: r for r in filled.collect() if r.status != "Again"}
    assert rows[1].status == "Ongoing" and rows[1].note is None and rows[1].created_at == t
    target = spark.createDataFrame([(1,)], "id long")
    fresh = insert_ignore(target, filled.withColumn("seq", F.when(F.col("status") == "Done", 1).otherwise(2)),
                          ["id"], ["seq"])
    assert [(r.id, r.status) for r in fresh.collect()] == [(2, "Done")]

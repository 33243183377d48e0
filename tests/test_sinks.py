"""Sinks by exact round trip."""

import json
import os

from opsledger.sources.sinks import replace_table, write_json


def test_replace_table_from_itself(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string").write.parquet(path)
    current = spark.read.parquet(path)
    replace_table(current.filter("k = 2").unionByName(spark.createDataFrame([(3, "c")], "k long, v string")), path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(2, "b"), (3, "c")]


def test_json_keeps_nulls(spark, tmp_path):
    df = spark.createDataFrame([(1, None, [(1, None)])], "k long, v string, xs array<struct<a:int,b:string>>")
    path = write_json(df, str(tmp_path / "j"))
    rows = [json.loads(x) for f in os.listdir(path) if f.endswith(".json") for x in open(os.path.join(path, f))]
    assert rows == [{"k": 1, "v": None, "xs": [{"a": 1, "b": None}]}]

"""Key maintenance: idempotent inserts and appends into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsledger.operators.versions import earliest_by
from opsledger.session import scratch_path
from opsledger.sources.tables import read_existing


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_pos`` so that (``_file``, ``_pos``) follows the rows' order in their files."""
    return (df.withColumn("_file", F.col("_metadata.file_path"))
              .withColumn("_pos", F.monotonically_increasing_id()))


def insert_ignore(target: DataFrame, new: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Rows of ``new`` whose key is not in ``target``; within ``new`` the row least in ``order`` wins."""
    first = earliest_by(new, keys, order)
    return first.join(target.select(*keys), keys, "left_anti")


def append_new(spark: SparkSession, new: DataFrame, table: str, keys: list[str], order: list[str],
               schema: T.StructType) -> int:
    """Append the rows of ``new`` whose key ``table`` lacks; returns the number of rows added.

    The rows to add are first written to a staging folder under the shared
    checkpoint folder and then appended, so the append job reads a fixed
    input.  Running the same batch again (also after a stop part-way) adds
    nothing, because keys already in the table are skipped.
    """
    target = read_existing(spark, table, schema)
    if target is None:
        target = spark.createDataFrame([], schema)
    fresh = insert_ignore(target, new, keys, order).select(*[f.name for f in schema.fields])
    staged = scratch_path(spark, "append-staged")
    fresh.write.parquet(staged)
    added = spark.read.schema(schema).parquet(staged)
    count = added.count()
    if count:
        added.write.mode("append").parquet(table)
    return count


def with_defaults(new: DataFrame, defaults: dict, empty_as_null: list[str] = (),
                  stamp: tuple[str, object] | None = None) -> DataFrame:
    """Insert defaults: NULL columns take ``defaults``; ``empty_as_null`` text columns turn '' into NULL.

    ``stamp`` = (column, instant) fills a creation time that the row lacks.
    """
    out = new
    for col in empty_as_null:
        out = out.withColumn(col, F.when(F.col(col) != "", F.col(col)))
    for col, value in defaults.items():
        out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
    if stamp is not None:
        col, instant = stamp
        out = out.withColumn(col, F.coalesce(F.col(col), F.lit(instant)))
    return out


def assign_ids(new: DataFrame, existing: DataFrame, key: str, order: list[str], bucket) -> DataFrame:
    """Give ``new`` consecutive ``key`` values after the largest one in ``existing``, in ``order``.

    Numbering uses :func:`opsledger.operators.scans.dense_sequence` (no global
    window); the current maximum is a one-row aggregate.  ``bucket`` must not
    decrease along ``order``.
    """
    from opsledger.operators.scans import dense_sequence
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("_top"))
    numbered = dense_sequence(new.drop(key) if key in new.columns else new, order, bucket, "_n")
    # One-row aggregate: the cross join only attaches the current maximum.
    return numbered.crossJoin(top).withColumn(key, F.col("_top") + F.col("_n")).drop("_top", "_n")

"""Ordered running totals that stay parallel on hot keys.

A window ``partitionBy(key).orderBy(seq)`` puts every row of a key in one
task.  When one product or one day holds a large share of the rows, that task
becomes the whole job.  These scans split each key into buckets of a value
that grows with the ordering (an id range, a time slice), compute per-bucket
totals with a partially aggregated ``groupBy``, prefix-sum the small bucket
table per key, and finish with a window over ``(key, bucket)`` only.  Rows per
task are bounded by the bucket width, not by the size of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of an id bucket.  Ids increase with arrival, so a bucket holds at most
# this many rows of one key.
DEFAULT_BUCKET_WIDTH = 1 << 20

# Width of a time bucket in seconds (one hour).
DEFAULT_TIME_BUCKET_SECONDS = 3600

_EARLIER = (Window.unboundedPreceding, -1)


def id_bucket(order_col: str, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """Bucket of a numeric, increasing ordering column."""
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def time_bucket(ts_col: str, seconds: int = DEFAULT_TIME_BUCKET_SECONDS) -> Column:
    """Bucket of a timestamp ordering column."""
    return F.floor(F.unix_seconds(F.col(ts_col)) / F.lit(seconds)).cast("long")


def distinct_in_buckets(df: DataFrame, keys: list[str], id_col: str,
                        width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Drop repeated rows of ``id_col`` (exact copies) after one shuffle on (keys, id bucket).

    Copies share their keys, so removing them inside (key, id bucket) groups is
    the same as removing them table-wide.  The result is hash-partitioned on
    ``keys`` and ``_bucket``, so a following aggregate or window on them needs
    no further shuffle, and a hot key is spread over its id buckets.
    """
    d = df.withColumn("_bucket", id_bucket(id_col, width)).repartition(
        *[F.col(k) for k in keys], F.col("_bucket"))
    return d.dropDuplicates([*keys, "_bucket", id_col])


def sum_in_buckets(df: DataFrame, keys: list[str], id_col: str, value: Column, out: str,
                   width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per key, the sum of ``value`` over distinct ``id_col`` rows (exact copies counted once).

    One shuffle of the rows; the per-(key, bucket) partial sums are then summed per key.
    """
    d = distinct_in_buckets(df, keys, id_col, width)
    partial = d.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_part"))
    return partial.groupBy(*keys).agg(F.sum("_part").alias(out))


def running_sum_before(df: DataFrame, keys: list[str], order: list[str],
                       bucket: Column, value: Column, out: str,
                       distinct_on: str | None = None, key_table: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same key that come earlier in ``order``.

    ``bucket`` must not decrease along ``order`` within a key, and ``order``
    must be unique within a key.  The result does not depend on the bucketing;
    the bucketing only bounds the rows a single task sorts.

    ``distinct_on`` drops exact copies of that id column inside the same
    shuffle.  ``key_table`` (keyed by ``keys``) is inner-joined to the small
    per-bucket table, so only its keys are kept and its columns are added
    without shuffling the rows again.
    """
    part = keys or ["_all"]
    d = df.withColumn("_bucket", bucket).withColumn("_v", value)
    if not keys:
        d = d.withColumn("_all", F.lit(0))
    d = d.repartition(*[F.col(k) for k in part], F.col("_bucket"))
    if distinct_on:
        d = d.dropDuplicates([*part, "_bucket", distinct_on])
    per_bucket = d.groupBy(*part, "_bucket").agg(F.sum("_v").alias("_btot"))
    before_bucket = per_bucket.select(
        *part, "_bucket",
        F.coalesce(F.sum("_btot").over(
            Window.partitionBy(*part).orderBy("_bucket").rowsBetween(*_EARLIER)),
            F.lit(0)).alias("_before_bucket"))
    if key_table is not None:
        before_bucket = before_bucket.join(key_table, keys)
    inner = Window.partitionBy(*part, "_bucket").orderBy(*order).rowsBetween(*_EARLIER)
    result = (d.join(before_bucket, [*part, "_bucket"])
               .withColumn(out, F.col("_before_bucket")
                           + F.coalesce(F.sum("_v").over(inner), F.lit(0)))
               .drop("_bucket", "_v", "_before_bucket"))
    return result.drop("_all") if not keys else result


def dense_sequence(df: DataFrame, order: list[str], bucket: Column, out: str,
                   start: Column | int = 1) -> DataFrame:
    """Consecutive numbers ``start, start+1, ...`` in ``order`` over the whole table.

    Built on :func:`running_sum_before` with no key, so there is no global
    window: only the small table of bucket counts is prefix-summed in one task.
    """
    start = F.lit(start) if isinstance(start, int) else start
    numbered = running_sum_before(df, [], order, bucket, F.lit(1).cast("long"), "_rank0")
    return numbered.withColumn(out, (F.col("_rank0") + start).cast("long")).drop("_rank0")

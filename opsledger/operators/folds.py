"""Order-dependent admission rules evaluated per key.

Some rules accept or reject a row depending on which earlier rows of the same
key were accepted (a payment may not overpay what has been accepted so far; a
festival may not overlap an accepted one).  Rejected rows do not count later,
so no running sum or self-join expresses them.

Rows that must not share a value with an accepted one are settled in rounds,
whole tables at a time.  Amounts are admitted in one pass over each sorted partition that holds no more
than a running total.  Intervals of one key are collected and folded inside the
JVM; their number is bounded by the festivals of one location.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from opsledger.session import checkpoint_root


def admit_within_cap(df: DataFrame, key: str, order: list[str], amount_col: str, cap_col: str) -> DataFrame:
    """Add ``accepted``: per ``key``, rows in ``order`` while the accepted total stays within the key's cap.

    The first row of a key is always accepted; a NULL amount is accepted and
    counts 0.  Rows without a key or a cap are accepted unseen, so they are
    spread over all tasks instead of forming a group.
    """
    places = [df.columns.index(c) for c in (key, amount_col, cap_col)]

    def admit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, 0
        for batch in batches:
            accepted = []
            for k, amount, cap in zip(*[batch.column(i).to_pylist() for i in places]):
                first = k != current
                if first:
                    current, total = k, 0
                ok = first or k is None or cap is None or amount is None or total + amount <= cap
                if ok and amount is not None:
                    total += amount
                accepted.append(ok)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(accepted, pa.bool_())],
                                             names=[*batch.schema.names, "accepted"])

    free = F.col(key).isNull() | F.col(cap_col).isNull()
    return (df.repartition(F.col(key), F.when(free, F.xxhash64(*order)))
            .sortWithinPartitions(key, *order)
            .mapInArrow(admit, StructType(df.schema.fields).add("accepted", BooleanType())))


def admit_non_overlapping(df: DataFrame, key, order: list[str], id_col: str,
                          start_col: str, end_col: str) -> DataFrame:
    """Per ``key``, accept intervals in ``order`` unless they overlap an accepted one.

    Intervals are closed.  A NULL key or a NULL bound never conflicts.  Returns
    ``(id_col, accepted)``.
    """
    checked = df.filter(key.isNotNull() & F.col(start_col).isNotNull() & F.col(end_col).isNotNull())
    free = df.filter(key.isNull() | F.col(start_col).isNull() | F.col(end_col).isNull())
    rows = F.struct(*[F.col(c) for c in order], F.col(id_col).alias("_id"),
                    F.col(start_col).alias("_s"), F.col(end_col).alias("_e"))
    grouped = checked.groupBy(key.alias("_key")).agg(F.array_sort(F.collect_list(rows)).alias("_rows"))
    id_type = dict(df.dtypes)[id_col]
    init = F.struct(F.array().cast(f"array<struct<_s:date,_e:date>>").alias("kept"),
                    F.array().cast(f"array<struct<_id:{id_type},accepted:boolean>>").alias("out"))

    def step(state, row):
        clash = F.exists(state["kept"], lambda k: (row["_s"] <= k["_e"]) & (k["_s"] <= row["_e"]))
        return F.struct(
            F.when(clash, state["kept"]).otherwise(
                F.concat(state["kept"], F.array(F.struct(row["_s"].alias("_s"), row["_e"].alias("_e"))))).alias("kept"),
            F.concat(state["out"], F.array(F.struct(row["_id"].alias("_id"), (~clash).alias("accepted")))).alias("out"))

    decided = (grouped.select(F.explode(F.aggregate("_rows", init, step)["out"]).alias("_d"))
                      .select(F.col("_d._id").alias(id_col), F.col("_d.accepted").alias("accepted")))
    return decided.unionByName(free.select(id_col, F.lit(True).alias("accepted")))


def admit_unclaimed(df: DataFrame, order: str, keys: list[str]) -> DataFrame:
    """Rows that are accepted when each, in ``order``, needs all its ``keys`` unclaimed by accepted earlier rows.

    A row is decided once all earlier rows with one of its keys are.  Each round
    accepts the rows that come first under every key among those still open, and
    drops all others that share a key with them; rounds grow with the longest
    chain of rows that wait for one another, not with the table.  ``order`` is
    unique and keys are not NULL.
    """
    checkpoint_root(df.sparkSession)
    open_rows, accepted = df.checkpoint(), None
    while not open_rows.isEmpty():
        first = open_rows
        for key in keys:
            least = open_rows.groupBy(key).agg(F.min(order).alias("_least"))
            first = first.join(least, key).filter(F.col(order) == F.col("_least")).drop("_least")
        first = first.select(*df.columns).checkpoint()
        accepted = first if accepted is None else accepted.unionByName(first)
        for key in keys:
            open_rows = open_rows.join(first.select(key), key, "left_anti")
        open_rows = open_rows.select(*df.columns).checkpoint()
    return df.limit(0) if accepted is None else accepted

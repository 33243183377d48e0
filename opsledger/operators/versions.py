"""Copies and versions of keyed rows.

Rows are combined map-side before the shuffle: a key that holds a large share
of the rows costs one partial row per task, not one task holding every copy.
``latest_by`` picks every column on its own, so columns that are not used later
are not shuffled; rows that are equal in the order must be copies of each other.
``earliest_by`` picks whole rows, as its callers store them, and so carries the
order, which may hold a file's path, only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are exact copies."""
    return df.dropDuplicates(list(keys))


def latest_by(df: DataFrame, keys: list[str], order: list[str], versions: str | None = None) -> DataFrame:
    """Per key, the row that is greatest in ``order`` (e.g. the latest version).

    The order columns must not be null.  With ``versions``, a column of that
    name holds the number of versions of each key, which must be small.
    """
    count = [F.size(F.collect_set(F.struct(*order))).alias(versions)] if versions else []
    rank = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    return df.groupBy(*keys).agg(*[F.max_by(c, rank).alias(c) for c in df.columns if c not in keys], *count)


def earliest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row that is least in ``order`` (e.g. the first version); a null comes first."""
    rank = F.struct(*order)  # unlike a bare column, never null as a whole
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*[c for c in df.columns if c not in keys]), rank).alias("_first"))
    return first.select(*keys, "_first.*")

"""Orderings shared by lookup reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.functions.text import insensitive_key


def sorted_lookup(df: DataFrame, name_col: str, key_col: str) -> DataFrame:
    """Rows ordered by name, ignoring case and accents, then by key."""
    return df.orderBy(insensitive_key(name_col), F.col(key_col))

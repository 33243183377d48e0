"""Money arithmetic in exact decimals.

Amounts are ``decimal(18,2)``.  Products and sums are kept exact and only the
final figure is rounded; Spark's decimal ``round`` rounds half up (away from
zero), which is what the business rules call for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsledger.functions.text import strip
from opsledger.sources.tables import MONEY


def zero() -> Column:
    """Money zero."""
    return F.lit(0).cast(MONEY)


def money(c: Column | str) -> Column:
    """Cast to the money type, rounding half up to cents."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 2).cast(MONEY)


def rate(value: float | str) -> Column:
    """A tax or discount rate as an exact decimal literal."""
    text = str(value)
    scale = len(text.split(".")[1]) if "." in text else 0
    return F.lit(text).cast(f"decimal({max(scale + 2, 4)},{scale})")


def decimal_text(c: Column | str) -> Column:
    """Parse typed text such as ``' 12.50 '`` or ``'-3'`` as money; NULL if it is not a number that fits the money type."""
    trimmed = strip(c)
    numeric = trimmed.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.when(numeric, F.round(trimmed.try_cast("decimal(38,10)"), 2).try_cast(MONEY))


def ratio_cents(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half up to cents; NULL when dividing by zero."""
    return money(F.try_divide(numerator.cast("decimal(30,10)"), denominator))

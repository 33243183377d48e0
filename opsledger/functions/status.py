"""Payment and stock status rules shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def opening_payment_status(total: Column, covered: Column) -> Column:
    """Status of a new bill from its insurance cover alone (NULL cover counts as 0)."""
    cover = F.coalesce(covered, F.lit(0))
    return (F.when(cover >= total, "Paid")
            .when(cover > 0, "Partial")
            .otherwise("Unpaid"))


def paid_status(paid: Column, payable: Column, otherwise: Column | str) -> Column:
    """``Paid`` once payments reach the payable, ``Partial`` while above zero."""
    other = F.lit(otherwise) if isinstance(otherwise, str) else otherwise
    return F.when(paid >= payable, "Paid").when(paid > 0, "Partial").otherwise(other)


def catalog_stock_status(stock: Column) -> Column:
    """Three-way shelf status used by the product catalog."""
    return (F.when(stock <= 0, "Out of Stock")
            .when(stock < 10, "Low Stock")
            .otherwise("In Stock"))

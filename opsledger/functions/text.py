"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends: ASCII white space, as Python's and
# JavaScript's trim remove tabs and newlines, which Spark's trim keeps.
_EDGE_SPACE = r"^[\s]+|[\s]+$"


def strip(c: Column | str) -> Column:
    """Remove surrounding white space, tabs and newlines included."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(c: Column | str) -> Column:
    """Empty (or white-space only) text becomes NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(strip(c) != "", c)


def is_blank(c: Column | str) -> Column:
    """NULL or nothing but white space."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (strip(c) == "")


def capitalize_first(c: Column | str) -> Column:
    """Upper-case the first character, keep the rest."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substr(c, F.lit(2)))


def insensitive_key(c: Column | str) -> Column:
    """Case- and accent-insensitive comparison key (Unicode collation)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.collate(c, "UNICODE_CI_AI")

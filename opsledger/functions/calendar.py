"""UTC calendar helpers that do not depend on the session time zone.

The tables store instants.  Business days are UTC days, so these helpers
derive them from epoch seconds instead of from the session's zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_wall(ts: Column | str) -> Column:
    """The instant shifted so that formatting it in the session zone shows UTC wall time."""
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def utc_midnight(day: dt.date | str) -> dt.datetime:
    """Start of a UTC day as an aware datetime, usable as a pushed-down literal."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def on_utc_day(ts: Column | str, day: dt.date | str) -> Column:
    """Instant falls on the given UTC day, written as a range so Parquet can skip row groups."""
    start = utc_midnight(day)
    return (_col(ts) >= F.lit(start)) & (_col(ts) < F.lit(start + dt.timedelta(days=1)))

"""Time expressions.

Feed times are text in a declared pattern.  A value parses only when it
matches the pattern exactly, with two-digit fields, and names a real date and
time; anything else is NULL rather than an error.  The session time zone must
be UTC (see :func:`feedledger.session.pin_utc`), so the literal ``Z`` means UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_time(text: Column, pattern: str) -> Column:
    """Timestamp of ``text`` in ``pattern``; NULL when it does not parse."""
    return F.try_to_timestamp(text, F.lit(pattern))


def whole_minutes(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", start, end).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in the (UTC) session zone."""
    return F.to_date(ts)


def month_label(date: Column) -> Column:
    """'YYYY-MM' of a date; NULL for a NULL date."""
    return F.date_format(date, "yyyy-MM")

"""Text normalisation for categorical feed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Method text ParkTech sends when its terminal could not tell the method.
UNKNOWN_METHOD = "UNKNOWN"


def method_upper(raw: Column) -> Column:
    """Trim surrounding spaces and upper-case (EasyEntry style)."""
    return F.upper(F.trim(raw))


def method_snake(raw: Column) -> Column:
    """Trim, turn each whitespace run into '_', upper-case (VendPark style).

    'Debit Card', 'debit_card' and 'Debit_Card' all give 'DEBIT_CARD'.
    """
    return F.upper(F.regexp_replace(F.trim(raw), r"\s+", "_"))


def method_with_sentinel(raw: Column) -> Column:
    """ParkTech style: exactly 'UNKNOWN' is NULL; else trim and upper-case.

    The sentinel test runs on the raw text, so ' unknown' becomes 'UNKNOWN'.
    """
    return F.when(raw == F.lit(UNKNOWN_METHOD), F.lit(None).cast("string")).otherwise(method_upper(raw))


def blank_to_null(text: Column) -> Column:
    """NULL for NULL, empty or all-space text; the text otherwise."""
    return F.when(F.trim(text) == "", F.lit(None).cast("string")).otherwise(text)

"""Money expressions in exact decimal arithmetic.

Amounts are ``decimal(12,2)``.  Rounding is half away from zero, which is
what Spark's ``round`` does on decimals.  Means and percentages are computed
from exact integer sums with :func:`ratio`, so a value is rounded once, never
twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedledger.specs import MONEY, VAT_RATE


def dec(value) -> Column:
    """A decimal literal with exactly the digits given."""
    d = Decimal(str(value))
    digits = len(d.as_tuple().digits)
    scale = max(-d.as_tuple().exponent, 0)
    return F.lit(d).cast(f"decimal({max(digits, scale + 1)},{scale})")


def vat_divisor(vat_rate: Decimal = VAT_RATE) -> Column:
    """1 + rate as a decimal literal (1.2 at 20%)."""
    return dec(Decimal(1) + vat_rate)


def to_money(text: Column) -> Column:
    """Decimal value of plain money text such as '5.5'; NULL if unparseable."""
    return text.try_cast(MONEY)


def to_int(text: Column) -> Column:
    """Integer value of text; NULL for empty, fractional or other text."""
    return text.try_cast("int")


def r2(value: Column) -> Column:
    """Round half away from zero to 2 places, as money."""
    return F.round(value, 2).cast(MONEY)


def net_of(gross: Column, vat_rate: Decimal = VAT_RATE) -> Column:
    """Net amount of a VAT-inclusive amount: r2(gross / (1 + rate))."""
    return r2(gross / vat_divisor(vat_rate))


def vat_within(gross: Column, vat_rate: Decimal = VAT_RATE) -> Column:
    """VAT contained in a VAT-inclusive amount: r2(gross - gross / (1 + rate))."""
    return r2(gross - gross / vat_divisor(vat_rate))


def money_text(text: Column) -> Column:
    """Signed decimal of pound text such as '£5.00', '-£2.00' or '£1,234.50'.

    Every character except digits and dots is dropped; what is left must be a
    valid decimal.  A leading minus (after trimming spaces) makes the value
    negative.  Decimal commas are not supported.
    """
    digits = F.regexp_replace(text, r"[^0-9.]", "")
    value = digits.try_cast(MONEY)
    negative = F.trim(text).startswith("-")
    return F.when(negative, -value).otherwise(value).cast(MONEY)


def cents(amount: Column) -> Column:
    """An exact decimal amount with 2 places as whole pence (long)."""
    return (amount * 100).cast("long")


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def ratio(numerator: Column, denominator: Column, scale: int, dtype: str | None = None) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` places.

    Both inputs are whole numbers (counts, pence, minutes).  The quotient is
    formed in integer arithmetic, so it is exact.  NULL when the denominator
    is NULL or 0.
    """
    n = numerator.cast("decimal(38,0)")
    d = F.nullif(denominator.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    factor = F.lit(2 * 10 ** scale).cast("decimal(38,0)")
    q = _div(F.abs(n) * factor + F.abs(d), F.abs(d) * 2)
    signed = F.when(F.signum(n) * F.signum(d) < 0, -q).otherwise(q)
    out = signed.cast("decimal(20,0)") / F.lit(10 ** scale).cast("decimal(7,0)")
    dtype = dtype or f"decimal(18,{scale})"
    return out.cast(dtype)


def mean_money(total: Column, count: Column) -> Column:
    """Mean of money from its exact sum and count, to 2 places."""
    return ratio(cents(total), count * 100, 2, MONEY)

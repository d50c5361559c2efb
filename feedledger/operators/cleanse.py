"""Row-level repairs shared by the conforming jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedledger.functions.money import dec, net_of, r2, vat_within
from feedledger.functions.times import whole_minutes
from feedledger.specs import MONEY, RATE, VAT_RATE

# How a stay duration was obtained after cleansing.
REPORTED = "reported"
ABSOLUTE = "absolute"
RECOMPUTED = "recomputed"
MISSING = "missing"


def void_inverted_exit(entry: Column, exit_: Column) -> Column:
    """The exit, or NULL when it is strictly before the entry."""
    return F.when(exit_ < entry, F.lit(None).cast("timestamp")).otherwise(exit_)


def repaired_duration(reported: Column, entry: Column, exit_: Column, flip_negative: bool):
    """(duration, outcome) from a reported value and the stay's times.

    A positive reported integer is kept.  With ``flip_negative`` a negative
    one becomes its absolute value.  Otherwise the whole minutes from entry
    to exit are used when both are known; else the duration is missing.
    """
    value = reported.try_cast("int")
    measured = whole_minutes(entry, exit_)
    both = entry.isNotNull() & exit_.isNotNull()
    duration = F.when(value > 0, value)
    outcome = F.when(value > 0, F.lit(REPORTED))
    if flip_negative:
        duration = duration.when(value < 0, -value)
        outcome = outcome.when(value < 0, F.lit(ABSOLUTE))
    duration = duration.when(both, measured).otherwise(F.lit(None).cast("int"))
    outcome = outcome.when(both, F.lit(RECOMPUTED)).otherwise(F.lit(MISSING))
    return duration.cast("int"), outcome


def gross_from_net_steps(net: str, discounted_net: str, vat_rate=VAT_RATE) -> list[dict[str, Column]]:
    """All nine money and rate fields from a net charge and a discounted net.

    Returned as dependency levels, to apply with successive ``withColumns``
    so every step refers to the previous one by name.  Rounds after each
    step, in this order: gross; discount (NULL when the net is 0); discounted
    gross and amount paid; VAT inside the discounted gross; net paid; net
    charge; net discount.
    """
    divisor = dec(1 + vat_rate)
    n, d = F.col(net), F.col(discounted_net)
    return [
        {"gross_charge": r2(n * divisor)},
        {"discount_amount": r2(F.col("gross_charge") * (n - d) / F.nullif(n, dec("0.00")))},
        {"discounted_gross": (F.col("gross_charge") - F.col("discount_amount")).cast(MONEY)},
        {
            "amount_paid": F.col("discounted_gross"),
            "vat_rate": dec(vat_rate).cast(RATE),
            "vat_amount": vat_within(F.col("discounted_gross"), vat_rate),
            "net_charge": (F.col("gross_charge") - vat_within(F.col("gross_charge"), vat_rate)).cast(MONEY),
            "net_discount_amount": (F.col("discount_amount")
                                    - vat_within(F.col("discount_amount"), vat_rate)).cast(MONEY),
        },
        {"net_amount_paid": (F.col("discounted_gross") - F.col("vat_amount")).cast(MONEY)},
    ]


def apply_steps(df, steps):
    """Apply dependency levels of column expressions in order."""
    for level in steps:
        df = df.withColumns(level)
    return df


def nets_from_gross(gross: Column, discount: Column, paid: Column, vat_rate=VAT_RATE) -> dict[str, Column]:
    """Net charge, net discount and net paid, each r2(x / (1 + rate))."""
    return {
        "net_charge": net_of(gross, vat_rate),
        "net_discount_amount": net_of(discount, vat_rate),
        "net_amount_paid": net_of(paid, vat_rate),
    }

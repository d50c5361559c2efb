"""Pricing and routing rules as table operations.

Stays are priced from the tariff bands and discount schemes, payments are
routed to a processor and acquirer, and prepaid bands are turned into a
typical stay.  Every lookup is an equi-join against a small, size-checked
dimension; inputs are first reduced to their distinct combinations so the
joins see as few rows as possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.functions.money import dec, r2, vat_within
from feedledger.operators.conform import price_band_lookup
from feedledger.operators.dimensions import rate_lookup
from feedledger.specs import MONEY, PREPAY_DEFAULT_MINUTES, PREPAY_TYPICAL_MINUTES, VAT_RATE

FREE = "FREE"
PERCENT = "PERCENT"
FREE_MINUTES = "FREE_MINUTES"
CASH = "CASH"
AMEX = "AMEX"


def rate_stays(stays: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add ``band`` and ``price`` for each (canonical_site_id, duration_minutes)."""
    return rate_lookup(stays, tariffs, "canonical_site_id", "duration_minutes")


def _with_scheme(rated: DataFrame, schemes: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Attach the scheme of the exact discount code and the price of the
    scheme's free minutes at the stay's site."""
    s = schemes.select(
        F.col("discount_code").alias("_s_code"), F.col("kind").alias("_kind"),
        F.col("percent_off").alias("_percent_off"), F.col("free_minutes").alias("_free_minutes"),
    )
    with_scheme = rated.join(s, rated["discount_code"] == s["_s_code"], "left").drop("_s_code")
    return rate_lookup(with_scheme, tariffs, "canonical_site_id", "_free_minutes",
                       band_alias="_fm_band", price_alias="_fm_price").drop("_fm_band")


def _discount(base: Column, free_minutes_value: Column) -> Column:
    kind = F.col("_kind")
    return (
        F.when(kind == FREE, base)
        .when(kind == PERCENT, r2(base * F.col("_percent_off")))
        .when(kind == FREE_MINUTES, F.least(base, free_minutes_value))
        .otherwise(dec("0.00"))
        .cast(MONEY)
    )


def price_gross(stays: DataFrame, tariffs: DataFrame, schemes: DataFrame, vat_rate=VAT_RATE) -> DataFrame:
    """Gross-basis billing (ParkTech, EasyEntry) of (site, duration, code).

    Adds ``gross_charge``, ``discount_amount``, ``amount_paid`` (floored at
    0) and ``vat_amount`` (VAT inside the amount paid).
    """
    priced = _with_scheme(rate_stays(stays, tariffs), schemes, tariffs)
    price = F.col("price").cast(MONEY)
    discount = F.when(price.isNotNull(), _discount(price, F.col("_fm_price").cast(MONEY)))
    paid = F.when(price.isNotNull(), F.greatest(price - discount, dec("0.00"))).cast(MONEY)
    return priced.withColumns({
        "gross_charge": price, "discount_amount": discount, "amount_paid": paid,
    }).withColumn("vat_amount", vat_within(F.col("amount_paid"), vat_rate))


def price_net(stays: DataFrame, tariffs: DataFrame, schemes: DataFrame, vat_rate=VAT_RATE) -> DataFrame:
    """Net-basis billing (VendPark): schemes apply to the net price.

    Adds ``net_charge``, ``net_discount``, ``discounted_net``, ``vat_amount``
    = r2(rate x discounted net) and ``amount_paid`` = discounted net + VAT.
    """
    priced = _with_scheme(rate_stays(stays, tariffs), schemes, tariffs)
    divisor = dec(1 + vat_rate)
    net = r2(F.col("price") / divisor)
    fm_net = r2(F.col("_fm_price") / divisor)
    discount = F.when(net.isNotNull(), _discount(net, fm_net))
    discounted = F.when(net.isNotNull(), F.greatest(net - discount, dec("0.00"))).cast(MONEY)
    staged = priced.withColumns({"net_charge": net, "net_discount": discount, "discounted_net": discounted})
    staged = staged.withColumn("vat_amount", r2(dec(vat_rate) * F.col("discounted_net")))
    return staged.withColumn("amount_paid", (F.col("discounted_net") + F.col("vat_amount")).cast(MONEY))


def legacy_price(stays: DataFrame, tariffs: DataFrame, schemes: DataFrame) -> DataFrame:
    """Legacy single charge for (site, duration, code, vehicle_type).

    A vehicle matching a scheme's badge vehicle always gets that scheme's
    code and pays 0.  Otherwise: FREE pays 0, PERCENT pays
    r2(price x (1 - percent)), FREE_MINUTES pays the price less the price of
    the free minutes (floored at 0), and no or an unknown code pays the price.
    Adds ``price``, ``expected_code`` and ``expected_charge``.
    """
    badges = schemes.where(F.col("badge_vehicle").isNotNull()).groupBy("badge_vehicle").agg(
        F.min("discount_code").alias("_badge_code"))
    priced = _with_scheme(rate_stays(stays, tariffs), schemes, tariffs)
    priced = priced.join(badges, priced["vehicle_type"] == badges["badge_vehicle"], "left").drop("badge_vehicle")
    price = F.col("price").cast(MONEY)
    kind = F.col("_kind")
    by_scheme = (
        F.when(kind == FREE, dec("0.00"))
        .when(kind == PERCENT, r2(price * (F.lit(1) - F.col("_percent_off"))))
        .when(kind == FREE_MINUTES, F.greatest(price - F.col("_fm_price"), dec("0.00")))
        .otherwise(price)
    )
    badge = F.col("_badge_code").isNotNull()
    return priced.withColumns({
        "expected_code": F.when(badge, F.col("_badge_code")).otherwise(F.col("discount_code")),
        "expected_charge": F.when(badge, dec("0.00")).otherwise(by_scheme).cast(MONEY),
    })


def card_class(payment_method: Column, card_scheme: Column) -> Column:
    """CASH for cash, AMEX for AMEX scheme cards, CARD for any other card."""
    return (
        F.when(payment_method == CASH, F.lit(CASH))
        .when(card_scheme == AMEX, F.lit(AMEX))
        .otherwise(F.lit("CARD"))
    )


def route_payments(payments: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``card_class`` and the expected ``route_psp`` / ``route_acquirer``."""
    classed = payments.withColumn("card_class", card_class(F.col("payment_method"), F.col("card_scheme")))
    r = routes.select(
        F.col("provider").alias("_r_provider"), F.col("card_class").alias("_r_class"),
        F.col("psp").alias("route_psp"), F.col("acquirer").alias("route_acquirer"),
    )
    cond = (classed["provider"] == r["_r_provider"]) & (classed["card_class"] == r["_r_class"])
    return classed.join(r, cond, "left").drop("_r_provider", "_r_class")


def prepay_band(df: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add ``band``: the site's band whose price equals the gross exactly."""
    bands = price_band_lookup(tariffs)
    cond = (df["canonical_site_id"] == bands["_p_site"]) & (df["gross_charge"] == bands["_p_price"])
    return df.join(bands, cond, "left").withColumnRenamed("_p_band", "band").drop(
        "_p_site", "_p_price", "_p_minutes")


def typical_minutes(band: Column) -> Column:
    """Typical stay for a prepaid band; the default when the band is unknown."""
    expr = F.lit(PREPAY_DEFAULT_MINUTES)
    for b in sorted(PREPAY_TYPICAL_MINUTES, reverse=True):
        expr = F.when(band == b, F.lit(PREPAY_TYPICAL_MINUTES[b])).otherwise(expr)
    return expr.cast("int")

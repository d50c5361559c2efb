"""Data-quality rules and reconciliation checks.

Every rule set is evaluated in one aggregate (one scan of the fact) and then
turned into one row per rule.  A predicate that evaluates to NULL is not a
violation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.functions.money import cents, dec, ratio, to_money
from feedledger.specs import MONEY, PROVIDERS, RATE, VAT_RATE

BARRIERLESS = "barrierless"
PENNY = Decimal("0.01")


def _residual() -> Column:
    return (F.col("discount_amount") + F.col("discounted_gross") - F.col("gross_charge")).cast(MONEY)


def current_rules(vat_rate=VAT_RATE) -> list[tuple[int, str, Column]]:
    """The nine rules over the canonical fact; 2-9 should be 0 on clean data."""
    method = F.col("payment_method")
    site_type = F.col("site_type")
    return [
        (1, "null_gross", F.col("gross_charge").isNull()),
        (2, "unknown_method", method == "UNKNOWN"),
        (3, "method_not_upper", method != F.upper(method)),
        (4, "negative_duration", F.col("duration_minutes") < 0),
        (5, "unmatched_site", F.col("canonical_site_id").isNull()),
        (6, "barrierless_with_duration", (site_type == BARRIERLESS) & F.col("duration_minutes").isNotNull()),
        (7, "paid_duration_elsewhere", (site_type != BARRIERLESS) & F.col("paid_duration_minutes").isNotNull()),
        (8, "net_paid_mismatch",
         F.abs(dec(1 + vat_rate) * F.col("net_amount_paid") - F.col("amount_paid")) > dec(PENNY)),
        (9, "discount_residual", F.abs(_residual()) > dec(PENNY)),
    ]


def legacy_rules() -> list[tuple[int, str, Column]]:
    method = F.col("payment_method")
    return [
        (1, "null_charge", F.col("charge_amount").isNull()),
        (2, "unknown_method", method == "UNKNOWN"),
        (3, "method_not_upper", method != F.upper(method)),
        (4, "negative_duration", F.col("duration_minutes") < 0),
        (5, "unmatched_site", F.col("canonical_site_id").isNull()),
    ]


def quality_report(txns: DataFrame, rules) -> DataFrame:
    """(rule_id, rule_name, violations), counted in a single pass."""
    counts = txns.agg(*[F.count_if(pred).alias(f"r{rid}") for rid, _, pred in rules])
    rows = F.array(*[
        F.struct(F.lit(rid).cast("int").alias("rule_id"), F.lit(name).alias("rule_name"),
                 F.col(f"r{rid}").cast("long").alias("violations"))
        for rid, name, _ in rules
    ])
    return counts.select(F.inline(rows))


def quality_report_by_provider(txns: DataFrame, rules) -> DataFrame:
    """The violations of each rule per provider, zeros included, in a single pass."""
    cells = [(rid, name, provider, pred) for rid, name, pred in rules for provider in PROVIDERS]
    counts = txns.agg(*[F.count_if(pred & (F.col("provider") == provider)).alias(f"{provider}_{rid}")
                        for rid, _, provider, pred in cells])
    rows = F.array(*[
        F.struct(F.lit(rid).cast("int").alias("rule_id"), F.lit(name).alias("rule_name"),
                 F.lit(provider).alias("provider"), F.col(f"{provider}_{rid}").cast("long").alias("violations"))
        for rid, name, provider, _ in cells
    ])
    return counts.select(F.inline(rows))


def residual_profile(txns: DataFrame) -> DataFrame:
    """How far discount + discounted gross strays from gross, in one row."""
    with_diff = txns.select(_residual().alias("diff"))
    diff = F.col("diff")
    agg = with_diff.agg(
        F.min(diff).cast(MONEY).alias("min_diff"),
        F.max(diff).cast(MONEY).alias("max_diff"),
        F.sum(diff).alias("_sum"),
        F.count(diff).alias("total_rows"),
        F.count_if(F.abs(diff) > dec("0.01")).alias("over_1p"),
        F.count_if(F.abs(diff) > dec("0.001")).alias("over_0p1"),
        F.count_if(diff != 0).alias("any_diff"),
    )
    return agg.select(
        "min_diff", "max_diff",
        ratio(cents(F.col("_sum")), F.col("total_rows") * 100, 6, "decimal(18,6)").alias("avg_diff"),
        "total_rows", "over_1p", "over_0p1", "any_diff",
    )


def residual_outliers(txns: DataFrame) -> DataFrame:
    """Fact rows whose discount and discounted gross miss gross by over a penny."""
    with_diff = txns.withColumn("diff", _residual())
    return with_diff.where(F.abs(F.col("diff")) > dec(PENNY)).select(
        "transaction_id", "provider", "canonical_site_id", "gross_charge", "discount_amount",
        "discounted_gross", "diff",
    )


def before_after(vendpark_wide: DataFrame) -> DataFrame:
    """VendPark's delivered paid and VAT text beside the recomputed amounts."""
    raw_paid = to_money(F.col("_raw_amount_paid"))
    return vendpark_wide.select(
        "transaction_id",
        F.col("_raw_amount_paid").alias("raw_amount_paid"),
        F.col("amount_paid").cast(MONEY).alias("amount_paid"),
        F.col("_raw_vat_amount").alias("raw_vat_amount"),
        F.col("vat_amount").cast(MONEY).alias("vat_amount"),
        (~raw_paid.eqNullSafe(F.col("amount_paid"))).alias("paid_changed"),
    )


def before_after_easyentry(easyentry_wide: DataFrame) -> DataFrame:
    """EasyEntry's delivered text beside the cleansed values, one row per feed line."""
    return easyentry_wide.select(
        "transaction_id", "ticket_number", F.col("_site_type").alias("site_type"),
        F.col("_raw_site_name").alias("raw_site_name"), F.col("_site_name").alias("site_name"),
        F.col("_raw_full_price").alias("raw_full_price"), F.col("gross_charge").cast(MONEY),
        F.col("_raw_discounted_price").alias("raw_discounted_price"),
        F.col("discounted_gross").cast(MONEY), F.col("discount_amount").cast(MONEY),
        F.col("_raw_vat_pct").alias("raw_vat_pct"), F.col("vat_rate").cast(RATE),
        F.col("_raw_charged").alias("raw_charged"), F.col("amount_paid").cast(MONEY),
        F.col("net_amount_paid").cast(MONEY), F.col("_raw_duration").alias("raw_duration_mins"),
        F.col("duration_minutes").cast("int"), F.col("paid_duration_minutes").cast("int"),
    )


def vat_rate_check(financial: DataFrame, expected=Decimal("20.00"), tolerance=Decimal("0.05")) -> DataFrame:
    """Provider and processor rows whose effective VAT rate strays too far."""
    rate = F.col("effective_vat_rate_pct")
    deviation = (rate - dec(expected)).cast("decimal(8,2)")
    return financial.where(rate.isNotNull() & (F.abs(rate - dec(expected)) > dec(tolerance))).select(
        "provider", "psp", "effective_vat_rate_pct", deviation.alias("deviation"),
    )


def opening_hours_check(txns: DataFrame, sites: DataFrame) -> DataFrame:
    """Payments at time-limited sites made outside ``open <= hour < close``."""
    hours = sites.where(F.col("open_hour").isNotNull() & F.col("close_hour").isNotNull()).select(
        F.col("canonical_site_id").alias("_h_site"), "open_hour", "close_hour")
    timed = txns.where(F.col("transaction_time").isNotNull())
    joined = timed.join(hours, timed["canonical_site_id"] == hours["_h_site"], "inner")
    hour = F.hour("transaction_time")
    flagged = joined.where(~((F.col("open_hour") <= hour) & (hour < F.col("close_hour"))))
    return flagged.select(
        "transaction_id", "canonical_site_id", "transaction_time",
        hour.cast("int").alias("payment_hour"), "open_hour", "close_hour",
    )

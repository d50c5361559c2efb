"""Quality, pricing and routing checks over the conformed fact.

Each job takes ``(spark, folder)``.  Row-level inputs are reduced to their
distinct combinations (with counts) before any lookup, so the joins with
the tariff, scheme and route dimensions touch as few rows as possible and a
hot site or code is aggregated map-side before it moves.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.functions.money import to_money
from feedledger.operators import price_history
from feedledger.operators import pricing as p
from feedledger.operators import quality as q
from feedledger.operators import route_history
from feedledger.operators.dimensions import rate_lookup
from feedledger.operators.faults import delivery_faults
from feedledger.operators.marts import financial_summary, revenue_by_site
from feedledger.plans.ledger import Ledger
from feedledger.specs import CURRENT_FEEDS, EASYENTRY, MONEY, PARKTECH, VENDPARK

BARRIERLESS = "barrierless"


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return q.quality_report(Ledger(spark, folder).transactions(), q.current_rules())


def quality_report_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    return q.quality_report_by_provider(Ledger(spark, folder).transactions(), q.current_rules())


def before_after_easyentry(spark: SparkSession, folder: str) -> DataFrame:
    return q.before_after_easyentry(Ledger(spark, folder).easyentry_wide())


def legacy_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return q.quality_report(Ledger(spark, folder).legacy_transactions(), q.legacy_rules())


def residual_profile(spark: SparkSession, folder: str) -> DataFrame:
    return q.residual_profile(Ledger(spark, folder).transactions())


def residual_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return q.residual_outliers(Ledger(spark, folder).transactions())


def before_after_cleansing(spark: SparkSession, folder: str) -> DataFrame:
    return q.before_after(Ledger(spark, folder).vendpark_wide())


def vat_rate_check(spark: SparkSession, folder: str, expected=Decimal("20.00"),
                   tolerance=Decimal("0.05")) -> DataFrame:
    return q.vat_rate_check(financial_summary(Ledger(spark, folder).reported()), expected, tolerance)


def opening_hours_check(spark: SparkSession, folder: str) -> DataFrame:
    ledger = Ledger(spark, folder)
    return q.opening_hours_check(ledger.transactions(), ledger.sites)


def _measured(txns: DataFrame) -> DataFrame:
    return txns.where(F.col("canonical_site_id").isNotNull() & F.col("duration_minutes").isNotNull())


def rate_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Band and price for each distinct measured (site, duration)."""
    ledger = Ledger(spark, folder)
    stays = _measured(ledger.transactions()).select("canonical_site_id", "duration_minutes").distinct()
    rated = p.rate_stays(stays, ledger.tariffs)
    return rated.select("canonical_site_id", "duration_minutes", F.col("band").cast("int"),
                        F.col("price").cast("decimal(10,2)"))


def _stays_with_code(txns: DataFrame, providers) -> DataFrame:
    return _measured(txns).where(F.col("provider").isin(*providers)).select(
        "canonical_site_id", "duration_minutes", "discount_code").distinct()


def price_gross(spark: SparkSession, folder: str) -> DataFrame:
    ledger = Ledger(spark, folder)
    stays = _stays_with_code(ledger.transactions(), (PARKTECH, EASYENTRY))
    priced = p.price_gross(stays, ledger.tariffs, ledger.schemes)
    return priced.select("canonical_site_id", "duration_minutes", "discount_code", "gross_charge",
                         "discount_amount", "amount_paid", "vat_amount")


def price_net(spark: SparkSession, folder: str) -> DataFrame:
    ledger = Ledger(spark, folder)
    stays = _stays_with_code(ledger.transactions(), (VENDPARK,))
    priced = p.price_net(stays, ledger.tariffs, ledger.schemes)
    return priced.select("canonical_site_id", "duration_minutes", "discount_code", "net_charge",
                         "net_discount", "discounted_net", "vat_amount", "amount_paid")


def legacy_price(spark: SparkSession, folder: str) -> DataFrame:
    """Expected legacy charges per stay combination, against the feeds."""
    ledger = Ledger(spark, folder)
    keys = ["canonical_site_id", "duration_minutes", "discount_code", "vehicle_type"]
    counted = _measured(ledger.legacy_transactions()).groupBy(*keys, "charge_amount").agg(
        F.count(F.lit(1)).alias("_n"))
    priced = p.legacy_price(counted, ledger.tariffs, ledger.schemes)
    mismatch = F.col("charge_amount") != F.col("expected_charge")
    return priced.groupBy(*keys).agg(
        F.first("price").cast("decimal(10,2)").alias("price"),
        F.first("expected_code").alias("expected_code"),
        F.first("expected_charge").alias("expected_charge"),
        F.sum("_n").cast("long").alias("rows"),
        F.sum(F.when(mismatch, F.col("_n")).otherwise(F.lit(0))).cast("long").alias("mismatched"),
    ).select(*keys, "price", "expected_code", "expected_charge", "rows", "mismatched")


def route_payments(spark: SparkSession, folder: str) -> DataFrame:
    ledger = Ledger(spark, folder)
    combos = ledger.transactions().groupBy("provider", "payment_method", "card_scheme").agg(
        F.count(F.lit(1)).alias("rows"))
    routed = p.route_payments(combos, ledger.routes)
    return routed.select("provider", "payment_method", "card_scheme", "card_class",
                         F.col("route_psp").alias("psp"), F.col("route_acquirer").alias("acquirer"), "rows")


def routing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose processor or acquirer breaks the provider's routing."""
    ledger = Ledger(spark, folder)
    combos = ledger.transactions().groupBy("provider", "payment_method", "card_scheme", "psp", "acquirer").agg(
        F.count(F.lit(1)).alias("_n"))
    routed = p.route_payments(combos, ledger.routes)
    ok = F.coalesce((F.col("psp") == F.col("route_psp")) & (F.col("acquirer") == F.col("route_acquirer")),
                    F.lit(False))
    return routed.groupBy("provider", "card_class").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum(F.when(ok, F.lit(0)).otherwise(F.col("_n"))).cast("long").alias("mismatched"),
    )


def routing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which processor and acquirer each provider used, and from when to when."""
    ledger = Ledger(spark, folder)
    routed = route_history.routed_days(ledger.transactions(), F.col("transaction_time")).unionByName(
        route_history.routed_days(ledger.legacy_transactions(), F.col("entry_timestamp")))
    return route_history.routing_history(
        routed.groupBy("provider", "card_class", "day", "psp", "acquirer").agg(F.sum("seen").alias("seen")), ledger.routes)


def estimate_prepay_duration(spark: SparkSession, folder: str) -> DataFrame:
    ledger = Ledger(spark, folder)
    pairs = ledger.transactions().where(F.col("site_type") == BARRIERLESS).groupBy(
        "canonical_site_id", "gross_charge").agg(F.count(F.lit(1)).alias("rows"))
    banded = p.prepay_band(pairs, ledger.tariffs)
    return banded.select("canonical_site_id", "gross_charge", F.col("band").cast("int"),
                         p.typical_minutes(F.col("band")).alias("estimated_minutes"), "rows")


def tariff_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Measured stays' gross charge against the site tariff."""
    ledger = Ledger(spark, folder)
    rows = _measured(ledger.transactions()).where(
        (F.col("site_type") != BARRIERLESS) & F.col("gross_charge").isNotNull())
    counted = rows.groupBy("provider", "canonical_site_id", "duration_minutes", "gross_charge").agg(
        F.count(F.lit(1)).alias("_n"))
    rated = rate_lookup(counted, ledger.tariffs, "canonical_site_id", "duration_minutes")
    diff = F.col("gross_charge") - F.col("price")
    return rated.groupBy("provider", "canonical_site_id").agg(
        F.sum("_n").cast("long").alias("rows_checked"),
        F.sum(F.when(F.col("gross_charge") != F.col("price"), F.col("_n")).otherwise(F.lit(0)))
        .cast("long").alias("rows_mismatched"),
        F.sum(diff * F.col("_n")).cast(MONEY).alias("gross_difference"),
    )


def tariff_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which price each site charged per tariff band, and from when to when."""
    ledger = Ledger(spark, folder)
    return price_history.tariff_history(ledger.transactions(), ledger.tariffs)


def delivery_fault_report(spark: SparkSession, folder: str) -> DataFrame:
    """Known faults of every delivered file, to take up with the provider that sent it."""
    ledger = Ledger(spark, folder)
    return reduce(DataFrame.union, (delivery_faults(ledger.table(spec.table), ledger.sites, spec) for spec in CURRENT_FEEDS))


def reprice_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Re-price every measured stay and compare with what was paid.

    ParkTech and EasyEntry are billed gross; VendPark net, and for VendPark
    the feed's own paid text is the actual amount (the fact recomputes it).
    """
    ledger = Ledger(spark, folder)
    gross_rows = ledger.parktech().unionByName(ledger.easyentry()).select(
        "provider", "canonical_site_id", "site_type", "duration_minutes", "discount_code",
        F.col("amount_paid").alias("actual"))
    net_rows = ledger.vendpark_wide().select(
        "provider", "canonical_site_id", F.col("_site_type").alias("site_type"), "duration_minutes",
        "discount_code", to_money(F.col("_raw_amount_paid")).alias("actual"))

    def checked(rows, pricer):
        eligible = _measured(rows).where((F.col("site_type") != BARRIERLESS) & F.col("actual").isNotNull())
        counted = eligible.groupBy("provider", "canonical_site_id", "duration_minutes", "discount_code",
                                   "actual").agg(F.count(F.lit(1)).alias("_n"))
        priced = pricer(counted, ledger.tariffs, ledger.schemes)
        return priced.select("provider", "canonical_site_id", "actual", "_n",
                             F.col("amount_paid").alias("expected"))

    both = checked(gross_rows, p.price_gross).unionByName(checked(net_rows, p.price_net))
    diff = F.col("actual") - F.col("expected")
    return both.groupBy("provider", "canonical_site_id").agg(
        F.sum("_n").cast("long").alias("rows_checked"),
        F.sum(F.when(F.col("actual") != F.col("expected"), F.col("_n")).otherwise(F.lit(0)))
        .cast("long").alias("rows_mismatched"),
        F.sum(diff * F.col("_n")).cast(MONEY).alias("paid_difference"),
    )


def reconcile_marts_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider, fact totals against the daily site mart's totals."""
    ledger = Ledger(spark, folder)
    reported = ledger.reported()
    measures = (("transaction_count", "transaction_id", "transaction_count"),
                ("gross", "gross_charge", "total_gross_charge"),
                ("vat", "vat_amount", "total_vat"),
                ("paid", "amount_paid", "total_amount_paid"))
    dtype = "decimal(20,2)"
    fact = reported.groupBy("provider").agg(
        *[(F.count(src) if name == "transaction_count" else F.sum(src)).cast(dtype).alias(name)
          for name, src, _ in measures])
    mart = revenue_by_site(reported).groupBy("provider").agg(
        *[F.sum(col).cast(dtype).alias(name) for name, _, col in measures])
    f = fact.select("provider", F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(name).alias("fact_value")) for name, _, _ in measures])))
    mm = mart.select(F.col("provider").alias("_m_provider"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("_m_measure"), F.col(name).alias("mart_value")) for name, _, _ in measures])))
    joined = f.join(mm, (f["provider"].eqNullSafe(mm["_m_provider"])) & (f["measure"] == mm["_m_measure"]), "left")
    return joined.select("provider", "measure", "fact_value", "mart_value",
                         (F.col("mart_value") - F.col("fact_value")).cast(dtype).alias("difference"))

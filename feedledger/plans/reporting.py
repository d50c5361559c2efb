"""Reporting jobs: each takes ``(spark, folder)`` and returns its table.

The folder holds the delivered feeds and reference tables.  Each job builds
the conformed fact lazily and aggregates it, so a whole job is one Spark
plan that Catalyst optimises end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedledger.functions.times import month_label, utc_date
from feedledger.operators import marts as m
from feedledger.operators import anomalies, occupancy, summaries, visits
from feedledger.plans.ledger import Ledger
from feedledger.session import run_dir
from feedledger.specs import CURRENT_FEEDS, MONEY

# Period label the published site summary carries (one reporting month).
DEFAULT_PERIOD_LABEL = "2026-03"
# Months the period comparison contrasts by default.
DEFAULT_BASE_MONTH = "2026-02"
DEFAULT_OTHER_MONTH = "2026-03"
# The past moment (UTC) whose figures restated months are compared with.
DEFAULT_AS_OF = "2026-03-02 00:00:00"


# Current marts ------------------------------------------------------------

def revenue_by_site(spark: SparkSession, folder: str) -> DataFrame:
    return m.revenue_by_site(Ledger(spark, folder).reported())


def revenue_by_acquirer(spark: SparkSession, folder: str) -> DataFrame:
    return m.revenue_by_acquirer(Ledger(spark, folder).reported())


def payment_method_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return m.payment_method_breakdown(Ledger(spark, folder).reported())


def discount_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return m.discount_analysis(Ledger(spark, folder).reported())


def financial_summary(spark: SparkSession, folder: str) -> DataFrame:
    return m.financial_summary(Ledger(spark, folder).reported())


def daily_site_stats(spark: SparkSession, folder: str) -> DataFrame:
    return m.daily_site_stats(Ledger(spark, folder).reported())


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return m.monthly_summary(Ledger(spark, folder).reported())


def labelled_period_summary(spark: SparkSession, folder: str, label: str = DEFAULT_PERIOD_LABEL) -> DataFrame:
    return m.labelled_period_summary(Ledger(spark, folder).reported(), label)


def daily_peak_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """The most vehicles parked at once per site and day, against the site's capacity."""
    return occupancy.daily_peak_occupancy(Ledger(spark, folder).transactions())


def settlement_by_acquirer(spark: SparkSession, folder: str) -> DataFrame:
    return m.settlement_by_acquirer(revenue_by_acquirer(spark, folder))


def overall_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return m.overall_payment_mix(payment_method_breakdown(spark, folder))


def provider_totals(spark: SparkSession, folder: str) -> DataFrame:
    return m.provider_totals(Ledger(spark, folder).transactions())


def add_reporting_columns(spark: SparkSession, folder: str) -> DataFrame:
    return Ledger(spark, folder).reported().select(
        "transaction_id", "provider", "transaction_date", "effective_duration", "discount_label")


def top_sites_by_gross(spark: SparkSession, folder: str) -> DataFrame:
    return m.top_by_month(monthly_summary(spark, folder), "total_gross_charge",
                          keep=("site_name", "total_gross_charge", "total_transactions"))


def discount_report_view(spark: SparkSession, folder: str) -> DataFrame:
    """The discount mart as displayed: ranked by use (a global sort of a
    mart with one row per scheme)."""
    mart = discount_analysis(spark, folder)
    w = Window.orderBy(F.col("transaction_count").desc(), F.col("discount_label").asc(),
                       F.col("product_id").asc_nulls_last())
    return mart.select(
        F.row_number().over(w).cast("int").alias("rank"), "discount_label", "product_id",
        "transaction_count", "total_discount_gross", "gross_revenue_collected", "discount_pct_of_gross",
    )


def _displayed(mart: DataFrame, order: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """A mart's ``columns`` with their place in ``order``, NULL last.

    The place comes from one global sort, of a mart that is far smaller than the fact.
    """
    place = F.row_number().over(Window.orderBy(*(F.col(c).asc_nulls_last() for c in order)))
    return mart.select(place.cast("int").alias("position"), *columns)


def financial_report_view(spark: SparkSession, folder: str) -> DataFrame:
    """The financial mart as displayed: gross against net per provider and processor."""
    return _displayed(financial_summary(spark, folder), ("provider", "psp"), (
        "provider", "psp", "transaction_count", "total_gross_charge", "total_net_charge", "total_discount_gross",
        "total_vat_collected", "total_net_paid", "total_gross_paid", "effective_vat_rate_pct"))


def monthly_report_view(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly mart as displayed: each site's months one below the other."""
    return _displayed(monthly_summary(spark, folder), ("canonical_site_id", "month_label", "provider"), (
        "month_label", "canonical_site_id", "site_name", "site_type", "total_transactions", "total_gross_charge",
        "total_discounts", "total_vat", "total_net_paid", "avg_daily_revenue", "peak_daily_revenue", "cash_pct",
        "amex_pct", "discounted_pct", "vrm_capture_pct"))


def site_revenue_history(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per site over both feed generations, with the change
    from the calendar month before (NULL where either month's is unknown)."""
    ledger = Ledger(spark, folder)

    def payments(txns: DataFrame, time: str, paid: str) -> DataFrame:
        return txns.select(month_label(utc_date(F.col(time))).alias("month_label"), "canonical_site_id",
                           "site_name", "transaction_id", F.col(paid).alias("_paid"))

    both = payments(ledger.legacy_transactions(), "entry_timestamp", "charge_amount").union(
        payments(ledger.transactions(), "transaction_time", "amount_paid"))
    monthly = both.groupBy("month_label", "canonical_site_id").agg(
        F.max("site_name").alias("site_name"), F.count("transaction_id").alias("transactions"),
        F.sum("_paid").cast(MONEY).alias("revenue"))
    months = Window.partitionBy("canonical_site_id").orderBy("month_label")
    month_before = month_label(F.add_months(F.to_date(F.concat("month_label", F.lit("-01"))), -1))
    change = F.when(F.lag("month_label").over(months) == month_before, F.col("revenue") - F.lag("revenue").over(months))
    return monthly.withColumn("revenue_change", change.cast(MONEY)).select(
        "month_label", "canonical_site_id", "site_name", "transactions", "revenue", "revenue_change")


def restated_months(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Takings of each site's closed months as known at ``as_of`` and as known now.

    The fact is conformed twice, since a stay that arrives later can take the
    place of one that was counted before.
    """
    now = Ledger(spark, folder)
    moment = F.lit(as_of).cast("timestamp")
    then = Ledger(spark, folder, dimensions=now, tables={
        spec.table: now.table(spec.table).where(F.col("_ingested_at") <= moment) for spec in CURRENT_FEEDS})

    def payments(ledger: Ledger, known: str) -> DataFrame:
        return ledger.transactions().select(
            month_label(utc_date(F.col("transaction_time"))).alias("month_label"), "canonical_site_id",
            "transaction_id", "amount_paid", F.lit(known).alias("_known"))

    both = payments(then, "then").union(payments(now, "now")).where(F.col("month_label") < month_label(utc_date(moment)))
    monthly = both.groupBy("month_label", "canonical_site_id").agg(
        *(F.count(F.when(F.col("_known") == k, F.col("transaction_id"))).alias(f"transactions_{k}") for k in ("then", "now")),
        *(F.sum(F.when(F.col("_known") == k, F.col("amount_paid"))).cast(MONEY).alias(f"paid_{k}") for k in ("then", "now")))
    change = F.coalesce("paid_now", F.lit(0)) - F.coalesce("paid_then", F.lit(0))
    return monthly.withColumn("paid_change", change.cast(MONEY))


def compare_periods(spark: SparkSession, folder: str, base: str = DEFAULT_BASE_MONTH,
                    other: str = DEFAULT_OTHER_MONTH) -> DataFrame:
    return m.compare_periods(monthly_summary(spark, folder), base, other)


def date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    dates = utc_date(F.col("transaction_time"))
    return Ledger(spark, folder).transactions().agg(
        F.count(F.lit(1)).alias("rows"), F.min(dates).alias("earliest"), F.max(dates).alias("latest"))


def _grouping_counts(txns: DataFrame, groupings: dict[str, tuple[str, ...]], columns: tuple[str, ...]) -> DataFrame:
    """Row counts for several groupings in one scan (GROUPING SETS).

    ``grouping_id`` tells the sets apart, so a NULL value inside a grouping
    stays distinguishable from a column outside it.
    """
    sets = [[F.col(c) for c in cols] for cols in groupings.values()]
    counted = txns.groupingSets(sets, *columns).agg(
        F.grouping_id(*columns).alias("_gid"), F.count(F.lit(1)).alias("rows"))
    name = F.lit(None).cast("string")
    for gname, cols in groupings.items():
        gid = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in cols)
        name = F.when(F.col("_gid") == gid, F.lit(gname)).otherwise(name)
    return counted.select(name.alias("grouping_name"), *columns, F.col("rows").cast("long"))


CATEGORY_GROUPINGS = {
    "site_type": ("site_type",),
    "site_type_payment_type": ("site_type", "payment_type"),
    "provider": ("provider",),
    "acquirer": ("acquirer",),
}


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _grouping_counts(Ledger(spark, folder).transactions(), CATEGORY_GROUPINGS,
                            ("site_type", "payment_type", "provider", "acquirer"))


# Legacy marts -------------------------------------------------------------

def legacy_revenue_by_site(spark: SparkSession, folder: str) -> DataFrame:
    return m.legacy_revenue_by_site(Ledger(spark, folder).legacy_reported())


def legacy_revenue_by_acquirer(spark: SparkSession, folder: str) -> DataFrame:
    return m.legacy_revenue_by_acquirer(Ledger(spark, folder).legacy_reported())


def legacy_payment_method_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return m.legacy_payment_method_breakdown(Ledger(spark, folder).legacy_reported())


def legacy_discount_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return m.legacy_discount_analysis(Ledger(spark, folder).legacy_reported())


def legacy_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return m.legacy_monthly_summary(Ledger(spark, folder).legacy_reported())


def legacy_settlement_by_acquirer(spark: SparkSession, folder: str) -> DataFrame:
    return m.legacy_settlement_by_acquirer(legacy_revenue_by_acquirer(spark, folder))


def legacy_overall_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return m.legacy_overall_payment_mix(legacy_payment_method_breakdown(spark, folder))


def legacy_top_sites(spark: SparkSession, folder: str) -> DataFrame:
    return m.top_by_month(legacy_monthly_summary(spark, folder), "total_revenue",
                          keep=("site_name", "total_revenue", "total_transactions"))


def legacy_date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    dates = utc_date(F.col("entry_timestamp"))
    return Ledger(spark, folder).legacy_transactions().agg(
        F.count(F.lit(1)).alias("rows"), F.min(dates).alias("earliest"), F.max(dates).alias("latest"))


LEGACY_CATEGORY_GROUPINGS = {
    "provider": ("provider",),
    "acquirer": ("acquirer",),
    "vehicle_type": ("vehicle_type",),
}


def legacy_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _grouping_counts(Ledger(spark, folder).legacy_transactions(), LEGACY_CATEGORY_GROUPINGS,
                            ("provider", "acquirer", "vehicle_type"))


def _stored_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The daily summaries, written to the shared folder and read back from there."""
    path = run_dir(spark, "daily-summaries")
    daily = summaries.daily_summaries(Ledger(spark, folder).transactions())
    daily.write.parquet(path)
    return spark.read.schema(daily.schema).parquet(path)


def plates_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Different vehicles per site in the 1, 7 and 28 days up to each date."""
    return summaries.rolling_vehicles(_stored_summaries(spark, folder))


def stay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Typical and longest stays per site, by month and overall."""
    return summaries.stay_percentiles(_stored_summaries(spark, folder))


def revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a site took far more or less than usual on that weekday."""
    return anomalies.revenue_anomalies(Ledger(spark, folder).transactions())


def repeat_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of vehicles that left and soon returned, against the price of one stay."""
    ledger = Ledger(spark, folder)
    return visits.repeat_visits(ledger.transactions(), ledger.tariffs)


def conflicting_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Plates recorded in two car parks at once: misread, cloned or billed twice."""
    return visits.conflicting_stays(Ledger(spark, folder).transactions())


def approx_unique_plates_by_site(spark: SparkSession, folder: str, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct plates per site and payment month (HyperLogLog++).

    The sketch merges partial states across partitions, so no task ever
    holds a group's plates; 1% relative standard error keeps estimates well
    inside 5% of the exact count.
    """
    txns = Ledger(spark, folder).transactions()
    return txns.groupBy(
        month_label(utc_date(F.col("transaction_time"))).alias("month_label"), "canonical_site_id",
    ).agg(
        F.approx_count_distinct("vrm", relative_error).cast("double").alias("approx_unique_vrms"),
        F.count(F.lit(1)).alias("exact_rows"),
    )

"""Reporting marts over the transaction fact.

Conventions shared by every mart:

* ``n`` counts non-NULL ``transaction_id``; other counts count rows.
* Sums and means skip NULL money and are NULL when nothing remains.
* Money rounds half away from zero to 2 places, durations and percentages
  to 1, each from exact sums (see :func:`feedledger.functions.money.ratio`).
* NULL key values form their own groups.

Marts are not sorted; a report view orders them when they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedledger.functions.money import cents, mean_money, ratio
from feedledger.functions.times import month_label, utc_date
from feedledger.specs import MONEY, ONE_PLACE

NO_DISCOUNT = "NO_DISCOUNT"
CASH = "CASH"
AMEX = "AMEX"


def _money_sum(column: str) -> Column:
    return F.sum(column).cast(MONEY)


def _n() -> Column:
    return F.count("transaction_id")


def _filled(column: str) -> Column:
    c = F.col(column)
    return c.isNotNull() & (c != "")


def discount_label(code: Column, blank_is_none: bool = True) -> Column:
    """The discount code, or NO_DISCOUNT when there is none.

    Current feeds treat an empty code as none; the legacy reports only NULL.
    """
    none = code.isNull() | (code == "") if blank_is_none else code.isNull()
    return F.when(none, F.lit(NO_DISCOUNT)).otherwise(code)


def add_reporting_columns(txns: DataFrame) -> DataFrame:
    """transaction_date (UTC date of payment), effective_duration (measured,
    else paid) and discount_label."""
    return txns.withColumns({
        "transaction_date": utc_date(F.col("transaction_time")),
        "effective_duration": F.coalesce("duration_minutes", "paid_duration_minutes").cast("int"),
        "discount_label": discount_label(F.col("discount_code")),
    })


def add_legacy_reporting_columns(txns: DataFrame) -> DataFrame:
    """Legacy reports date a stay by its entry and label only NULL codes."""
    return txns.withColumns({
        "transaction_date": utc_date(F.col("entry_timestamp")),
        "discount_label": discount_label(F.col("discount_code"), blank_is_none=False),
    })


def _occupancy(n: Column, capacity: Column) -> Column:
    return ratio(n * 100, capacity, 1, ONE_PLACE)


def _pct(part: Column, whole: Column) -> Column:
    return ratio(part * 100, whole, 1, ONE_PLACE)


# --------------------------------------------------------------------------
# Current marts
# --------------------------------------------------------------------------

SITE_DAY_KEYS = ("transaction_date", "canonical_site_id", "site_name", "city", "capacity",
                 "site_type", "provider")


def revenue_by_site(reported: DataFrame) -> DataFrame:
    """Daily revenue, discounts, VAT, payment mix and turnover per site.

    ``occupancy_rate_pct`` is daily turnover (100 n / capacity) and may
    exceed 100.
    """
    agg = reported.groupBy(*SITE_DAY_KEYS).agg(
        _n().alias("transaction_count"),
        _money_sum("gross_charge").alias("total_gross_charge"),
        _money_sum("discount_amount").alias("total_discounts"),
        _money_sum("discounted_gross").alias("total_discounted_gross"),
        _money_sum("vat_amount").alias("total_vat"),
        _money_sum("net_amount_paid").alias("total_net_paid"),
        _money_sum("amount_paid").alias("total_amount_paid"),
        F.sum("gross_charge").alias("_gross_sum"),
        F.count("gross_charge").alias("_gross_n"),
        F.sum("effective_duration").alias("_dur_sum"),
        F.count("effective_duration").alias("_dur_n"),
        F.count_if(F.col("amount_paid") == 0).alias("free_transactions"),
        F.count_if(_filled("discount_code")).alias("discounted_transactions"),
        F.count_if(F.col("payment_method") == CASH).alias("cash_transactions"),
        F.count_distinct("vrm").alias("unique_vrms"),
    )
    return agg.select(
        *SITE_DAY_KEYS, "transaction_count", "total_gross_charge", "total_discounts",
        "total_discounted_gross", "total_vat", "total_net_paid", "total_amount_paid",
        mean_money(F.col("_gross_sum"), F.col("_gross_n")).alias("avg_gross_charge"),
        ratio(F.col("_dur_sum"), F.col("_dur_n"), 1, ONE_PLACE).alias("avg_duration_minutes"),
        "free_transactions", "discounted_transactions", "cash_transactions", "unique_vrms",
        _occupancy(F.col("transaction_count"), F.col("capacity")).alias("occupancy_rate_pct"),
    )


def revenue_by_acquirer(reported: DataFrame) -> DataFrame:
    """Daily settlement per processor and acquirer; cash appears as N/A."""
    agg = reported.groupBy("transaction_date", "psp", "acquirer").agg(
        _n().alias("transaction_count"),
        _money_sum("gross_charge").alias("total_gross_charge"),
        _money_sum("vat_amount").alias("total_vat"),
        _money_sum("net_amount_paid").alias("total_net_paid"),
        _money_sum("amount_paid").alias("total_amount_paid"),
        F.sum("amount_paid").alias("_paid_sum"),
        F.count("amount_paid").alias("_paid_n"),
        F.count_distinct("canonical_site_id").alias("sites_count"),
    )
    return agg.select(
        "transaction_date", "psp", "acquirer", "transaction_count", "total_gross_charge",
        "total_vat", "total_net_paid", "total_amount_paid",
        mean_money(F.col("_paid_sum"), F.col("_paid_n")).alias("avg_amount_paid"),
        "sites_count",
    )


def share_of_site(agg: DataFrame, count_col: str = "transaction_count") -> Column:
    """Each row's share of its site's count, to 1 place; NULL for no site.

    A window over the (already aggregated) rows, so the fact is not scanned
    again for the site totals.
    """
    site_total = F.sum(count_col).over(Window.partitionBy("canonical_site_id"))
    return F.when(F.col("canonical_site_id").isNotNull(), _pct(F.col(count_col), site_total))


def payment_method_breakdown(reported: DataFrame) -> DataFrame:
    """Count, revenue and share of each payment method per site."""
    agg = reported.groupBy("canonical_site_id", "site_name", "site_type", "provider", "payment_method").agg(
        _n().alias("transaction_count"),
        _money_sum("amount_paid").alias("total_amount_paid"),
        _money_sum("net_amount_paid").alias("total_net_paid"),
        F.sum("amount_paid").alias("_paid_sum"),
        F.count("amount_paid").alias("_paid_n"),
    )
    return agg.select(
        "canonical_site_id", "site_name", "site_type", "provider", "payment_method",
        "transaction_count", "total_amount_paid", "total_net_paid",
        mean_money(F.col("_paid_sum"), F.col("_paid_n")).alias("avg_amount_paid"),
        share_of_site(agg).alias("pct_of_site_transactions"),
    )


def discount_analysis(reported: DataFrame) -> DataFrame:
    """Cost and revenue per discount scheme, undiscounted payments included."""
    agg = reported.groupBy("discount_label", "product_id").agg(
        _n().alias("transaction_count"),
        _money_sum("gross_charge").alias("gross_value_before_discount"),
        _money_sum("discount_amount").alias("total_discount_gross"),
        _money_sum("discounted_gross").alias("total_discounted_gross"),
        _money_sum("vat_amount").alias("vat_collected"),
        _money_sum("net_amount_paid").alias("net_revenue_collected"),
        _money_sum("amount_paid").alias("gross_revenue_collected"),
        F.sum("amount_paid").alias("_paid_sum"),
        F.count("amount_paid").alias("_paid_n"),
        F.count_distinct("canonical_site_id").alias("sites_used_at"),
    )
    return agg.select(
        "discount_label", "product_id", "transaction_count", "gross_value_before_discount",
        "total_discount_gross", "total_discounted_gross", "vat_collected",
        "net_revenue_collected", "gross_revenue_collected",
        mean_money(F.col("_paid_sum"), F.col("_paid_n")).alias("avg_amount_paid"),
        "sites_used_at",
        _pct(cents(F.col("total_discount_gross")), cents(F.col("gross_value_before_discount")))
        .alias("discount_pct_of_gross"),
    )


def financial_summary(reported: DataFrame) -> DataFrame:
    """Gross, net, VAT and effective VAT rate per provider and processor."""
    agg = reported.groupBy("provider", "psp").agg(
        _n().alias("transaction_count"),
        _money_sum("gross_charge").alias("total_gross_charge"),
        _money_sum("net_charge").alias("total_net_charge"),
        _money_sum("discount_amount").alias("total_discount_gross"),
        _money_sum("discounted_gross").alias("total_discounted_gross"),
        _money_sum("vat_amount").alias("total_vat_collected"),
        _money_sum("net_amount_paid").alias("total_net_paid"),
        _money_sum("amount_paid").alias("total_gross_paid"),
    )
    return agg.withColumn(
        "effective_vat_rate_pct",
        ratio(cents(F.col("total_vat_collected")) * 100, cents(F.col("total_net_paid")), 2, "decimal(8,2)"),
    )


def _daily_rollup(daily: DataFrame, keys, revenue: str = "_day_revenue", count: str = "_day_n") -> DataFrame:
    """Peak and mean daily revenue and counts from one row per key and day."""
    return daily.groupBy(*keys).agg(
        F.max(revenue).cast(MONEY).alias("peak_daily_revenue"),
        F.max(count).alias("peak_daily_transactions"),
        mean_money(F.sum(revenue), F.count(revenue)).alias("avg_daily_revenue"),
        ratio(F.sum(count), F.count(F.lit(1)), 1, ONE_PLACE).alias("avg_daily_transactions"),
    )


def daily_site_stats(reported: DataFrame, revenue: str = "amount_paid") -> DataFrame:
    """Peak and average daily revenue and transaction counts per site.

    Two aggregation levels: per site and day, then per site.  Days without
    rows are not averaged in; the two peaks may fall on different days.
    """
    daily = reported.groupBy("canonical_site_id", "transaction_date").agg(
        F.sum(revenue).alias("_day_revenue"), _n().alias("_day_n"),
    )
    return _daily_rollup(daily, ["canonical_site_id"])


DAILY_STATS = ("peak_daily_revenue", "peak_daily_transactions", "avg_daily_revenue", "avg_daily_transactions")


def _with_daily_stats(daily: DataFrame, revenue: str) -> DataFrame:
    """Rows of a site, month and day with the peaks and means of that site's days in the month.

    A day may be spread over several rows (a site with two providers), so each
    of them carries the whole day and one stands for it in the means.  Rows
    without a site get NULL.  All sums come from ``daily`` itself, which holds
    far fewer rows than the fact.
    """
    site = Window.partitionBy("month_label", "canonical_site_id")
    day = Window.partitionBy("month_label", "canonical_site_id", "transaction_date")
    one_of_day = F.row_number().over(day.orderBy("provider")) == 1
    days = daily.repartition("month_label", "canonical_site_id").withColumns({
        "_day_revenue": F.when(one_of_day, F.sum(revenue).over(day)), "_day_n": F.when(one_of_day, F.sum("_n").over(day)),
    }).withColumns({
        "_peak": F.max("_day_revenue").over(site), "_peak_n": F.max("_day_n").over(site),
        "_sum": F.sum("_day_revenue").over(site), "_sum_days": F.count("_day_revenue").over(site),
        "_sum_n": F.sum("_day_n").over(site), "_days": F.count("_day_n").over(site),
    })
    stats = (F.col("_peak").cast(MONEY), F.col("_peak_n"), mean_money(F.col("_sum"), F.col("_sum_days")),
             ratio(F.col("_sum_n"), F.col("_days"), 1, ONE_PLACE))
    known = F.col("canonical_site_id").isNotNull()
    return days.select(*daily.columns, *(F.when(known, stat).alias(name) for name, stat in zip(DAILY_STATS, stats, strict=True)))


MONTHLY_KEYS = ("canonical_site_id", "site_name", "city", "capacity", "site_type", "provider")


def period_summary(reported: DataFrame, label: str | None = None) -> DataFrame:
    """One row per site (and payment month): totals, mix, plate capture and
    daily statistics.

    Without ``label`` rows group by payment month, ``month_label`` =
    'YYYY-MM'.  With a label every row counts under that label, whatever
    its payment month, and daily statistics span all dates.

    The fact is read once and aggregated by day; totals and daily statistics
    both come from those days.
    """
    month = F.lit(label) if label is not None else month_label(F.col("transaction_date"))
    keyed = reported.withColumn("month_label", month)
    keys = ["month_label", *MONTHLY_KEYS]
    daily = keyed.groupBy(*keys, "transaction_date").agg(
        _n().alias("_n"),
        F.sum("gross_charge").alias("_gross"), F.count("gross_charge").alias("_gross_n"),
        F.sum("discount_amount").alias("_discount"),
        F.sum("vat_amount").alias("_vat"),
        F.sum("net_amount_paid").alias("_net_paid"),
        F.sum("amount_paid").alias("_paid"),
        F.sum("effective_duration").alias("_dur"), F.count("effective_duration").alias("_dur_n"),
        F.count_if(F.col("payment_method") == CASH).alias("_cash"),
        F.count_if(F.col("acquirer") == AMEX).alias("_amex"),
        F.count_if(_filled("discount_code")).alias("_discounted"),
        F.count_if(_filled("vrm")).alias("_vrm"),
    )
    totals = _with_daily_stats(daily, "_paid").groupBy(*keys).agg(
        F.sum("_n").alias("total_transactions"),
        F.sum("_gross").cast(MONEY).alias("total_gross_charge"),
        F.sum("_discount").cast(MONEY).alias("total_discounts"),
        F.sum("_vat").cast(MONEY).alias("total_vat"),
        F.sum("_net_paid").cast(MONEY).alias("total_net_paid"),
        F.sum("_paid").cast(MONEY).alias("total_amount_paid"),
        mean_money(F.sum("_gross"), F.sum("_gross_n")).alias("avg_gross_charge"),
        ratio(F.sum("_dur"), F.sum("_dur_n"), 1, ONE_PLACE).alias("avg_duration_minutes"),
        F.sum("_cash").alias("_cash"), F.sum("_amex").alias("_amex"),
        F.sum("_discounted").alias("_discounted"), F.sum("_vrm").alias("_vrm"),
        F.count("transaction_date").alias("active_days"),
        *(F.max(stat).alias(stat) for stat in DAILY_STATS),
    )
    n = F.col("total_transactions")
    return totals.select(
        "month_label", *MONTHLY_KEYS, "total_transactions", "total_gross_charge", "total_discounts",
        "total_vat", "total_net_paid", "total_amount_paid", "avg_gross_charge", "avg_duration_minutes",
        _pct(F.col("_cash"), n).alias("cash_pct"),
        _pct(F.col("_amex"), n).alias("amex_pct"),
        _pct(F.col("_discounted"), n).alias("discounted_pct"),
        _pct(F.col("_vrm"), n).alias("vrm_capture_pct"),
        "active_days", *DAILY_STATS,
    )


def monthly_summary(reported: DataFrame) -> DataFrame:
    return period_summary(reported)


def labelled_period_summary(reported: DataFrame, label: str) -> DataFrame:
    return period_summary(reported, label)


def settlement_by_acquirer(by_acquirer: DataFrame) -> DataFrame:
    """Monthly settlement per acquirer and processor from the daily mart."""
    return by_acquirer.groupBy(
        month_label(F.col("transaction_date")).alias("month_label"), "acquirer", "psp",
    ).agg(
        _money_sum("total_gross_charge").alias("monthly_gross"),
        _money_sum("total_vat").alias("monthly_vat"),
        _money_sum("total_net_paid").alias("monthly_net"),
        _money_sum("total_amount_paid").alias("monthly_gross_paid"),
        F.sum("transaction_count").cast("long").alias("monthly_transactions"),
    )


def overall_payment_mix(breakdown: DataFrame) -> DataFrame:
    """Estate-wide totals per payment method from the per-site breakdown."""
    return breakdown.groupBy("payment_method").agg(
        F.sum("transaction_count").cast("long").alias("total_transactions"),
        _money_sum("total_amount_paid").alias("total_gross_paid"),
        _money_sum("total_net_paid").alias("total_net_paid"),
    )


def provider_totals(txns: DataFrame) -> DataFrame:
    """Gross, discount, VAT, net and paid totals per provider."""
    return txns.groupBy("provider").agg(
        _money_sum("gross_charge").alias("total_gross"),
        _money_sum("discount_amount").alias("total_discounts"),
        _money_sum("vat_amount").alias("total_vat"),
        _money_sum("net_amount_paid").alias("total_net_paid"),
        _money_sum("amount_paid").alias("total_paid"),
    )


def top_by_month(summary: DataFrame, measure: str, k: int = 5, keep=("site_name",)) -> DataFrame:
    """The ``k`` sites with the largest ``measure`` in each month.

    Ties go to the smaller site id.  ``row_number() <= k`` lets the planner
    keep only k rows per month on each side of the shuffle.
    """
    eligible = summary.where(F.col("canonical_site_id").isNotNull() & F.col(measure).isNotNull())
    w = Window.partitionBy("month_label").orderBy(F.col(measure).desc(), F.col("canonical_site_id").asc())
    ranked = eligible.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("month_label", F.col("rank").cast("int"), "canonical_site_id", *keep)


def compare_periods(monthly: DataFrame, base: str, other: str) -> DataFrame:
    """Each site's gross and net in two months, for sites present in both.

    Both months are picked out of one pass over the summary.
    """
    def rows_of(label: str) -> Column:
        row = F.struct("site_name", F.col("total_gross_charge").alias("gross"), F.col("total_net_paid").alias("net"))
        return F.collect_list(F.when(F.col("month_label") == label, row))

    sides = monthly.where(F.col("month_label").isin(base, other) & F.col("canonical_site_id").isNotNull()).groupBy(
        "canonical_site_id").agg(rows_of(base).alias("base"), rows_of(other).alias("other"))
    pairs = sides.withColumn("base", F.explode("base")).withColumn("other", F.explode("other"))
    return pairs.select(
        "canonical_site_id", "other.site_name", F.col("base.gross").alias("base_gross"), F.col("other.gross").alias("other_gross"),
        (F.col("other.gross") - F.col("base.gross")).cast(MONEY).alias("gross_change"),
        F.col("base.net").alias("base_net"), F.col("other.net").alias("other_net"),
    )


# --------------------------------------------------------------------------
# Legacy marts (single charge, dated by entry)
# --------------------------------------------------------------------------

LEGACY_SITE_DAY_KEYS = ("transaction_date", "canonical_site_id", "site_name", "city", "capacity", "provider")


def legacy_revenue_by_site(reported: DataFrame) -> DataFrame:
    agg = reported.groupBy(*LEGACY_SITE_DAY_KEYS).agg(
        _n().alias("transaction_count"),
        _money_sum("charge_amount").alias("total_revenue"),
        F.sum("charge_amount").alias("_c_sum"), F.count("charge_amount").alias("_c_n"),
        F.sum("duration_minutes").alias("_d_sum"), F.count("duration_minutes").alias("_d_n"),
        F.count_if(F.col("charge_amount") == 0).alias("free_transactions"),
        F.count_if(F.col("discount_code").isNotNull()).alias("discounted_transactions"),
        F.count_if(F.col("payment_method") == CASH).alias("cash_transactions"),
    )
    return agg.select(
        *LEGACY_SITE_DAY_KEYS, "transaction_count", "total_revenue",
        mean_money(F.col("_c_sum"), F.col("_c_n")).alias("avg_charge"),
        ratio(F.col("_d_sum"), F.col("_d_n"), 1, ONE_PLACE).alias("avg_duration_minutes"),
        "free_transactions", "discounted_transactions", "cash_transactions",
        _occupancy(F.col("transaction_count"), F.col("capacity")).alias("occupancy_rate_pct"),
    )


def legacy_revenue_by_acquirer(reported: DataFrame) -> DataFrame:
    agg = reported.groupBy("transaction_date", "psp", "acquirer").agg(
        _n().alias("transaction_count"),
        _money_sum("charge_amount").alias("total_revenue"),
        F.sum("charge_amount").alias("_c_sum"), F.count("charge_amount").alias("_c_n"),
        F.count_distinct("canonical_site_id").alias("sites_count"),
    )
    return agg.select(
        "transaction_date", "psp", "acquirer", "transaction_count", "total_revenue",
        mean_money(F.col("_c_sum"), F.col("_c_n")).alias("avg_charge"), "sites_count",
    )


def legacy_payment_method_breakdown(reported: DataFrame) -> DataFrame:
    agg = reported.groupBy("canonical_site_id", "site_name", "provider", "payment_method").agg(
        _n().alias("transaction_count"),
        _money_sum("charge_amount").alias("total_revenue"),
        F.sum("charge_amount").alias("_c_sum"), F.count("charge_amount").alias("_c_n"),
    )
    return agg.select(
        "canonical_site_id", "site_name", "provider", "payment_method", "transaction_count",
        "total_revenue", mean_money(F.col("_c_sum"), F.col("_c_n")).alias("avg_charge"),
        share_of_site(agg).alias("pct_of_site_transactions"),
    )


def legacy_discount_analysis(reported: DataFrame) -> DataFrame:
    agg = reported.groupBy("discount_label", "product_id").agg(
        _n().alias("transaction_count"),
        _money_sum("charge_amount").alias("revenue_collected"),
        F.sum("charge_amount").alias("_c_sum"), F.count("charge_amount").alias("_c_n"),
        F.sum("duration_minutes").alias("_d_sum"), F.count("duration_minutes").alias("_d_n"),
        F.count_distinct("canonical_site_id").alias("sites_used_at"),
    )
    return agg.select(
        "discount_label", "product_id", "transaction_count", "revenue_collected",
        mean_money(F.col("_c_sum"), F.col("_c_n")).alias("avg_charge"),
        ratio(F.col("_d_sum"), F.col("_d_n"), 1, ONE_PLACE).alias("avg_duration_minutes"),
        "sites_used_at",
    )


LEGACY_MONTHLY_KEYS = ("canonical_site_id", "site_name", "city", "capacity", "provider")


def legacy_monthly_summary(reported: DataFrame) -> DataFrame:
    """One row per site and entry month over the single charge."""
    keyed = reported.withColumn("month_label", month_label(F.col("transaction_date")))
    keys = ["month_label", *LEGACY_MONTHLY_KEYS]
    daily = keyed.groupBy(*keys, "transaction_date").agg(
        _n().alias("_n"),
        F.sum("charge_amount").alias("_rev"), F.count("charge_amount").alias("_rev_n"),
        F.sum("duration_minutes").alias("_dur"), F.count("duration_minutes").alias("_dur_n"),
        F.count_if(F.col("payment_method") == CASH).alias("_cash"),
        F.count_if(F.col("acquirer") == AMEX).alias("_amex"),
        F.count_if(F.col("discount_code").isNotNull()).alias("_discounted"),
    )
    totals = _with_daily_stats(daily, "_rev").groupBy(*keys).agg(
        F.sum("_n").alias("total_transactions"),
        F.sum("_rev").cast(MONEY).alias("total_revenue"),
        mean_money(F.sum("_rev"), F.sum("_rev_n")).alias("avg_charge_per_transaction"),
        ratio(F.sum("_dur"), F.sum("_dur_n"), 1, ONE_PLACE).alias("avg_duration_minutes"),
        F.sum("_cash").alias("_cash"), F.sum("_amex").alias("_amex"),
        F.sum("_discounted").alias("_discounted"),
        F.count("transaction_date").alias("active_days"),
        *(F.max(stat).alias(stat) for stat in DAILY_STATS),
    )
    n = F.col("total_transactions")
    return totals.select(
        "month_label", *LEGACY_MONTHLY_KEYS, "total_transactions", "total_revenue",
        "avg_charge_per_transaction", "avg_duration_minutes",
        _pct(F.col("_cash"), n).alias("cash_pct"),
        _pct(F.col("_amex"), n).alias("amex_pct"),
        _pct(F.col("_discounted"), n).alias("discounted_pct"),
        "active_days", *DAILY_STATS,
    )


def legacy_settlement_by_acquirer(by_acquirer: DataFrame) -> DataFrame:
    return by_acquirer.groupBy(
        month_label(F.col("transaction_date")).alias("month_label"), "acquirer", "psp",
    ).agg(
        _money_sum("total_revenue").alias("monthly_revenue"),
        F.sum("transaction_count").cast("long").alias("monthly_transactions"),
    )


def legacy_overall_payment_mix(breakdown: DataFrame) -> DataFrame:
    return breakdown.groupBy("payment_method").agg(
        F.sum("transaction_count").cast("long").alias("total_transactions"),
        _money_sum("total_revenue").alias("total_revenue"),
    )

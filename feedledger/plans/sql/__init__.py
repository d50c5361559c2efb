"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for what it computes and reads the delivered tables by
their names.  Tests run it next to the Spark job and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


# References that read the canonical fact as a table named `transactions`.
FACT_REFERENCES = ("revenue_by_site", "financial_summary", "payment_method_breakdown",
                   "discount_analysis", "monthly_summary", "quality_report", "rate_stays",
                   "price_gross", "price_net", "revenue_by_acquirer", "daily_site_stats",
                   "route_payments", "routing_audit", "tariff_reconciliation",
                   "estimate_prepay_duration", "residual_profile", "opening_hours_check",
                   "provider_totals", "date_coverage", "category_counts", "residual_outliers",
                   "add_reporting_columns", "settlement_by_acquirer", "overall_payment_mix",
                   "top_sites_by_gross", "compare_periods", "discount_report_view", "vat_rate_check",
                   "paid_duration_lookup", "net_from_gross", "labelled_period_summary",
                   "reconcile_marts_to_fact", "daily_peak_occupancy", "tariff_history", "revenue_anomalies",
                   "repeat_visits", "conflicting_stays")
PROVIDER_REFERENCES = ("conform_parktech", "conform_vendpark", "conform_easyentry")
# References that read the legacy fact as a table named `legacy_transactions`.
LEGACY_FACT_REFERENCES = ("legacy_monthly_summary", "legacy_price", "legacy_revenue_by_site",
                          "legacy_payment_method_breakdown", "legacy_discount_analysis",
                          "legacy_quality_report", "legacy_revenue_by_acquirer",
                          "legacy_settlement_by_acquirer", "legacy_overall_payment_mix", "legacy_top_sites",
                          "legacy_category_counts", "legacy_date_coverage")
LEGACY_PROVIDER_REFERENCES = ("legacy_conform_parktech", "legacy_conform_vendpark", "legacy_conform_easyentry")
# References that read both facts.
BOTH_FACTS_REFERENCES = ("routing_history",)


def reference_fact_sql(legacy: bool = False) -> str:
    """The canonical fact (without its run time) as the union of the three
    provider references, over the delivered tables."""
    names = LEGACY_PROVIDER_REFERENCES if legacy else PROVIDER_REFERENCES
    return " UNION ALL ".join(f"SELECT * FROM ({reference_sql(name)}\n)" for name in names)


def reference_over_delivered(name: str) -> str:
    """A fact-level reference made to read the delivered tables directly."""
    facts = []
    if name not in LEGACY_FACT_REFERENCES:
        facts.append(f"transactions AS ({reference_fact_sql()})")
    if name in LEGACY_FACT_REFERENCES + BOTH_FACTS_REFERENCES:
        facts.append(f"legacy_transactions AS ({reference_fact_sql(legacy=True)})")
    return f"WITH {', '.join(facts)} SELECT * FROM ({reference_sql(name)}\n)"

# Fact-level references for incrementally maintained results.
STREAM_FACT_REFERENCES = ()
# References for landing and export jobs, stated over the delivered tables.
PIPELINE_REFERENCES = ("load_audit", "landed_tables", "legacy_landed_tables", "landed_feed_counts",
                       "export_feed_csv",)

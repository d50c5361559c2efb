"""Headline marts against reference SQL run on the reference-conformed fact.

DuckDB conforms the delivered tables with the provider reference SQL, then
aggregates that fact with each mart's reference SQL, so the expected side
never touches the Spark code.
"""

from __future__ import annotations

import os

import pytest

from feedledger.plans import checks, conforming, reporting
from feedledger.plans.sql import BOTH_FACTS_REFERENCES, FACT_REFERENCES, LEGACY_FACT_REFERENCES, reference_over_delivered, reference_sql

from tests import duck

MARTS = {
    "revenue_by_site": reporting.revenue_by_site,
    "financial_summary": reporting.financial_summary,
    "payment_method_breakdown": reporting.payment_method_breakdown,
    "discount_analysis": reporting.discount_analysis,
    "monthly_summary": reporting.monthly_summary,
    "quality_report": checks.quality_report,
    "rate_stays": checks.rate_stays,
    "tariff_history": checks.tariff_history,
    "revenue_anomalies": reporting.revenue_anomalies,
    "repeat_visits": reporting.repeat_visits,
    "conflicting_stays": reporting.conflicting_stays,
    "price_gross": checks.price_gross,
    "price_net": checks.price_net,
    "revenue_by_acquirer": reporting.revenue_by_acquirer,
    "daily_site_stats": reporting.daily_site_stats,
    "route_payments": checks.route_payments,
    "routing_audit": checks.routing_audit,
    "tariff_reconciliation": checks.tariff_reconciliation,
    "estimate_prepay_duration": checks.estimate_prepay_duration,
    "residual_profile": checks.residual_profile,
    "opening_hours_check": checks.opening_hours_check,
    "provider_totals": reporting.provider_totals,
    "date_coverage": reporting.date_coverage,
    "category_counts": reporting.category_counts,
    "residual_outliers": checks.residual_outliers,
    "add_reporting_columns": reporting.add_reporting_columns,
    "settlement_by_acquirer": reporting.settlement_by_acquirer,
    "overall_payment_mix": reporting.overall_payment_mix,
    "top_sites_by_gross": reporting.top_sites_by_gross,
    "compare_periods": reporting.compare_periods,
    "discount_report_view": reporting.discount_report_view,
    "vat_rate_check": checks.vat_rate_check,
    "paid_duration_lookup": conforming.paid_duration_lookup,
    "net_from_gross": conforming.net_from_gross,
    "labelled_period_summary": reporting.labelled_period_summary,
    "reconcile_marts_to_fact": checks.reconcile_marts_to_fact,
    "daily_peak_occupancy": reporting.daily_peak_occupancy,
}


def test_every_fact_reference_is_checked():
    assert set(MARTS) == set(FACT_REFERENCES)


def test_reference_reads_delivered_tables_directly(data_root):
    con = duck.connect(os.path.join(data_root, "sf0.001"))
    assert len(con.execute(reference_over_delivered("quality_report")).fetchall()) == 9


@pytest.fixture(scope="module")
def reference_fact(data_root):
    con = duck.connect(os.path.join(data_root, "sf0.01"))
    parts = [f"({reference_sql(name)})" for name in ("conform_parktech", "conform_vendpark", "conform_easyentry")]
    con.execute("CREATE TABLE transactions AS " + " UNION ALL ".join(f"SELECT * FROM {p}" for p in parts))
    return con


LEGACY = {
    "legacy_monthly_summary": reporting.legacy_monthly_summary,
    "legacy_price": checks.legacy_price,
    "legacy_revenue_by_site": reporting.legacy_revenue_by_site,
    "legacy_payment_method_breakdown": reporting.legacy_payment_method_breakdown,
    "legacy_discount_analysis": reporting.legacy_discount_analysis,
    "legacy_quality_report": checks.legacy_quality_report,
    "legacy_revenue_by_acquirer": reporting.legacy_revenue_by_acquirer,
    "legacy_settlement_by_acquirer": reporting.legacy_settlement_by_acquirer,
    "legacy_overall_payment_mix": reporting.legacy_overall_payment_mix,
    "legacy_top_sites": reporting.legacy_top_sites,
    "legacy_category_counts": reporting.legacy_category_counts,
    "legacy_date_coverage": reporting.legacy_date_coverage,
}


def test_every_legacy_reference_is_checked():
    assert set(LEGACY) == set(LEGACY_FACT_REFERENCES)


BOTH = {"routing_history": checks.routing_history}


def test_every_reference_over_both_facts_is_checked():
    assert set(BOTH) == set(BOTH_FACTS_REFERENCES)


@pytest.mark.parametrize("name", sorted(LEGACY | BOTH))
def test_delivered_tables_match_reference(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    jobs = LEGACY | BOTH
    got = duck.rows(jobs[name](spark, folder).collect())
    expected = duck.rows(duck.connect(folder).execute(reference_over_delivered(name)).fetchall())
    assert len(got) == len(expected)
    if got != expected:
        seen = set(got)
        pytest.fail(f"rows differ, e.g. {[r for r in expected if r not in seen][:3]}")

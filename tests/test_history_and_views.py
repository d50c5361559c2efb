"""Report views, revenue over both feed generations, and restated months."""

from __future__ import annotations

from collections import Counter

from feedledger.plans import checks, reporting
from feedledger.plans.ledger import Ledger


def test_provider_violations_add_up(spark, small_folder):
    total = {r.rule_id: r.violations for r in checks.quality_report(spark, small_folder).collect()}
    rows = checks.quality_report_by_provider(spark, small_folder).collect()
    by_rule = Counter()
    for r in rows:
        by_rule[r.rule_id] += r.violations
    assert len(rows) == 27 and dict(by_rule) == total


def test_easyentry_lines_stand_beside_their_own_values(spark, small_folder):
    ledger = Ledger(spark, small_folder)
    rows = checks.before_after_easyentry(spark, small_folder)
    assert rows.count() == ledger.table("easyentry_payments").count()
    shared = [c for c in rows.columns if not c.startswith("raw_")]
    assert Counter(rows.select(shared).collect()) == Counter(ledger.easyentry().select(shared).collect())
    assert all(r.raw_duration_mins.lstrip("-") == str(r.duration_minutes)
               for r in rows.where("raw_duration_mins like '-%'").collect())


def test_views_show_every_row_in_order(spark, small_folder):
    def last(value):
        return value is None, value or ""
    for view, mart, order in (
            (reporting.financial_report_view, reporting.financial_summary, ("provider", "psp")),
            (reporting.monthly_report_view, reporting.monthly_summary, ("canonical_site_id", "month_label"))):
        rows = sorted(view(spark, small_folder).collect(), key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(1, mart(spark, small_folder).count() + 1))
        places = [tuple(last(r[c]) for c in order) for r in rows]
        assert places == sorted(places)


def test_revenue_history_adds_up_and_compares_calendar_months(spark, small_folder):
    ledger = Ledger(spark, small_folder)
    rows = reporting.site_revenue_history(spark, small_folder).collect()
    facts = (ledger.legacy_transactions().agg({"charge_amount": "sum"}).first()[0]
             + ledger.transactions().agg({"amount_paid": "sum"}).first()[0])
    assert sum(r.revenue for r in rows if r.revenue is not None) == facts
    revenue = {(r.month_label, r.canonical_site_id): r.revenue for r in rows}
    for r in rows:
        before = None
        if r.month_label is not None:
            year, month = map(int, r.month_label.split("-"))
            before = revenue.get((f"{year - (month == 1):04}-{(month - 2) % 12 + 1:02}", r.canonical_site_id))
        known = before is not None and r.revenue is not None
        assert r.revenue_change == (r.revenue - before if known else None)


def test_restated_months_settle_after_the_last_load(spark, small_folder):
    rows = reporting.restated_months(spark, small_folder).collect()
    assert rows and max(r.month_label for r in rows) <= "2026-02"
    assert any(r.transactions_then != r.transactions_now for r in rows)
    for r in reporting.restated_months(spark, small_folder, "2100-01-01 00:00:00").collect():
        assert (r.transactions_then, r.paid_then, r.paid_change) == (r.transactions_now, r.paid_now, 0)

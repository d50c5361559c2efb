"""Laws the reports must keep on the delivered sample tables."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedledger.plans import checks, conforming, reporting
from feedledger.plans.ledger import Ledger


def test_marts_reconcile_with_the_fact(spark, small_folder):
    rows = checks.reconcile_marts_to_fact(spark, small_folder).collect()
    assert len(rows) == 12
    assert all(r["difference"] == 0 for r in rows)


def test_site_shares_add_to_about_100(spark, small_folder):
    shares = reporting.payment_method_breakdown(spark, small_folder).where(
        F.col("canonical_site_id").isNotNull()).groupBy("canonical_site_id").agg(
        F.sum("pct_of_site_transactions").alias("total")).collect()
    assert shares and all(abs(r["total"] - 100) <= Decimal("1.0") for r in shares)


def test_fact_is_the_sum_of_the_providers(spark, small_folder):
    ledger = Ledger(spark, small_folder)
    parts = ledger.parktech().count() + ledger.vendpark().count() + ledger.easyentry().count()
    assert ledger.transactions().count() == parts


def test_results_do_not_depend_on_partitioning(spark, small_folder):
    base = Ledger(spark, small_folder)
    shuffled = Ledger(spark, small_folder, tables={
        t: base.table(t).repartition(5).orderBy(F.rand(3))
        for t in ("parktech_payments", "vendpark_payments", "easyentry_payments")})
    from feedledger.operators.marts import add_reporting_columns, monthly_summary
    a = monthly_summary(add_reporting_columns(base.transactions()))
    b = monthly_summary(add_reporting_columns(shuffled.transactions()))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quality_report_counts_each_rule_once(spark, small_folder):
    rows = checks.quality_report(spark, small_folder).collect()
    assert [r["rule_id"] for r in rows] == list(range(1, 10))
    by_name = {r["rule_name"]: r["violations"] for r in rows}
    assert by_name["negative_duration"] == 0 and by_name["paid_duration_elsewhere"] == 0


def test_grouping_counts_sum_to_the_fact(spark, small_folder):
    total = Ledger(spark, small_folder).transactions().count()
    counts = reporting.category_counts(spark, small_folder).groupBy("grouping_name").agg(
        F.sum("rows").alias("n")).collect()
    assert {r["grouping_name"] for r in counts} == {"site_type", "site_type_payment_type", "provider", "acquirer"}
    assert all(r["n"] == total for r in counts)


def test_dedupe_leaves_unique_ids(spark, small_folder):
    kept = conforming.dedupe_parktech_ids(spark, small_folder).where(F.col("transaction_id").isNotNull())
    assert kept.count() == kept.select("transaction_id").distinct().count()


def test_odd_tables_run_through_the_reports(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    try:
        rows = checks.reconcile_marts_to_fact(spark, folder).collect()
    except ValueError as repeated_keys:
        assert "repeats provider keys" in str(repeated_keys)
        return
    assert all(r["difference"] == 0 for r in rows)


@pytest.mark.parametrize("job", [reporting.monthly_summary, reporting.labelled_period_summary,
                                 reporting.compare_periods, reporting.top_sites_by_gross])
def test_period_reports_read_each_feed_once(spark, small_folder, job):
    plan = job(spark, small_folder)._jdf.queryExecution().sparkPlan().toString()
    assert sum("FileScan" in line and "net_charge#" in line for line in plan.splitlines()) == 1

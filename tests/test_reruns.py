"""Jobs that run more than once on the same stored tables."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from feedledger.operators.dedupe import dedupe_earliest
from feedledger.plans import publishing as pub
from feedledger.plans import reporting
from feedledger.session import run_dir
from feedledger.sources.tables import Tables
from feedledger.sources.warehouse import Warehouse
from feedledger.specs import PARKTECH_FEED


def same(a, b, drop=("_cleansed_at",)):
    a, b = a.drop(*drop), b.drop(*drop)
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


def test_separate_merges_equal_a_single_one(spark, small_folder):
    runs = pub.delivery_runs(Tables(spark, small_folder), "month")
    step = Warehouse(spark, run_dir(spark, "steps"))
    for run in [*runs, runs[-1]]:  # the last one is delivered twice
        merged = pub.upsert_deliveries(spark, small_folder, step, [run])
    once = pub.upsert_late_deliveries(spark, small_folder, Warehouse(spark, run_dir(spark, "once")), "all")
    assert same(merged, once)


def test_load_audit_records_each_file_once(spark, small_folder):
    warehouse = Warehouse(spark, run_dir(spark, "audit"))
    first = pub.load_audit(spark, small_folder, warehouse).collect()
    assert sorted(pub.load_audit(spark, small_folder, warehouse).collect()) == sorted(first)


def test_kept_row_does_not_follow_the_landing_order(spark):
    columns = [c for c in PARKTECH_FEED.columns if c != PARKTECH_FEED.id_column]
    rows = spark.createDataFrame([("a", "b.csv", 1), ("a", "a.csv", 2), (None, "a.csv", 2), (None, "a.csv", 2)],
                                 f"{PARKTECH_FEED.id_column} string, _source_file string, day int")
    rows = rows.withColumns({c: F.lit("x") for c in columns}).withColumn("_ingested_at", F.timestamp_seconds("day"))
    kept = dedupe_earliest(rows, PARKTECH_FEED, by_load_time=False).collect()
    assert sorted((r[PARKTECH_FEED.id_column] or "", r["_source_file"]) for r in kept) == [("", "a.csv"), ("", "a.csv"), ("a", "a.csv")]


def test_legacy_marts_are_the_reports_however_often_they_are_built(spark, small_folder):
    warehouse = Warehouse(spark, run_dir(spark, "marts"), prefix="legacy_marts_")
    for _ in range(2):
        built = {r.mart: r.row_count for r in pub.legacy_build_reporting_marts(spark, small_folder, warehouse).collect()}
    assert set(built) == set(pub.LEGACY_MARTS)
    for name in ("legacy_revenue_by_site", "legacy_monthly_summary"):
        report = getattr(reporting, name)(spark, small_folder)
        assert same(warehouse.table(pub.REPORTING, name), report) and report.count() == built[name]

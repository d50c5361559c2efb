"""Jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from feedledger.plans import checks, conforming, publishing
from feedledger.plans.sql import (
    
     reference_sql,
)

from tests import duck

JOBS = {
    "normalise_payment_methods": conforming.normalise_payment_methods,
    "resolve_sites": conforming.resolve_sites,
    "parse_money_text": conforming.parse_money_text,
    "void_inverted_exits": conforming.void_inverted_exits,
    "implied_discount": conforming.implied_discount,
    "table_row_counts": publishing.table_row_counts,
    "parse_feed_times": conforming.parse_feed_times,
    "late_arrival_report": conforming.late_arrival_report,
    "duplicate_id_report": conforming.duplicate_id_report,
    "repeated_line_report": conforming.repeated_line_report,
    "gross_from_net": conforming.gross_from_net,
    "dedupe_parktech_ids": conforming.dedupe_parktech_ids,
    "prepare_sites": conforming.prepare_sites,
    "feed_slices": conforming.feed_slices,
    "null_unknown_charges": conforming.null_unknown_charges,
    "repair_durations": conforming.repair_durations,
    "before_after_cleansing": checks.before_after_cleansing,
    "delivery_fault_report": checks.delivery_fault_report,
    "suggest_site_keys": conforming.suggest_site_keys,
}


def _rows(records):
    return duck.rows(records)


@pytest.mark.parametrize("name", ["load_audit", "export_feed_csv"])
def test_pipeline_job_matches_reference(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    jobs = {"load_audit": publishing.load_audit, "export_feed_csv": publishing.export_feed_csv}
    con = duck.connect(folder)
    assert _rows(jobs[name](spark, folder).collect()) == _rows(con.execute(reference_sql(name)).fetchall())

"""Conforming rules on hand-built feed rows (values made up for the tests)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from feedledger.operators import conform as cf
from feedledger.operators.dedupe import dedupe_earliest
from feedledger.operators.dimensions import prepare_sites, prepare_tariffs
from feedledger.specs import (
    EASYENTRY_FEED, FINANCIAL_COLUMNS, PARKTECH_FEED, TRANSACTION_SCHEMA, VENDPARK_FEED,
)

from tests import rows as R


@pytest.fixture(scope="module")
def sites(spark):
    return prepare_sites(R.site_map(spark, R.SITES))


@pytest.fixture(scope="module")
def tariffs(spark):
    return prepare_tariffs(R.tariffs(spark))


def test_prepare_sites_types_and_keeps_text(sites):
    by_id = {r["canonical_site_id"]: r for r in sites.collect()}
    assert by_id["SITE-A"]["capacity"] == 200
    assert by_id["SITE-C"]["capacity"] is None
    assert by_id["SITE-C"]["open_hour"] == 8 and by_id["SITE-C"]["close_hour"] == 18
    assert by_id["SITE-B"]["site_name"] == "Beta Retail "


def test_prepare_sites_rejects_repeated_provider_key(spark):
    doubled = R.SITES + [dict(R.SITES[0], canonical_site_id="SITE-Z")]
    with pytest.raises(ValueError, match="parktech_id"):
        prepare_sites(R.site_map(spark, doubled))


def test_dedupe_keeps_earliest_entry_and_all_null_ids(spark):
    raw = R.feed(spark, PARKTECH_FEED, [
        {"transaction_id": "ch_1", "entry_timestamp": "2026-01-03T09:00:00Z", "vrm": "late"},
        {"transaction_id": "ch_1", "entry_timestamp": "2026-01-03T08:00:00Z", "vrm": "early"},
        {"transaction_id": "ch_1", "entry_timestamp": "not a time", "vrm": "bad"},
        {"transaction_id": "ch_2", "entry_timestamp": "2026-01-03T08:00:00Z", "vrm": "b"},
        {"transaction_id": "ch_2", "entry_timestamp": "2026-01-03T08:00:00Z", "vrm": "a"},
        {"transaction_id": None, "vrm": "n1"},
        {"transaction_id": None, "vrm": "n1"},
    ])
    kept = sorted((r["transaction_id"] or "", r["vrm"]) for r in dedupe_earliest(raw, PARKTECH_FEED).collect())
    assert kept == [("", "n1"), ("", "n1"), ("ch_1", "early"), ("ch_2", "a")]
    shuffled = dedupe_earliest(raw.repartition(3).orderBy(F.rand(7)), PARKTECH_FEED)
    assert sorted((r["transaction_id"] or "", r["vrm"]) for r in shuffled.collect()) == kept


def test_parktech_unknown_gross_voids_all_money(spark, sites):
    raw = R.feed(spark, PARKTECH_FEED, [
        {"transaction_id": "ch_a", "site_id": "PT-1", "gross_charge": "5.5", "discount_amount": "1.1",
         "discounted_charge": "4.4", "vat_rate": "0.2", "vat_amount": "0.73", "amount_paid": "4.4",
         "payment_method": " unknown", "transaction_time": "2026-01-03T08:15:00Z"},
        {"transaction_id": "ch_b", "site_id": "PT-1", "gross_charge": None, "amount_paid": "5.5",
         "payment_method": "UNKNOWN"},
        {"transaction_id": "ch_c", "site_id": "PT-9", "gross_charge": "8.0", "discount_amount": "8.0",
         "discounted_charge": "0.0", "vat_amount": "0.0", "amount_paid": "0.0"},
    ])
    out = {r["transaction_id"]: r for r in cf.conform_parktech(raw, sites).collect()}
    a = out["ch_a"]
    assert (a["gross_charge"], a["discount_amount"], a["amount_paid"], a["vat_amount"]) == \
        (D("5.50"), D("1.10"), D("4.40"), D("0.73"))
    assert (a["net_charge"], a["net_discount_amount"], a["net_amount_paid"]) == (D("4.58"), D("0.92"), D("3.67"))
    assert a["payment_method"] == "UNKNOWN" and a["canonical_site_id"] == "SITE-A"
    assert a["site_name"] == "Alpha Multi-Storey" and a["capacity"] == 200
    assert a["transaction_time"] == datetime(2026, 1, 3, 8, 15)
    b = out["ch_b"]
    assert all(b[c] is None for c in FINANCIAL_COLUMNS) and b["payment_method"] is None
    c = out["ch_c"]
    assert c["canonical_site_id"] is None and c["net_charge"] == D("6.67") and c["net_amount_paid"] == D("0.00")


def test_vendpark_voids_inverted_exit_and_rebuilds_gross(spark, sites):
    raw = R.feed(spark, VENDPARK_FEED, [
        {"txn_ref": "VP-1", "car_park_slug": "beta-retail", "arrival": "03/01/2026 14:22",
         "departure": "03/01/2026 14:00", "stay_minutes": None, "payment_type": "Debit Card",
         "net_charge": "2.08", "discounted_net": "1.66", "amount_paid": "1.99"},
        {"txn_ref": "VP-2", "car_park_slug": "beta-retail", "arrival": "03/01/2026 10:00",
         "departure": "03/01/2026 11:30", "stay_minutes": "0", "payment_type": "credit_card"},
        {"txn_ref": "VP-3", "car_park_slug": "beta-retail", "arrival": "31/02/2026 10:00",
         "departure": "1/3/2026 9:05", "stay_minutes": "45", "payment_type": " App "},
    ])
    out = {r["transaction_id"]: r for r in cf.conform_vendpark(raw, sites).collect()}
    v1 = out["VP-1"]
    assert v1["exit_timestamp"] is None and v1["duration_minutes"] is None
    assert v1["payment_method"] == "DEBIT_CARD"
    assert (v1["gross_charge"], v1["discount_amount"], v1["amount_paid"], v1["vat_amount"]) == \
        (D("2.50"), D("0.50"), D("2.00"), D("0.33"))
    assert v1["vat_rate"] == D("0.2000") and v1["net_discount_amount"] == D("0.42")
    assert out["VP-2"]["duration_minutes"] == 90 and out["VP-2"]["payment_method"] == "CREDIT_CARD"
    v3 = out["VP-3"]
    assert v3["entry_timestamp"] is None and v3["exit_timestamp"] is None
    assert v3["duration_minutes"] == 45 and v3["payment_method"] == "APP"


def test_easyentry_parses_pounds_flips_durations_and_finds_prepaid_minutes(spark, sites, tariffs):
    raw = R.feed(spark, EASYENTRY_FEED, [
        {"id": "EE-1", "site_uuid": "uuid-d", "ticket_number": "TKT-DLS-1",
         "entry_time": "2026-01-03T08:00:10Z", "exit_time": "2026-01-03T09:30:00Z", "duration_mins": "-15",
         "payment_method": " DEBIT_CARD  ", "full_price": "£5.00", "discounted_price": "£4.00",
         "vat_pct": "20", "tax_amount": "£0.67", "charged": "£4.00"},
        {"id": "EE-2", "site_uuid": "uuid-d", "entry_time": "2026-01-03T08:00:10Z",
         "exit_time": "2026-01-03T09:30:00Z", "duration_mins": None, "full_price": "-£5.00",
         "discounted_price": "-£5.00", "charged": "-£5.00"},
        {"id": "EE-3", "site_uuid": "uuid-c", "transaction_time": "2026-01-03T07:10:00Z",
         "full_price": "£2.50", "discounted_price": "£2.50", "charged": "£2.50"},
    ])
    out = {r["transaction_id"]: r for r in cf.conform_easyentry(raw, sites, tariffs).collect()}
    e1 = out["EE-1"]
    assert e1["duration_minutes"] == 15 and e1["payment_method"] == "DEBIT_CARD"
    assert (e1["gross_charge"], e1["discount_amount"], e1["discounted_gross"]) == (D("5.00"), D("1.00"), D("4.00"))
    assert (e1["net_charge"], e1["net_discount_amount"], e1["net_amount_paid"]) == (D("4.17"), D("0.83"), D("3.33"))
    assert e1["vat_rate"] == D("0.2000") and e1["paid_duration_minutes"] is None
    assert out["EE-2"]["duration_minutes"] == 89 and out["EE-2"]["gross_charge"] == D("-5.00")
    e3 = out["EE-3"]
    assert e3["paid_duration_minutes"] == 120 and e3["duration_minutes"] is None and e3["vrm"] is None


def test_canonical_schema_is_shared(spark, sites, tariffs):
    expected = [name for name, _ in TRANSACTION_SCHEMA]
    pt = cf.conform_parktech(R.feed(spark, PARKTECH_FEED, []), sites)
    vp = cf.conform_vendpark(R.feed(spark, VENDPARK_FEED, []), sites)
    ee = cf.conform_easyentry(R.feed(spark, EASYENTRY_FEED, []), sites, tariffs)
    assert pt.columns == vp.columns == ee.columns == expected
    def types(df):
        return [(f.name, f.dataType) for f in df.schema.fields]
    assert types(pt) == types(vp) == types(ee)

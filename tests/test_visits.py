"""Conflicting stays, on transactions made up for the test."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from feedledger.operators.visits import conflicting_stays

SCHEMA = ("transaction_id string, vrm string, canonical_site_id string, entry_timestamp timestamp, exit_timestamp timestamp, "
          "amount_paid decimal(12,2)")


def test_a_plate_at_two_sites_is_one_conflict(spark):
    def stay(name, plate, site, begin, end):
        return name, plate, site, datetime(2026, 1, *begin), datetime(2026, 1, *end), Decimal("1.00")
    rows = [stay("t2", "AB 12", "S", (1, 8), (4, 9)), stay("t1", "ab12", "S", (1, 8), (4, 9)),  # one stay, delivered twice
            stay("t3", "AB12", "R", (2, 23), (3, 1, 30)),  # over midnight, within the first
            stay("t4", "AB12", "R", (4, 9), (4, 10)),  # begins as the first ends
            stay("t5", "AB12", "S", (2, 8), (2, 9)),  # the same site
            stay("t6", " ", "S", (1, 8), (1, 9)), stay("t7", " ", "R", (1, 8), (1, 9)), stay("t8", None, "R", (1, 8), (1, 9))]
    found = conflicting_stays(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.vrm, r.site_a, r.transaction_id_a, r.site_b, r.transaction_id_b, r.overlap_minutes) for r in found] == [
        ("AB12", "R", "t3", "S", "t1", 150)]

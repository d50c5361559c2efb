"""Price periods of payments made up for the test."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from feedledger.operators.dimensions import prepare_tariffs
from feedledger.operators.price_history import tariff_history

from tests import rows

SCHEMA = ("canonical_site_id string, site_type string, duration_minutes int, transaction_time timestamp, gross_charge decimal(12,2)")


def test_a_price_that_returns_opens_a_new_period(spark):
    def paid(day, *amounts, site="SITE-A", kind="barrier_anpr", minutes=30):
        return [(site, kind, minutes, datetime(2026, 1, day, 12), Decimal(a)) for a in amounts]
    payments = [*paid(1, "3.00", "3.00", "9.99"), *paid(3, "3.00"),  # no payment on the 2nd
                *paid(4, "3.50", "3.50", "3.00"), *paid(5, "4.00", "3.00"),  # a tie goes to the smaller
                *paid(5, "3.00", kind="barrierless"), *paid(5, "0.00", "0.00", "0.00"), *paid(6, "7.00", site="SITE-X"),
                *paid(6, "8.00", minutes=2000)]  # longer than any band: the last one
    found = tariff_history(spark.createDataFrame(payments, SCHEMA), prepare_tariffs(rows.tariffs(spark))).collect()
    got = sorted((r.band, r.valid_from.day, r.valid_to.day, str(r.price), r.payments, r.other_price) for r in found)
    assert got == [(1, 1, 3, "3.00", 4, 1), (1, 4, 4, "3.50", 3, 1), (1, 5, 5, "3.00", 2, 1), (6, 6, 6, "8.00", 1, 0)]

"""Peak occupancy of stays made up for the test."""

from __future__ import annotations

from datetime import datetime

from feedledger.operators.occupancy import daily_peak_occupancy

SCHEMA = ("provider string, transaction_id string, canonical_site_id string, entry_timestamp timestamp, "
          "exit_timestamp timestamp, capacity int")


def at(day, hour, minute=0):
    return datetime(2026, 1, day, hour, minute)


def test_vehicles_are_carried_over_midnight_and_leave_before_others_arrive(spark):
    rows = [("P", "a", "S", at(1, 22), at(3, 0), 3), ("P", "b", "S", at(1, 23), at(2, 9), 3),
            ("P", "b", "S", at(1, 23), at(2, 9), 3),  # a repeated line
            ("P", "c", "S", at(2, 9), at(2, 10), 3),  # arrives as b leaves
            ("P", None, "S", at(3, 0), at(3, 1), 3), ("P", None, "S", at(3, 0), at(3, 1), 3),  # a leaves as both arrive
            ("P", "d", "S", at(4, 5), at(4, 5), 3), ("P", "e", "T", at(4, 5), at(4, 6), 0), ("P", "f", None, at(4, 5), at(4, 6), 3)]
    got = sorted(map(tuple, daily_peak_occupancy(spark.createDataFrame(rows, SCHEMA)).selectExpr(
        "canonical_site_id", "day(occupancy_date)", "peak_vehicles", "cast(peak_at as string)", "cast(peak_pct as string)").collect()))
    assert got == [("S", 1, 2, "2026-01-01 23:00:00", "66.7"), ("S", 2, 2, "2026-01-02 00:00:00", "66.7"),
                   ("S", 3, 2, "2026-01-03 00:00:00", "66.7"), ("T", 4, 1, "2026-01-04 05:00:00", None)]

"""Answers from daily summaries against exact ones, on transactions made up for the test."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from feedledger.operators import summaries
from feedledger.plans import reporting
from feedledger.plans.ledger import Ledger

START = date(2026, 1, 20)


@pytest.fixture(scope="module")
def txns(spark):
    seed = F.col("id")
    day = F.pmod(F.xxhash64(F.lit(1), seed), F.lit(30)).cast("int")
    made = spark.range(60_000).select(
        F.when(seed % 5 > 0, "S").otherwise("T").alias("canonical_site_id"),
        F.timestamp_seconds(F.unix_date(F.lit(START)) * 86400 + day * 86400 + 60).alias("transaction_time"),
        F.when(seed % 7 > 0, F.concat(F.lit("P"), F.pmod(F.xxhash64(F.lit(2), seed), F.lit(20_000)))).alias("vrm"),
        F.when(seed % 11 > 0, F.pmod(F.xxhash64(F.lit(3), seed), F.lit(1500))).cast("int").alias("duration_minutes"))
    odd = spark.createDataFrame([("U", "2026-01-20 10:00:00", None, 7), ("U", "2026-01-21 10:00:00", None, None), (None, "2026-01-21 10:00:00", "A", 1),
                                 ("U", None, "A", 1)], "s string, t string, v string, d int").selectExpr("s", "cast(t as timestamp)", "v", "d")
    return made.union(odd).persist()


def test_vehicles_of_any_range_count_once(spark, txns):
    rows = [(r.canonical_site_id, r.day, r.vrm) for r in txns.where("canonical_site_id is not null and transaction_time is not null").select(
        "canonical_site_id", F.to_date("transaction_time").alias("day"), "vrm").collect()]
    daily = summaries.daily_summaries(txns).persist()
    found = {(r.canonical_site_id, r.last_date, r.window_days): r for r in summaries.rolling_vehicles(daily).collect()}
    assert len(found) == 3 * len({r[:2] for r in rows})
    for site, last, window in [*((s, START + timedelta(d), w) for s in "ST" for d in (0, 13, 29) for w in (1, 7, 28)),
                               ("U", START, 1), ("U", START + timedelta(1), 7)]:
        held = [plate for s, day, plate in rows if s == site and 0 <= (last - day).days < window]
        exact = len(set(held) - {None})
        answer = found[site, last, window]
        assert answer.exact_rows == len(held) and abs(answer.approx_vehicles - exact) <= 0.05 * exact
    one = {r.canonical_site_id: r.approx_vehicles for r in summaries.vehicles_between(daily, START, START + timedelta(29)).collect()}
    assert one["S"] == pytest.approx(len({r[2] for r in rows if r[0] == "S"} - {None}), rel=0.05) and one["U"] == 0


def test_stay_percentiles_keep_their_rank(txns):
    groups: dict[tuple[str, str], list[int]] = {}
    for r in txns.where("canonical_site_id is not null and transaction_time is not null and duration_minutes is not null").collect():
        for period in (f"{r.transaction_time:%Y-%m}", "ALL"):
            groups.setdefault((r.canonical_site_id, period), []).append(r.duration_minutes)
    found = {(r.canonical_site_id, r.period): r for r in summaries.stay_percentiles(summaries.daily_summaries(txns)).collect()}
    assert set(found) == set(groups)
    for key, stays in groups.items():
        stays.sort()
        assert found[key].stays == len(stays)
        for name, rank in summaries.RANKS.items():
            value = found[key][name]
            assert value in stays
            assert bisect_left(stays, value) / len(stays) <= rank + 0.01 and bisect_right(stays, value) / len(stays) >= rank - 0.01


def test_monthly_plate_estimates_are_near_the_exact_counts(spark, small_folder):
    transactions = Ledger(spark, small_folder).transactions()
    exact = {(r[0], r[1]): r for r in transactions.groupBy(
        F.date_format("transaction_time", "yyyy-MM"), "canonical_site_id").agg(
        F.count_distinct("vrm").alias("plates"), F.count(F.lit(1)).alias("n")).collect()}
    estimates = reporting.approx_unique_plates_by_site(spark, small_folder).collect()
    assert len(estimates) == len(exact)
    for r in estimates:
        truth = exact[r.month_label, r.canonical_site_id]
        assert r.exact_rows == truth.n and abs(r.approx_unique_vrms - truth.plates) <= max(1, 0.05 * truth.plates)

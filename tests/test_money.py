"""Exact money arithmetic: rounding, VAT conversion, pound text, ratios."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from feedledger.functions.money import money_text, net_of, ratio
from feedledger.operators.cleanse import apply_steps, gross_from_net_steps


def test_net_of_vat_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(D("5.50"),), (D("1.10"),), (D("4.40"),), (D("-5.00"),), (D("0.05"),)],
                               "x decimal(12,2)")
    got = [r[0] for r in df.select(net_of(F.col("x"))).collect()]
    assert got == [D("4.58"), D("0.92"), D("3.67"), D("-4.17"), D("0.04")]


def test_ratio_is_exact_and_signed(spark):
    rows = [(1, 2), (-1, 2), (5, 0), (2, 3), (-2, 3), (1, 8), (None, 4)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(ratio(F.col("n"), F.col("d"), 1)).collect()]
    # 0.5 -> 0.5; 2/3 -> 0.7; 1/8 = 0.125 -> 0.1 at 1 place
    assert got == [D("0.5"), D("-0.5"), None, D("0.7"), D("-0.7"), D("0.1"), None]
    ties = spark.createDataFrame([(5, 1000), (-5, 1000), (15, 1000)], "n long, d long")
    got = [r[0] for r in ties.select(ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [D("0.01"), D("-0.01"), D("0.02")]


def test_money_text_keeps_sign_and_drops_symbols(spark):
    texts = ["£5.00", "-£2.00", "£1,234.50", "n/a", "", " -£0.50", "1.2.3", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(money_text(F.col("t"))).collect()]
    assert got == [D("5.00"), D("-2.00"), D("1234.50"), None, None, D("-0.50"), None, None]


def _rebuild(spark, pairs):
    df = spark.createDataFrame(pairs, "n decimal(12,2), d decimal(12,2)")
    out = apply_steps(df, gross_from_net_steps("n", "d"))
    cols = ["gross_charge", "discount_amount", "discounted_gross", "amount_paid", "vat_amount",
            "net_charge", "net_discount_amount", "net_amount_paid"]
    return [tuple(r) for r in out.select(*cols).collect()]


def test_gross_from_net_rounds_after_each_step(spark):
    got = _rebuild(spark, [(D("3.33"), D("3.33")), (D("2.08"), D("1.66")), (D("5.00"), D("1.67"))])
    assert got[0] == (D("4.00"), D("0.00"), D("4.00"), D("4.00"), D("0.67"), D("3.33"), D("0.00"), D("3.33"))
    assert got[1] == (D("2.50"), D("0.50"), D("2.00"), D("2.00"), D("0.33"), D("2.08"), D("0.42"), D("1.67"))
    assert got[2] == (D("6.00"), D("4.00"), D("2.00"), D("2.00"), D("0.33"), D("5.00"), D("3.33"), D("1.67"))


def test_gross_from_zero_net_leaves_discount_unknown(spark):
    got = _rebuild(spark, [(D("0.00"), D("0.00"))])
    assert got[0] == (D("0.00"), None, None, None, None, D("0.00"), None, None)

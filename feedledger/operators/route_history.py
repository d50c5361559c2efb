"""The processors and acquirers that payments went to, dated from the payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedledger.functions.times import utc_date
from feedledger.operators.pricing import card_class

SERIES = ("provider", "card_class")


def routed_days(txns: DataFrame, time: Column) -> DataFrame:
    """Payments per provider, card class, day and route; rows without a day or a route are left out."""
    return txns.select(
        "provider", card_class(F.col("payment_method"), F.col("card_scheme")).alias("card_class"),
        utc_date(time).alias("day"), "psp", "acquirer",
    ).dropna(subset=["day", "psp", "acquirer"]).groupBy(*SERIES, "day", "psp", "acquirer").agg(F.count(F.lit(1)).alias("seen"))


def routing_history(routed: DataFrame, routes: DataFrame) -> DataFrame:
    """Periods in which a provider's card class used one processor and acquirer.

    The most frequent route is the day's route, the smaller name of two that
    are equally frequent.  A period lasts as long as successive days with
    payments have the same route; days without any don't end it.  ``off_route``
    counts its payments that went elsewhere, and ``current_rule`` tells
    whether the routing table names this route today.
    """
    usual = F.min(F.struct((-F.col("seen")).alias("less"), "psp", "acquirer"))
    days = routed.groupBy(*SERIES, "day").agg(usual.alias("usual"), F.sum("seen").alias("payments")).select(
        *SERIES, "day", "usual.psp", "usual.acquirer", "payments", (F.col("payments") + F.col("usual.less")).alias("off_route"))
    in_order = Window.partitionBy(*SERIES).orderBy("day")
    route = F.struct("psp", "acquirer")
    days = days.withColumn("changed", ~route.eqNullSafe(F.lag(route).over(in_order)))
    days = days.withColumn("period", F.count_if("changed").over(in_order))
    periods = days.groupBy(*SERIES, "period", "psp", "acquirer").agg(
        F.min("day").alias("valid_from"), F.max("day").alias("valid_to"),
        F.sum("payments").alias("payments"), F.sum("off_route").alias("off_route"))
    rules = routes.select(*SERIES, "psp", "acquirer", F.lit(True).alias("_rule"))
    return periods.join(rules, [*SERIES, "psp", "acquirer"], "left").select(
        *SERIES, "valid_from", "valid_to", "psp", "acquirer", "payments", "off_route",
        F.coalesce("_rule", F.lit(False)).alias("current_rule"))

"""The prices that sites charged, dated from the payments themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedledger.functions.times import utc_date
from feedledger.operators.dimensions import rate_lookup
from feedledger.specs import MONEY

BARRIERLESS = "barrierless"


def daily_prices(txns: DataFrame, tariffs: DataFrame) -> DataFrame:
    """The usual gross charge of each site, tariff band and day.

    The most frequent amount is the day's price, the smaller one of two that
    are equally frequent.  Payments are counted by length of stay and amount
    before they meet the tariff bands, which say only which band a stay is in.
    """
    charged = txns.where(
        (F.col("site_type") != BARRIERLESS) & F.col("canonical_site_id").isNotNull() & F.col("duration_minutes").isNotNull()
        & F.col("transaction_time").isNotNull() & (F.col("gross_charge") > 0))
    counted = charged.groupBy("canonical_site_id", "duration_minutes", utc_date(F.col("transaction_time")).alias("day"),
                              "gross_charge").agg(F.count(F.lit(1)).alias("seen"))
    amounts = rate_lookup(counted, tariffs, "canonical_site_id", "duration_minutes").where(F.col("band").isNotNull()).groupBy(
        "canonical_site_id", "band", "day", "gross_charge").agg(F.sum("seen").alias("seen"))
    usual = F.max(F.struct("seen", (-F.col("gross_charge")).alias("cheapness")))
    return amounts.groupBy("canonical_site_id", "band", "day").agg(usual.alias("usual"), F.sum("seen").alias("payments")).select(
        "canonical_site_id", "band", "day", (-F.col("usual.cheapness")).cast(MONEY).alias("price"), "payments",
        (F.col("payments") - F.col("usual.seen")).alias("other_price"))


def tariff_history(txns: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Periods in which a site charged one price for a tariff band.

    A period lasts as long as successive days with payments have the same
    price; days without any don't end it, and a price that comes back opens a
    new one.  ``other_price`` counts the payments of the period that were
    charged differently.
    """
    in_order = Window.partitionBy("canonical_site_id", "band").orderBy("day")
    days = daily_prices(txns, tariffs).withColumn("changed", ~F.col("price").eqNullSafe(F.lag("price").over(in_order)))
    days = days.withColumn("period", F.count_if("changed").over(in_order))
    return days.groupBy("canonical_site_id", "band", "period", "price").agg(
        F.min("day").alias("valid_from"), F.max("day").alias("valid_to"),
        F.sum("payments").alias("payments"), F.sum("other_price").alias("other_price"),
    ).select("canonical_site_id", "band", "valid_from", "valid_to", "price", "payments", "other_price")

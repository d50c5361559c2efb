"""Stays of one vehicle: those that belong to one visit, and those that can't both be right."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedledger.functions.times import utc_date, whole_minutes
from feedledger.operators.dimensions import rate_lookup
from feedledger.specs import MONEY

#: A vehicle that returns within so many minutes goes on with its visit.
GAP_MINUTES = 60
VEHICLE = ["vrm", "canonical_site_id"]


def plate_stays(txns: DataFrame) -> DataFrame:
    """Measured stays of vehicles with a plate, repeated lines counted once.

    Plates are compared without white space and in upper case.  A stay's
    payment is the largest of its rows, its transaction id the smallest.
    """
    plate = F.upper(F.regexp_replace("vrm", r"\s+", ""))
    stays = txns.where(F.col("canonical_site_id").isNotNull() & (F.col("exit_timestamp") > F.col("entry_timestamp"))).withColumn("vrm", plate)
    return stays.where(F.col("vrm") != "").groupBy(*VEHICLE, "entry_timestamp", "exit_timestamp").agg(
        F.max("amount_paid").alias("payment"), F.min("transaction_id").alias("transaction_id"))


def repeat_visits(txns: DataFrame, tariffs: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Visits, each with its stays, what they paid, and the price of one unbroken stay.

    A stay goes on with the visit before it if it begins at most
    ``gap_minutes`` after the latest exit so far.
    """
    in_order = Window.partitionBy(*VEHICLE).orderBy("entry_timestamp", "exit_timestamp")
    latest = F.max("exit_timestamp").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    goes_on = F.col("entry_timestamp") <= latest + F.make_dt_interval(mins=F.lit(gap_minutes))
    stays = plate_stays(txns).withColumn("opens", ~F.coalesce(goes_on, F.lit(False)))
    visits = stays.withColumn("visit", F.count_if("opens").over(in_order)).groupBy(*VEHICLE, "visit").agg(
        F.min("entry_timestamp").alias("visit_start"), F.max("exit_timestamp").alias("visit_end"),
        F.count(F.lit(1)).alias("stays"), F.sum("payment").cast(MONEY).alias("paid"))
    unbroken = visits.withColumn("_minutes", whole_minutes(F.col("visit_start"), F.col("visit_end")))
    return rate_lookup(unbroken, tariffs, "canonical_site_id", "_minutes").select(
        *VEHICLE, "visit_start", "visit_end", "stays", "paid", F.col("price").cast(MONEY).alias("unbroken_price"))


def conflicting_stays(txns: DataFrame) -> DataFrame:
    """Pairs of stays in which one plate is at two sites at once.

    Stays meet by plate and day, so a plate on very many rows is compared only
    within each day.  A pair counts on the day on which the later of the two
    begins, and hence once.
    """
    days = F.explode(F.sequence(utc_date(F.col("entry_timestamp")), utc_date(F.col("exit_timestamp"))))
    stays = plate_stays(txns).select("vrm", days.alias("day"), F.col("canonical_site_id").alias("site"), F.col("entry_timestamp").alias("entry"),
                                     F.col("exit_timestamp").alias("exit"), "transaction_id")
    details = ["site", "entry", "exit", "transaction_id"]
    a, b = (stays.select("vrm", "day", *(F.col(c).alias(f"{c}_{side}") for c in details)) for side in "ab")
    begins, ends = F.greatest("entry_a", "entry_b"), F.least("exit_a", "exit_b")
    pairs = a.join(b, ["vrm", "day"]).where((F.col("site_a") < F.col("site_b")) & (begins < ends) & (utc_date(begins) == F.col("day")))
    return pairs.select("vrm", *(f"{c}_{side}" for side in "ab" for c in details), F.timestamp_diff("MINUTE", begins, ends).alias("overlap_minutes"))

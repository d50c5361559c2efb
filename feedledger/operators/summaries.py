"""Daily summaries of each site that answer questions about any range of days.

One row per site and day holds a sketch of the plates seen and one of the
lengths of stay.  Sketches of several days can be merged, so a vehicle seen on
many days counts once, and no question reads the transactions again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedledger.functions.times import month_label, utc_date

#: 2 ** PLATE_BITS registers give a standard error of 0.8 percent.
PLATE_BITS = 14
#: Lengths of stay are told within about 0.3 percent in rank.
STAY_SIZE = 1024
#: Windows, in days, of the vehicle report.
WINDOWS = (1, 7, 28)
#: Ranks of the stay report.
RANKS = {"p50": 0.50, "p90": 0.90, "p99": 0.99}


def daily_summaries(txns: DataFrame) -> DataFrame:
    """One row per site and payment date: rows, stays and both sketches."""
    known = txns.where(F.col("canonical_site_id").isNotNull() & F.col("transaction_time").isNotNull())
    return known.groupBy("canonical_site_id", utc_date(F.col("transaction_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("duration_minutes").alias("stays"),
        F.hll_sketch_agg("vrm", F.lit(PLATE_BITS)).alias("plates"),
        F.kll_sketch_agg_bigint(F.col("duration_minutes").cast("long"), F.lit(STAY_SIZE)).alias("lengths"))


def vehicles(plates: Column) -> Column:
    """About how many different plates went into sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(plates))


def vehicles_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """Different vehicles and rows of each site from ``first`` to ``last``, both included."""
    return summaries.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy("canonical_site_id").agg(
        vehicles(F.col("plates")).cast("double").alias("approx_vehicles"), F.sum("rows").alias("exact_rows"))


def rolling_vehicles(summaries: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Different vehicles and rows in the windows that end on each day with rows."""
    by_day = Window.partitionBy("canonical_site_id").orderBy(F.unix_date("day"))
    answers = []
    for days in windows:
        reach = by_day.rangeBetween(1 - days, 0)
        answers.append(F.struct(
            F.lit(days).alias("window_days"),
            F.hll_sketch_estimate(F.hll_union_agg("plates").over(reach)).cast("double").alias("approx_vehicles"),
            F.sum("rows").over(reach).alias("exact_rows")))
    return summaries.select("canonical_site_id", F.col("day").alias("last_date"), F.array(*answers).alias("answers")).select(
        "canonical_site_id", "last_date", F.inline("answers"))


def stay_percentiles(summaries: DataFrame) -> DataFrame:
    """Typical and longest stays of each site, by month and over all months ('ALL')."""
    periods = F.explode(F.array(month_label(F.col("day")), F.lit("ALL")))
    merged = summaries.where("stays > 0").select("canonical_site_id", periods.alias("period"), "stays", "lengths").groupBy(
        "canonical_site_id", "period").agg(F.sum("stays").alias("stays"), F.kll_merge_agg_bigint("lengths").alias("lengths"))
    return merged.select("canonical_site_id", "period", "stays", *(
        F.kll_sketch_get_quantile_bigint("lengths", F.lit(rank).cast("double")).cast("int").alias(name) for name, rank in RANKS.items()))

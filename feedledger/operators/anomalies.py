"""Days on which a site's takings are out of the ordinary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedledger.functions.times import utc_date
from feedledger.specs import MONEY

#: A day is compared with the same weekday of so many weeks before, if there are at least FEWEST.
WEEKS, FEWEST = 8, 4
#: Takings further from the baseline than so many spreads are an anomaly.
LIMIT = 5


def daily_takings(txns: DataFrame) -> DataFrame:
    """Each site's takings on every date from its first payment to the last one of any site."""
    known = txns.where(F.col("canonical_site_id").isNotNull() & F.col("transaction_time").isNotNull())
    days = known.groupBy("canonical_site_id", utc_date(F.col("transaction_time")).alias("day")).agg(
        F.coalesce(F.sum("amount_paid"), F.lit(0)).cast(MONEY).alias("revenue"))
    # a site's days fit into one map, so the days without payments need no join
    sites = days.groupBy("canonical_site_id").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.map_from_entries(F.collect_list(F.struct("day", "revenue"))).alias("takings"))
    calendar = sites.withColumn("last", F.max("last").over(Window.partitionBy())).select(
        "canonical_site_id", "takings", F.explode(F.sequence("first", "last")).alias("revenue_date"))
    return calendar.select("canonical_site_id", "revenue_date", F.coalesce(
        F.try_element_at("takings", "revenue_date"), F.lit(0)).cast(MONEY).alias("revenue"))


def median(values: Column) -> Column:
    """The exact median of an array of decimals; the middle two are averaged."""
    in_order, size = F.array_sort(values), F.size(values)
    middle = F.get(in_order, F.floor((size - 1) / 2).cast("int")) + F.get(in_order, F.floor(size / 2).cast("int"))
    return (middle * F.lit("0.5").cast("decimal(2,1)")).cast("decimal(16,4)")


def revenue_anomalies(txns: DataFrame) -> DataFrame:
    """Takings by site and day beside what is usual on that weekday.

    The baseline is the median of the same weekday in the eight weeks before,
    the spread the median distance from it, so one odd day hardly moves either.
    Only earlier days count, hence a new day never changes an old verdict.
    """
    in_order = Window.partitionBy("canonical_site_id").orderBy("revenue_date")
    before = F.array_compact(F.array(*(F.lag("revenue", 7 * week).over(in_order) for week in range(1, WEEKS + 1))))
    compared = daily_takings(txns).withColumn("_before", before)
    compared = compared.withColumn("baseline", F.when(F.size("_before") >= FEWEST, median(F.col("_before"))))
    distances = F.transform("_before", lambda revenue: F.abs(revenue - F.col("baseline")))
    compared = compared.withColumn("spread", F.when(F.col("baseline").isNotNull(), median(distances)))
    return compared.select("canonical_site_id", "revenue_date", "revenue", "baseline", "spread",
                           (F.abs(F.col("revenue") - F.col("baseline")) > LIMIT * F.col("spread")).alias("is_anomaly"))

"""How many vehicles stand in a car park at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedledger.functions.money import ratio
from feedledger.functions.times import utc_date


def distinct_stays(txns: DataFrame) -> DataFrame:
    """Measured stays at known sites, repeats of one transaction counted once.

    Rows alike in provider, transaction id, site, entry and exit are one stay;
    each row without an id is a stay of its own.
    """
    alone = F.when(F.col("transaction_id").isNull(), F.monotonically_increasing_id())
    measured = txns.where(F.col("canonical_site_id").isNotNull() & (F.col("exit_timestamp") > F.col("entry_timestamp")))
    return measured.groupBy("provider", "transaction_id", "canonical_site_id", "entry_timestamp", "exit_timestamp",
                            alone.alias("_alone")).agg(F.max("capacity").alias("capacity"))


def daily_peak_occupancy(txns: DataFrame) -> DataFrame:
    """The most vehicles present at one moment of each day on which a stay begins.

    Entries and exits are first added up by moment, so one that leaves as
    another arrives is never counted with it.  Each day is then swept on its
    own, and the vehicles that were there at its start are carried over from
    the days before, of which there is only one row each.  No task has to sort
    a site's whole history.
    """
    moves = distinct_stays(txns).select("canonical_site_id", "capacity", F.explode(F.array(
        F.struct(F.col("entry_timestamp").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("exit_timestamp").alias("moment"), F.lit(-1).alias("change")))).alias("move"))
    moments = moves.groupBy("canonical_site_id", utc_date(F.col("move.moment")).alias("occupancy_date"), "move.moment").agg(
        F.sum("move.change").alias("change"), F.count_if(F.col("move.change") > 0).alias("entries"),
        F.max("capacity").alias("capacity"))
    so_far = Window.partitionBy("canonical_site_id", "occupancy_date").orderBy("moment")
    days = moments.withColumn("present", F.sum("change").over(so_far)).groupBy("canonical_site_id", "occupancy_date").agg(
        F.max(F.struct("present", (-F.unix_micros("moment")).alias("earlier"))).alias("peak"),
        F.min("moment").alias("first"), F.sum("change").alias("change"), F.sum("entries").alias("entries"),
        F.max("capacity").alias("capacity"))
    days_before = Window.partitionBy("canonical_site_id").orderBy("occupancy_date").rowsBetween(Window.unboundedPreceding, -1)
    midnight = F.col("occupancy_date").cast("timestamp")
    # until the first move of the day all those from the day before are there
    from_start = (F.col("first") > midnight) & (F.col("peak.present") <= 0)
    peaks = days.withColumns({
        "carried": F.coalesce(F.sum("change").over(days_before), F.lit(0)),
        "peak_at": F.when(from_start, midnight).otherwise(F.timestamp_micros(-F.col("peak.earlier"))),
    }).withColumn("peak_vehicles", F.col("carried") + F.when(from_start, 0).otherwise(F.col("peak.present")))
    return peaks.where("entries > 0").select(
        "occupancy_date", "canonical_site_id", "peak_vehicles", "peak_at", "capacity",
        ratio(F.col("peak_vehicles") * 100, F.col("capacity"), 1, "decimal(10,1)").alias("peak_pct"))

"""Merging delivered transactions into an existing fact by key.

The fact keeps one row per (provider, transaction_id); rows without an id
are always kept.  Which row wins for a key:

* ParkTech: the stay with the earliest entry (NULL entry last), ties to the
  earlier delivery.  A re-sent or late earlier stay replaces a later one.
* VendPark and EasyEntry: the later delivery replaces the earlier one.

Both rules are associative, so merging deliveries one run at a time or all
at once gives the same fact.  Deliveries are ordered by
(``_ingested_at``, ``_source_file``); every remaining column breaks ties, so
exact repeats collapse to one row and the winner never depends on input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedledger.operators.dimensions import bounded_broadcast
from feedledger.specs import PARKTECH, TRANSACTION_SCHEMA

_TIE_BREAK = [name for name, _ in TRANSACTION_SCHEMA
              if name not in ("provider", "transaction_id", "_ingested_at", "_source_file", "_cleansed_at")]


def _winners(rows: DataFrame, earliest_entry: bool) -> DataFrame:
    if earliest_entry:
        order = [F.col("entry_timestamp").asc_nulls_last(), F.col("_ingested_at").asc_nulls_last(),
                 F.col("_source_file").asc_nulls_last()]
    else:
        order = [F.col("_ingested_at").desc_nulls_last(), F.col("_source_file").desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in _TIE_BREAK]
    w = Window.partitionBy("provider", "transaction_id").orderBy(*order)
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def merge_transactions(current: DataFrame | None, delivered: DataFrame) -> DataFrame:
    """The fact after merging ``delivered`` rows into ``current``.

    Only keys the delivery touches are re-ranked: the current fact is split
    by a semi- and an anti-join against the delivery's key set, so the
    ranking shuffle moves the delivery and the rows it competes with, while
    every untouched row passes through without moving.
    """
    keys = ["provider", "transaction_id"]
    incoming = delivered.where(F.col("transaction_id").isNotNull())
    unkeyed = delivered.where(F.col("transaction_id").isNull())
    if current is None:
        contested, untouched = incoming, None
    else:
        # The delivery has no fewer rows than distinct keys, so its row count
        # bounds the key set without computing it first.
        touched = bounded_broadcast(incoming.select(*keys).distinct(), source=delivered)
        contested = current.join(touched, keys, "left_semi").unionByName(incoming)
        untouched = current.join(touched, keys, "left_anti")
        # a file that is delivered again replaces its own rows without an id
        files = [F.col("_ingested_at").eqNullSafe(F.col("_again_at")), F.col("_source_file").eqNullSafe(F.col("_again_file")),
                 F.col("transaction_id").isNull()]
        again = unkeyed.select(F.col("_ingested_at").alias("_again_at"), F.col("_source_file").alias("_again_file")).distinct()
        untouched = untouched.join(again, files, "left_anti")
    parktech = _winners(contested.where(F.col("provider") == PARKTECH), earliest_entry=True)
    others = _winners(contested.where(F.col("provider") != PARKTECH), earliest_entry=False)
    merged = parktech.unionByName(others).unionByName(unkeyed)
    return merged if untouched is None else merged.unionByName(untouched)

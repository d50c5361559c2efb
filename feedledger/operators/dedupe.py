"""Keeping one row per identifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedledger.functions.times import parse_time
from feedledger.specs import FeedSpec


def keep_first(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per non-NULL ``key``: the first by ``order``.  NULL keys all stay.

    ``row_number() == 1`` over the key lets the planner put a partial
    group limit before the shuffle, so a key repeated on many rows is cut
    to one row per input partition before it moves.  Each NULL-key row gets a
    number of its own as part of the key, so these rows stay, spread over all
    tasks, and the input is read once.
    """
    w = Window.partitionBy(key, "_alone").orderBy(*order)
    return (
        df.withColumn("_alone", F.when(F.col(key).isNull(), F.monotonically_increasing_id()))
        .withColumn("_keep_rank", F.row_number().over(w))
        .where(F.col("_keep_rank") == 1)
        .drop("_keep_rank", "_alone")
    )


def earliest_entry_order(spec: FeedSpec, by_load_time: bool = True) -> list[Column]:
    """Total order for 'the stay with the earliest entry wins'.

    Earliest parsed entry first (NULL or unparseable last), then the
    earliest load, the source file, and finally every other feed column as
    text, NULL last, so the kept row never depends on input order.  Without
    ``by_load_time`` it does not depend on when each file was landed either.
    """
    entry = parse_time(F.col(spec.entry_column), spec.time_pattern)
    load = [F.col("_ingested_at").asc_nulls_last()] if by_load_time else []
    order = [entry.asc_nulls_last(), *load, F.col("_source_file").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in spec.columns if c != spec.id_column]
    return order


def dedupe_earliest(raw: DataFrame, spec: FeedSpec, by_load_time: bool = True) -> DataFrame:
    """Raw feed rows with one row per transaction id (earliest entry wins)."""
    return keep_first(raw, spec.id_column, earliest_entry_order(spec, by_load_time))

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.session import run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write to the cluster's shared folder and read back, which cuts the lineage."""
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) is connected with.

    Returns node and ``root``.  Every node points to a smaller neighbour or to
    itself.  In turns, a node's larger neighbours and then its smaller ones are
    tied to the smallest node around it, until nothing changes; distances
    shrink by a constant factor in each round.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("__low"))

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = stored(edges, "links")
    before = None
    while True:
        # larger neighbours go to the smallest node around
        both = edges.union(edges.select("b", "a"))
        around = smallest(both).select("a", F.least("a", "__low").alias("__low"))
        large = both.where("b > a").join(around, "a").select(F.col("b").alias("a"), F.col("__low").alias("b")).distinct()
        # smaller neighbours, and the node itself, go to the smallest of them
        low = smallest(large)
        small = large.join(low, "a").where("b != __low").select(F.col("b").alias("a"), F.col("__low").alias("b"))
        edges = stored(small.union(low.select("a", F.col("__low").alias("b"))).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())

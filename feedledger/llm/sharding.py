"""Shards that each hold the corpus in its own proportions.

Rows are shuffled by a seeded hash within their source and ranked there.  A
row's fractional rank, (rank + 1/2) / rows of the source, spreads every source
evenly over 0 to 1; sorting all rows by it interleaves the sources, and cutting
the sorted rows into equal runs gives shards whose row counts differ by one at
most and whose mixtures match the corpus.

No source is ranked in one task: rows are dealt into buckets by the leading
bits of what they are sorted by, the buckets are counted, and a row's rank is
the rows in earlier buckets plus its rank within its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Buckets in which a source, or the whole corpus, is ranked side by side.
RANK_BUCKETS = 4096


def ranked(rows: DataFrame, group: list[str], bucket: str, order: list[Column], rank: str, total: str) -> DataFrame:
    """Add each row's rank from 0 within ``group`` and the group's row count.

    ``bucket`` is a column that never falls along ``order``; only rows of one
    group and bucket are sorted together.
    """
    counts = rows.groupBy(*group, bucket).agg(F.count(F.lit(1)).alias("__rows"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *(F.col(g).alias(f"__of_{g}") for g in group), F.col(bucket).alias("__of_bucket"),
        F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"),
        F.sum("__rows").over(whole).alias(total))
    here = Window.partitionBy(*group, bucket).orderBy(*order)
    same = [F.col(g).eqNullSafe(F.col(f"__of_{g}")) for g in group]
    joined = rows.withColumn("__here", F.row_number().over(here) - 1).join(
        offsets, [*same, F.col(bucket) == F.col("__of_bucket")])
    return (joined.withColumn(rank, F.col("__before") + F.col("__here"))
            .drop("__here", "__before", "__of_bucket", *(f"__of_{g}" for g in group)))


def assign_shards(docs: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """Give every document a shard and a slot in it.

    Returns doc_id, source, size (UTF-8 bytes of the text plus 8 for its
    length field), text_crc32, shard (from 0) and slot (gapless from 0 in each
    shard).  Rows with a NULL source form a source of their own, a NULL text
    counts as empty, and repeated rows are placed one by one.  Ties are broken
    by id and text, so a row lands in the same slot however the input is split.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = rows.withColumn("__order", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size"), 1))
    rows = rows.withColumn("__bucket", F.floor(F.col("__order") * (RANK_BUCKETS / 2.0 ** 63)))
    ties = [F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    in_source = ranked(rows, ["source"], "__bucket", [F.col("__order"), *ties], "__rank", "__source_rows")
    in_source = in_source.withColumn("__fraction", (F.col("__rank") + 0.5) / F.col("__source_rows"))
    in_source = in_source.withColumn("__band", F.floor(F.col("__fraction") * RANK_BUCKETS)).withColumn("__all", F.lit(0))
    everywhere = ranked(in_source, ["__all"], "__band", [F.col("__fraction"), F.col("source"), *ties], "__place", "__total")
    # shard s holds the places from ceil(s * total / shards) on
    shard = F.expr(f"cast((__place * {shards}) div __total as int)")
    first = F.expr(f"(shard * __total + {shards - 1}) div {shards}")
    return (everywhere.withColumn("shard", shard).withColumn("slot", (F.col("__place") - first).cast("long"))
            .select("doc_id", "source", "size", "text_crc32", "shard", "slot"))


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    placed = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")

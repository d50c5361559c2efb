"""From raw documents to token ids: the corpus pipeline.

Each stage takes the documents that the one before it kept and returns
documents again; the last one adds their token ids.  Between stages the
documents are written to the cluster's shared folder, so a lost executor costs
no more than the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.llm import byte_pairs, mixing, overlap_join, private_data, toxicity
from feedledger.llm.components import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that a classifier trained on the labels rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit(docs, labels, ~toxicity.is_held_out(F.col("doc_id")))
    scored = toxicity.add_toxicity(docs, model, "__toxicity")
    return scored.where(F.col("__toxicity") < toxicity.THRESHOLD).drop("__toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its runs of five words."""
    return overlap_join.keep_one_of_each(docs, 5, 80)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in the place of personal data."""
    return private_data.redact_private_data(docs)


def rebalance(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that small sources, languages and topics gain weight."""
    # whole rows travel in one column, so none of theirs is taken for one of the mixture's
    rows = docs.select("doc_id", "text", "source", "lang", F.struct(*docs.columns).alias("__row"))
    return mixing.mix(rows).where("kept").select("__row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's token ids."""
    return byte_pairs.add_token_ids(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", redact),
    ("mixture", rebalance),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs

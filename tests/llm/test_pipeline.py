"""The corpus pipeline, stage by stage, on small rows made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

#: Names that the stages use themselves stand in the documents, too.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, topic string, n_tokens string, kept string, score string"


def write_corpus(spark, folder):
    rng = random.Random(14)
    # invented words; every fourth text holds an invented insult, and some texts are copies
    words = ["".join(rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(3)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=50) + (["blockhead"] if k % 4 == 0 else [])) for k in range(240)]
    texts += [texts[1], texts[2] + " end", None, "", "write to anna@example.com today"]
    rows = [(k, t, "en" if k % 3 else None, f"s{k % 2}", len(t or ""), "own topic", "own number", "own mark", None) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = spark.range(240).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    labels.write.parquet(f"{folder}/labels.parquet")
    return docs


def test_stages_hand_on_whole_documents(spark, scratch):
    docs = write_corpus(spark, scratch)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch).persist()
        assert kept.columns == docs.columns, name
        assert kept.where("topic != 'own topic' or n_tokens != 'own number' or kept != 'own mark'").isEmpty(), name
        if name == "near copies":
            assert {240, 241}.isdisjoint(r.doc_id for r in kept.collect())
        if name == "personal data":
            assert kept.where("doc_id = 244").first().text == "write to <EMAIL> today"
        docs = kept
    encoded = corpus_pipeline.run(spark, scratch)
    assert encoded.where("doc_id % 4 = 0 and doc_id < 240").count() < 6
    assert encoded.count() == docs.count() and encoded.where("token_ids is null").isEmpty()


def test_stages_take_empty_tables(spark, scratch):
    docs = write_corpus(spark, scratch)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch).count() == 0

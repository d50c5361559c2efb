"""Toxic texts found by subword embeddings and a linear softmax.

A word is the bag of its character n-grams.  Their embeddings are averaged and
a linear softmax on the average says how toxic the word is, so a misspelling
that was never seen still shares most n-grams with the word it stems from.  A
text is as toxic as its worst words: the scores of its strongest few are pooled
by log-sum-exp, so harmless words never add up, however long a text is.
Embeddings and softmax are trained together on the labels of whole texts, where
all words are pooled, so that each of them is learned from.

The model is fitted in numpy on a bounded sample of labelled documents.  As
averaging and softmax are linear, scoring needs one number for each n-gram.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import nlargest
from math import fsum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NGRAMS = (3, 4, 5)
BUCKETS = 1 << 17
WIDTH = 16
#: At most so many documents of each label are learned from, none longer than this.
SAMPLE_TOXIC, SAMPLE_CLEAN, SAMPLE_CHARS = 3000, 6000, 40_000
#: From this score on a text counts as toxic.
THRESHOLD = 0.3
#: A text's score is pooled over so many of its words, those with the highest scores.
STRONGEST = 8
#: Word scores that a worker remembers before it starts anew.
REMEMBERED_WORDS = 200_000
#: A small sample is gone through more often, until so many steps were taken.
LEAST_STEPS = 300
#: Words whose n-grams are hashed in one go.
SPLIT_TOGETHER = 20_000
EDGES = "".join(chr(c) for c in range(33, 128) if not chr(c).isalnum())


def words_of(text: str | None) -> list[str]:
    """Lower-case words between white space, signs at their ends still on."""
    return (text or "").lower().split()


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of ``<word>`` for all words, and each word's number of them."""
    marked = [f"<{w.strip(EDGES)}>" for w in words]
    points = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(m) for m in marked])
    found, owners = [], []
    rolled = points
    for n in range(2, max(NGRAMS) + 1):
        rolled = (rolled[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ points[n - 1:]
        rolled = rolled ^ (rolled >> np.uint64(31))
        if n in NGRAMS:
            whole = word[:len(rolled)] == word[n - 1:]  # not across two words
            mixed = rolled[whole] * np.uint64(0xD6E8FEB86659FD93)
            found.append(((mixed >> np.uint64(40)) % np.uint64(BUCKETS)).astype(np.int32))
            owners.append(word[:len(rolled)][whole])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order], np.bincount(owner, minlength=len(words))


@dataclass
class Model:
    """What each n-gram adds to the score of a word, and the score of a word without any."""

    ngram_scores: np.ndarray
    base: float

    def score_words(self, words: list[str]) -> np.ndarray:
        buckets, counts = subwords(words)
        sums = np.add.reduceat(np.append(self.ngram_scores[buckets], 0.0), np.cumsum(counts) - counts)
        return np.where(counts > 0, sums / np.maximum(counts, 1), 0.0) + self.base


def stretches(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions of several runs, one run after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def train(texts: Iterable[list[str]], toxic: np.ndarray, epochs: int = 10, batch: int = 128, seed: int = 5) -> Model:
    """Fit embeddings and softmax on texts, given as their distinct words.

    Half of the n-grams are left out at random in every step, so that a word is
    recognised by any part of it.  Without both labels there is nothing to
    tell apart, and every text scores near 0.
    """
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    softmax = rng.normal(0, 0.1, WIDTH).astype(np.float32)  # toxic minus clean weights
    base = -9.0
    vocabulary: dict[str, int] = {}
    rows = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words], np.int32) for words in texts]
    labels = np.array([y for y, row in zip(toxic.tolist(), rows, strict=True) if len(row)], float)
    rows = [row for row in rows if len(row)]
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(BUCKETS, np.float32), base)
    words = list(vocabulary)
    parts = [subwords(words[k:k + SPLIT_TOGETHER]) for k in range(0, len(words), SPLIT_TOGETHER)]
    buckets, counts = (np.concatenate(p) for p in zip(*parts, strict=True))
    starts = np.cumsum(counts) - counts
    del vocabulary, words, parts

    epochs = max(epochs, -(-LEAST_STEPS * batch // len(rows)))
    moments = [np.zeros_like(embedding), np.zeros_like(embedding), np.zeros_like(softmax), np.zeros_like(softmax)]
    step = 0
    for epoch in range(epochs):
        pace = 0.03 * (1 - epoch / epochs)
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            words = np.concatenate([rows[k] for k in chosen])
            sizes = np.array([len(rows[k]) for k in chosen])
            firsts = np.cumsum(sizes) - sizes
            grams = buckets[stretches(starts[words], counts[words])]
            owner = np.repeat(np.arange(len(words)), counts[words])
            use = rng.random(len(grams), dtype=np.float32) < 0.5
            grams, owner = grams[use], owner[use]
            share = 1.0 / np.maximum(np.bincount(owner, minlength=len(words)), 1)
            scores = np.bincount(owner, (embedding @ softmax)[grams], len(words)) * share + base
            most = np.repeat(np.maximum.reduceat(scores, firsts), sizes)
            weights = np.exp(scores - most)
            sums = np.add.reduceat(weights, firsts)
            pooled = most[firsts] + np.log(sums)
            error = 1 / (1 + np.exp(-pooled)) - labels[chosen]
            slope = np.repeat(error / sums, sizes) * weights * share / len(chosen)
            by_gram = np.bincount(grams, slope[owner], BUCKETS).astype(np.float32)
            step += 1
            slopes = (by_gram[:, None] * softmax, by_gram @ embedding)
            for k, (value, grad) in enumerate(zip((embedding, softmax), slopes, strict=True)):  # Adam
                mean, square = moments[2 * k], moments[2 * k + 1]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                value -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return Model((embedding @ softmax).astype(np.float32), base)


def fit(docs: DataFrame, labels: DataFrame, use: Column | None = None) -> Model:
    """Learn from labelled documents for which ``use``, a condition on doc_id, holds.

    Labels that are NULL, or whose document is missing or has no text, are left out.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    known = known if use is None else known.where(use)
    by_chance = F.xxhash64(F.lit(3), "doc_id")
    toxic = known.where("toxic = 1").orderBy(by_chance, "doc_id").limit(SAMPLE_TOXIC)
    clean = known.where("toxic = 0").orderBy(by_chance, "doc_id").limit(SAMPLE_CLEAN)
    sample = toxic.unionByName(clean)
    texts = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS)
    distinct = F.array_distinct(F.split(F.lower("text"), r"\s+"))
    rows = (texts.join(F.broadcast(sample), "doc_id")  # at most SAMPLE_TOXIC + SAMPLE_CLEAN ids
            .select("doc_id", "toxic", F.array_join(distinct, " ").alias("words")))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32()), ("words", pa.string())]))
        table = table.sort_by([("doc_id", "ascending"), ("words", "ascending")])  # one model, however rows arrive
        model = train((words.as_py().split() for words in table["words"]), table["toxic"].to_numpy())
        yield pa.RecordBatch.from_pydict({"scores": pa.array([model.ngram_scores.tobytes()], pa.binary()), "base": [model.base]})

    typed = rows.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "words")
    # the sample is bounded, so one task learns from all of it
    learned = typed.repartition(1).mapInArrow(learn, "scores binary, base double").first()
    return Model(np.frombuffer(learned.scores, np.float32), learned.base) if learned else train([], np.empty(0))


def add_toxicity(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """Add each text's score from 0 to 1; NULL and empty texts score 0.

    All other rows and columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                new = [w for w in set(words) if w not in known]
                if new:
                    if len(known) > REMEMBERED_WORDS:
                        known.clear()
                        new = list(set(words))
                    known.update(zip(new, np.exp(model.score_words(new).astype(float)).tolist(), strict=True))
                odds = fsum(nlargest(STRONGEST, [known[w] for w in set(words)]))  # the same in any order
                scores.append(odds / (1 + odds))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], names=batch.schema.names)

    marked = docs.drop(column).withColumn(column, F.lit(0.0))
    return marked.mapInArrow(score, marked.schema)


def is_held_out(doc_id: Column) -> Column:
    """One document in four is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that has not seen the held-out ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~is_held_out(F.col("doc_id")))
    return add_toxicity(docs, model, "score").select(
        "doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

"""Collocations: frequent phrases whose words belong together.

Phrases are counted by dynamic itemset counting.  The corpus is dealt to
shards, and a scan takes one shard after another, in a circle.  A phrase is
counted from the moment on when both phrases that are one word shorter have
reached the threshold, and for one full circle, so it has met every shard once.
Longer phrases thus start while shorter ones are still being counted, and the
scan ends when no phrase is under way.

Tasks learn which phrases have reached the threshold from a table of slots with
a fixed size, which holds the step at which a phrase of that slot did.  Phrases
that share a slot can only start the counting of a phrase too early, never
change a count.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedledger.session import brief_shuffles, run_dir

SHARDS = 2
#: The table has 2 ** SLOT_BITS slots of one byte, and every task holds it.
SLOT_BITS = 24
NEVER = 255
#: Bytes of text whose words a task holds at once, and words whose numbers it remembers.
SEGMENT = 2 << 20
REMEMBERED_WORDS = 200_000
#: Phrases that a task hands on at once.
TOGETHER = 50_000
NO_LANGUAGE = "und"

BREAK = b"."


def plain_bytes() -> bytes:
    """A translation of bytes: small letters, BREAK for the signs between pieces, a space for a tab."""
    table = bytearray(range(256))
    table[ord("A"):ord("Z") + 1] = range(ord("a"), ord("z") + 1)
    for sign in b".,;:!?\x0a\x0b\x0c\x0d":
        table[sign] = ord(BREAK)
    table[ord("\t")] = ord(" ")
    return bytes(table)


PLAIN = plain_bytes()


class WordNumbers(dict):
    """A 64-bit number for each word, the same in every task; 0 stands for a break."""

    def __missing__(self, word: bytes) -> int:
        number = 0 if word == BREAK else int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little") or 1
        self[word] = number
        return number


WORDS = WordNumbers()


def word_numbers(words: list[bytes]) -> np.ndarray:
    if len(WORDS) > REMEMBERED_WORDS:
        WORDS.clear()
    return np.fromiter(map(WORDS.__getitem__, words), np.uint64, len(words))


def longer(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The numbers of phrases with one more word behind each."""
    return (phrases ^ phrases >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + words


def slots(phrases: np.ndarray, lang: str, size: int) -> np.ndarray:
    """The slots of phrases in a table of ``size`` slots, a power of two."""
    own = np.uint64(WORDS[lang.encode()])
    return (longer(phrases, own) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def texts_by_language(batch: pa.RecordBatch, size: int) -> Iterator[tuple[str, list[bytes]]]:
    """The plain texts of a batch in lists of one language, each handed on once it holds ``size`` bytes."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for lang, text in zip(batch.column("lang"), batch.column("text").cast(pa.binary()), strict=True):
        lang = lang.as_py()
        held.setdefault(lang, []).append(text.as_py().translate(PLAIN))
        sizes[lang] = sizes.get(lang, 0) + len(held[lang][-1])
        if sizes[lang] >= size:
            sizes[lang] = 0
            yield lang, held.pop(lang)
    while held:
        yield held.popitem()


def segments(texts: list[bytes]) -> Iterator[bytes]:
    """All texts with breaks between them, cut at breaks into parts of about SEGMENT bytes."""
    joined = BREAK.join(texts)
    at = 0
    while at < len(joined):
        end = len(joined)
        if end - at > SEGMENT:
            end = joined.rfind(BREAK, at, at + SEGMENT)
            if end <= at:
                end = joined.find(BREAK, at + SEGMENT)
            if end < 0:
                end = len(joined)
        yield joined[at:end]
        at = end + 1


def cut_out(text: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """The parts of a text, given as bytes, that lie between these places."""
    offsets = np.zeros(len(begins) + 1, np.int64)
    np.cumsum(ends - begins, out=offsets[1:])
    taken = text[np.repeat(begins - offsets[:-1], ends - begins) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(begins), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken))


def count_equal(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of one of each different value, and how often each occurs."""
    order = np.argsort(values)
    values = values[order]
    edges = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return order[edges], np.diff(np.append(edges, len(values)))


def count_segment(segment: bytes, lang: str, since: np.ndarray, step: int, shards: int, longest: int
                  ) -> Iterator[tuple[int, int, pa.StringArray, np.ndarray]]:
    """(words, start, phrases, counts) of all phrases that are under way at ``step``.

    ``start`` is the step with which the counting of these phrases began.  The
    number of all words comes as the count of the empty phrase.
    """
    spaced = segment.replace(BREAK, b" . ") + b" "
    while b"  " in spaced:
        spaced = spaced.replace(b"  ", b" ")
    spaced = spaced.lstrip()
    text = np.frombuffer(spaced, np.uint8)
    ends = np.flatnonzero(text == ord(" "))
    edges = np.append(0, ends + 1)
    begins = edges[:-1]
    words = pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(spaced)])
    words = words.dictionary_encode()  # each with the space behind it
    different = words.dictionary.buffers()[2].to_pybytes().split(b" ")[:len(words.dictionary)]
    single = word_numbers(different)[words.indices.to_numpy()]
    places = np.flatnonzero(single)  # where a phrase begins that may be frequent
    phrases = single[places]
    if step < shards and len(places):
        yield 0, 0, pa.array([""]), np.array([len(places)])
    starts = np.zeros(len(places), np.int64)
    for n in range(1, longest + 1):
        if n > 1:
            # the phrase without its last word and the one without its first word stand side by side
            reached = since[slots(phrases, lang, len(since))]
            pairs = np.flatnonzero((np.diff(places) == 1) & (reached[1:] <= step) & (reached[:-1] <= step))
            # a shared slot may tell too early a step; no phrase starts before the shorter ones within it
            starts = np.maximum(np.maximum(starts[pairs], starts[pairs + 1]), np.maximum(reached[pairs], reached[pairs + 1]))
            places = places[pairs]
            phrases = longer(phrases[pairs], single[places + n - 1])
        counted = np.flatnonzero(starts + shards > step)
        first, counts = count_equal(phrases[counted])
        first = counted[first]
        for start in np.unique(starts[first]).tolist():
            mine = np.flatnonzero(starts[first] == start)
            for some in np.split(mine, range(TOGETHER, len(mine), TOGETHER)):
                at = places[first[some]]
                yield n, start, cut_out(text, begins[at], ends[at + n - 1]), counts[some]


COUNTS = "lang string, words int, start int, phrase string, seen long"


def count_shard(texts: DataFrame, shared: Broadcast, step: int, shards: int, longest: int) -> DataFrame:
    """Counts of the phrases under way in one shard, still to be added up.

    ``shared`` is the compressed table of slots.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = np.frombuffer(zlib.decompress(shared.value), np.uint8)
        for batch in batches:
            for lang, held in texts_by_language(batch, SEGMENT):
                for segment in segments(held):
                    for n, start, found, counts in count_segment(segment, lang, since, step, shards, longest):
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(lang, len(found)), pa.repeat(pa.scalar(n, pa.int32()), len(found)),
                             pa.repeat(pa.scalar(start, pa.int32()), len(found)),
                             found, pa.array(counts, pa.int64())],
                            names=["lang", "words", "start", "phrase", "seen"])

    return texts.select("lang", "text").mapInArrow(count, COUNTS)


def slots_of(phrases: DataFrame, size: int) -> np.ndarray:
    """The slots of phrases; there are never more of them than the table has."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang, phrase in zip(*(batch.column(c).to_pylist() for c in ("lang", "phrase")), strict=True):
                numbers = word_numbers(phrase.encode().split(b" "))
                number = numbers[:1]
                for k in range(1, len(numbers)):
                    number = longer(number, numbers[k:k + 1])
                found.append(slots(number, lang, size))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found) if found else [], pa.int64())], names=["slot"])

    return phrases.select("lang", "phrase").mapInArrow(find, "slot long").distinct().toArrow()["slot"].to_numpy()


def count_phrases(docs: DataFrame, longest: int = 5, least: int = 100, shards: int = SHARDS,
                  slot_bits: int = SLOT_BITS) -> DataFrame:
    """All phrases of up to ``longest`` words that occur at least ``least`` times.

    Returns lang, words, phrase and ``seen``, its exact count within the
    language.  A row with 0 words and an empty phrase has the number of all
    words, where there are at least ``least``.  A NULL text counts as empty, a
    NULL lang as ``und``.
    """
    spark = docs.sparkSession
    root = run_dir(spark, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").where("text is not null")
    (texts.withColumn("shard", F.monotonically_increasing_id() % shards)
     .write.option("compression", "zstd").partitionBy("shard").parquet(f"{root}/texts"))
    dealt = spark.read.schema("lang string, text string, shard int").parquet(f"{root}/texts")

    since = np.full(1 << slot_bits, NEVER, np.uint8)
    finished, under_way = [], None
    step = 0
    while step < shards or ((since <= step) & (since.astype(int) + shards > step)).any():
        shared = spark.sparkContext.broadcast(zlib.compress(since.tobytes(), 1))
        new = count_shard(dealt.where(F.col("shard") == step % shards), shared, step, shards, longest)
        rows = new.withColumn("fresh", F.col("seen"))
        if under_way is not None:
            rows = rows.unionByName(under_way.withColumn("fresh", F.lit(0).cast("long")))
        path = f"{root}/counts/{step}"
        frequent = F.col("seen") >= least
        step += 1
        # a rare phrase is of no more use once its circle is full
        with brief_shuffles(spark):
            (rows.groupBy("lang", "words", "start", "phrase").agg(F.sum("seen").alias("seen"), F.sum("fresh").alias("fresh"))
             .where((F.col("start") + shards > step) | frequent).write.option("compression", "zstd").parquet(path))
        shared.destroy()
        counted = spark.read.schema(f"{COUNTS}, fresh long").parquet(path)
        # this step was the last one of the phrases that began a circle ago
        finished.append(counted.where((F.col("start") + shards == step) & frequent))
        under_way = counted.where(F.col("start") + shards > step).drop("fresh")
        reached = slots_of(counted.where(frequent & (F.col("seen") - F.col("fresh") < least) & F.col("words").between(1, longest - 1)),
                           len(since))
        since[reached] = np.minimum(since[reached], step)
    found = finished[0]
    for more in finished[1:]:
        found = found.union(more)
    return found.select("lang", "words", "phrase", "seen")


def part(first: Column, length: Column) -> Column:
    return F.array_join(F.slice("parts", first, length), " ")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, contained_percent: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language, by how much oftener they occur than their parts suggest.

    A phrase is cut in two where that gives the lowest score, floor(1000 * a *
    n / (l * r)), with the counts of the phrase (a), of all words (n) and of
    both parts (l, r).  Phrases are left out that stand within a longer one
    with at least ``contained_percent`` of their count.  Ties go to the higher
    count, then to the phrase that comes first byte by byte.
    """
    counts = count_phrases(docs, longest, least)
    path = f"{run_dir(docs.sparkSession, 'phrases')}/frequent"
    counts.write.parquet(path)
    counts = docs.sparkSession.read.schema(counts.schema).parquet(path)

    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("seen").alias("a"), F.split("phrase", " ").alias("parts"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("words") - F.col("k"))})

    def count_of(phrase: str, name: str) -> DataFrame:
        return counts.where("words > 0").select("lang", F.col("phrase").alias(phrase), F.col("seen").alias(name))

    totals = counts.where("words = 0").select("lang", F.col("seen").alias("n"))
    cuts = cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"]).join(totals, "lang")
    score = F.expr("(1000 * cast(a as decimal(38,0)) * n) div (cast(l as decimal(38,0)) * r)")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    within = phrases.where("words > 2").select(
        "lang", "a", "words", "parts", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("length"))
    within = within.select("lang", "a", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("words") - F.col("length") + 1), lambda first: part(first, F.col("length")))).alias("phrase"))
    within = within.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(within, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < contained_percent * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best collocations of each language in the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))

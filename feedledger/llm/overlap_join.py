"""Exact similarity join of documents on their sets of word runs.

Two documents are linked when the runs they share are at least a given share
of all runs that either has.

1. All runs are counted.  A run that only one document has can't be shared, so
   from here on a document is the list of its other runs, rarest first, and
   one that has too few of them is linked with nothing and is done.
2. Any two linked documents share one of their rarest runs.  Documents that
   are connected through such runs form a group; no link leaves a group.
3. In each group, partners are found by a T-occurrence search with
   DivideSkip: of the inverted lists of a document's runs the short ones are
   merged with a heap, and documents that occur there often enough are looked
   up in the long ones by binary search.

Only links that connect something new are sought and kept, so a group of
thousands of near copies yields a tree and not all its pairs.  Documents with
equal sets count as one from step 2 on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import merge
from itertools import groupby
from math import log2

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.llm.components import connected, stored
from feedledger.llm.word_runs import run_sets, together

#: Runs in a bucket are told apart by 40 bits, stored as 32 and 8.
LOW_BITS = 40
#: A group with more runs than this is searched in several parts.
PART_RUNS = 4_000_000
#: Weight of merging against probing in the choice of the long lists.
MERGE_WEIGHT = 0.0085
#: So many copies, 16 bytes each, are sent to every task; more are joined by a shuffle.
BROADCAST_COPIES = 2_000_000

ABOUT = ["ids", "named", "text_hashes", "digests", "sizes"]
SENT = f"bucket int, batch string, {', '.join(f'{name} binary' for name in ABOUT)}, owners binary, low binary, high binary"
ANSWERED = f"{SENT}, rarity binary"
DOCUMENT = "doc_id long, text_hash long, n_shingles long, digest binary, runs binary"


def packed(values: np.ndarray, kind: str) -> bytes:
    return np.ascontiguousarray(values, dtype=kind).tobytes()


def pack_owners(owners: np.ndarray) -> bytes:
    """Ascending numbers as the steps between them, each in as few bytes as the widest needs."""
    steps = np.diff(owners, prepend=0)
    return packed(steps, np.min_scalar_type(int(steps.max(initial=0))))


def unpack_owners(steps: bytes, n: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, f"<u{len(steps) // n}"), dtype=np.int64) if n else np.empty(0, np.int64)


def unpack_runs(low: bytes, high: bytes, bucket: int) -> np.ndarray:
    """Runs that tell apart all that were dealt into any bucket."""
    high = np.frombuffer(high, "u1").astype(np.uint64) << np.uint64(32)
    return np.frombuffer(low, "<u4") | high | np.uint64(bucket << LOW_BITS)


def rarity(df: np.ndarray) -> np.ndarray:
    """Document counts in a byte that keeps their order: exact below 128, then by powers of two."""
    return np.where(df < 128, df, 121 + np.log2(df).astype(int)).astype(np.uint8)


def send_runs(docs: DataFrame, n: int, buckets: int) -> DataFrame:
    """Every document's runs, dealt into buckets; one row a bucket for many documents."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start, stop in together(batch.column(1)):
                number += 1
                ids = batch.column(0).slice(start, stop - start)
                sets = run_sets(batch.column(1).slice(start, stop - start), n)
                digests = [hashlib.blake2b(s, digest_size=16).digest() for s in sets]
                sizes = np.array([len(s) for s in sets])
                named, known = packed(ids.is_valid().to_numpy(zero_copy_only=False), "?"), packed(ids.fill_null(0).to_numpy(), "<i8")
                text_hashes = packed(batch.column(2).slice(start, stop - start).to_numpy(), "<i8")
                # equal stretches of the input are different batches
                name = f"{partition}-{number}"
                runs = np.concatenate(sets)
                owner = np.repeat(np.arange(len(sets)), sizes)
                bucket = ((runs >> np.uint64(LOW_BITS)) % np.uint64(buckets)).astype(np.uint16 if buckets < 1 << 16 else np.uint32)
                order = np.argsort(bucket, kind="stable")
                runs, owner = runs[order], owner[order]
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                home = (partition + number) % buckets
                rows = []
                for b in range(buckets):
                    own = slice(edges[b], edges[b + 1])
                    if edges[b] == edges[b + 1] and b != home:
                        continue
                    about = (known, named, text_hashes, b"".join(digests), packed(sizes, "<u4")) if b == home else (None,) * len(ABOUT)
                    rows.append((b, name, *about, pack_owners(owner[own]),
                                 packed(runs[own] & np.uint64(0xFFFFFFFF), "<u4"), packed((runs[own] >> np.uint64(32)) & np.uint64(0xFF), "u1")))
                columns = zip(*rows, strict=True)
                kinds = [pa.int32(), pa.string(), *[pa.binary()] * (len(ABOUT) + 3)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                 names=[c.split()[0] for c in SENT.split(", ")])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(send, SENT)


def keep_shared(table: pa.Table) -> pa.Table:
    """One bucket's runs without those that only one document has, with how rare they are."""
    bucket = table["bucket"][0].as_py()
    lows, highs, steps = (table[name].to_pylist() for name in ("low", "high", "owners"))
    runs = np.concatenate([unpack_runs(low, high, bucket) for low, high in zip(lows, highs, strict=True)])
    _, inverse, df = np.unique(runs, return_inverse=True, return_counts=True)
    shared, rare = (df > 1)[inverse], rarity(df)[inverse]
    kept, at = [], 0
    for low, high, own_steps in zip(lows, highs, steps, strict=True):
        n = len(high)
        own = shared[at:at + n]
        kept.append((pack_owners(unpack_owners(own_steps, n)[own]), packed(np.frombuffer(low, "<u4")[own], "<u4"),
                     packed(np.frombuffer(high, "u1")[own], "u1"), packed(rare[at:at + n][own], "u1")))
        at += n
    rows = table.drop_columns(["owners", "low", "high"])
    for name, values in zip(("owners", "low", "high", "rarity"), zip(*kept, strict=True), strict=True):
        rows = rows.append_column(name, pa.array(values, pa.binary()))
    return rows


def gather_documents(percent: int):
    """A function that puts the documents of one batch together again."""
    def gather(table: pa.Table) -> pa.Table:
        about = next(r for r in table.select(ABOUT).to_pylist() if r["ids"] is not None)
        ids, sizes = np.frombuffer(about["ids"], "<i8"), np.frombuffer(about["sizes"], "<u4").astype(np.int64)
        parts = [c.to_pylist() for c in table.select(["owners", "low", "high", "bucket"]).columns]
        owner = np.concatenate([unpack_owners(steps, len(high)) for steps, _, high, _ in zip(*parts, strict=True)])
        runs = np.concatenate([unpack_runs(*part) for part in zip(*parts[1:], strict=True)])
        rare = np.concatenate([np.frombuffer(r, "u1") for r in table["rarity"].to_pylist()])
        shared = np.bincount(owner, minlength=len(ids))
        hopeful = (100 * shared >= percent * sizes) & (sizes > 0)
        mine = hopeful[owner]
        owner, runs, rare = owner[mine], runs[mine], rare[mine]
        order = np.lexsort((runs, rare, owner))
        edges = np.searchsorted(owner[order], np.arange(len(ids) + 1))
        runs = runs[order]
        held = [packed(runs[edges[k]:edges[k + 1]], "<u8") if hopeful[k] else None for k in range(len(ids))]
        named = np.frombuffer(about["named"], "?")
        return pa.table({"doc_id": pa.array(ids, pa.int64(), mask=~named),
                         "text_hash": np.frombuffer(about["text_hashes"], "<i8"), "n_shingles": sizes,
                         "digest": pa.array([about["digests"][16 * k:16 * k + 16] for k in range(len(ids))], pa.binary()),
                         "runs": pa.array(held, pa.binary())})
    return gather


def rarest_runs(sets: DataFrame, percent: int) -> DataFrame:
    """For each set so many of its rarest runs that any linked set has one of them, too."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, picked = [], []
            for digest, size, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                least = -(-percent * size // 100)
                runs = np.frombuffer(runs, "<i8")
                own = runs[:len(runs) - least + 1]
                digests += [digest] * len(own)
                picked.append(own)
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(np.concatenate(picked or [np.empty(0, np.int64)]), pa.int64())],
                                             names=["digest", "run"])

    return sets.select("digest", "n_shingles", "runs").mapInArrow(pick, "digest binary, run long")


def choose_long(lengths: np.ndarray, least: int) -> int:
    """How many of the longest lists to probe instead of merging them."""
    return min(least - 1, int(least / (MERGE_WEIGHT * log2(max(2, lengths.max())) + 1)))


def search_links(sets: list[np.ndarray], sizes: np.ndarray, sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which linked pairs connect.

    ``sets`` hold the runs that documents share, ``sizes`` count all their
    runs.  With two different ``sides``, only pairs across them are sought.
    """
    lengths = np.array([len(s) for s in sets])
    _, runs = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), lengths)
    order = np.argsort(runs, kind="stable")
    holders, edges = holders[order], np.searchsorted(runs[order], np.arange(runs.max() + 2))
    starts = np.cumsum(lengths) - lengths
    across = sides.min() != sides.max()
    group = np.arange(len(sets))
    links = []
    for x in range(len(sets)):
        size = int(sizes[x])
        least = -(-percent * size // 100)
        own = runs[starts[x]:starts[x] + lengths[x]]
        own = own[np.argsort(edges[own + 1] - edges[own], kind="stable")]
        n_long = choose_long(edges[own + 1] - edges[own], least)
        short, long = own[:len(own) - n_long], own[len(own) - n_long:]
        open_ = (group != group[x]) & (100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size))
        open_[:x] = False  # those have looked for x already
        if across:
            # both sides are searched from either end, as x only looks ahead
            open_ &= sides != sides[x]
        if not open_.any():
            continue
        lists = [holders[edges[r]:edges[r + 1]] for r in short]
        lists = [kept.tolist() for one in lists if len(kept := one[open_[one]])]
        often = [(y, n) for y, found in groupby(merge(*lists)) if (n := sum(1 for _ in found)) >= least - n_long]
        if not often:
            continue
        partners, counts = (np.array(c) for c in zip(*often, strict=True))
        needed = -(-percent * (size + sizes[partners]) // (100 + percent))
        for left, r in zip(range(len(long), 0, -1), long, strict=True):
            hopeful = counts + left >= needed
            if not hopeful.all():
                partners, counts, needed = partners[hopeful], counts[hopeful], needed[hopeful]
                if not len(partners):
                    break
            one = holders[edges[r]:edges[r + 1]]
            counts = counts + (one[np.minimum(np.searchsorted(one, partners), len(one) - 1)] == partners)
        for y in partners[counts >= needed].tolist():
            if group[y] != group[x]:
                links.append((x, y))
                group[group == group[y]] = group[x]
    return links


def find_links(placed: DataFrame, percent: int) -> DataFrame:
    """Search every (root, part) of ``placed``, whose rows lie sorted by them."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, members in groupby(rows, key=lambda row: row[:2]):
            _, _, sides, digests, sizes, runs = zip(*members, strict=True)
            if len(digests) > 1:
                found = search_links([np.frombuffer(r, "<u8") for r in runs], np.array(sizes), np.array(sides), percent)
                ends = [[digests[pair[k]] for pair in found] for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([pa.array(e, pa.binary()) for e in ends], names=["a", "b"])

    ordered = placed.select("root", "part", "side", "digest", "n_shingles", "runs")
    return ordered.mapInArrow(search, "a binary, b binary")


def place_in_parts(documents: DataFrame, sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Bring the members of each group together, large groups in parts.

    A group of g sides is searched in one part for each two sides and for each
    side, so any two members meet, and no part exceeds a bounded size.
    """
    members = roots.withColumnRenamed("node", "digest")
    lengths = documents.where("runs is not null").groupBy("digest").agg(F.max(F.length("runs") / 8).alias("length"))
    weights = lengths.join(members, "digest").groupBy("root").agg(F.ceil(F.sum("length") / PART_RUNS).cast("int").alias("sides"))
    # the runs, by far the widest column, move only once more, into their parts
    known = sets.join(members.join(weights, "root"), "digest")
    sided = known.withColumn("side", F.pmod(F.xxhash64("digest"), F.col("sides")).cast("int"))
    meets = F.transform(F.sequence(F.lit(0), F.col("sides") - 1), lambda other: F.concat_ws(
        "-", F.least("side", other), F.greatest("side", other)))
    return (sided.withColumn("part", F.explode(meets)).repartition("root", "part")
            .sortWithinPartitions("root", "part", "digest"))


def find_components(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Each document's component, named by one of its sets of word runs.

    Returns doc_id, text_hash, n_shingles and ``root``, one row per input row.
    A document without words belongs to none, and its root is NULL.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = send_runs(docs, n, buckets).groupBy("bucket").applyInArrow(keep_shared, ANSWERED)
    documents = stored(shared.groupBy("batch").applyInArrow(gather_documents(percent), DOCUMENT), "word-runs")

    sets = documents.where("runs is not null").groupBy("digest").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("runs").alias("runs"))
    rare = stored(rarest_runs(sets, percent), "rare-runs")
    hubs = rare.groupBy("run").agg(F.min("digest").alias("b"), F.max("digest").alias("__other")).where("b != __other")
    roots = connected(rare.join(hubs, "run").select(F.col("digest").alias("a"), "b"))
    links = find_links(place_in_parts(documents, sets, roots), percent)
    found = connected(links)

    ids = documents.drop("runs").join(found.withColumnRenamed("node", "digest"), "digest", "left")
    return ids.select("doc_id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "digest")).alias("root"))


def link_documents(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """Components of documents whose sets of word runs are alike.

    Returns doc_id, n_shingles (the size of the set) and component_id, the
    smallest doc_id that links lead to, the document's own included, one row
    per input row.  Documents without words, or with a NULL text, have an empty
    set and are linked with nothing.  A NULL doc_id stays NULL and takes the
    component's id from the others, if there are any.
    """
    ids = find_components(docs, n, percent)
    least = ids.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return ids.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies in the corpus: 85 percent of all runs of four words in common."""
    return link_documents(spark.read.parquet(f"{folder}/documents.parquet"), 4, 85)


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Leave one document of each component, the one with the smallest doc_id.

    All columns stay.  A document is known by its id and its text, so an id
    that different texts share takes none of them along.  Repeated rows are one
    document; a document without an id can't be named as a copy and stays.
    """
    known = stored(find_components(docs, n, percent).where("doc_id is not null"), "components")
    document = F.struct("doc_id", "text_hash")
    first = known.where("root is not null").groupBy("root").agg(F.min(document).alias("first"), F.count(F.lit(1)).alias("size"))
    copies = stored(known.join(first.where("size > 1"), "root").where(document != F.col("first"))
                    .select("doc_id", F.col("text_hash").alias("__text_hash")).distinct(), "copies")
    repeated = known.groupBy("doc_id", F.col("text_hash").alias("__text_hash")).count().where("count > 1").drop("count")

    key = ["doc_id", "__text_hash"]
    # the texts stay where they lie as long as the copies are few enough to go to them
    sent = F.broadcast(copies) if copies.count() <= BROADCAST_COPIES else copies
    kept = docs.withColumn("__text_hash", F.xxhash64("text")).join(sent, key, "left_anti")
    repeated = stored(repeated.join(copies, key, "left_anti"), "repeated")
    n_repeated = repeated.count()
    if n_repeated:
        sent = F.broadcast(repeated) if n_repeated <= BROADCAST_COPIES else repeated
        once = kept.join(sent, key, "left_semi").dropDuplicates(["doc_id", "text"])
        kept = kept.join(sent, key, "left_anti").unionByName(once)
    return kept.select(docs.columns)

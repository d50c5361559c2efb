"""Hard negatives: rows of other labels that score almost like a positive.

Candidates lie in Parquet blocks, in the order of a Hilbert curve, so that the
vectors of a block are close to each other.  Every block has a zone map: the
least and greatest value of each component.  From the zone maps alone,
interval arithmetic tells between which bounds all scores of an anchor with a
block lie, and a block is read only for anchors that look for scores in there.

An anchor looks for the best scores within windows.  Its positives are the best
of its own label in one open window; each positive then gives a window just
below its score for rows of other labels.  A small sample of the rows narrows
the windows beforehand: where it holds enough scores in a window, worse ones
can't be among the best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedledger.llm.components import stored
from feedledger.session import run_dir

#: Rows, at most twice as many, from which the curve's cells are set and windows are narrowed.
SAMPLE_ROWS = 2000
#: The curve runs through this many components, those that vary most, each cut into 2 ** BITS cells.
CURVE_COMPONENTS, BITS = 8, 4
BLOCK_BYTES, CHUNK_BYTES = 4 << 20, 64 << 20
ANCHOR_GROUP = 512
#: Zone maps that a task holds at once; with more of them the anchors are compared in turns.
ZONE_BYTES = 32 << 20
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max

Cells = dict[int, tuple[np.ndarray, np.ndarray]]


def whole_rows(vectors: DataFrame, label: Column, scale: int) -> DataFrame:
    """Rows of vec_id, label, vector and its width, with components floor(scale * x).

    Rows with a NULL id, label or vector, or with a component that is NULL or
    not finite, take no part.
    """
    sound = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), label.cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
        F.size("embedding").alias("width"),
    ).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull())


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(len(column), width)


# Order along the curve -------------------------------------------------------

def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The places of points on a Hilbert curve; ``cells`` has a row of coordinates for each."""
    axes = cells.T.astype(np.int64)
    for k in range(bits - 1, 0, -1):  # undo the turns of the curve, from coarse cells to fine ones
        bit, below = 1 << k, (1 << k) - 1
        for axis in axes:
            turned = (axis & bit) != 0
            swapped = np.where(turned, 0, (axes[0] ^ axis) & below)
            axis ^= swapped
            axes[0] ^= np.where(turned, below, swapped)
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    flips = np.zeros(len(cells), np.int64)
    for k in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] & (1 << k), (1 << k) - 1, 0)
    axes ^= flips
    place = np.zeros(len(cells), np.int64)
    for k in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | axis >> k & 1
    return place


def fit_cells(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The components that vary most and the borders that cut each into equally filled cells."""
    chosen = np.argsort(-vectors.var(axis=0), kind="stable")[:CURVE_COMPONENTS]
    return chosen, np.quantile(vectors[:, chosen], np.arange(1, 1 << BITS) / (1 << BITS), axis=0)


def along_curve(rows: DataFrame, cells: Cells, parts: int) -> DataFrame:
    """Rows with their ``place``, dealt to ``parts`` tasks and sorted by width, place and id.

    Exact repeats end up side by side, and rows that share one vector are
    still spread over tasks by their ids.
    """
    def add_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            place = np.zeros(len(batch), np.int64)
            for width in np.unique(widths).tolist():
                if width in cells:
                    chosen, borders = cells[width]
                    mine = np.flatnonzero(widths == width)
                    picked = matrix(batch.column("vector").take(pa.array(mine)), width)[:, chosen]
                    place[mine] = hilbert_index((picked[:, None] >= borders).sum(axis=1), BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(place)], names=batch.schema.names)

    marked = rows.withColumn("place", F.lit(0).cast("long"))
    order = ["width", "place", "vec_id", "label"]
    return marked.mapInArrow(add_place, marked.schema).repartitionByRange(parts, *order).sortWithinPartitions(*order, "vector")


def runs_of_width(batches: Iterator[pa.RecordBatch], most: Callable[[int], int]) -> Iterator[tuple[int, pa.Table]]:
    """Sorted batches put together anew: up to ``most(width)`` rows of one width at a time."""
    held: list[pa.RecordBatch] = []
    rows, width = 0, None
    for batch in batches:
        widths = batch.column("width").to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(widths)) + 1).tolist(), len(widths)]
        for start, end in zip(starts, starts[1:], strict=False):
            while start < end:
                if rows and (widths[start] != width or rows >= most(width)):
                    yield width, pa.Table.from_batches(held)
                    held, rows = [], 0
                width = int(widths[start])
                taken = min(end - start, most(width) - rows)
                held.append(batch.slice(start, taken))
                rows, start = rows + taken, start + taken
    if rows:
        yield width, pa.Table.from_batches(held)


# Candidate blocks with zone maps ---------------------------------------------

BLOCKS = "chunk int, block int, width int, low binary, high binary, kind string, ids binary, labels binary, vectors binary"


def write_blocks(ordered: DataFrame, block_bytes: int) -> DataFrame:
    """Sorted rows as a stored table of blocks; the rows of one task form a chunk.

    A block has up to ``block_bytes`` of whole numbers, kept in the narrowest type that
    holds them.  Exact repeats of a row are left out.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for block, (width, table) in enumerate(runs_of_width(batches, lambda width: block_bytes // (8 * max(width, 1)) + 1)):
            columns = table.combine_chunks()
            ids, labels = columns["vec_id"].to_numpy(), columns["label"].to_numpy()
            vectors = matrix(columns["vector"].combine_chunks(), width)
            rows = np.column_stack([ids, labels, vectors])
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
            new[0] = last is None or not np.array_equal(last, rows[0])
            last = rows[-1]
            if not new.any():
                continue
            vectors = vectors[new]
            low, high = vectors.min(axis=0, initial=HIGHEST), vectors.max(axis=0, initial=LOWEST)
            kind = next(k for k in ("<i2", "<i4", "<i8")
                        if not width or np.iinfo(k).min <= low.min() and high.max() <= np.iinfo(k).max)
            yield pa.RecordBatch.from_pylist([{
                "chunk": 0, "block": block, "width": width, "low": low.tobytes(), "high": high.tobytes(), "kind": kind,
                "ids": ids[new].tobytes(), "labels": labels[new].tobytes(), "vectors": vectors.astype(kind).tobytes(),
            }], schema=arrow_schema)

    arrow_schema = pa.schema([(n, {"int": pa.int32(), "binary": pa.binary(), "string": pa.string()}[t])
                              for n, t in (field.split() for field in BLOCKS.split(", "))])
    packed = ordered.select("vec_id", "label", "vector", "width").mapInArrow(pack, BLOCKS)
    return stored(packed.withColumn("chunk", F.spark_partition_id()), "vector-blocks")


# Windows of scores -------------------------------------------------------------

class Anchors:
    """Anchors of one width, and the windows in which each looks for scores."""

    FIELDS = ("ids", "labels", "vectors", "lows", "highs")

    def __init__(self, width: int, ids, labels, vectors, lows, highs):
        self.width = width
        self.ids, self.labels = ids, labels
        self.vectors = vectors.reshape(len(ids), width)
        self.lows, self.highs = lows.reshape(len(ids), -1), highs.reshape(len(ids), -1)

    @classmethod
    def unpack(cls, row: dict) -> Anchors:
        return cls(row["asked_width"], *(np.frombuffer(row[f"asked_{f}"], np.int64) for f in cls.FIELDS))

    def pack(self, chosen: np.ndarray) -> dict:
        return {f"asked_{f}": getattr(self, f)[chosen].tobytes() for f in self.FIELDS}

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Exact inner products; in double precision where no sum can pass 2 ** 53."""
        most = float(np.abs(self.vectors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * self.width
        if most < 2 ** 53:
            return (self.vectors.astype(float) @ vectors.astype(float).T).astype(np.int64)
        return self.vectors @ vectors.astype(np.int64).T

    def best(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same: bool, k: int) -> Iterator[tuple]:
        """(anchor, window, ids, scores) of the k best rows in each window, best first, ties to smaller ids."""
        scores = self.scores(vectors)
        for a, own in enumerate(scores):
            fits = (labels == self.labels[a]) == same
            fits &= (ids != self.ids[a]) & (own >= self.lows[a].min()) & (own <= self.highs[a].max())
            rows = np.flatnonzero(fits)
            rows = rows[np.lexsort((ids[rows], -own[rows]))]
            falling = -own[rows]
            for w, (low, high) in enumerate(zip(self.lows[a], self.highs[a], strict=True)):
                start, end = np.searchsorted(falling, -high), np.searchsorted(falling, -max(low, -HIGHEST), "right")
                if start < end:
                    found = rows[start:min(end, start + k)]
                    yield a, w, ids[found], own[found]

    def narrow(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same: bool, k: int) -> None:
        """Raise each window's lower end to the k-th best score that these rows have in it."""
        for a, w, _, scores in list(self.best(ids, labels, vectors, same, k)):
            if len(scores) == k:
                self.lows[a, w] = scores[-1]

    def may_find(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each anchor and zone map, whether a score may lie in one of its windows."""
        up, down = np.maximum(self.vectors, 0).astype(float), np.minimum(self.vectors, 0).astype(float)
        low, high = low.astype(float), high.astype(float)
        least, most = up @ low.T + down @ high.T, up @ high.T + down @ low.T
        slack = 1e-12 * (np.abs(self.vectors).astype(float) @ np.maximum(np.abs(low), np.abs(high)).T)
        least, most = least - slack, most + slack
        return np.any([(most >= lo[:, None]) & (least <= hi[:, None]) & (lo <= hi)[:, None]
                       for lo, hi in zip(self.lows.T, self.highs.T, strict=True)], axis=0)


REQUESTS = ("chunk int, wanted array<int>, asked_width int, "
            + ", ".join(f"asked_{f} binary" for f in Anchors.FIELDS))


def choose_blocks(anchors: DataFrame, blocks: DataFrame, sample: dict, same: bool, k: int) -> DataFrame:
    """Which blocks of each chunk groups of neighbouring anchors have to read, by zone maps alone."""
    spark = anchors.sparkSession
    zones = blocks.select("chunk", "block", "width", "low", "high")
    size = zones.agg(F.sum(F.length("low") + F.length("high"))).first()[0] or 0
    turns = int(size // ZONE_BYTES) + 1
    path = run_dir(spark, "vector-requests")
    for turn in range(turns):
        maps: dict[int, list] = {}
        for zone in zones.where(F.col("chunk") % turns == turn).toLocalIterator():
            maps.setdefault(zone.width, []).append(
                (zone.chunk, zone.block, np.frombuffer(zone.low, np.int64), np.frombuffer(zone.high, np.int64)))
        shared = spark.sparkContext.broadcast({w: tuple(map(np.array, zip(*z, strict=True))) for w, z in maps.items()})

        def choose(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for width, table in runs_of_width(batches, lambda _: ANCHOR_GROUP):
                if width not in shared.value:
                    continue
                columns = table.combine_chunks()
                flat = [columns[c].combine_chunks().flatten().to_numpy() for c in ("vector", "lows", "highs")]
                group = Anchors(width, columns["vec_id"].to_numpy(), columns["label"].to_numpy(), *map(np.copy, flat))
                if width in sample:
                    group.narrow(*sample[width], same, k)
                chunks, numbers, low, high = shared.value[width]
                needed = group.may_find(low, high)
                for chunk in np.unique(chunks[needed.any(axis=0)]).tolist():
                    here = needed & (chunks == chunk)
                    yield pa.RecordBatch.from_pylist([{
                        "chunk": chunk, "wanted": numbers[here.any(axis=0)].tolist(), "asked_width": width,
                        **group.pack(here.any(axis=1))}], schema=arrow_schema)

        arrow_schema = pa.schema([("chunk", pa.int32()), ("wanted", pa.list_(pa.int32())), ("asked_width", pa.int32()),
                                  *((f"asked_{f}", pa.binary()) for f in Anchors.FIELDS)])
        anchors.mapInArrow(choose, REQUESTS).write.mode("append").parquet(path)
        shared.unpersist()
    return spark.read.schema(REQUESTS).parquet(path)


def best_in_windows(anchors: DataFrame, blocks: DataFrame, sample: dict, same: bool, k: int) -> DataFrame:
    """The k best rows in each window of each anchor: anchor_id, window, vec_id, score and rank."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                group = Anchors.unpack(row)
                ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
                vectors = np.frombuffer(row["vectors"], row["kind"]).reshape(len(ids), group.width)
                found = [(np.full(len(scores), group.ids[a]), np.full(len(scores), w), near, scores)
                         for a, w, near, scores in group.best(ids, labels, vectors, same, k)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                                     names=["anchor_id", "window", "vec_id", "score"])

    asked = choose_blocks(anchors, blocks, sample, same, k)
    met = asked.join(blocks.drop("low", "high", "width"), "chunk").where(F.array_contains("wanted", F.col("block")))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    found = met.mapInArrow(search, "anchor_id long, window long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, label: Column, positives: int = 5, negatives: int = 5,
         least_percent: int = 80, scale: int = 256, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Hard negatives of every positive of every anchor.

    Scores are inner products of whole numbers, floor(scale * x).  The
    positives of an anchor are the best other rows of its label.  The hard
    negatives of a positive are the best rows of other labels that reach
    ``least_percent`` of its score and don't pass it.  Ties go to smaller ids.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; nothing for a positive without such rows.

    Only vectors of the same width are compared.  Exact repeats of a row count
    once; other rows that share an id are candidates of their own, and the
    smallest of them by label and vector is the anchor of that id.
    """
    rows = whole_rows(vectors, label, scale)
    count, width = rows.agg(F.count(F.lit(1)), F.max("width")).first()
    picked = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(count, 1))) < SAMPLE_ROWS).limit(2 * SAMPLE_ROWS).collect()
    by_width: dict[int, dict] = {}
    for row in picked:
        by_width.setdefault(row.width, {})[row.vec_id] = row
    sample = {w: (np.array(list(held)), np.array([r.label for r in held.values()]),
                  np.array([r.vector for r in held.values()], np.int64).reshape(len(held), w)) for w, held in by_width.items()}
    cells = {w: fit_cells(held) for w, (_, _, held) in sample.items() if w}

    parts = max(vectors.sparkSession.sparkContext.defaultParallelism, count * (width or 0) * 8 // CHUNK_BYTES)
    blocks = write_blocks(along_curve(rows, cells, parts), block_bytes)
    asking = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector", "width")).alias("row"))
    asking = stored(along_curve(asking.select("vec_id", "row.*"), cells, max(1, parts // 8)), "anchors")

    def in_order(rows: DataFrame) -> DataFrame:  # neighbours on the curve ask for the same blocks
        order = ["width", "place", "vec_id"]
        return rows.repartitionByRange(max(1, parts // 8), *order).sortWithinPartitions(*order)

    open_window = asking.withColumns({"lows": F.array(F.lit(LOWEST + 1)), "highs": F.array(F.lit(HIGHEST))})
    near = stored(best_in_windows(in_order(open_window), blocks, sample, True, positives), "positives")
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p.score).alias("highs"))
    # a row per anchor has one window for each positive; missing ones are closed
    windows = windows.withColumn("highs", F.transform(F.sequence(F.lit(0), F.lit(positives - 1)),
                                                      lambda i: F.coalesce(F.get("highs", i), F.lit(LOWEST + 1))))
    reach = F.transform("highs", lambda p: F.when(p == LOWEST + 1, HIGHEST).otherwise(
        F.ceil(p.cast("decimal(20,0)") * least_percent / 100).cast("long")))
    second = asking.join(windows, "vec_id").withColumn("lows", reach).select(*asking.columns, "lows", "highs")
    hard = best_in_windows(in_order(second), blocks, sample, False, negatives)
    return hard.select("anchor_id", (F.col("window") + 1).alias("of_rank"), "rank", F.col("vec_id").alias("negative_id"),
                       F.col("score").alias("negative_score")).join(
        near.select("anchor_id", F.col("rank").alias("of_rank"), F.col("vec_id").alias("positive_id"),
                    F.col("score").alias("positive_score")), ["anchor_id", "of_rank"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negative_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector.

    The labels of every seventh vector are moved on by one, so that some
    vectors lie among those of another label.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0, moved)

"""Exact nearest vectors by inner product, scanning coarse cells first.

Vectors are stored in blocks.  Besides the vectors themselves a block holds an
approximation of each: for every component the number of the cell, one of 16,
that it falls into.  A search reads the approximations alone and gets from the
cell borders a lower and an upper bound of every score.  It then reads exact
vectors from the highest upper bound down, until the k-th best score found is
above all bounds that are left, so its answer is certain.

Queries are put in blocks as well, and every query block meets every vector
block once.  A meeting passes on the k best of its own for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELLS = 16
BLOCK_ROWS = 8192
QUERY_ROWS = 1024

PACKED = "width int, ids binary, vectors binary"


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """Ids and vectors with every component turned into floor(scale * x).

    Vectors that are NULL or hold a NULL, NaN or infinite component take no
    part.
    """
    sound = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
    ).where(sound & F.col("vec_id").isNotNull())


def pack(rows: DataFrame, most: int) -> DataFrame:
    """Rows of (vec_id, vector) as blocks of up to ``most`` vectors of one width."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def out(width: int) -> pa.RecordBatch:
            ids, vectors = (np.concatenate(x) for x in zip(*held.pop(width), strict=True))
            return pa.RecordBatch.from_pydict(
                {"width": pa.array([width], pa.int32()), "ids": pa.array([ids.tobytes()], pa.binary()),
                 "vectors": pa.array([vectors.tobytes()], pa.binary())})

        for batch in batches:
            ids = batch.column(0).to_numpy()
            column = batch.column(1)
            flat, widths = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
            starts = np.cumsum(widths) - widths
            for width in np.unique(widths).tolist():
                rows = np.flatnonzero(widths == width)
                for part in np.split(rows, range(most, len(rows), most)):
                    mine = held.setdefault(width, [])
                    mine.append((ids[part], flat[starts[part, None] + np.arange(width)]))
                    if sum(len(x) for x, _ in mine) >= most:
                        yield out(width)
        for width in list(held):
            yield out(width)

    return rows.select("vec_id", "vector").mapInArrow(blocks, PACKED)


def unpack(width: int, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    known = np.frombuffer(ids, np.int64)
    return known, np.frombuffer(vectors, np.int64).reshape(len(known), width)


class Approximations:
    """The cells of a block's vectors and the scores they allow."""

    def __init__(self, vectors: np.ndarray):
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        step = (high - low) // CELLS + 1
        self.cells = ((vectors - low) // step).astype(np.uint8)
        self.low, self.step = low, step

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product of each query with each vector.

        A little slack covers what double precision may lose on very large numbers.
        """
        floors = (self.low + self.cells * self.step).astype(float)
        ceilings = floors + (self.step - 1)
        up, down = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
        least, most = up @ floors.T + down @ ceilings.T, up @ ceilings.T + down @ floors.T
        slack = 1e-12 * (np.abs(queries).astype(float) @ np.maximum(np.abs(floors), np.abs(ceilings)).T)
        return least - slack, most + slack


def best_in_block(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray,
                  least: np.ndarray, most: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The k highest (score, id) of one query in one block, ties to smaller ids."""
    other = ids != own
    if not other.any():
        return []
    least, most = np.where(other, least, -np.inf), np.where(other, most, -np.inf)
    sure = np.partition(least, -k)[-k] if len(least) > k else -np.inf
    hopeful = np.flatnonzero(other & (most >= sure))
    hopeful = hopeful[np.argsort(-most[hopeful], kind="stable")]
    best: list[tuple[int, int]] = []
    for at in range(0, len(hopeful), 4 * k):  # exact vectors, in the order of their bounds
        if len(best) == k and -best[-1][0] > most[hopeful[at]]:
            break
        part = hopeful[at:at + 4 * k]
        scores = vectors[part] @ query
        best = sorted([*best, *zip((-scores).tolist(), ids[part].tolist(), strict=True)])[:k]
    return [(-score, vec_id) for score, vec_id in best]


def nearest(vectors: DataFrame, is_query: Column, k: int, scale: int = 256) -> DataFrame:
    """The k highest integer inner products of every query with all other rows.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller
    vec_id, all rows where there are fewer than k.  Only vectors of the same
    width are compared.  Rows with the query's own vec_id are not candidates,
    and exact repeats of a row count once.
    """
    rows = whole_numbers(vectors, scale).distinct()
    stored = pack(rows, BLOCK_ROWS)
    asked = pack(rows.where(is_query), QUERY_ROWS).select(
        F.col("width").alias("asked_width"), F.col("ids").alias("asked_ids"), F.col("vectors").alias("asked_vectors"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, held = unpack(row["width"], row["ids"], row["vectors"])
                query_ids, queries = unpack(row["width"], row["asked_ids"], row["asked_vectors"])
                known = Approximations(held)
                found = []
                for at in range(0, len(queries), 64):
                    least, most = known.bounds(queries[at:at + 64])
                    for j, own in enumerate(query_ids[at:at + 64].tolist()):
                        best = best_in_block(queries[at + j], own, ids, held, least[j], most[j], k)
                        found += [(own, vec_id, score) for score, vec_id in best]
                columns = list(zip(*found, strict=True)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    met = stored.join(asked, F.col("width") == F.col("asked_width")).repartition("ids", "asked_ids")
    found = met.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0, 5)

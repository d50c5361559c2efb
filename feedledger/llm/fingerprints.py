"""Document fingerprints by winnowing.

Every run of GRAM characters is hashed by a rolling hash, and from each window
of WINDOW neighbouring hashes the smallest is chosen, the rightmost where
several are equal.  The chosen hashes with their positions are the fingerprint.
Any passage of GRAM + WINDOW - 1 = 19 characters that two texts share holds a
whole window, so both fingerprints have its minimum.  Both are small, so that a
text of one sentence still has several hashes in each half.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM = 8
WINDOW = 12
#: Texts are read in stretches of this many characters, so memory stays flat.
STRETCH = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
#: Positions in a stretch take the low bits of a number that is compared.
PLACE_BITS = np.uint64(21)


def gram_hashes(points: np.ndarray) -> np.ndarray:
    """43-bit hashes of all runs of GRAM code points, or of the whole, if shorter.

    Doubling: the hash of 2n points follows from two neighbouring hashes of n.
    """
    size = min(GRAM, len(points))
    part, width, done, out = points.astype(np.uint64), 1, 0, None
    while True:
        if size & width:  # put together from the powers of two in size
            piece = part[done:done + len(points) - size + 1]
            out = piece if out is None else out * BASE + piece
            out = (out ^ (out >> np.uint64(29))) * MIX
            done += width
        width *= 2
        if width > size:
            return out >> PLACE_BITS
        part = part[:-(width // 2)] * BASE + part[width // 2:]
        part = (part ^ (part >> np.uint64(32))) * MIX


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Chosen hashes and their positions, in the order of the text."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    hashes, places = [], []
    for start in range(0, max(1, len(points) - GRAM - WINDOW + 2), STRETCH):
        own = points[start:start + STRETCH + GRAM + WINDOW - 2]
        if not len(own):
            break
        grams = gram_hashes(own)
        # of equal hashes the later has the smaller number, so ties go right
        backwards = np.arange(len(grams) - 1, -1, -1, dtype=np.uint64)
        least = (grams << PLACE_BITS) | backwards
        window, reach = min(WINDOW, len(grams)), 1
        while 2 * reach <= window:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if window > reach:
            least = np.minimum(least[:reach - window], least[window - reach:])
        chosen = least[np.flatnonzero(np.diff(least, prepend=~least[:1]))]
        hashes.append(chosen >> PLACE_BITS)
        places.append(start + len(grams) - 1 - (chosen & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64))
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return np.concatenate(hashes)[first], places


def written(hashes: np.ndarray, places: np.ndarray) -> str:
    """A fingerprint as text: hash in hexadecimal and position, joined by commas."""
    return ",".join([f"{h:x}:{p}" for h, p in zip(hashes.tolist(), places.tolist(), strict=True)])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of chosen hashes that two fingerprints have in common."""
    a, b = set(a.tolist()), set(b.tolist())
    return len(a & b) / len(a | b) if a or b else 1.0


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint; a NULL text counts as empty.

    Returns doc_id and ``fingerprint``, one row per input row.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [written(*winnow(t.as_py() or "")) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.string())], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(mark, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint string")


def with_successors(docs: DataFrame, bands: int) -> DataFrame:
    """Rows of (band, guest, doc_id, text), each band in a task of its own and sorted by id.

    Bands are ranges of doc_id.  The first document of every band is also sent,
    as a guest, to the band before it, and that of the first band to the last,
    so each document finds its successor in its own band.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("doc_id"),
                       F.col("doc_id").isNull().alias("unnamed"), F.coalesce("text", F.lit("")).alias("text"))
    # one number for each band, so this is small however many documents there are
    cuts = rows.agg(F.percentile_approx("doc_id", [k / bands for k in range(1, bands)], 10000)).first()[0] if bands > 1 else []
    cuts = sorted(set(cuts or []))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            band = np.searchsorted(np.array(cuts, np.int64), batch.column(0).to_numpy(), side="right")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(band, pa.int32())], names=["first_id", "band"])

    ids = rows.select("doc_id").mapInArrow(deal, "first_id long, band int")
    heads = sorted((r.band, r.first_id) for r in ids.groupBy("band").agg(F.min("first_id").alias("first_id")).collect())
    first_ids = [h for _, h in heads]
    hosts = {h: (k - 1) % len(heads) for k, h in enumerate(first_ids)}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [bisect_right(first_ids, i) - 1 for i in batch.column(0).to_pylist()]
            guests = [k for k, i in enumerate(batch.column(0).to_pylist()) if i in hosts]
            rows = pa.Table.from_batches([batch])
            sent = pa.concat_tables([rows, rows.take(pa.array(guests, pa.int64()))])
            bands = own + [hosts[batch.column(0)[k].as_py()] for k in guests]
            marks = [False] * len(own) + [True] * len(guests)
            sent = sent.add_column(0, "guest", pa.array(marks)).add_column(0, "band", pa.array(bands, pa.int32()))
            yield from sent.combine_chunks().to_batches()

    sent = rows.mapInArrow(send, "band int, guest boolean, doc_id long, unnamed boolean, text string")
    return sent.repartitionById(bands, "band").sortWithinPartitions("band", "guest", "doc_id", F.octet_length("text"), F.xxhash64("text"))


REPORT_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edit, and how alike they are.

    The edit replaces the last half of a text by as much of the beginning of
    the next document, in ascending order of doc_id; the first follows the
    last.  NULL texts count as empty, NULL ids come first, and documents with
    one id follow each other by length.  ``near_edited`` and ``near_next`` are
    the likeness, from 0 to 1, to the edit and to the next document.
    """
    bands = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # the document that waits for its successor
        for batch in batches:
            out = []
            for band, guest, doc_id, unnamed, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                marks = winnow(text)
                if before and before[0] == band:
                    _, own_id, own, (hashes, places) = before
                    half = len(own) // 2
                    edited = own[:len(own) - half] + text[:half]
                    edited_marks = winnow(edited)
                    out.append((own_id, len(own), hashlib.sha256(edited.encode()).hexdigest(), written(hashes, places),
                                written(*edited_marks), likeness(hashes, edited_marks[0]), likeness(hashes, marks[0])))
                before = None if guest else (band, None if unnamed else doc_id, text, marks)
            if out:
                kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
                names = [c.split()[0] for c in REPORT_SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names=names)

    return with_successors(docs, bands).mapInArrow(compare, REPORT_SCHEMA)


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the corpus, tried on texts whose last half was replaced."""
    return compare_edited(spark.read.parquet(f"{folder}/documents.parquet"))

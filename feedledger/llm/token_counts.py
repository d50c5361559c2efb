"""Token counts by byte-pair merging, without naming the tokens.

A text has as many tokens as it has symbols at first, one for each byte, less
the merges made.  In every piece the pair with the lowest rank is merged again
and again: a heap yields that pair, and a linked list of the symbols yields its
neighbours, so a piece of n bytes takes n log n steps however it merges.
"""

from __future__ import annotations

import hashlib
import json
import re
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.llm.byte_pairs import printable_bytes, read_vocabulary, split_pieces

#: Counted pieces that a worker remembers before it starts anew, and the longest of them.
REMEMBERED_PIECES = 500_000
REMEMBERED_LENGTH = 64
#: Bits for the number of a symbol and for a place within a piece.
SYMBOL_BITS, PLACE_BITS = 32, 40
LAST_PLACE = (1 << PLACE_BITS) - 1
TOKEN_LIMIT = 1024


class PieceCounts(dict):
    """Token counts by piece; a piece is counted when it is first asked for."""

    def __init__(self, definition: str):
        super().__init__()
        stored = json.loads(definition)
        symbols: dict[str, int] = {}

        def number(token: str) -> int:
            return symbols.setdefault(token, len(symbols))

        byte_of = printable_bytes()
        self.of_byte = [number(c) for c, _ in sorted(byte_of.items(), key=lambda item: item[1])]
        self.ranks: dict[int, int] = {}  # of the merge of two symbols, keyed by both numbers in one
        self.made: list[int] = []  # the symbol that comes out of each merge
        for rank, merge in enumerate(stored["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.made.append(number(left + right))
            self.ranks[number(left) << SYMBOL_BITS | number(right)] = rank
        marks = sorted((t["content"] for t in stored["added_tokens"] if t["special"]), key=len, reverse=True)
        self.specials = re.compile("|".join(map(re.escape, marks))) if marks else None

    def __missing__(self, piece: str) -> int:
        count = self.merged_length(piece.encode())
        if len(piece) <= REMEMBERED_LENGTH:
            self[piece] = count
        return count

    def merged_length(self, piece: bytes) -> int:
        """The symbols of a piece that are left when no pair can be merged."""
        rank_of, made = self.ranks.get, self.made
        symbols = [self.of_byte[b] for b in piece]
        end = left = len(symbols)
        following, previous = list(range(1, end + 1)), list(range(-1, end - 1))
        # the heap holds ranks with places behind them, so of equal ranks the first place comes first
        waiting = []
        for at in range(end - 1):
            rank = rank_of(symbols[at] << SYMBOL_BITS | symbols[at + 1])
            if rank is not None:
                waiting.append(rank << PLACE_BITS | at)
        heapify(waiting)
        while waiting:
            lowest = heappop(waiting)
            rank, at = lowest >> PLACE_BITS, lowest & LAST_PLACE
            after = following[at]
            # one of the two may have been merged since; then the pair is another one
            if after >= end or symbols[at] < 0 or rank_of(symbols[at] << SYMBOL_BITS | symbols[after]) != rank:
                continue
            merged = symbols[at] = made[rank]
            symbols[after] = -1
            left -= 1
            behind, before = following[after], previous[at]
            following[at] = behind
            if behind < end:
                previous[behind] = at
                rank = rank_of(merged << SYMBOL_BITS | symbols[behind])
                if rank is not None:
                    heappush(waiting, rank << PLACE_BITS | at)
            if before >= 0:
                rank = rank_of(symbols[before] << SYMBOL_BITS | merged)
                if rank is not None:
                    heappush(waiting, rank << PLACE_BITS | before)
        return left

    def count(self, text: str) -> int:
        """Tokens of a text; the name of a special token in it is that one token."""
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        parts = self.specials.split(text) if self.specials else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, split_pieces(part))) for part in parts)


_loaded: dict[str, PieceCounts] = {}


def piece_counts(definition: str) -> PieceCounts:
    """The merge table, built once in each Python worker."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = PieceCounts(definition)
    return _loaded[key]


def token_count(spark: SparkSession, text: Column, vocabulary_path: str | None = None) -> Column:
    """The number of tokens of ``text``; 0 where it is NULL or empty."""
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counts = piece_counts(shared.value)
        return pa.array([counts.count(t.as_py() or "") for t in texts], pa.int64())

    return count(text)


def add_token_counts(docs: DataFrame, limit: int = TOKEN_LIMIT, vocabulary_path: str | None = None) -> DataFrame:
    """Add each text's ``n_bytes`` in UTF-8, ``n_tokens`` and whether they are ``over_limit``.

    All rows and other columns stay; earlier columns of these three names are
    replaced.  A NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.withColumns({"n_bytes": F.octet_length(text).cast("long"),
                                "n_tokens": token_count(docs.sparkSession, text, vocabulary_path)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes the limit of a context."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("cast(doc_id as long) doc_id", "text")
    return add_token_counts(docs).select("doc_id", "n_bytes", "n_tokens", "over_limit")

"""Byte-pair encoding by backtracking over longest matches, and decoding.

Merging pairs one by one takes more steps the longer a piece is.  Instead, an
Aho-Corasick automaton finds every vocabulary entry in a piece in one pass, and
the encoder always tries the longest entry first.  A sequence of tokens is what
merging would give exactly when every two neighbours are compatible, that is,
when merging the bytes of the two alone gives the same two tokens.  So each
step only has to look one token back, and gives up a token where no compatible
one can follow.

Decoding lays all tokens' bytes end to end in one array with a table of offsets
and copies the stretches that the ids name.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def character_class(chosen: list[int]) -> str:
    """Code points in order as the inside of a regular expression's brackets."""
    breaks = [k for k in range(1, len(chosen)) if chosen[k] != chosen[k - 1] + 1]
    runs = zip([0, *breaks], [*breaks, len(chosen)], strict=True)
    return "".join(f"\\U{chosen[a]:08x}-\\U{chosen[b - 1]:08x}" for a, b in runs)


# Numbers other than decimal digits, such as fractions; \w takes them for letters.
NUMBERS = character_class([c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) in ("Nl", "No")])
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def piece_pattern(numbers: str) -> re.Pattern:
    """The pieces that a byte-level vocabulary was built from.

    They are contractions, then runs of letters, of numbers or of other signs,
    each with a space before it if there is one, then runs of spaces.
    """
    letter, number, sign = rf"[^\W\d_{numbers}]", rf"[\d{numbers}]", rf"(?:[^\w{SPACE}]|_)"
    return re.compile(rf"'(?:[stmd]|re|ve|ll)| ?{letter}+| ?{number}+| ?{sign}+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


PIECES, PIECES_WITH_NUMBERS = piece_pattern(""), piece_pattern(NUMBERS)
HAS_NUMBERS = re.compile(f"[{NUMBERS}]")


def split_pieces(text: str) -> list[str]:
    # the many numbers slow the search down, and few texts have any
    plain = text.isascii() or not HAS_NUMBERS.search(text)
    return (PIECES if plain else PIECES_WITH_NUMBERS).findall(text)


#: Encoded pieces, and pairs of tokens, that a worker remembers before it starts anew.
REMEMBERED_PIECES, REMEMBERED_PAIRS = 250_000, 250_000
ID = np.dtype("<u4")


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, for the characters from 256 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairs:
    """A byte-level vocabulary, read from the JSON text of its file."""

    def __init__(self, definition: str):
        stored = json.loads(definition)
        byte_of = printable_bytes()
        # Latin-1 text has one character for each byte, which the automaton can search
        as_bytes = {token: "".join(chr(byte_of[c]) for c in token) for token in stored["model"]["vocab"]}
        self.id_of = {as_bytes[token]: k for token, k in stored["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"] if t["special"]}
        size = max([*self.id_of.values(), *self.special.values()]) + 1
        contents = [b""] * size
        for token, k in self.id_of.items():
            contents[k] = token.encode("latin-1")
        for token, k in self.special.items():
            contents[k] = token.encode()
        self.lengths = np.array([len(c) for c in contents])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(contents), dtype=np.uint8)

        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # the merge that makes a token, and its rank
        for rank, merge in enumerate(stored["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b = self.id_of[as_bytes[left]], self.id_of[as_bytes[right]]
            self.merge_rank[a, b] = rank
            self.parts.setdefault(self.id_of[as_bytes[left] + as_bytes[right]], (a, b, rank))

        self.automaton = ahocorasick.Automaton()
        for token, k in self.id_of.items():
            if len(token) == 1 or k in self.parts:  # others can't come out of merging
                self.automaton.add_word(token, k)
        self.automaton.make_automaton()
        self.sizes = self.lengths.tolist()
        self.widest = max(map(len, self.id_of))
        self.shorter = [-1] * size  # the longest other token that a token begins with
        for token, k in self.id_of.items():
            beginnings = (token[:n] for n in range(len(token) - 1, 0, -1))
            self.shorter[k] = next((self.id_of[t] for t in beginnings if self.automaton.exists(t)), -1)
        self.stored = [k.to_bytes(ID.itemsize, "little") for k in range(size)]
        self.compatible: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        marks = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        self.specials = re.compile(f"({marks})") if marks else None

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge while ``token`` is being merged.

        Each comes with the rank of the merge that takes it up; ``token``
        itself, last, is never taken up.
        """
        chain: list[tuple[int, float]] = [(token, float("inf"))]
        while token in self.parts:
            rank = self.parts[token][2]
            token = self.parts[token][side]
            chain.append((token, rank))
        return chain[::-1]

    def are_compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens alone gives them back."""
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= REMEMBERED_PAIRS:
                self.compatible.clear()
            known = self.compatible[left, right] = self.stay_apart(left, right)
        return known

    def stay_apart(self, left: int, right: int) -> bool:
        # Follow the two tokens that touch at the seam.  They would merge if
        # their pair's rank came before the merges that take either of them up;
        # of equal ranks the one further left goes first.
        lefts, rights = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            rank = self.merge_rank.get((a, b))
            if rank is not None and rank < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == float("inf"):
                return True
            if a_ends <= b_ends:
                i += 1
            if b_ends <= a_ends:
                j += 1

    def encode_piece(self, piece: str) -> list[int]:
        """The tokens of one piece, given as Latin-1 text of its bytes."""
        whole = self.id_of.get(piece)
        if whole is not None and (len(piece) == 1 or whole in self.parts):
            return [whole]
        tokens: list[int] = []
        at, end, token = 0, len(piece), self.longest(piece, 0)
        while at < end:
            while token >= 0 and tokens and not self.are_compatible(tokens[-1], token):
                token = self.shorter[token]
            if token >= 0:
                tokens.append(token)
                at += self.sizes[token]
                token = self.longest(piece, at) if at < end else -1
            else:  # nothing fits behind the last token: try a shorter one in its place
                last = tokens.pop()
                at -= self.sizes[last]
                token = self.shorter[last]
        return tokens

    def longest(self, piece: str, at: int) -> int:
        """The longest token that begins at ``at``; every single byte is one."""
        return next(self.automaton.iter_long(piece[at:at + self.widest]))[1]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        known = self.known
        parts = self.specials.split(text) if self.specials else [text]
        out = []
        for k, part in enumerate(parts):
            if k % 2:
                out.append(self.stored[self.special[part]])
                continue
            for piece in split_pieces(part):
                ids = known.get(piece)
                if ids is None:
                    if len(known) >= REMEMBERED_PIECES:
                        known.clear()
                    ids = b"".join([self.stored[t] for t in self.encode_piece(piece.encode().decode("latin-1"))])
                    known[piece] = ids
                out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 bytes that token ids stand for."""
        tokens = np.frombuffer(ids, ID)
        lengths = self.lengths[tokens]
        ends = np.cumsum(lengths)
        if not len(ends):
            return b""
        shift = np.repeat(self.offsets[tokens] - (ends - lengths), lengths)
        return self.bytes[shift + np.arange(ends[-1])].tobytes()


_loaded: dict[str, BytePairs] = {}


def vocabulary(definition: str) -> BytePairs:
    """The vocabulary, built once in each Python worker."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = BytePairs(definition)
    return _loaded[key]


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; the default lies in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def add_token_ids(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add ``token_ids``, each text's ids as little-endian unsigned 32-bit integers.

    All rows and columns stay, but for an earlier ``token_ids``, which is
    replaced.  A NULL or empty text has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary(shared.value)
        for batch in batches:
            ids = pa.array([pairs.encode(t.as_py() or "") for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], names=batch.schema.names)

    marked = docs.drop("token_ids").withColumn("token_ids", F.lit(b""))
    return marked.mapInArrow(encode, marked.schema)


REPORT_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def token_digests(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    One row per input row; a NULL text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary(shared.value)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column(1):
                ids = pairs.encode(text.as_py() or "")
                counts.append(len(ids) // ID.itemsize)
                encoded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(pairs.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(digest, REPORT_SCHEMA)


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"))

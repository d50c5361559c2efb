"""Sets of hashed word runs, computed for many texts at once.

A word is a run of characters other than ASCII white space, with A to Z in
lower case.  A text's set holds the hash of every run of ``n`` neighbouring
words, or of all its words, if there are fewer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are sent on together until they have this many bytes.
TOGETHER_BYTES = 2 << 20
#: Texts are hashed together until they have this many, as that takes many times their size in memory.
HASHED_BYTES = 1 << 18
FACTOR = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += np.uint64(32)


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """FACTOR ** k and its inverse, modulo 2 ** 64, for k below ``size``."""
    def grown(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)
    return grown(FACTOR), grown(pow(FACTOR, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return (values ^ (values >> np.uint64(29))) * MIX


def text_offsets(texts: pa.StringArray) -> np.ndarray:
    """Where each text begins in the array's bytes, and where the last one ends."""
    kind = np.dtype("<i8" if pa.types.is_large_string(texts.type) else "<i4")
    return np.frombuffer(texts.buffers()[1], kind, len(texts) + 1, kind.itemsize * texts.offset).astype(np.int64)


def together(texts: pa.StringArray, size: int = TOGETHER_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts have at most ``size`` bytes, or of one row with a longer text."""
    offsets = text_offsets(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield start, stop
        start = stop


def run_sets(texts: pa.StringArray, n: int) -> list[np.ndarray]:
    """The sorted set of 64-bit hashes of each text; none of them may be NULL."""
    return [runs for start, stop in together(texts, HASHED_BYTES) for runs in hash_runs(texts.slice(start, stop - start), n)]


def hash_runs(texts: pa.StringArray, n: int) -> list[np.ndarray]:
    """The sets of texts that are hashed in one go."""
    offsets = text_offsets(texts)
    begin, end = int(offsets[0]), int(offsets[-1])
    if begin == end:
        return [np.empty(0, np.uint64)] * len(texts)
    raw = np.frombuffer(texts.buffers()[2], np.uint8, end - begin, begin)
    edges = offsets - begin
    in_word = ~IS_SPACE[raw]
    # a word begins behind white space or where a text begins, and ends likewise
    begins, ends = in_word.copy(), in_word.copy()
    begins[1:] &= ~in_word[:-1]
    ends[:-1] &= ~in_word[1:]
    inner = edges[(edges > 0) & (edges < len(raw))]
    begins[inner] |= in_word[inner]
    ends[inner - 1] |= in_word[inner - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)

    up, down = powers(1 << max(HASHED_BYTES, len(raw)).bit_length())
    sums = np.cumsum(LOWER[raw] * up[:len(raw)], dtype=np.uint64)
    before = np.where(first > 0, sums[first - 1], np.uint64(0))
    words = mixed((sums[last] - before) * down[first] + (last - first).astype(np.uint64))

    word_edges = np.searchsorted(first, edges)
    counts = np.diff(word_edges)
    runs = np.full(len(words), n, np.uint64)
    for k in range(n):
        if k < len(words):
            runs[:len(words) - k] = mixed(runs[:len(words) - k] * np.uint64(FACTOR) + words[k:])
    sets = []
    for start, count in zip(word_edges.tolist(), counts.tolist()):
        if count >= n:
            sets.append(np.unique(runs[start:start + count - n + 1]))
        else:
            whole = np.full(min(count, 1), count, np.uint64)
            for k in range(count):
                whole = mixed(whole * np.uint64(FACTOR) + words[start + k])
            sets.append(whole)
    return sets

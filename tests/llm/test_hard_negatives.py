"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedledger.llm import hard_negatives
from feedledger.llm.hard_negatives import hilbert_index

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def expected(rows, positives=5, negatives=5):
    sound = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label, _ in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    anchors = {}
    for i, label, v in sorted(sound):
        if i % 10 == 0:
            anchors.setdefault(i, (label, v))
    out = []
    for anchor, (label, v) in anchors.items():
        scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i, other == label)
                        for i, other, w in sound if i != anchor and len(w) == len(v))
        for p, positive, _ in [s for s in scores if s[2]][:positives]:
            hard = [(s, i) for s, i, same in scores if not same and -80 * p <= -100 * s <= -100 * p][:negatives]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_result_equals_a_search_over_all_rows(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "ZONE_BYTES", 2000)
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = []
    for i in range(400):
        c = rng.choice(centres)
        rows.append((i, [float(np.float32(x + rng.gauss(0, spread))) for x in c], rng.randint(0, 3), "x"))
    same = [0.5] * 8  # one vector that many rows share
    rows += [(i, same, i % 2, "x") for i in range(400, 520)] + rows[:30]
    rows += [(10, rows[1][1], 0, "x"), (521, rows[2][1][:3], 1, "x"), (530, rows[2][1][:3], 1, "x"), (531, [0.1] * 3, 0, "x")]
    rows += [(None, same, 1, "x"), (600, None, 1, "x"), (610, same, None, "x"), (620, [math.nan] * 8, 1, "x"),
             (630, [None] + [0.1] * 7, 1, "x"), (640, [math.inf] + [0.1] * 7, 1, "x"), (650, [], 1, "x")]
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, F.col("label"),
                              block_bytes=640)  # ten rows in a block
    want = expected(rows)
    assert want and sorted(map(tuple, got.collect())) == want


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(empty, F.col("vec_id") % 10 == 0, F.col("label")).count() == 0


@pytest.mark.parametrize("axes", [2, 3])
def test_curve_visits_neighbours(axes):
    cells = np.array(list(itertools.product(range(8), repeat=axes)))
    place = hilbert_index(cells, 3)
    assert sorted(place) == list(range(8 ** axes))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()

"""Conformed providers against reference SQL worked in whole pence by DuckDB."""

from __future__ import annotations

import os

import pytest

from feedledger.plans import conforming
from feedledger.plans.sql import reference_sql

from tests import duck

CONFORM = {
    "conform_parktech": conforming.conform_parktech,
    "conform_vendpark": conforming.conform_vendpark,
    "conform_easyentry": conforming.conform_easyentry,
    "legacy_conform_parktech": conforming.legacy_conform_parktech,
    "legacy_conform_vendpark": conforming.legacy_conform_vendpark,
    "legacy_conform_easyentry": conforming.legacy_conform_easyentry,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CONFORM))
def test_conformed_rows_match_reference(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} folder")
    try:
        got = CONFORM[name](spark, folder).drop("_cleansed_at")
        got_rows = got.collect()
    except ValueError as repeated:
        assert "repeats provider keys" in str(repeated)
        return
    expected = duck.connect(folder).execute(reference_sql(name)).fetchall()
    a, b = duck.rows(got_rows), duck.rows(expected)
    assert len(a) == len(b)
    if a != b:
        seen = set(a)
        pytest.fail(f"rows differ, e.g. {[r for r in b if r not in seen][:3]}")

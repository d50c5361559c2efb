"""Bad lines are set aside and leave the good ones as they are."""

from __future__ import annotations

import pytest

from feedledger.plans import publishing as pub
from feedledger.sources import feed_lines as fl
from feedledger.sources.warehouse import Warehouse
from feedledger.specs import VENDPARK_FEED

COLUMNS = ("id", "name", "amount")


def write(folder, name, text):
    import os
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as file:
        file.write(text)


def test_lines_are_judged_one_by_one(spark, scratch):
    # made-up files, some of them deliberately broken
    write(scratch, "a.csv", 'id,name,amount\n1,"Main, St ""A""",5\n2,short\n3, spaced ,\n4,b\u0001c,6,x\n5,"",7\n')
    write(scratch, "b.csv", "id,Name,amount\n6,x,1\n7,y\n")
    judged = fl.judged_lines(spark, scratch, COLUMNS)
    bad = {(r.line, r._source_file, r.outcome) for r in judged.where("outcome != 'ACCEPTED'").collect()}
    assert bad == {("2,short", "a.csv", fl.TOO_FEW_FIELDS), ("4,b\u0001c,6,x", "a.csv", fl.TOO_MANY_FIELDS),
                   ("6,x,1", "b.csv", fl.WRONG_HEADER), ("7,y", "b.csv", fl.WRONG_HEADER)}
    good = sorted(tuple(r)[:3] for r in fl.accepted_rows(judged, COLUMNS).collect())
    assert good[:2] == [("1", 'Main, St "A"', "5"), ("3", " spaced ", None)] and good[2][0] == "5"


def test_header_in_the_wrong_case_fails_the_checked_read(spark, scratch):
    write(scratch, "a.csv", "id,name,amount\n1,x,2\n")
    assert fl.read_checked_feed(spark, scratch, COLUMNS).count() == 1
    write(scratch, "b.csv", "id,Name,amount\n1,x,2\n")
    with pytest.raises(ValueError, match="Name"):
        fl.read_checked_feed(spark, scratch, COLUMNS)


def test_good_lines_land_and_bad_ones_keep_their_text(spark, scratch):
    line = ",".join(str(i) for i in range(len(VENDPARK_FEED.columns)))
    write(f"{scratch}/in", "v.csv", f"{','.join(VENDPARK_FEED.columns)}\n{line}\n{line},x\n{line}\n")
    warehouse = Warehouse(spark, f"{scratch}/warehouse", prefix="lines_")
    counts = {r.outcome: r.lines for r in pub.land_good_lines(spark, {VENDPARK_FEED: f"{scratch}/in"}, warehouse).collect()}
    assert counts == {fl.ACCEPTED: 2, fl.TOO_MANY_FIELDS: 1}
    assert warehouse.table(pub.AUDIT, "rejected_lines").first().line == f"{line},x"
    landed = warehouse.table(pub.RAW, VENDPARK_FEED.raw_table).select(*VENDPARK_FEED.columns).distinct().collect()
    assert [",".join(r) for r in landed] == [line]

"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from feedledger.llm import phrases

SCHEMA = "text string, lang string, phrase string, shard string"


def expected(rows, least, most=2000):
    total, seen = Counter(), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, 6):
                seen.update((lang, tuple(words[i:i + n])) for i in range(len(words) - n + 1))
    frequent = {key: a for key, a in seen.items() if len(key[1]) > 1 and a >= least}
    hidden = {(lang, p[i:j]) for (lang, p), a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) and a >= seen[lang, p[i:j]]}
    out = []
    for lang in total:
        scored = []
        for (own, p), a in frequent.items():
            if own == lang and (lang, p) not in hidden:
                cuts = [(1000 * a * total[lang] // (seen[lang, p[:k]] * seen[lang, p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), seen[lang, p[:k]], seen[lang, p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(4)
    words = ["New", "york", "city", "é", "É", "a", "a", "of", "the", "\x1cx", " ", "中"]
    rows = []
    for k in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ","]) for _ in range(rng.randint(0, 60)))
        rows.append((text + rng.choice(["", "one fixed phrase of seven words here", "New York city"]), rng.choice(["en", "de", None]), "x", "y"))
    rows += [(None, "en", "x", "y"), ("", None, "x", "y"), ("a " * 3000, "fr", "x", "y")] + rows[:40]
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA), least=20)
    want = expected(rows, 20)
    assert len(want) > 50 and sorted(map(tuple, got.collect())) == want


def test_texts_are_cut_at_breaks(monkeypatch):
    monkeypatch.setattr(phrases, "SEGMENT", 10)
    texts = [b"ab cd.ef", b"a piece longer than that.x", b"", b"y.." * 9]
    parts = list(phrases.segments(texts))
    assert len(parts) > 4 and b".".join(parts) == b".".join(texts)
    assert list(phrases.segments([])) == []


def test_few_slots_change_no_count(spark):
    """With almost all phrases in shared slots the counts are still exact."""
    rng = random.Random(6)
    rows = [(" ".join(rng.choice("abcdefgh") for _ in range(50)), "en", "x", "y") for _ in range(100)]
    docs = spark.createDataFrame(rows, SCHEMA)
    want = sorted(map(tuple, phrases.count_phrases(docs, least=30).collect()))
    few = phrases.count_phrases(docs, least=30, shards=2, slot_bits=3)
    assert want and sorted(map(tuple, few.collect())) == want


def test_phrases_of_rare_words_are_counted_in_whole(spark):
    """Their shorter phrases reach the threshold late, and often share a slot with one that did so early."""
    rng = random.Random(8)
    words = [f"w{k}" for k in range(60)]
    rows = [(" ".join(rng.choice(words[:8]) for _ in range(40)), "en", "x", "y") for _ in range(100)]
    rows += [(" ".join([word] * 7), "en", "x", "y") for word in words[8:] for _ in range(5)]
    rng.shuffle(rows)
    seen = Counter(" ".join(text.split()[i:i + n]) for text, *_ in rows for n in range(1, 6) for i in range(len(text.split()) - n + 1))
    got = phrases.count_phrases(spark.createDataFrame(rows, SCHEMA), least=13, slot_bits=8).where("words > 0")
    assert {r.phrase: r.seen for r in got.collect()} == {phrase: n for phrase, n in seen.items() if n >= 13}


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_task_holds_few_texts_at_once():
    rows = [("en" if k % 3 else "de", f"Text {k}, made up") for k in range(1000)]
    batch = pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names=["lang", "text"])
    parts = list(phrases.texts_by_language(batch, 500))
    assert max(sum(map(len, texts)) for _, texts in parts) < 500 + 20
    assert sorted((lang, text) for lang, texts in parts for text in texts) == sorted(
        (lang, text.lower().replace(",", ".").encode()) for lang, text in rows)


def test_rare_phrases_are_dropped_once_counted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(phrases, "run_dir", lambda *_: str(tmp_path))
    rng = random.Random(9)
    rows = [(" ".join(rng.choice("abcdefgh") for _ in range(50)), "en", "x", "y") for _ in range(40)]
    phrases.count_phrases(spark.createDataFrame(rows, SCHEMA), least=30, shards=2)
    steps = sorted(int(path.name) for path in (tmp_path / "counts").iterdir())
    assert len(steps) > 3
    for step in steps:
        done = spark.read.parquet(f"{tmp_path}/counts/{step}").where(f"start + 2 <= {step + 1}")
        assert done.where("seen < 30").isEmpty()

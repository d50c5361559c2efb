"""Token counts against the tokenizers library."""

from __future__ import annotations

import os
import random

import tokenizers
from pyspark.sql import functions as F

from feedledger.llm import token_counts


def expected(texts):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_counts_equal_the_library(spark):
    # random texts made up for the test, with the name of a special token in some
    rng = random.Random(5)
    signs = [*"aaab  eé½1\n'sthe中😀", "<|endoftext|>", "<|endof"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 90))) for _ in range(2000)]
    texts += ["", "a" * 100_000, "ab" * 20_000, " " * 5000, "<|endoftext|>" * 3]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted = token_counts.add_token_counts(rows, limit=50).orderBy("doc_id").collect()
    assert [r.n_tokens for r in counted] == expected(texts)
    assert [r.n_bytes for r in counted] == [len(t.encode()) for t in texts]
    assert all(r.over_limit == (r.n_tokens > 50) for r in counted)


def test_counts_of_odd_rows(spark):
    """NULL counts as empty, repeated rows stay, and clashing columns are replaced."""
    rows = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "two words", "y")],
                                 "doc_id long, text string, n_tokens string")
    got = token_counts.add_token_counts(rows)
    assert got.columns == ["doc_id", "text", "n_tokens", "n_bytes", "over_limit"]
    assert sorted(r.n_tokens for r in got.collect()) == [0, 0, 2]
    assert token_counts.add_token_counts(rows.where(F.lit(False))).count() == 0

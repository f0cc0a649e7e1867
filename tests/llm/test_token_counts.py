"""Edited counts against encoding the whole edited text again."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidemark.llm import token_counts as tc


def test_edits_equal_full_encoding(monkeypatch):
    count = tc.Counter(tc.read_ranks())
    monkeypatch.setattr(tc.leaves, "__defaults__", (8,))
    rng = random.Random(9)
    parts = ["ab", "the", " ", "  ", "\n", "'s", "'", "1", "23", "é", "!", "...", "\t", "x'll", "　"]
    text_of = lambda n: "".join(rng.choice(parts) for _ in range(rng.randint(0, n)))
    for _ in range(1500):
        text, edits, expected = text_of(60), [], None
        cuts = sorted(rng.randint(0, len(text)) for _ in range(2 * rng.randint(0, 3)))
        edits = [{"start": a, "end": b, "text": text_of(6)} for a, b in zip(cuts[::2], cuts[1::2], strict=True)]
        new, tree, _ = tc.apply_edits(text, tc.build(text, count), edits, count)
        assert (tree.tokens[1], tree.chars[1]) == (count(new), len(new)), (text, edits, expected)


def test_small_edit_encodes_little():
    count = tc.Counter(tc.read_ranks())
    text = "some plain words here " * 20000
    new, tree, encoded = tc.apply_edits(text, tc.build(text, count), [{"start": 200000, "end": 200004, "text": "x"}], count)
    assert tree.tokens[1] == count(new)
    assert encoded < 4 * tc.LEAF


def test_columns_of_odd_rows(spark, documents):
    build, update = tc.token_functions(spark, tc.read_ranks())
    docs = documents([(1, "two words"), (1, "two words"), (2, None), (3, ""), (None, "x " * 50000)]).selectExpr("*", "1 as tree_", "2 as tokens")
    edit = "array(named_struct('start', 3, 'end', 99, 'text', cast(null as string)), named_struct('start', cast(null as int), 'end', 1, 'text', 'x'))"
    done = docs.withColumn("tree", build("text")).withColumn("new", update("text", "tree", F.expr(edit)))
    got = sorted((r.doc_id or 9, r.n, r.m) for r in done.select("doc_id", tc.tokens(F.col("tree")).alias("n"), F.col("new.tokens").alias("m")).collect())
    assert got[:4] == [(1, 2, 1), (1, 2, 1), (2, 0, 0), (3, 0, 0)]

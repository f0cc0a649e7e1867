"""Exact nearest examples, and labels learned from small tables."""

from __future__ import annotations

import random

import numpy as np

from tidemark.llm import toxicity as tx


def test_skipping_blocks_keeps_the_nearest_examples():
    rng = np.random.default_rng(15)
    times = rng.integers(1, 5, (300, 40)) * (rng.random((300, 40)) < np.linspace(0.01, 0.5, 40))
    times[np.arange(300), rng.integers(0, 40, 300)] += 1  # no example without a word
    times[100:110] = times[100]
    example, word = np.nonzero(times)
    weight = np.linspace(3, 1, 40)
    index = tx.Examples(list(range(300)), np.arange(300) % 2, (example, word, times[example, word]), weight, 7, 8)
    assert 0 < (index.column >= 0).sum() < 40  # both common and rare words
    dense = np.where(times > 0, (1 + np.log(np.maximum(times, 1))) * weight, 0)
    dense /= np.sqrt((dense**2).sum(axis=1, keepdims=True))
    for row in range(0, 300, 5):
        held = np.flatnonzero(times[row])
        place, score = index.nearest(held, times[row][held])
        cosine = dense @ dense[row]
        assert np.allclose(score, np.sort(cosine)[::-1][:7][: len(score)], atol=1e-6)
        assert np.allclose(score, cosine[[index.keys[i] for i in place]], atol=1e-6)
        assert len(score) == min(7, (cosine > 0).sum())


def test_every_text_that_shares_a_word_gets_evidence(spark, documents):
    docs = documents([(i, f"shared{i % 7} own{i}") for i in range(60)] + [(70, "unknown"), (71, None), (72, "")])
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, toxic int")
    learned = tx.Labelled(tx._labelled(docs, labels))
    got = {r.doc_id: r.s for r in docs.select("doc_id", tx.toxicity_scorer(docs, learned)("text").alias("s")).collect()}
    assert all(got[i].evidence for i in range(60)) and not any(got[i].evidence for i in (70, 71, 72))
    assert all(got[i].evidence[0].id == i and got[i].evidence[0].similarity > 0.999 for i in learned.keys)
    assert all(0 <= s.score <= 1 for s in got.values())


def test_toxic_texts_go_and_others_stay(spark, documents):
    rng = random.Random(16)
    plain = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(30))
    rows = [(i, plain() + (" vileword" if i % 4 == 0 else "")) for i in range(400)]
    rows += [(900, None), (901, ""), (None, plain()), (902, "vileword"), (902, "vileword")]
    docs = documents(rows).selectExpr("*", "1 as label", "2 as score", "3 as id")
    labels = spark.createDataFrame([(i, 0, int(i % 4 == 0)) for i in range(300)] + [(None, 0, 1), (5, 0, None)], "doc_id long, quality int, toxic int")
    kept = tx.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    expected = sorted(-1 if i is None else i for i, text in rows if "vileword" not in (text or ""))
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == expected
    assert tx.without_toxic(docs.limit(0), labels).count() == 0


def test_every_text_stays_unless_both_labels_have_examples(spark, documents):
    docs = documents([(i, f"some words {i}") for i in range(40)] + [(None, "more words"), (50, None)])
    held_out = [r.doc_id for r in docs.where(tx.held_out("doc_id")).select("doc_id").collect()]
    assert held_out
    every = range(40)
    for labels in (
        [],
        [(i, None) for i in every],
        [(i, i % 2) for i in held_out],
        [(i, 1) for i in every],
        [(i, 0) for i in every],
        [(i, int(i > 5)) for i in every],  # no word goes with either label
    ):
        table = spark.createDataFrame(labels, "doc_id long, toxic int")
        assert tx.without_toxic(docs, table).count() == 42

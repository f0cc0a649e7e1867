"""Likelihoods and Baum-Welch counts against all state paths; scores of odd rows."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import hidden_markov as hm


def test_recursions_equal_sums_over_all_paths():
    rng = np.random.default_rng(12)
    k, symbols = 3, 5
    model = hm.Model(rng.dirichlet(np.ones(k)), rng.dirichlet(np.ones(k), k), rng.dirichlet(np.ones(symbols), k).T)
    texts = [rng.integers(0, symbols, n) for n in (1, 4, 2, 5, 3)]
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    begin, moves, emits = np.zeros(k), np.zeros((k, k)), np.zeros((symbols, k))
    logs = hm.log_likelihoods(model, np.concatenate(texts), starts, sizes)
    for text, log in zip(texts, logs, strict=True):
        paths = []
        for path in itertools.product(range(k), repeat=len(text)):
            p = model.start[path[0]] * math.prod(model.emits[w, s] for w, s in zip(text, path, strict=True))
            paths.append((path, p * math.prod(model.moves[a, b] for a, b in itertools.pairwise(path))))
        total = sum(p for _, p in paths)
        assert math.isclose(math.log(total), log)
        for path, p in paths:
            begin[path[0]] += p / total
            for w, s in zip(text, path, strict=True):
                emits[w, s] += p / total
            for a, b in itertools.pairwise(path):
                moves[a, b] += p / total
    got = hm.expected_counts(model, np.concatenate(texts), starts, sizes)
    for a, b in zip(got, (begin, moves, emits), strict=True):
        assert np.allclose(a, b)


def test_cut_texts_give_the_counts_of_uncut_ones():
    rng = np.random.default_rng(14)
    k, symbols = 4, 50
    moves = np.full((k, k), 0.05 / k) + 0.95 * np.eye(k)  # states that last long
    model = hm.Model(rng.dirichlet(np.ones(k)), moves, rng.dirichlet(np.full(symbols, 0.5), k).T)
    sizes = np.array([3, 5000, 1, 1024, 1025, 2100])
    flat, starts = [], np.cumsum(sizes) - sizes
    state = 0
    for _ in range(sizes.sum()):
        state = rng.choice(k, p=moves[state])
        flat.append(rng.choice(symbols, p=model.emits[:, state]))
    flat = np.array(flat)
    whole = hm.expected_counts(model, flat, starts, sizes)
    cut = hm.expected_counts(model, flat, *hm.stretches(starts, sizes))
    for a, b in zip(cut, whole, strict=True):
        assert np.allclose(a, b, atol=1e-3)
    assert np.isclose(cut[1].sum(), (sizes - 1).sum()) and np.isclose(cut[2].sum(), sizes.sum())


def test_scores_of_odd_rows_and_held_out_gain(spark, documents):
    rng = np.random.default_rng(13)
    topics = [[f"{t}{i}" for i in range(40)] for t in ("sea", "sky", "oak")]
    rows = [(i, " ".join(rng.choice(topics[i % 3], 60))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "Sea1 never seen"), (1002, "Sea1 never seen"), (None, "sky1\tx"), (1003, "sea2 " * 30000)]
    docs = documents(rows).selectExpr("*", "1 as key", "2 as symbols", "3 as n", "4 as word")
    got = hm.score_texts(docs, "doc_id", "text", F.col("doc_id") % 4 == 0).collect()
    train = Counter()
    for i, text in rows:
        if i is None or i % 4:
            train.update([*(text or "").lower().split(), None])
    total, kinds = sum(train.values()), len(train)
    expected = []
    for i, text in rows:
        words = [*(text or "").lower().split(), None]
        base = sum(math.log10((train[w] + 1) / (total + kinds + 1)) for w in words)
        expected.append((-1 if i is None else i, len(words), sum(w in train for w in words), round(base, 4)))
    found = [(-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got]
    assert sorted(found) == sorted(expected)
    assert {r.train_tokens for r in got} == {total}
    unseen = [r for r in got if r.held_out and r.doc_id < 400]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 10 * len(unseen)
    assert hm.score_texts(docs.limit(0), "doc_id", "text", F.lit(False)).count() == 0

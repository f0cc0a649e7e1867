"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts, ratio=5):
    counts = Counter(
        w for t in texts for w in (re.sub("[A-Z]", lambda m: m[0].lower(), r) for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
        if len(w) >= 6
    )
    n = {w: c for w, c in counts.items() if c >= 5}
    out = {}
    for w in n:
        around = sorted((x for x in n if near(w, x)), key=lambda x: (-n[x], x))
        form = around[0] if around and n[around[0]] >= ratio * n[w] else None
        out[w] = [form, None, n[w], len(around), n[form] if form else None]
    for w in out:
        last = w
        while out[last][0]:
            last = out[last][0]
        out[w][1] = last
    return sorted((w, *v) for w, v in out.items())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgà") for _ in range(rng.randint(6, 9))) for _ in range(150)]
    edits = [w[:i] + rng.choice(["", "x", "ÿ"]) + w[i + rng.randint(0, 1) :] for w in words for i in rng.sample(range(len(w)), 3)]
    chain = ["kingdoms"] * 700 + ["kingdomes"] * 140 + ["kongdomes"] * 28 + ["kongdoÉes", "kongdoÉes"] * 3 + ["anagram", "margana"] * 6
    many = [w for w in words for _ in range(rng.choice([5, 6, 30, 160]))] + [w for w in edits for _ in range(rng.choice([2, 5, 9]))]
    rng.shuffle(many)
    return [" ".join(many[i : i + 40]) for i in range(0, len(many), 40)] + [
        "-".join(chain).upper().replace("É", "É"), " ".join(chain), None, "", "short wörds", "z" * 300 + " " + "y" * 9000] + ["q" * 400] * 6 + ["q" * 401] * 5


@pytest.mark.parametrize("cell", [4096, 20])
def test_equals_comparison_of_all_words(spark, texts, cell, monkeypatch):
    monkeypatch.setattr(spelling, "CELL", cell)
    table = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    assert sorted(map(tuple, spelling.spelling_variants(table).collect())) == plain(texts)


def test_no_words(spark):
    table = spark.createDataFrame([(None,), ("",), ("a b",)], "text string")
    assert spelling.spelling_variants(table).count() == 0
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_leaves_get_the_words_within_reach():
    rng = np.random.default_rng(6)
    counts = rng.poisson(0.7, (900, spelling.AXES)).astype(np.int16)
    counts[:40] = counts[0]
    tree = spelling.Box(counts, np.arange(600), 30)
    for reach in (0, 1, 2):
        got = {leaf: asked.tolist() for leaf, asked in tree.reached(counts, np.arange(900), reach)}
        for leaf in tree.leaves():
            away = np.maximum(leaf.low - counts, 0) + np.maximum(counts - leaf.high, 0)
            assert got.get(leaf, []) == np.flatnonzero(away.sum(axis=1) <= reach).tolist()


def test_near_pairs_of_very_long_words():
    words = ["a" * 9000 + w for w in ("xyz", "xyy", "xxyy", "zyx", "xy")]
    for size in (9002, 9003, 9004):
        own = [w for w in words if len(w) == size]
        points = spelling.letters(own)
        counts = spelling.letter_counts(points)
        tree = spelling.Box(counts, np.arange(len(own)), 1)
        for asked in ([w for w in words if len(w) == n] for n in (size - 1, size)):
            if asked:
                found = {(asked[i], own[j]) for a, b in spelling.near_pairs(tree, counts, points, spelling.letters(asked)) for i, j in zip(a, b)}
                assert found == {(a, b) for a in asked for b in own if near(a, b)}

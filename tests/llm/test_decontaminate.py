"""Tiling against a direct greedy search; leaks in odd rows."""

from __future__ import annotations

import random

import numpy as np

from tidemark.llm import decontaminate as dc


def slow_cover(a, b, least):
    used_a, used_b, total = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and i + n not in used_a and j + n not in used_b:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return total
        used_a.update(range(i, i + n))
        used_b.update(range(j, j + n))
        total += n


def test_tiles_cover_what_a_direct_search_covers():
    rng = random.Random(14)
    for _ in range(150):
        a = np.array([rng.randint(0, 30) for _ in range(rng.randint(4, 30))])
        b = np.concatenate([a[len(a) // 2 :], [-1, 3], a[: len(a) // 2], [5, 5]])
        b[rng.randint(0, len(b) - 1)] = 7
        assert sum(t[2] for t in dc.tile(a, b)) == slow_cover(a, b, dc.MIN_WORDS)


def test_leaks_of_odd_rows(spark, documents):
    words = [f"w{i}" for i in range(40)]
    item, turned = " ".join(words), " ".join(words[20:] + ["and"] + words[:20])
    docs = documents([(1, f"before {item.upper()}, after"), (2, turned), (3, " ".join(words[:8]) + " other"), (4, None), (5, ""), (1, f"before {item.upper()}, after"), (6, "x " * 60000 + item)])
    clash = docs.selectExpr("*", "1 as item_id", "2 as found")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (None, item)], "item_id long, text string")
    for block_words in (1_000_000, 20):
        got = sorted((r.doc_id, r.item_id or 0) for r in dc.leaked_passages(clash, items, block_words=block_words).collect())
        assert got == [(i, item_id) for i in (1, 2, 6) for item_id in ([0, 0, 7, 7] if i == 1 else [0, 7])]
    kept = dc.without_leaks(clash, items)
    assert kept.columns == clash.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5]
    assert dc.without_leaks(docs, items.limit(0)).count() == 7
    unnamed = items.where("item_id is null")
    assert sorted(r.doc_id for r in dc.without_leaks(clash, unnamed).collect()) == [3, 4, 5]

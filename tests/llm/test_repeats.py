"""Removed strings against a direct search over all windows."""

from __future__ import annotations

import random

import numpy as np

from tidemark.llm import repeats


def slow(rows):
    first = {}
    order = lambda i: (i is None, i or 0)
    for i, text in rows:
        data = (text or "").encode()
        for s in range(len(data) - 49):
            w = data[s : s + 50]
            first[w] = min(first.get(w, order(i)), order(i))
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = set()
        for s in range(len(data) - 49):
            if first[data[s : s + 50]] < order(i):
                gone.update(range(s, s + 50))
        out.append((order(i), bytes(b for n, b in enumerate(data) if n not in gone), len(gone)))
    return sorted(out)


def test_merging_runs_keeps_prefixes():
    rng = random.Random(10)
    for n in (1, 2, 5, 9):
        runs = []
        for _ in range(n):
            rows = sorted({bytes(rng.choice(b"ab") for _ in range(6)) + bytes(repeats.ROW - 6) for _ in range(rng.randint(1, 20))})
            share = [0] + [next(i for i in range(99) if a[i] != b[i]) for a, b in zip(rows, rows[1:], strict=False)]
            runs.append(([int.from_bytes(r, "big") for r in rows], share))
        source, shared = repeats.merge_runs(runs)
        feeds = [iter(v) for v, _ in runs]
        merged = [next(feeds[s]) for s in source]
        assert merged == sorted(v for values, _ in runs for v in values)
        for a, b, s in zip(merged, merged[1:], shared[1:], strict=False):
            assert s == repeats.ROW - ((a ^ b).bit_length() + 7) // 8


def test_equals_direct_search(spark, documents):
    rng = random.Random(11)
    syllables = ["an", "the", "re", "é", " ", " ", "io", "x"]
    make = lambda n: "".join(rng.choice(syllables) for _ in range(n))
    pool = [make(rng.choice([20, 40, 90])) for _ in range(12)]
    rows = [(i, "".join(rng.choice([make(15), *pool[:6]]) + rng.choice(pool) for _ in range(rng.randint(0, 4)))) for i in rng.sample(range(500), 120)]
    text = make(200)
    rows += [(i, text) for i in range(600, 640)] + [(700, text[:90] + "?" + text[90:])]
    rows += [(None, text), (None, make(60)), (1, None), (2, ""), (3, "a" * 300), (4, "a" * 49), (5, "a" * 51), (700, text), (6, "ab" * 200)]
    docs = documents(rows).selectExpr("*", "1 as id", "2 as chunk")
    for chunk_bytes, most_runs in ((1 << 22, repeats.MOST_RUNS), (2000, repeats.MOST_RUNS), (2000, 5), (2000, 0)):
        got = repeats.without_repeats(docs, chunk_bytes=chunk_bytes, most_runs=most_runs).collect()
        found = sorted(((r.doc_id is None, r.doc_id or 0), bytes(r.kept), sum(s.end - s.start for s in r.removed)) for r in got)
        assert found == slow(rows)
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_a_passage_of_all_documents_fills_no_single_bucket():
    rng = random.Random(12)
    make = lambda n: bytes(rng.choice(b"abcdefgh ") for _ in range(n))
    passage = make(60)
    chunk = repeats.Chunk(np.arange(600), [make(40) + passage + make(40) for _ in range(600)])
    bucket, *_ = chunk.tags(16)
    told = {b: np.packbits(np.ones((2, (bucket == b).sum()), bool), axis=1).tobytes() for b in range(16)}
    _, _, ids, _, _, one, common = chunk.suffixes(16, told)
    assert common.all()
    spread, *_ = chunk.windows(16, one, ids)
    assert np.bincount(spread, minlength=16).max() < 1.2 * len(spread) / 16

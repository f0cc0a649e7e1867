"""Neighbour search against brute force."""

from __future__ import annotations

import numpy as np

from tidemark.llm.neighbours import GROWTH, ProjectionIndex, nearest_neighbours


def test_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 24))
    data = [(i, (centres[i % 12] + 0.4 * rng.normal(size=24)).tolist()) for i in range(1500)]
    data += [(i, data[0][1]) for i in range(1500, 1530)]  # copies of one vector: ties go to smaller ids
    nan = float("nan")
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [nan] * 24), (2003, [None] * 24), (None, data[1][1]), (2004, []), (2100, [1.0, 2.0])]
    table = spark.createDataFrame([*data, *odd, data[5]], "vec_id long, embedding array<double>").selectExpr("*", "1 as id", "2 as r")
    asked = table.where("vec_id % 100 = 0")
    for blocks in ({}, {"block_rows": 400, "block_queries": 3}):
        got = {}
        for r in sorted(nearest_neighbours(table, asked, **blocks).collect()):
            got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
        matrix, ids = np.array([v for _, v in data]), np.array([i for i, _ in data])
        hits = 0
        for q in ids[ids % 100 == 0]:
            gap = np.sqrt(((matrix - matrix[q]) ** 2).sum(axis=1))
            order = [i for i in np.lexsort((ids, gap)) if ids[i] != q][:10]
            assert [r for r, _, _ in got[q]] == list(range(1, 11))
            hits += len(set(ids[order]) & {i for _, i, _ in got[q]})
            assert all(s == gap[i] for _, i, s in got[q])
        assert [i for _, i, _ in got[0]] == list(range(1500, 1510))
        assert hits >= 0.95 * 10 * len(got)
        assert set(got) == set(ids[ids % 100 == 0])
    assert nearest_neighbours(table.limit(0), asked).count() == 0


def test_repeated_rows_take_no_places(spark):
    rng = np.random.default_rng(9)
    data = [(i, rng.normal(size=8).tolist()) for i in range(300)]
    once = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    twice = once.union(once)
    expected = sorted(nearest_neighbours(once, once.where("vec_id % 50 = 0")).collect())
    assert len(expected) == 60
    assert sorted(nearest_neighbours(twice, twice.where("vec_id % 50 = 0")).collect()) == expected


def widened_step_by_step(index, query, own, k):
    """Opens the windows a little more each time until the search may end."""
    away = np.abs(index.vectors @ index.lines - query @ index.lines)
    gap = np.sqrt(((index.vectors - query) ** 2).sum(axis=1))
    width = index._widths(query @ index.lines, k)[0]
    while True:
        held = (away <= width).sum(axis=1)
        found = np.flatnonzero((held >= index.least) & (index.ids != own))
        found = found[np.lexsort((index.ids[found], gap[found]))][:k]
        if (away <= width).all() or len(found) == k and index._enough(gap[found[-1]], width):
            return index.ids[found].tolist(), gap[found].tolist()
        width *= GROWTH


def test_search_ends_at_the_first_step_that_may_end_it():
    rng = np.random.default_rng(10)
    spread = rng.normal(size=(700, 12))
    groups = rng.normal(size=(20, 12))[np.arange(700) % 20] + 0.05 * spread
    copies = np.where(np.arange(700)[:, None] % 5 == 0, spread[0], spread)
    for vectors in (spread, groups, copies, 1e6 + 0.001 * spread, np.round(spread), spread[:6], spread[:1]):
        index = ProjectionIndex(vectors, np.arange(len(vectors))[::-1].copy())
        for query, own in zip(vectors[::50], index.ids[::50], strict=True):
            ids, distance = index.nearest(query, own, 10)
            assert (ids.tolist(), distance.tolist()) == widened_step_by_step(index, query, own, 10)

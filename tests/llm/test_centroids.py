"""Clusters against plain k-means over all vectors in every round."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm import centroids


def plain(matrix, start, rounds):
    table = np.array(start)
    for step in range(rounds + 1):
        far = ((matrix[:, None, :] - table[None]) ** 2).sum(axis=2)
        near = far.argmin(axis=1)
        if step < rounds:
            table = np.array([matrix[near == c].sum(axis=0) // (near == c).sum() if (near == c).any() else table[c]
                              for c in range(len(table))])
    return near, far.min(axis=1), table


@pytest.mark.parametrize("rounds", [0, 1, 4, 12])
def test_equals_plain_rounds(spark, rounds):
    rng = np.random.default_rng(rounds)
    matrix = np.concatenate([rng.integers(-40, 40, (5, 6)).repeat(60, axis=0) + rng.integers(-9, 9, (300, 6)),
                             np.zeros((40, 6), int), rng.integers(-1, 2, (100, 6))])  # copies and ties
    table = spark.createDataFrame([(i, v) for i, v in enumerate(matrix.tolist())], "id long, vector array<long>")
    start = [*matrix[[3, 70, 301, 302]].tolist(), [500] * 6]  # equal centroids, and one that stays empty
    got = centroids.cluster_vectors(table.repartition(3), start, rounds)
    near, far, last = plain(matrix, start, rounds)
    assert got.centroids == last.tolist()
    assert sorted(map(tuple, got.members().collect())) == list(zip(range(len(near)), near, far))


def test_later_rounds_measure_few_vectors_again(spark):
    rng = np.random.default_rng(5)
    matrix = (rng.integers(-900, 900, (4, 8)).repeat(200, axis=0) + rng.integers(-20, 20, (800, 8))).tolist()
    table = spark.createDataFrame([(i, v) for i, v in enumerate(matrix)], "id long, vector array<long>")
    found = centroids.cluster_vectors(table, [matrix[i] for i in (0, 200, 400, 600)], 3)
    assert found.runs[0][0].count() == 800 and all(run.count() == 0 for run, _ in found.runs[1:])


def test_embeddings_with_odd_rows(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    good = [(i, [float(np.sin(i * j)) for j in range(64)]) for i in range(40)]
    odd = [(None, good[0][1]), (90, None), (91, []), (92, [1.0] * 63), (93, [nan] * 64), (94, [inf] * 64),
           (95, [None] * 64), (96, [1e300] * 64)]
    columns = "vec_id long, embedding array<double>, id int, cluster int"
    rows = [(i, v, 1, 2) for i, v in [*good, good[7], *odd]]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/some/embeddings.parquet")
    got = centroids.embedding_clusters(spark, f"{tmp_path}/some").collect()
    assert sorted(r.vec_id for r in got) == sorted([*range(40), 7])
    assert {r.inertia for r in got} == {sum(r.distance for r in got)}
    for c in {r.cluster for r in got}:
        own = [r for r in got if r.cluster == c]
        assert {r.cluster_inertia for r in own} == {sum(r.distance for r in own)} and len({r.centroid_sha256 for r in own}) == 1
    spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    empty = centroids.embedding_clusters(spark, f"{tmp_path}/none")
    assert empty.count() == 0 and empty.columns == list(got[0].__fields__)

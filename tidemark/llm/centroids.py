"""Exact k-means that measures again only vectors which may have changed cluster.

A vector keeps the gap between the distance to its own centroid and the distance
to the nearest other one.  A round of moving centroids can shrink that gap by the
cluster's drift at most: what its own centroid moved plus the most that another
one moved.  So each cluster keeps its vectors ordered by the accumulated drift at
which their gap expires, and a round takes only those at the head whose time has
come, measures them against all centroids and files them again.

The order is kept in tables rather than in memory: what a round files is one run,
sorted by cluster and expiry, so Parquet's column statistics let the next round
read little more than the head.  A run is never changed; how far each cluster has
been taken from it is all that is remembered.  Vectors are whole numbers, so sums
and distances are exact and do not depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.store import cut_lineage
from tidemark.sources.tables import load

# Greatest size of a component: squared distances of 64 components still fit a long.
LARGEST = 2**27
# Share of a distance by which a gap counts as smaller, far above rounding errors.
MARGIN = 1e-9

RUN = "id long, vector array<long>, was int, cluster int, expires double"


def on_grid(vector: Column, scale: int, size: int) -> Column:
    """floor(scale * x) of each component; null for vectors of another length and
    for those with a null, non-finite or too large component."""
    usable = (F.size(vector) == size) & F.forall(vector, lambda x: F.abs(x.cast("double")) * scale < LARGEST)
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.int64, copy=False)


def _squares(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors**2).sum(axis=1)[:, None] - 2 * (vectors @ centroids.T) + (centroids**2).sum(axis=1)


def _file_by_nearest(centroids: list[list[int]], drift: list[float]):
    """Assigns vectors by exact distance and notes at which drift their gap expires."""

    def assign(batches):
        table = np.array(centroids, dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            far = _squares(_matrix(batch.column("vector")), table)
            row, near = np.arange(len(far)), far.argmin(axis=1)  # the first of equal distances
            own = np.sqrt(far[row, near].astype(float))
            other = np.full(len(far), np.inf)
            if len(table) > 1:
                far[row, near] = np.iinfo(np.int64).max
                other = np.sqrt(far.min(axis=1).astype(float))
            gap = np.where(np.isinf(other), np.inf, other * (1 - MARGIN) - own * (1 + MARGIN))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), batch.column("cluster"),
                 pa.array(near, pa.int32()), pa.array(gap + np.array(drift)[near])],
                names=["id", "vector", "was", "cluster", "expires"],
            )

    return assign


def _changes(clusters: int, size: int):
    """What the vectors that changed cluster add to each cluster's sums and row count."""

    def add(batches):
        total = np.zeros((clusters, size + 1), dtype=np.int64)
        for batch in batches:
            rows = np.pad(_matrix(batch.column("vector")), ((0, 0), (0, 1)), constant_values=1)
            now, was = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("cluster", "was"))
            for c in range(clusters):
                total[c] += rows[now == c].sum(axis=0) - rows[was == c].sum(axis=0)
        changed = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(changed, pa.int32()), pa.array(total[changed].tolist(), pa.list_(pa.int64()))],
            names=["cluster", "sums"],
        )

    return add


def _head(runs: list[tuple[DataFrame, list[float]]], drift: list[float]) -> DataFrame:
    """Vectors of all runs that were not taken yet and expire by ``drift``."""
    found = None
    for run, taken in runs:
        due = F.lit(False)
        for c, (low, high) in enumerate(zip(taken, drift)):
            due |= (F.col("cluster") == c) & (F.col("expires") > low) & (F.col("expires") <= high)
        part = run.where(due)
        found = part if found is None else found.unionAll(part)
    return found


class Clustering:
    """Clusters of whole-number vectors around moving centroids.

    ``vectors`` has ``id`` and ``vector``, all vectors of one length; ``centroids``
    is where they start.  Rows with the same id are vectors of their own.
    """

    def __init__(self, vectors: DataFrame, centroids: list[list[int]]):
        self.centroids = [list(c) for c in centroids]
        self.size = len(centroids[0])
        self.drift = [0.0] * len(centroids)
        self.sums = np.zeros((len(centroids), self.size + 1), dtype=object)
        self.runs: list[tuple[DataFrame, list[float]]] = []
        self._file(vectors.select("id", "vector", F.lit(-1).alias("cluster")))

    def _file(self, vectors: DataFrame) -> None:
        """Assign vectors, keep them as a sorted run and bring the clusters' sums up to date."""
        found = vectors.mapInArrow(_file_by_nearest(self.centroids, self.drift), RUN)
        run = cut_lineage(found.sortWithinPartitions("cluster", "expires"))
        changes = run.where("cluster != was").mapInArrow(
            _changes(len(self.centroids), self.size), "cluster int, sums array<long>"
        )
        for c, at, total in changes.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(
            F.sum("col")
        ).collect():  # one number per centroid and component
            self.sums[c, at] += total
        self.runs.append((run, [-math.inf] * len(self.centroids)))

    def move(self) -> bool:
        """Put each centroid at its vectors' mean, rounded down, and assign again the
        vectors that this may affect.  An empty cluster's centroid stays.  False if none moved."""
        after = [
            [int(x) // int(row[-1]) for x in row[:-1]] if row[-1] else old
            for row, old in zip(self.sums, self.centroids)
        ]
        if after == self.centroids:
            return False
        steps = [math.dist(a, b) * (1 + MARGIN) for a, b in zip(after, self.centroids)]
        self.centroids = after
        self.drift = [
            d + step + max(steps[:c] + steps[c + 1 :], default=0.0)
            for c, (d, step) in enumerate(zip(self.drift, steps))
        ]
        due = _head(self.runs, self.drift)
        self.runs = [(run, self.drift) for run, _ in self.runs]
        self._file(due.select("id", "vector", "cluster"))
        return True

    def members(self) -> DataFrame:
        """(id, cluster, distance): every vector with the squared distance to its centroid."""
        centroids = self.centroids

        def measure(batches):
            table = np.array(centroids, dtype=np.int64)
            for batch in batches:
                if batch.num_rows:
                    gap = _matrix(batch.column("vector")) - table[batch.column("cluster").to_numpy()]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id"), batch.column("cluster"), pa.array((gap**2).sum(axis=1))],
                        names=["id", "cluster", "distance"],
                    )

        left = _head(self.runs, [math.inf] * len(self.drift))
        return left.mapInArrow(measure, "id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, centroids: list[list[int]], rounds: int) -> Clustering:
    """Assign, then move the centroids ``rounds`` times, assigning again after each."""
    found = Clustering(vectors, centroids)
    for _ in range(rounds):
        if not found.move():
            break
    return found


def first_centroids(vectors: DataFrame, count: int, seed: int) -> list[list[int]]:
    """The vectors whose seeded id has the smallest SHA-256, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [list(r.vector) for r in vectors.orderBy(order, "vector").limit(count).collect()]


def embedding_clusters(
    spark: SparkSession, root: str, clusters: int = 16, rounds: int = 3, scale: int = 64, size: int = 64, seed: int = 1
) -> DataFrame:
    """Clusters the embeddings, with each cluster's spread and its centroid's digest.

    Left out are rows without an id and vectors that are null, of another length, or
    hold a component that is null, not finite or beyond 2^27 / ``scale``.  Repeated
    rows count as often as they occur.  Fewer vectors than ``clusters`` make as many
    clusters as there are vectors; an empty table gives no rows.
    """
    vectors = load(spark, root, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), on_grid(F.col("embedding"), scale, size).alias("vector")
    ).where("id IS NOT NULL AND vector IS NOT NULL")
    start = first_centroids(vectors, clusters, seed)
    if not start:
        return vectors.select(
            F.col("id").alias("vec_id"), F.lit(0).alias("cluster"), F.col("id").alias("distance"),
            F.col("id").alias("cluster_inertia"), F.col("id").alias("inertia"), F.lit("").alias("centroid_sha256"),
        ).limit(0)
    found = cluster_vectors(vectors, start, rounds)
    members = cut_lineage(found.members())
    spread = {r[0]: r[1] for r in members.groupBy("cluster").agg(F.sum("distance")).collect()}  # a row per cluster
    total = sum(spread.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    about = spark.createDataFrame(
        [(c, spread[c], total, digests[c]) for c in spread],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return members.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

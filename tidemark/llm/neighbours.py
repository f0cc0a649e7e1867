"""Approximate nearest neighbours by collision counting.

Every vector is projected on a fixed set of random lines and each projection
is kept as a sorted array.  A query opens a window around its own position in
every array and widens all of them step by step, which equals hashing into
ever larger buckets centred on the query.  Vectors that fall inside enough
windows are verified by their exact distance.  The search ends when a vector
nearer than the worst result would almost surely have been seen; halving the
range of steps finds that one without counting collisions in all before it.
"""

from __future__ import annotations

import bisect
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import load

PROJECTIONS = 48
# Share of the windows that must hold a vector before it is verified.
COLLISIONS = 0.6
# Windows grow by this factor in each step.
GROWTH = 1.25
# Standard deviations by which the expected collisions of a vector at the
# worst result's distance must exceed the threshold for the search to end.
CERTAINTY = 2.0
# The search runs in cells of so many indexed vectors and queries.
BLOCK_ROWS, BLOCK_QUERIES = 16384, 4096
SEED = 20240917


class ProjectionIndex:
    """Sorted projections of a block of vectors."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, projections: int = PROJECTIONS):
        self.vectors, self.ids = vectors, ids
        self.lines = np.random.default_rng(SEED).standard_normal((vectors.shape[1], projections))
        values = (vectors @ self.lines).T
        order = np.argsort(values, axis=1, kind="stable")
        self.sorted = np.take_along_axis(values, order, axis=1)
        # where each vector stands in each sorted array
        self.place = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self.place, order, np.arange(len(ids), dtype=self.place.dtype)[None], axis=1)
        self.least = math.ceil(COLLISIONS * projections)
        self.squares = np.einsum("ij,ij->i", vectors, vectors)

    def _enough(self, distance: float, width: float) -> bool:
        """Whether a vector at this distance should have been verified by now."""
        p = 1.0 if distance == 0 else math.erf(width / (distance * math.sqrt(2)))
        m = len(self.place)
        return m * p - CERTAINTY * math.sqrt(m * p * (1 - p)) >= self.least

    def _widths(self, at: np.ndarray, k: int) -> np.ndarray:
        """Half the windows' width in each step, until they hold every vector."""
        n = len(self.ids)
        low = np.array([np.searchsorted(s, x) for s, x in zip(self.sorted, at, strict=True)])
        # the first windows hold about k vectors each
        reach = np.minimum(np.maximum(low, 1), n - 1)
        near = np.clip(np.stack([reach - k, reach + k]), 0, n - 1)
        first = float(np.median(np.abs(self.sorted[np.arange(len(at)), near] - at))) or 1e-9
        last = max(first, np.abs(self.sorted[:, [0, -1]] - at[:, None]).max())
        steps = math.ceil((math.log(last) - math.log(first)) / math.log(GROWTH)) + 1
        return np.multiply.accumulate([first] + [GROWTH] * steps)

    def nearest(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest vectors, ties to the smaller id; ``own`` is left out."""
        at = query @ self.lines
        widths = self._widths(at, k)
        low = np.array([s.searchsorted(x - widths) for s, x in zip(self.sorted, at, strict=True)], self.place.dtype)
        high = np.array([s.searchsorted(x + widths, "right") for s, x in zip(self.sorted, at, strict=True)], self.place.dtype)
        others = self.ids != own
        # Squared distances of the vectors found so far, from products, which are off by ``slack`` at most.
        squares, own_square = np.full(len(self.ids), np.nan), query @ query
        slack = 8 * (len(query) + 4) * np.finfo(float).eps * (self.squares.max() + own_square)

        def best(step: int) -> tuple[np.ndarray, np.ndarray]:
            """The k nearest of the vectors that enough windows hold in this step."""
            inside = (self.place >= low[:, step, None]) & (self.place < high[:, step, None])
            found = np.flatnonzero((inside.sum(axis=0, dtype=np.int16) >= self.least) & others)
            new = found[np.isnan(squares[found])]
            squares[new] = self.squares[new] + own_square - 2 * (self.vectors[new] @ query)
            if len(found) > k:  # only those that may be among the k nearest are measured exactly
                found = found[~(squares[found] > np.partition(squares[found], k - 1)[k - 1] + slack)]
            distance = np.sqrt(((self.vectors[found] - query) ** 2).sum(axis=1))
            nearest = np.lexsort((self.ids[found], distance))[:k]
            return found[nearest], distance[nearest]

        def ends(step: int) -> bool:
            found, distance = best(step)
            return len(found) == k and self._enough(distance[-1], widths[step])

        # Wider windows hold more vectors, so once a step can end the search all later ones can.
        found, distance = best(bisect.bisect_left(range(len(widths) - 1), True, key=ends))
        return self.ids[found], distance


def _usable(vector: Column) -> Column:
    """Whether a vector is finite, without nulls and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 10,
    block_rows: int = BLOCK_ROWS, block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest vectors by Euclidean distance.

    Rows whose key equals the query's are not its neighbours.  Vectors that are
    null, zero or not wholly finite, and rows without a key, take no part;
    vectors are compared with those of the same length.  Repeated rows count
    once.  Blocks of queries meet blocks of vectors, so no task holds a whole
    table however many there are.
    """

    def clean(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
        usable = rows.where(F.col("id").isNotNull() & _usable(F.col("v")))
        # before the search, so that copies take no places among the k nearest
        return usable.dropDuplicates(["id", "v"]).withColumn("size", F.size("v"))

    indexed, asked = clean(vectors), clean(queries)
    rows = max(1, math.ceil(indexed.count() / block_rows))
    asks = max(1, math.ceil(asked.count() / block_queries))
    part = F.xxhash64("id")

    def spread(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(part, F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    cell = ["size", "r", "q"]
    left, right = spread(indexed, "r", rows, "q", asks), spread(asked, "q", asks, "r", rows)

    def search(block: pa.Table, ask: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if block.num_rows and ask.num_rows:
            index = ProjectionIndex(_matrix(block["v"]), block["id"].to_numpy())
            for own, query in zip(ask["id"].to_numpy(), _matrix(ask["v"]), strict=True):
                ids, distance = index.nearest(query, own, k)
                out.append((np.full(len(ids), own), ids, distance))
        joined = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], joined, strict=True)))

    schema = "query_id long, vec_id long, score double"
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(search, schema).distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth id."""
    vectors = load(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))

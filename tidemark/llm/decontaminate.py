"""Finding benchmark passages in documents by greedy string tiling.

Texts are compared as sequences of lower-case words.  Runs of four words that
a benchmark item shares with a document are the seeds.  An item whose seeds
could cover enough of it is then tiled: the longest common run of words is
found with Karp-Rabin hashes and marked on both sides, again and again, until
no run of at least four unmarked words is left.  Tiles may lie in any order,
so a passage whose sentences were rearranged is still recognised.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import word_count
from tidemark.sources.tables import load

MIN_WORDS = 4
COVERAGE = 0.5
# The benchmark is searched in blocks of about this many words; each block is
# sent to the executors and read against all documents.
BLOCK_WORDS = 1_000_000

_WORDS = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier of the rolling hash, modulo 2**64


def _powers(n: int) -> np.ndarray:
    out = np.full(n + 1, _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _prefix_hash(ids: np.ndarray) -> np.ndarray:
    """Prefix sums from which every window's Karp-Rabin hash follows."""
    terms = (ids.astype(np.uint64) + np.uint64(1)) * _powers(len(ids))[: len(ids)]
    return np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(terms)])


def _windows(prefix: np.ndarray, size: int) -> np.ndarray:
    """Position-free hashes of all windows of ``size`` words."""
    n = len(prefix) - size
    if n <= 0:
        return np.zeros(0, np.uint64)
    # scaled to the last position instead of divided by the first
    return (prefix[size:] - prefix[:-size]) * _powers(n)[n - 1 :: -1][:n]


class _Side:
    """One word sequence with its marked positions."""

    def __init__(self, ids: np.ndarray):
        self.ids, self.marked = ids, np.zeros(len(ids), bool)
        self.prefix = _prefix_hash(ids)

    def free(self, size: int, span: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the unmarked windows; ``span`` aligns both sides' hashes."""
        hashes = _windows(self.prefix, size)
        if not len(hashes):
            return np.zeros(0, np.int64), hashes
        used = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(used[size:] == used[:-size])
        return starts, hashes[starts] * _powers(span)[span - len(hashes)]


def tile(item: np.ndarray, text: np.ndarray, least: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles (item start, text start, words), longest first; word ids below 0 match nothing."""
    a, b = _Side(item), _Side(text)
    b.marked |= text < 0
    span = max(len(item), len(text))
    tiles: list[tuple[int, int, int]] = []

    def common(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        pa_, ha = a.free(size, span)
        pb, hb = b.free(size, span)
        return pa_, ha, pb, hb

    longest = min(len(item), len(text))
    while longest >= least:
        low, high = least - 1, longest  # a common run of each shorter length exists too
        while low < high:
            size = (low + high + 1) // 2
            _, ha, _, hb = common(size)
            low, high = (size, high) if np.isin(ha, hb).any() else (low, size - 1)
        longest = low
        if longest < least:
            break
        pa_, ha, pb, hb = common(longest)
        where: dict[int, list[int]] = {}
        for p, h in zip(pa_[::-1].tolist(), ha[::-1].tolist(), strict=True):
            where.setdefault(h, []).append(p)
        for q, h in zip(pb.tolist(), hb.tolist(), strict=True):
            starts = where.get(h)
            while starts:
                p = starts[-1]
                if b.marked[q : q + longest].any():
                    break
                starts.pop()
                if not a.marked[p : p + longest].any() and (item[p : p + longest] == text[q : q + longest]).all():
                    a.marked[p : p + longest] = b.marked[q : q + longest] = True
                    tiles.append((p, q, longest))
                    break
        longest -= 1
    return tiles


class Passages:
    """A block of benchmark items, ready to be looked for in texts."""

    def __init__(self, items: list[tuple[int | None, str]], least: int = MIN_WORDS, coverage: float = COVERAGE):
        self.least, self.coverage = least, coverage
        self.vocabulary: dict[str, int] = {}
        self.keys, self.starts, ids = [], [0], []
        for key, text in items:
            words = _WORDS.findall((text or "").lower())
            if len(words) < least:
                continue
            self.keys.append(key)
            ids += [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
            self.starts.append(len(ids))
        self.ids = np.array(ids, np.int64)
        self.owner = np.repeat(np.arange(len(self.keys)), np.diff(self.starts))
        grams = self._grams(self.ids)
        whole = np.flatnonzero(self.owner[: len(grams)] == self.owner[least - 1 :]) if len(grams) else np.zeros(0, int)
        order = whole[np.argsort(grams[whole], kind="stable")]
        self.seeds, self.places = grams[order], order

    def _grams(self, ids: np.ndarray) -> np.ndarray:
        n = len(ids) - self.least + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        out = np.zeros(n, np.uint64)
        for i in range(self.least):
            out = out * _BASE + ids[i : n + i].astype(np.uint64) + np.uint64(1)
        return out

    def find(self, text: str | None) -> list[dict]:
        """Items of which the text holds at least ``coverage`` of the words."""
        words = _WORDS.findall((text or "").lower())
        if len(words) < self.least or not len(self.seeds):
            return []
        known = self.vocabulary.get
        ids = np.array([known(w, -1) for w in words], np.int64)
        if (ids >= 0).sum() < self.least:
            return []
        grams = self._grams(ids)
        at = np.searchsorted(self.seeds, grams)
        hit = np.flatnonzero(self.seeds[np.minimum(at, len(self.seeds) - 1)] == grams)
        if not len(hit):
            return []
        unique = np.unique(grams[hit])
        lo, hi = np.searchsorted(self.seeds, unique), np.searchsorted(self.seeds, unique, "right")
        offsets = np.arange((hi - lo).sum()) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo)
        places = self.places[np.repeat(lo, hi - lo) + offsets]
        seeded = np.unique(places[:, None] + np.arange(self.least))
        items, covered = np.unique(self.owner[seeded], return_counts=True)
        # only words under some seed can be tiled; the rest separates them
        near = np.zeros(len(ids) + self.least, bool)
        for i in range(self.least):
            near[hit + i] = True
        near = near[: len(ids)]
        keep = near | np.concatenate([[False], near[:-1]])
        body = np.where(near, ids, -1)[keep]
        out = []
        for i, most in zip(items.tolist(), covered.tolist(), strict=True):
            own = self.ids[self.starts[i] : self.starts[i + 1]]
            if most < self.coverage * len(own):
                continue
            tiles = tile(own, body, self.least)
            share = sum(t[2] for t in tiles) / len(own)
            if share >= self.coverage:
                out.append({"item_id": self.keys[i], "coverage": share, "tiles": len(tiles)})
        return out


def _blocks(items: DataFrame, key: str, text: str, block_words: int) -> Iterator[list[tuple[int | None, str]]]:
    """The benchmark in blocks of a bounded number of words."""
    rows = items.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    total = rows.agg(F.sum(word_count(F.col("text")))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_words))
    for block in range(blocks):
        part = rows if blocks == 1 else rows.where(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == block)
        yield [(r.key, r.text) for r in part.sort("key", "text").collect()]


def passage_finders(
    items: DataFrame, key: str = "item_id", text: str = "text", least: int = MIN_WORDS,
    coverage: float = COVERAGE, block_words: int = BLOCK_WORDS,
) -> list:
    """Functions from a text column to array<struct<item_id, coverage, tiles>>, one per benchmark block."""
    context = items.sparkSession.sparkContext

    def finder(rows: list[tuple[int | None, str]]):
        shared = context.broadcast(rows)
        ready: list[Passages] = []

        def find(texts: pa.Array) -> pa.Array:
            if not ready:
                ready.append(Passages(shared.value, least, coverage))
            return pa.array([ready[0].find(t.as_py()) for t in texts], pa.list_(pa.struct(
                [("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32())]
            )))

        find.__annotations__ = {"texts": pa.Array, "return": pa.Array}
        return F.arrow_udf(find, "array<struct<item_id bigint, coverage double, tiles int>>")

    return [finder(rows) for rows in _blocks(items, key, text, block_words)]


def leaked_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """(key, item_id, coverage, tiles) for every document that holds a benchmark item.

    ``coverage`` is the share of the item's words found in tiles.  Null and
    empty texts hold nothing; items of fewer than ``least`` words are too short
    to be told from chance and are never reported.  Repeated items are reported
    each time, and those without an id with a null ``item_id``.
    """
    parts = [
        docs.select(key, F.explode(find(F.col(text))).alias("found")).select(key, "found.*")
        for find in passage_finders(items, **how)
    ]
    return reduce(DataFrame.union, parts)


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text", **how) -> DataFrame:
    """The documents that hold no benchmark item; columns as given."""

    def clean(find) -> Column:
        return F.size(find(F.col(text))) == 0

    return reduce(lambda kept, find: kept.where(clean(find)), passage_finders(items, **how), docs)


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return leaked_passages(load(spark, root, "documents"), load(spark, root, "benchmark"))

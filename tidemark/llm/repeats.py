"""Removing byte strings that already occur in an earlier document.

A byte goes when it lies in a string of 50 bytes that also starts in a document
with a smaller id.  The strings are found as in a suffix array that is built by
a distributed merge sort, but only for the suffixes that can matter:

1. Every 50-byte window has an anchor, the 24 bytes within it with the least
   hash.  Equal windows have equal anchors, and neighbouring windows mostly
   share theirs, so one suffix per anchor stands for about fourteen windows.
2. Chunks of documents exchange short tags of their anchors.  Only suffixes
   whose anchor occurs in two documents go on.
3. Each chunk sorts those suffixes, keeps equal ones once, and sends them as
   front-coded runs: each suffix without the prefix it shares with the one
   before.  The same anchor always goes to the same bucket.
4. A bucket merges its runs with a loser tree that remembers common prefixes
   and never compares them again.  In the merged order, equal windows are
   neighbours up to the bytes left of the anchor, and the least document of
   each is known.  The chunks get back one bit per window.

An anchor that very many documents hold, such as one at the edge of a shared
passage, would fill its bucket with suffixes that differ beyond the passage.
The windows of such an anchor are sent one by one instead, as 128-bit hashes
with the least document of the chunk, to buckets chosen by the window's hash.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import text_bytes, total_bytes
from tidemark.sources.tables import load

WINDOW = 50
ANCHOR = 24
SPREAD = WINDOW - ANCHOR + 1  # places of an anchor in a window
LEFT = SPREAD - 1  # most bytes before it
ROW = WINDOW + LEFT + 2  # suffix, reversed left side, first and last offset
CHUNK_BYTES = 8 << 20  # of text in a chunk; there are as many buckets
SLICE = 1 << 17  # bytes hashed at once, so that the arrays stay in the cache
MOST_RUNS = 1 << 16  # of one anchor that a bucket merges; beyond, its windows are spread
NO_ID = np.iinfo(np.int64).max  # documents without an id come last

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes at every position."""
    factor, size = _MIX, 8
    h = data.astype(np.uint64) + np.uint64(1)
    for step in (1, 2, 4):
        h = h[:-step] * factor + h[step:]
        factor = np.multiply(factor, factor)
    n = len(data) - ANCHOR + 1
    h = (h[:n] * factor + h[size : size + n]) * factor + h[2 * size : 2 * size + n]
    h ^= h >> np.uint64(32)
    h *= _MIX
    return h ^ (h >> np.uint64(29))


def _window_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Two hashes of each window that begins at one of ``starts``."""
    out = np.empty((len(starts), 2), np.uint64)
    for lo in range(0, len(starts), SLICE):
        some = starts[lo : lo + SLICE]
        rows = np.zeros((len(some), -(-WINDOW // 8) * 8), np.uint8)
        rows[:, :WINDOW] = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[some]
        for i, factor in enumerate((_MIX, np.uint64(0xC2B2AE3D27D4EB4F))):
            h = np.full(len(some), factor)
            for word in rows.view(np.uint64).T:
                h = (h ^ word) * factor
                h ^= h >> np.uint64(32)
            out[lo : lo + SLICE, i] = h * _MIX
    return out


def _distinct(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of hashes in order, the least id of each, and the number of every row's pair."""
    order = np.lexsort(hashes.T)
    ordered = hashes[order]
    new = np.concatenate([[True], (ordered[1:] != ordered[:-1]).any(axis=1)])[: len(order)]
    heads = np.flatnonzero(new)
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return ordered[heads], np.minimum.reduceat(ids[order], heads) if len(heads) else ids, number


class Chunk:
    """The documents of a chunk end to end, with the runs of windows that share an anchor."""

    def __init__(self, ids: np.ndarray, texts: list[bytes]):
        self.ids, self.sizes = ids, np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        # whether a window starts here and ends in the same document
        self.whole = np.ones(len(self.data), bool)
        for size, end in zip(self.sizes.tolist(), self.ends.tolist(), strict=True):
            self.whole[end - min(size, WINDOW - 1) : end] = False
        parts = [self._runs(lo) for lo in range(0, max(0, len(self.data) - WINDOW + 1), SLICE)]
        columns = list(zip(*parts, strict=True)) or [[np.zeros(0, np.int64)]] * 3 + [[np.zeros(0, np.uint64)]]
        self.first, self.last, self.anchor, self.hash = (np.concatenate(c) for c in columns)
        self.document = np.searchsorted(self.ends, self.first, "right")

    def _runs(self, lo: int) -> tuple[np.ndarray, ...]:
        data = self.data[lo : lo + SLICE + WINDOW - 1]
        h = _hashes(data)
        place = np.uint64(2 * SLICE - 1)
        least = (h & ~place) | np.arange(len(h), dtype=np.uint64)
        width = 1
        while 2 * width <= SPREAD:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = SPREAD - width
        at = (np.minimum(least[: len(least) - rest], least[rest:]) & place).astype(np.int64)
        inside = np.flatnonzero(self.whole[lo : lo + len(at)])
        if not len(inside):
            return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
        new = np.flatnonzero(np.concatenate([[True], (np.diff(at[inside]) != 0) | (np.diff(inside) != 1)]))
        first, last = inside[new], inside[np.concatenate([new[1:] - 1, [len(inside) - 1]])]
        return first + lo, last + lo, at[first] + lo, h[at[first]]

    def tags(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct anchors in order: (bucket, tag, runs, in two documents here, anchor number of each run)."""
        order = np.argsort(self.hash)
        heads = np.flatnonzero(np.concatenate([[True], np.diff(self.hash[order]) != 0])[: len(order)])
        distinct, owner = self.hash[order[heads]], self.document[order]
        number = np.empty(len(order), np.int64)
        size = np.diff(np.append(heads, len(order)))
        number[order] = np.repeat(np.arange(len(heads)), size)
        again = np.zeros(0, bool)
        if len(heads):
            again = np.minimum.reduceat(owner, heads) < np.maximum.reduceat(owner, heads)
        bucket = (distinct >> np.uint64(32)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        tag = distinct[order].astype(np.uint32)
        return bucket[order].astype(np.int64), tag, size[order].astype(np.uint32), again[order], place[number]

    def suffixes(self, buckets: int, repeated: dict[int, bytes]) -> tuple[np.ndarray, ...]:
        """Sorted distinct suffixes with repeated anchors.

        Returns their bucket, rows and least document id, which runs they stand
        for, the number of each such run's suffix, and for each suffix one of
        its runs and whether its anchor is a common one.
        """
        bucket, _, _, again, number = self.tags(buckets)
        common = np.zeros(len(bucket), bool)
        for b, bits in repeated.items():
            lo, hi = np.searchsorted(bucket, [b, b + 1])
            told = np.unpackbits(np.frombuffer(bits, np.uint8).reshape(2, -1), axis=1)[:, : hi - lo].astype(bool)
            again[lo:hi] |= told[0]
            common[lo:hi] = told[1]
        runs = np.flatnonzero(again[number])
        anchor, first, last = self.anchor[runs], self.first[runs], self.last[runs]
        rows = np.zeros((len(runs), ROW + 2), np.uint8)  # two more bytes to fill words of eight
        padded = np.concatenate([np.zeros(LEFT, np.uint8), self.data, np.zeros(WINDOW, np.uint8)])
        view = np.lib.stride_tricks.sliding_window_view
        right, left = view(padded, WINDOW)[anchor + LEFT], view(padded, LEFT)[anchor][:, ::-1]
        rows[:, :WINDOW] = right * (np.arange(WINDOW) < (last + WINDOW - anchor)[:, None])
        rows[:, WINDOW : ROW - 2] = left * (np.arange(LEFT) < (anchor - first)[:, None])
        rows[:, ROW - 2], rows[:, ROW - 1] = anchor - last, anchor - first
        words = rows.view(">u8").astype(np.uint64)
        own = bucket[number[runs]]
        order = np.lexsort([*words.T[::-1], own])
        words, own = words[order], own[order]
        new = np.concatenate([[True], (words[1:] != words[:-1]).any(axis=1)])[: len(order)]
        heads = np.flatnonzero(new)
        ids = self.ids[self.document[runs]]
        least = np.minimum.reduceat(ids[order], heads) if len(heads) else ids
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        one = runs[order[heads]]
        return own[heads], rows[order[heads], :ROW], least, runs, place, one, common[number[one]]

    def windows(self, buckets: int, runs: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Distinct windows of some runs, given the least document id of each run.

        Returns their bucket, hashes and least document id, and for every window
        of the runs the run's place in ``runs``, the anchor's offset and the
        window's number.
        """
        size = self.last[runs] - self.first[runs] + 1
        run = np.repeat(np.arange(len(runs)), size)
        start = self.first[runs][run] + np.arange(len(run)) - (np.cumsum(size) - size)[run]
        hashes, least, number = _distinct(_window_hashes(self.data, start), ids[run])
        # rises with the second hash, by which they are in order
        bucket = (hashes[:, 1] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        return bucket.astype(np.int64), hashes, least, run, self.anchor[runs][run] - start, number


def _shared(rows: np.ndarray) -> np.ndarray:
    """Length of the prefix that each row shares with the one before."""
    differ = rows[1:] != rows[:-1]
    return np.concatenate([[0], np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])])[: len(rows)]


def front_code(rows: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted rows as shared prefix lengths and the bytes after them."""
    shared = _shared(rows)
    return shared.astype(np.uint8).tobytes(), rows[np.arange(rows.shape[1]) >= shared[:, None]].tobytes()


def front_decode(shared: bytes, rest: bytes) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.frombuffer(shared, np.uint8).astype(np.int64)
    rows = np.zeros((len(lengths), ROW), np.uint8)
    rows[np.arange(ROW) >= lengths[:, None]] = np.frombuffer(rest, np.uint8)
    number = np.arange(len(lengths))
    for i in range(ROW):
        rows[:, i] = rows[np.maximum.accumulate(np.where(lengths <= i, number, 0)), i]
    return rows, lengths


def merge_runs(runs: list[tuple[list[int], list[int]]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs of (suffixes as numbers, shared prefix lengths).

    Returns the run that each merged suffix comes from and the prefix it shares
    with the one before.  Every contender in the loser tree carries the length
    of the prefix it shares with the last winner: the longer one wins unseen,
    and equal ones are compared for their first difference.
    """
    k = 1 << max(0, len(runs) - 1).bit_length()
    end = 1 << (8 * ROW)  # beyond every suffix
    values = [iter(v) for v, _ in runs] + [iter(())] * (k - len(runs))
    shares = [iter(s) for _, s in runs] + [iter(())] * (k - len(runs))

    def play(a: tuple[int, int, int], b: tuple[int, int, int]):
        """(winner, loser); each is (shared with the last winner, suffix, run)."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        x, y = a[1], b[1]
        if x == y:
            return a, (ROW, y, b[2])
        common = ROW - ((x ^ y).bit_length() + 7) // 8
        return (a, (common, y, b[2])) if x < y else (b, (common, x, a[2]))

    # contenders without a suffix left share less than anything
    level = [(0, next(v, end), i) for i, v in enumerate(values)]
    level = [c if c[1] != end else (-1, end, c[2]) for c in level]
    for s in shares:
        next(s, 0)
    tree: list[tuple[int, int, int]] = [(-1, end, -1)] * k
    nodes = level
    width = k
    while width > 1:
        width //= 2
        winners = []
        for i in range(width):
            winner, tree[width + i] = play(nodes[2 * i], nodes[2 * i + 1])
            winners.append(winner)
        nodes = winners
    best = nodes[0]
    source, shared = [], []
    while best[1] != end:
        run = best[2]
        source.append(run)
        shared.append(best[0])
        value = next(values[run], end)
        best = (-1, end, run) if value == end else (next(shares[run]), value, run)
        node = (k + run) >> 1
        while node:
            other = tree[node]
            if other[0] > best[0]:
                tree[node], best = best, other
            elif other[0] == best[0] and other[1] != end:
                best, tree[node] = play(best, other)
            node >>= 1
    return source, shared


def seen_before(rows: np.ndarray, shared: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For merged suffixes, a bit per anchor offset: whether a smaller document has the window."""
    out = np.zeros(len(rows), np.uint32)
    low, high = rows[:, ROW - 2], rows[:, ROW - 1]
    left = np.zeros(len(rows), np.uint64)  # hash of the bytes between window start and anchor
    for offset in range(SPREAD):
        if offset:
            left = (left + rows[:, WINDOW + offset - 1] + np.uint64(1)) * _MIX
            left ^= left >> np.uint64(31)
        group = np.cumsum(shared < WINDOW - offset)
        own = np.flatnonzero((low <= offset) & (offset <= high))
        size = np.bincount(group[own], minlength=1)
        own = own[size[group[own]] > 1]
        if not len(own):
            continue
        own = own[np.lexsort((ids[own], left[own], group[own]))]
        new = np.concatenate([[True], (np.diff(group[own]) != 0) | (left[own][1:] != left[own][:-1])])
        least = ids[own[np.flatnonzero(new)]][np.cumsum(new) - 1]
        out[own[least < ids[own]]] |= np.uint32(1 << offset)
    return out


def _merge_bucket(table: pa.Table) -> list[bytes]:
    """The bits of each run's suffixes, in the order of the runs' rows."""
    decoded = [front_decode(s, r) for s, r in zip(table["shared"].to_pylist(), table["rest"].to_pylist(), strict=True)]
    ids = [np.frombuffer(i, np.int64) for i in table["ids"].to_pylist()]
    runs = []
    for rows, lengths in decoded:
        flat = rows.tobytes()
        runs.append(([int.from_bytes(flat[i : i + ROW], "big") for i in range(0, len(flat), ROW)], lengths.tolist()))
    source, shared = (np.array(x, np.int64) for x in merge_runs(runs))
    # the nth suffix taken from a run is its nth row
    order = np.argsort(source, kind="stable")
    rows, merged = np.concatenate([r for r, _ in decoded]), np.empty(len(order), np.int64)
    merged[order] = np.arange(len(order))
    bits = np.empty(len(order), np.uint32)
    bits[merged] = seen_before(rows[merged], shared, np.concatenate(ids)[merged])
    return [part.tobytes() for part in np.split(bits, np.cumsum([len(i) for i in ids])[:-1])]


def _merge_windows(table: pa.Table) -> list[bytes]:
    """For the windows of each chunk, whether a smaller document of another has them."""
    hashes = [np.frombuffer(h, np.uint64).reshape(-1, 2) for h in table["rest"].to_pylist()]
    ids = np.concatenate([np.frombuffer(i, np.int64) for i in table["ids"].to_pylist()])
    _, least, number = _distinct(np.concatenate(hashes), ids)
    return [part.tobytes() for part in np.split(least[number] < ids, np.cumsum([len(h) for h in hashes])[:-1])]


def _chunk(table: pa.Table) -> Chunk:
    table = table.sort_by([("id", "ascending"), ("text", "ascending")])
    return Chunk(table["id"].to_numpy(), table["text"].to_pylist())


def _by_bucket(bucket: np.ndarray) -> list[tuple[int, int, int]]:
    """(bucket, start, end) of each stretch of a sorted array."""
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    return [(int(bucket[lo]), int(lo), int(hi)) for lo, hi in zip([0, *cuts], [*cuts, len(bucket)], strict=True)] if len(bucket) else []


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [[] for _ in schema]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


BITS = pa.schema([("chunk", pa.int32()), ("bucket", pa.int32()), ("bits", pa.binary())])
RUNS = pa.schema([("bucket", pa.int32()), ("chunk", pa.int32()), ("shared", pa.binary()), ("rest", pa.binary()), ("ids", pa.binary())])
KEPT = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])
DIGEST = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])
ANSWERS = BITS.append(pa.field("step", pa.int32()))
_BITS_DDL = "chunk int, bucket int, bits binary"


def _cut(
    docs: DataFrame, key: str, text: str, chunk_bytes: int, finish, schema: str, most_runs: int = MOST_RUNS
) -> DataFrame:
    """Find the strings to remove; ``finish(id, text, spans)`` makes a row for each document."""
    chunks = max(1, math.ceil(total_bytes(docs, text) / chunk_bytes))
    buckets = chunks
    rows = docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(int(NO_ID))).alias("id"), text_bytes(F.col(text)).alias("text")
    )
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks)).cast("int"))
    # the three passes over the texts have this exchange in common
    rows = rows.repartition(chunks, "chunk")

    def tags(key_: tuple, table: pa.Table) -> pa.Table:
        bucket, tag, size, _, _ = _chunk(table).tags(buckets)
        both = np.stack([tag, size])
        return _table([(key_[0].as_py(), b, both[:, lo:hi].tobytes()) for b, lo, hi in _by_bucket(bucket)], BITS)

    def repeated(table: pa.Table) -> pa.Table:
        found = [np.frombuffer(t, np.uint32).reshape(2, -1) for t in table["bits"].to_pylist()]
        tag, size = np.concatenate(found, axis=1)
        _, number, count = np.unique(tag, return_inverse=True, return_counts=True)
        told = np.stack([count > 1, np.bincount(number, size) > most_runs])[:, number]
        parts = np.split(told, np.cumsum([f.shape[1] for f in found])[:-1], axis=1)
        return table.set_column(2, "bits", pa.array([np.packbits(p, axis=1).tobytes() for p in parts], pa.binary()))

    def runs(key_: tuple, table: pa.Table, bits: pa.Table) -> pa.Table:
        known = dict(zip(bits["bucket"].to_pylist(), bits["bits"].to_pylist(), strict=True))
        chunk, own = _chunk(table), key_[0].as_py()
        bucket, found, ids, _, _, one, common = chunk.suffixes(buckets, known)
        spread, hashes, least, *_ = chunk.windows(buckets, one[common], ids[common])
        bucket, found, ids = bucket[~common], found[~common], ids[~common]
        return _table([
            *((b, own, *front_code(found[lo:hi]), ids[lo:hi].tobytes()) for b, lo, hi in _by_bucket(bucket)),
            # windows have no shared prefixes
            *((b, own, None, hashes[lo:hi].tobytes(), least[lo:hi].tobytes()) for b, lo, hi in _by_bucket(spread)),
        ], RUNS)

    def merged(table: pa.Table) -> pa.Table:
        single = pa.compute.is_null(table["shared"])
        parts = []
        for step, merge, part in (
            (2, _merge_bucket, table.filter(pa.compute.invert(single))), (3, _merge_windows, table.filter(single)),
        ):
            if part.num_rows:
                bits = pa.array(merge(part), pa.binary())
                steps = pa.array([step] * part.num_rows, pa.int32())
                parts.append(pa.table([part["chunk"], part["bucket"], bits, steps], schema=ANSWERS))
        return pa.concat_tables(parts)

    def cut(key_: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        # answers of three steps: repeated anchors, windows seen before by suffix, and those sent one by one
        asked = answers.filter(pa.compute.equal(answers["step"], 1))
        known = dict(zip(asked["bucket"].to_pylist(), asked["bits"].to_pylist(), strict=True))
        told, single = (
            b"".join(answers.filter(pa.compute.equal(answers["step"], step)).sort_by("bucket")["bits"].to_pylist())
            for step in (2, 3)
        )
        chunk = _chunk(table)
        _, _, least, run, place, one, common = chunk.suffixes(buckets, known)
        bits = np.zeros(len(least), np.uint32)
        bits[~common] = np.frombuffer(told, np.uint32)
        _, _, first, suffix, offset, number = chunk.windows(buckets, one[common], least[common])
        seen = np.frombuffer(single, bool)[number] | (first[number] < least[common][suffix])
        bits[common] = np.bincount(suffix, seen * 2.0**offset, common.sum()).astype(np.uint32)
        # a later document of the chunk loses all windows of a suffix that an earlier one has
        anchor = chunk.anchor[run]
        later = chunk.ids[chunk.document[run]] > least[place]
        low, high = anchor - chunk.last[run], anchor - chunk.first[run]
        every = (np.uint32(2) << high.astype(np.uint32)) - (np.uint32(1) << low.astype(np.uint32))
        own = np.where(later, every, bits[place])
        starts = np.zeros(len(chunk.data) + WINDOW, bool)
        for offset in range(SPREAD):
            starts[anchor[(own >> np.uint32(offset) & 1).astype(bool)] - offset] = True
        # a byte is covered when one of the WINDOW windows that hold it goes
        upto = np.cumsum(starts, dtype=np.int32)
        covered = upto[: len(chunk.data)] > np.concatenate([np.zeros(WINDOW, np.int32), upto])[: len(chunk.data)]
        out = []
        for id_, end, size in zip(chunk.ids.tolist(), chunk.ends.tolist(), chunk.sizes.tolist(), strict=True):
            edge = np.flatnonzero(np.diff(np.concatenate([[False], covered[end - size : end], [False]]).astype(np.int8)))
            kept = chunk.data[end - size : end][~covered[end - size : end]].tobytes()
            out.append(finish(None if id_ == NO_ID else id_, size, edge.reshape(-1, 2).tolist(), kept))
        return _table(out, DIGEST if "sha256" in schema else KEPT)

    texts = rows.groupBy("chunk")
    asked = texts.applyInArrow(tags, _BITS_DDL).groupBy("bucket").applyInArrow(repeated, _BITS_DDL)
    sent = texts.cogroup(asked.groupBy("chunk")).applyInArrow(
        runs, "bucket int, chunk int, shared binary, rest binary, ids binary"
    )
    told = sent.groupBy("bucket").applyInArrow(merged, _BITS_DDL + ", step int")
    answers = asked.withColumn("step", F.lit(1)).union(told)
    return texts.cogroup(answers.groupBy("chunk")).applyInArrow(cut, schema)


def without_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", chunk_bytes: int = CHUNK_BYTES, most_runs: int = MOST_RUNS
) -> DataFrame:
    """(key, n_bytes, removed, kept): each text's removed byte spans and remaining bytes.

    Null texts are empty.  Documents without an id come after all others;
    documents with equal ids leave each other alone.
    """

    def finish(id_, size, spans, kept):
        return id_, size, [{"start": a, "end": b} for a, b in spans], kept

    ddl = "id long, n_bytes long, removed array<struct<start bigint, end bigint>>, kept binary"
    return _cut(docs, key, text, chunk_bytes, finish, ddl, most_runs).withColumnRenamed("id", key)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what remains."""

    def finish(id_, size, spans, kept):
        return id_, size, size - len(kept), len(spans), hashlib.sha256(kept).hexdigest()

    docs = load(spark, root, "documents")
    ddl = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return _cut(docs, "doc_id", "text", CHUNK_BYTES, finish, ddl).withColumnRenamed("id", "doc_id")

"""Near-duplicate detection on 64-bit SimHash fingerprints.

A fingerprint is the bitwise majority of the XXH64 hashes (seed 42) of a
text's word shingles.  Two texts are near-duplicates when their fingerprints
differ in at most three bits.

Three differing bits touch at most three of the eight bytes, so such a pair
agrees in at least five byte positions.  The index posts each distinct
fingerprint under 14 sets of four byte positions, chosen so that whichever
three bytes differ, one set avoids them all.  Fingerprints that meet in a
posting list are tallied by shared positional bytes; pairs with fewer than
five are dropped and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import boxed, text_bytes
from tidemark.llm.components import connected_components
from tidemark.sources.store import cut_lineage
from tidemark.sources.tables import load

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Posting lists longer than this are compared block by block in several tasks.
BLOCK = 4096
# Four-byte position sets: the planes of the cube {0..7}.  Any three positions
# lie in exactly one plane, and the other four positions are a plane as well.
PLANES = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def simhash(text: bytes, words: int = SHINGLE_WORDS, chunk: int = 65536) -> int:
    """Fingerprint of one text as an unsigned number; 0 when it has no word."""
    tokens = text.lower().split()  # bytes: lower-cases A-Z only, splits at ASCII white space
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = [b" ".join(s) for s in zip(*(tokens[i:] for i in range(words)), strict=False)]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, len(shingles), chunk):
        h = np.array([digest(s, HASH_SEED) for s in shingles[i : i + chunk]], dtype="<u8")
        bits = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, keys: list[str], text: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """(keys..., fingerprint) for every row; null and wordless texts get 0."""
    narrow = docs.select(*keys, text_bytes(F.col(text)).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [_signed(simhash(t.as_py(), words)) for t in batch.column(len(keys))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keys)], pa.array(prints, pa.int64())], names=[*keys, "fingerprint"]
            )

    schema = narrow.select(*keys, F.lit(0).cast("long").alias("fingerprint")).schema
    return narrow.mapInArrow(run, schema)


def _spanning_links(prints: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Edges that connect every linked pair of a posting list, one per newly reached member."""
    left, right = [], []
    rest = prints
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            x = frontier.pop()
            diff = rest ^ x
            shared = (diff.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            # counted unsigned: for signed numbers it would be the bits of the magnitude
            near = (shared >= 8 - max_bits) & (np.bitwise_count(diff.view(np.uint64)) <= max_bits)
            if near.any():
                found = rest[near]
                left += [int(x)] * len(found)
                right += found.tolist()
                frontier.extend(found)
                rest = rest[~near]
    return left, right


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between distinct fingerprints within ``max_bits`` (at most 3) bits.

    Not every pair is listed, but all linked fingerprints are connected.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees pairs of at most 3 differing bits")
    masks = [_signed(sum(0xFF << (8 * i) for i in plane)) for plane in PLANES]
    posted = prints.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("plane", "shared"),
    )
    lists = posted.groupBy("plane", "shared").agg(F.count("*").alias("n")).where("n > 1")
    members = posted.join(lists, ["plane", "shared"]).withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    # a list of several blocks is compared in one cell per pair of blocks
    cells = members.withColumn("own", own).select(
        "plane", "shared", "fingerprint", "own",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    ).select(
        "plane", "shared", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"), "fingerprint"
    )
    cell = ["plane", "shared", "lo", "hi"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = None, []

        def links(parts: list[np.ndarray]) -> pa.RecordBatch:
            a, b = _spanning_links(np.unique(np.concatenate(parts)), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)])
            prints_ = batch.column(4).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                now = tuple(key[:, lo])
                if waiting and now != held:
                    yield links(waiting)
                    waiting = []
                held = now
                waiting.append(prints_[lo:hi])
        if waiting:
            yield links(waiting)

    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, keys: list[str], text: str, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Every row's fingerprint and group: (keys..., fingerprint, group).

    ``group`` is a fingerprint value shared by exactly the rows reachable
    through links of at most ``max_bits`` bits.  Texts without a word have
    fingerprint 0 and are linked like any other; an empty table gives none.
    """
    prints = cut_lineage(fingerprints(docs, keys, text, words))
    distinct = prints.select("fingerprint").distinct()
    linked = connected_components(near_links(distinct, max_bits))
    return prints.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        *keys, "fingerprint", F.coalesce("component", "fingerprint").alias("group")
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest key; columns as given.

    Rows without a key count after all others.  Repeated rows leave one.
    """
    rows = boxed(docs).select("row", F.col(f"row.{key}").alias("key"), F.xxhash64(f"row.{text}").alias("hash"))
    groups = near_duplicates(rows.withColumn("body", F.col(f"row.{text}")), ["key", "hash"], "body", **how)
    order = F.struct(F.col("key").isNull().alias("none"), "key", "hash")
    kept = groups.groupBy("group").agg(F.min(order).alias("first"))
    kept = kept.select(F.col("first.key").alias("kept_key"), F.col("first.hash").alias("kept_hash"))
    same = F.col("key").eqNullSafe(F.col("kept_key")) & (F.col("hash") == F.col("kept_hash"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["key", "hash"]).select("row.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    ``component_id`` is the smallest ``doc_id`` reachable through links.
    """
    groups = near_duplicates(load(spark, root, "documents"), ["doc_id"], "text")
    least = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return groups.join(least, "group").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

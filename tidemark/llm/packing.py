"""Packs tokenized documents into as few sequences of fixed length as it can.

Where a document goes depends on its length only.  So the plan is made for the
histogram of lengths, which has a row per length however many documents there are:
from the longest down, as many documents as fit go where they leave the least room.
Documents are then ranked within their length and take the places planned for it.
"""

from __future__ import annotations

import bisect
import json
import os
import re
import zlib
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.operators.sampling import exact_rank
from tidemark.sources.store import cut_lineage
from tidemark.sources.tables import load

VOCABULARY = "word_bpe_49k.json"
END = 1
# Bytes of text that are encoded at once.
CHUNK = 8_000_000

PIECE = "piece int, start long, length long, ids_crc32 long"
PLACES = "length long, first long, last long, per_sequence long, sequence_id long, offset long"

# Words of these characters need no Unicode normalisation, and Python lowers them as the tokenizer does.
_PLAIN = r"^[\x02-\x7fÀ-ÖØ-öø-ÿ]+$"
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
_WORD_END = b"\x01"


class WordEncoder:
    """Token ids of words, for vocabularies that mark word ends and drop white space.

    The tokenizer library spends most of its time on words it has not met, and large
    corpora are full of those.  Plain words are therefore merged by tiktoken, which
    finds the same ids several times faster: the vocabulary lists its merges in the
    order of their ids, and the word end becomes a byte that no such word holds.
    """

    def __init__(self, vocabulary: str):
        self.whole = Tokenizer.from_str(vocabulary)
        chars = {c: b for b, c in _byte_characters().items()}
        ranks = {}
        for token, rank in json.loads(vocabulary)["model"]["vocab"].items():
            body = token.removesuffix("</w>")
            ranks[bytes(chars[c] for c in body) + _WORD_END * (body != token)] = rank
        self.break_id = ranks[b"\n"]
        self.plain = tiktoken.Encoding("words", pat_str=r"[^\x01\n]+\x01|\n", mergeable_ranks=ranks, special_tokens={})

    def __call__(self, words: pa.Array) -> list[np.ndarray]:
        plain = pc.and_(pc.match_substring_regex(words, _PLAIN), pc.invert(pc.match_substring(words, "<|")))
        rest = words.filter(pc.invert(plain)).to_pylist()
        coded = iter(self.whole.encode_batch_fast(rest, add_special_tokens=False))
        text = "\n".join([*words.filter(plain).to_pylist(), ""]).lower()
        ids = np.array(self.plain.encode_ordinary(_PARTS.sub("\\g<0>\x01", text)), dtype=np.uint32)
        cuts = np.flatnonzero(ids == self.break_id)
        easy = iter(ids[a + 1 : b] for a, b in zip([-1, *cuts[:-1]], cuts))
        return [next(easy) if is_plain else np.array(next(coded).ids, dtype=np.uint32) for is_plain in plain.to_pylist()]


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    itself where Latin-1 can print it, else the next one from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def _encoded(texts: pa.Array, encode: WordEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each closed by ``END``, and where each text's ids begin and end."""
    words = pc.ascii_split_whitespace(texts)
    codes = words.flatten().dictionary_encode()
    ids = encode(codes.dictionary)
    sizes = np.array([len(x) for x in ids], dtype=np.int64)
    pool = np.concatenate([*ids, np.zeros(0, np.uint32)])
    word = codes.indices.to_numpy()
    begins = np.cumsum(sizes) - sizes
    stops = np.cumsum(sizes[word])
    flat = pool[np.repeat(begins[word] - (stops - sizes[word]), sizes[word]) + np.arange(stops[-1] if len(stops) else 0)]
    cuts = words.offsets.to_numpy() - words.offsets[0].as_py()
    ends = np.concatenate([[0], stops])[cuts]
    return np.insert(flat, ends[1:], END), ends + np.arange(len(ends))


def token_pieces(docs: DataFrame, doc_id: str, text: str, vocabulary: str, size: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each text's ids with an end mark, cut
    into pieces of ``size`` tokens; only the last piece of a text can be shorter.

    ``vocabulary`` is the content of a tokenizer's JSON file.  A null text is empty and
    so has the end mark alone.
    """

    def cut(batches):
        encode = WordEncoder(vocabulary)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "").cast(pa.large_string())
            chunk = np.cumsum(pc.binary_length(texts).to_numpy()) // CHUNK
            for first, count in zip(*np.unique(chunk, return_index=True, return_counts=True)[1:]):
                ids, ends = _encoded(texts.slice(first, count), encode)
                rows = []
                for doc in range(count):
                    for piece, at in enumerate(range(ends[doc], ends[doc + 1], size)):
                        part = ids[at : min(at + size, ends[doc + 1])]
                        rows.append((first + doc, piece, piece * size, len(part), zlib.crc32(part.astype("<u4").tobytes())))
                doc, piece, start, length, check = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(check)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(cut, f"doc_id {kind}, {PIECE}")


def plan(counts: Mapping[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where documents of each length go, as rows of ``PLACES``: those ranked from
    ``first`` up to ``last`` fill sequences from ``sequence_id`` on, ``per_sequence`` in
    each, one after the other from ``offset``.

    A length opens or splits a few groups of equal sequences at most, so the plan is
    bounded by ``size``, not by the documents.
    """
    places, sequences = [], 0
    rooms: list[int] = []  # room left in opened sequences, ascending
    groups: dict[int, list[tuple[int, int]]] = {}  # by room: first sequence, sequences

    def keep(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in groups:
                bisect.insort(rooms, room)
            groups.setdefault(room, []).append((first, count))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]

        def fill(room: int, first: int, count: int) -> None:
            """Put documents into ``count`` sequences, the last of them maybe not full."""
            nonlocal rank
            most = room // length
            whole = min(count, (total - rank) // most)
            last = min(total - rank - whole * most, most) if whole < count else 0
            for each, start, some in ((most, first, whole), (last, first + whole, 1)):
                if each and some:
                    places.append((length, rank, rank + each * some, each, start, size - room))
                    rank += each * some
                    keep(room - each * length, start, some)
            used = whole + bool(last)
            keep(room, first + used, count - used)

        while rank < total:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms.pop(at)
                for group in groups.pop(room):
                    fill(room, *group)
            else:
                opened = -(-(total - rank) // (size // length))
                fill(size, sequences, opened)
                sequences += opened
    return places


def packed(pieces: DataFrame, size: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``size`` tokens each."""
    ranked = exact_rank(pieces, ["length"], [F.col("doc_id"), F.col("piece")])
    counts = dict(pieces.groupBy("length").count().collect())  # a row per length up to ``size``
    places = pieces.sparkSession.createDataFrame(plan(counts, size), PLACES).withColumnRenamed("length", "of_length")
    rank = F.col("rank") - 1
    here = (F.col("length") == F.col("of_length")) & (rank >= F.col("first")) & (rank < F.col("last"))
    nth = rank - F.col("first")
    return ranked.join(F.broadcast(places), here).select(
        *pieces.columns,
        (F.col("sequence_id") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("offset") + F.col("length") * (nth % F.col("per_sequence"))).alias("offset"),
    )


def document_packing(spark: SparkSession, root: str, size: int = 4096, folder: str | None = None) -> DataFrame:
    """Packs all documents into sequences of ``size`` tokens.

    ``folder`` holds the vocabulary file; by default the environment's ``TOKENIZER_DIR``.
    A null text is packed as an empty one, repeated rows are packed as often as they
    occur, and an empty table gives no rows.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    return packed(cut_lineage(token_pieces(load(spark, root, "documents"), "doc_id", "text", vocabulary, size)), size)

"""Packing: ids as the tokenizer library gives them, every token placed once."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm import packing

TEXTS = [
    None, "", " \t\n", "Hello, world's FINEST 12 words!", "it'S a TEST'LL do", "Ünïcode ß ÿes × ÷ \u00b5m \u0130stanbul",
    "a\u0301 e\u0301te\u0301", "日本語 テキスト", "x<|endoftext|>y <|startoftext|>", "\x01 \x00 \x02odd\x7f", "tab\x0bform\x0cfeed\x1cfs\u00a0nbsp\u2003em",
    "🙂🙂 'd've", "word " * 9000, "a" * 20000, "\u03a3\u0399\u03a3\u03a5\u03a6\u039f\u03a3",
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def test_pieces_have_the_tokenizers_ids(spark, vocabulary, monkeypatch):
    whole = Tokenizer.from_file(vocabulary)
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(TEXTS)], "id long, text string, piece int, length int")
    expected = []
    for i, text in enumerate(TEXTS):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        expected += [(i, n, at, len(ids[at : at + 512]), zlib.crc32(ids[at : at + 512].tobytes())) for n, at in enumerate(range(0, len(ids), 512))]
    monkeypatch.setattr(packing, "CHUNK", 5000)
    with open(vocabulary, encoding="utf-8") as file:
        got = packing.token_pieces(table, "id", "text", file.read(), 512)
    assert sorted(map(tuple, got.collect())) == expected


def test_words_of_many_scripts(vocabulary):
    rng = random.Random(3)
    ranges = [(0x21, 0x7E), (0xA1, 0x17F), (0x300, 0x30F), (0x370, 0x3FF), (0x4E00, 0x4E20)]
    words = {"".join(chr(rng.randint(*rng.choice(ranges[: rng.randint(1, 5)]))) for _ in range(rng.randint(1, 12))) for _ in range(4000)}
    whole = Tokenizer.from_file(vocabulary)
    with open(vocabulary, encoding="utf-8") as file:
        got = packing.WordEncoder(file.read())(pa.array(sorted(words)))
    assert [x.tolist() for x in got] == [whole.encode(w, add_special_tokens=False).ids for w in sorted(words)]


@pytest.mark.parametrize("seed", range(6))
def test_plan_is_best_fit_over_single_documents(seed):
    rng = random.Random(seed)
    size = rng.choice([10, 64, 100])
    lengths = sorted((rng.randint(1, rng.choice([size, size // 3])) for _ in range(rng.randint(1, 900))), reverse=True)
    rooms = []  # best fit, one document at a time
    for n in lengths:
        fits = [i for i, room in enumerate(rooms) if room >= n]
        at = min(fits, key=lambda i: rooms[i], default=len(rooms))
        if not fits:
            rooms.append(size)
        rooms[at] -= n
    filled = Counter()
    for length, first, last, each, sequence, offset in packing.plan(Counter(lengths), size):
        for rank in range(first, last):
            filled[sequence + (rank - first) // each] += length
    assert sum(filled.values()) == sum(lengths) and max(filled.values()) <= size
    assert sorted(filled.values()) == sorted(size - room for room in rooms)


def test_sequences_have_no_gaps(spark):
    rng = random.Random(1)
    rows = [(i, p, rng.choice([100, 100, 7, 33, rng.randint(1, 100)])) for i in range(2000) for p in range(rng.choice([1, 2]))]
    table = spark.createDataFrame([*rows, (None, 0, 5), (3, 0, 9), (3, 0, 9)], "doc_id long, piece int, length long")
    got = packing.packed(table, 100)
    assert got.drop("sequence_id", "offset").exceptAll(table).count() == 0
    by_sequence = {}
    for r in got.collect():
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(map(len, by_sequence.values())) == len(rows) + 3
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 100
    assert packing.packed(table.limit(0), 100).count() == 0

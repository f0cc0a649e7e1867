"""Fingerprints, links and components against direct computation."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from tidemark.llm import simhash
from tidemark.llm.components import connected_components


def slow_fingerprint(text: str) -> int:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for gap in "\t\n\x0b\x0c\r":
        low = low.replace(gap, " ")
    words = [w for w in low.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_fingerprint_matches_direct_count():
    rng = random.Random(1)
    texts = ["", " \n", "One", "one  Two", "É É é", "a\tb\x0bC d", "x " * 5000]
    texts += [" ".join(rng.choice(["ab", "Cd", "é", "f."]) for _ in range(rng.randint(1, 60))) for _ in range(30)]
    for text in texts:
        assert simhash.simhash(text.encode(), chunk=7) == slow_fingerprint(text)


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(2)
    prints = {0, -1, -(1 << 63)}
    for _ in range(25):
        x = rng.getrandbits(64)
        for _ in range(12):  # chains whose steps flip up to four bits, the sign bit among them
            prints.add(simhash._signed(x))
            for bit in rng.sample([63, *range(0, 63, 2)], rng.randint(1, 4)):
                x ^= 1 << bit
    prints = sorted(prints)
    unsigned = np.array(prints, dtype=np.int64).view(np.uint64)
    pairs = [
        (prints[i], prints[j])
        for i in range(len(prints)) for j in range(i)
        if int(unsigned[i] ^ unsigned[j]).bit_count() <= 3
    ]
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    expected = {n: c for n, c in components(prints, pairs).items() if any(n in p for p in pairs)}
    for block in (4096, 5):
        links = simhash.near_links(table, block=block)
        got = {r.node: r.component for r in connected_components(links).collect()}
        assert got == expected


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def test_one_document_of_each_group_stays(spark, documents):
    text = " ".join(f"w{i}" for i in range(300))
    docs = documents([
        (3, text), (1, text), (1, text), (2, "something else entirely here"), (4, None), (5, ""), (None, text), (None, "lone words"),
    ])
    clash = docs.selectExpr("*", "1 as fingerprint", "2 as component", "3 as n", "4 as _key")
    kept = simhash.drop_near_duplicates(clash)
    assert kept.columns == clash.columns
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == [
        (-1, "lone words"), (1, text), (2, "something else entirely here"), (4, None),
    ]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0

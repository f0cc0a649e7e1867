"""Targets against a plain water-filling loop; the mix against its promises."""

from __future__ import annotations

import random

import pytest

from tidemark.llm import mixing


def filled_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weigh = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = {}, share * sum(sizes.values()), set(names)
    while open_:
        level = left / sum(weigh[s] for s in open_)
        full = {s for s in open_ if weigh[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weigh[s] * level for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_targets_refill_by_weight(spark):
    rng = random.Random(3)
    for _ in range(4):
        sizes = {s: rng.choice([0, 5, 100, 3000]) + rng.randint(0, 9) for s in ["a", "B", "é", "", None, "z", "zz"]}
        totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in mixing.source_targets(totals).collect()}
        assert got == pytest.approx(filled_targets(sizes))


def test_mix_meets_targets_without_overusing_a_document(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["hot", "hot", "a", "b", None]), rng.choice([None, 0, 1, 20, 300])) for i in range(6000)]
    sized = spark.createDataFrame(rows, "key long, source string, size int")
    mix = mixing.mix_sources(sized).collect()
    assert len(mix) == len(rows)
    assert {r.copies for r in mix} <= {0, 1, 2}
    for source in {r.source for r in mix}:
        own = [r for r in mix if r.source == source]
        taken = sum(r["size"] * r.copies for r in own)
        assert abs(taken - own[0].target) <= 300
    assert sorted(map(str, mix)) == sorted(map(str, mixing.mix_sources(sized.repartition(5)).collect()))


def test_rows_are_repeated_as_taken(spark, documents):
    docs = documents([(i, "word " * (i % 7), "ab"[i % 2]) for i in range(200)] + [(None, None, None), (5, "x", "a")])
    clash = docs.selectExpr("*", "1 as size", "2 as target", "3 as key")
    out = mixing.mixed_rows(clash)
    assert out.columns == [*clash.columns, "copy"]
    counts = [r["count"] for r in out.groupBy("doc_id", "text").count().collect()]
    assert max(counts) <= 2
    assert mixing.mixed_rows(docs.limit(0)).count() == 0


def test_rows_follow_the_mix_without_moving_texts(spark, documents, tmp_path):
    path = str(tmp_path / "documents")
    built = documents([(i, "word " * (i % 9), [None, "a", "b"][i % 3]) for i in range(300)])
    built.selectExpr("*", "'old' as Copy").write.parquet(path)
    docs = spark.read.parquet(path)
    out = mixing.mixed_rows(docs)
    assert out.columns == [*built.columns, "copy"]
    assert "hashpartitioning" not in out._jdf.queryExecution().executedPlan().toString()
    keyed = docs.selectExpr("struct(doc_id, xxhash64(text)) as key", "source", "int(doc_id % 9) as size")
    want = {r.key.doc_id: r.copies for r in mixing.mix_sources(keyed).collect() if r.copies}
    got = {r.doc_id: (r.n, r.last) for r in out.groupBy("doc_id").agg({"*": "count", "copy": "max"}).toDF(
        "doc_id", "n", "last").collect()}
    assert got == {i: (n, n) for i, n in want.items()}

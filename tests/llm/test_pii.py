"""Pattern spans against plain regular expressions; added spans; redaction."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tidemark.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def ok(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            doubled = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
            return 13 <= len(digits) <= 19 and doubled % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if ok(k, m.group())]


def made_up_text(rng):
    # invented addresses and numbers, cut and joined at random
    parts = ["ann.b@mail.example.com", "a@b.c", "_d@e.f-g", "@", "4111 1111 1111 1111", "4111111111111111", "10.0.0.1", "1.2.3.400",
             "+1 (456) 555-2186", "+", ".", "-", " ", "  ", "é", "٣", "\n", "7", "0001", "x", "(", "5-5"]
    return "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))


def test_patterns_match_plain_expressions():
    rng = random.Random(6)
    for _ in range(20000):
        text = made_up_text(rng)
        assert pii.pattern_spans(text) == plain_spans(text), text


def test_long_runs_stay_linear():
    for text in ["1" * 200_000, "1." * 100_000, "a" * 200_000, "a@" * 100_000, "+1" * 100_000, "1 " * 100_000]:
        pii.SpanModel({"ip": {"bias": -1.0}}).spans(text)


def test_model_adds_spans_and_keeps_pattern_matches():
    rng = random.Random(7)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    texts = [f"call +1 ({number(3)}) 555-{number(4)} in {number(4)} or {number(2)} now" for _ in range(300)]
    texts += [f"from 10.{rng.randint(0, 255)}.3.{rng.randint(0, 255)} to {number(3)} mail x{number(2)}@m.example.com" for _ in range(300)]
    model = pii.fit(Counter(c for t in texts for c in pii.training_cases(t)))
    text = "ring (383) 555-6083 or +1 (383) 555-6083 before 2024"
    assert model.spans(text) == [("phone", 5, 19), ("phone", 23, 40)]
    assert model.spans("in 2024 we sold 12 of 400") == []
    for _ in range(2000):
        text = made_up_text(rng)
        assert set(plain_spans(text)) <= set(model.spans(text))


def test_redaction_of_odd_rows(spark, documents):
    docs = documents([(1, "mail ann@b.example.com now"), (1, "mail ann@b.example.com now"), (2, None), (3, ""), (None, "ip 10.0.0.1."), (4, "w " * 60000)])
    clash = docs.selectExpr("*", "1 as spans", "2 as n", "3 as islands")
    out = pii.redacted(clash)
    assert out.columns == clash.columns
    got = [(r.doc_id, r.text, r.n_chars) for r in out.orderBy(F.col("doc_id").asc_nulls_last(), "text").collect()]
    assert got[:4] == [(1, "mail [EMAIL] now", 16), (1, "mail [EMAIL] now", 16), (2, None, None), (3, "", 0)]
    assert got[-1] == (None, "ip [IP].", 8)
    assert pii.redacted(docs.limit(0)).count() == 0

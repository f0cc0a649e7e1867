"""Personal data in texts: exact patterns, and a semi-Markov model for the rest.

E-mail addresses, IP addresses, payment cards and phone numbers that follow
fixed patterns are always found.  A semi-Markov conditional random field adds
spans that the patterns miss, such as phone numbers without a country code.
It scores whole spans (digit groups, marks, checksum) instead of single words,
and a dynamic program over the few words that hold digits or an at sign picks
boundaries and kinds together.  It learns from the pattern matches of a
bounded sample of the texts.
"""

from __future__ import annotations

import re
from ast import literal_eval
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import total_bytes
from tidemark.sources.tables import load

KINDS = ("email", "ip", "card", "phone")
# Texts that train the model are about this many bytes, chosen by hash.
SAMPLE_BYTES = 24_000_000
# Longest span the model considers.
MAX_WORDS, MAX_CHARS = 4, 64
# Least log-odds of an added span against leaving its words alone.
MARGIN = 2.0

_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_COUNTRY = re.compile(r"\+[0-9]{1,3}[\x20.-]")
_SPOT = re.compile(r"[0-9]+|@")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the digits pass the payment-card checksum."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        end = match.end() if match else at + 1
        if match:
            yield "email", start, end
        at = text.find("@", end)


def _numbers(text: str, pattern: re.Pattern) -> Iterator[re.Match]:
    """Matches of a pattern that starts at a digit and takes runs of digits whole."""
    end = 0
    for run in _DIGITS.finditer(text):
        if run.start() >= end and (match := pattern.match(text, run.start())):
            end = match.end()
            yield match


def pattern_spans(text: str) -> list[Span]:
    """Spans that follow the fixed patterns, by kind and then start; linear in the text."""
    out = list(_emails(text))
    if _DIGITS.search(text):
        for m in _numbers(text, _IP):
            if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m.group().split(".")):
                out.append(("ip", m.start(), m.end()))
        for m in _numbers(text, _CARD):
            digits = m.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", m.start(), m.end()))
        end, plus = 0, text.find("+")
        while plus >= 0:
            match = _PHONE.match(text, plus)
            end = match.end() if match else plus + 1
            if match and 9 <= sum(map(str.isdigit, match.group())) <= 15:
                out.append(("phone", plus, end))
            plus = text.find("+", end)
    return out


def islands(text: str) -> Iterator[list[tuple[int, int]]]:
    """Groups of neighbouring words that hold a digit or an at sign, as (start, end)."""
    group: list[tuple[int, int]] = []
    end = 0
    for spot in _SPOT.finditer(text):
        if spot.start() < end:
            continue
        start, limit = spot.start(), max(end, spot.start() - MAX_CHARS)
        while start > limit and not text[start - 1].isspace():
            start -= 1
        after, last = spot.end(), min(len(text), spot.end() + MAX_CHARS)
        while after < last and not text[after].isspace():
            after += 1
        if group and text[group[-1][1] : start].strip(" ") != "":
            yield group
            group = []
        group.append((start, after))
        end = after
    if group:
        yield group


def _trim(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without punctuation that ends a sentence or quotes it."""
    while start < end and text[start] in "\"'<[{,;:.!?":
        start += 1
    while end > start and text[end - 1] in "\"'>]},;:.!?":
        end -= 1
    return start, end


def span_features(span: str) -> tuple[str, ...]:
    """What the model knows of a whole span."""
    groups = _DIGITS.findall(span)
    digits = "".join(groups)
    marks = {c for c in span if not c.isalnum() and not c.isspace()}
    letters = any(c.isalpha() for c in span)
    n = len(digits)
    out = ["bias", f"digits {'0' if not n else '1-8' if n < 9 else '9-12' if n < 13 else '13-19' if n < 20 else '20+'}"]
    out += [f"mark {m}" for m in sorted(marks)[:8]] + ["letters" if letters else "no letters"]
    out.append("ends " + "-".join(str(min(len(g), 5)) for g in groups[-2:]))
    out.append(f"groups {min(len(groups), 6)}")
    if 13 <= n <= 19 and not letters:
        out.append(f"luhn {luhn(digits)}")
    if len(groups) == 4 and marks == {"."} and not letters:
        out.append(f"octets {all(int(g[:4]) <= 255 for g in groups)}")
    if "@" in span:
        name, _, host = span.partition("@")
        out.append(f"address {bool(name)} {'.' in host.strip('.')}")
    return tuple(out)


def _candidates(text: str, words: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """(first word, word after, start, end) of every span the model may choose."""
    for i in range(len(words)):
        for j in range(i + 1, min(len(words), i + MAX_WORDS) + 1):
            start, end = _trim(text, words[i][0], words[j - 1][1])
            if 0 < end - start <= MAX_CHARS:
                yield i, j, start, end


class SpanModel:
    """Semi-Markov conditional random field; words outside spans score zero."""

    def __init__(self, weights: dict[str, dict[str, float]] | None = None):
        self.weights = weights or {}

    def score(self, kind: str, found: tuple[str, ...]) -> float:
        own = self.weights.get(kind, {})
        return sum(own.get(f, 0.0) for f in found)

    def added(self, text: str, known: list[Span]) -> list[Span]:
        """Best spans that touch none of the known ones."""
        if not self.weights:
            return []
        out: list[Span] = []
        for words in islands(text):
            # best score up to each word boundary, and the span that ends there
            best: list[tuple[float, Span | None, int]] = [(0.0, None, 0)]
            ending = defaultdict(list)
            for i, j, start, end in _candidates(text, words):
                if not any(s < end and start < e for _, s, e in known):
                    found = span_features(text[start:end])
                    kind = max(KINDS, key=lambda k: self.score(k, found))
                    ending[j].append((self.score(kind, found) - MARGIN, i, (kind, start, end)))
            for j in range(1, len(words) + 1):
                best.append((best[j - 1][0], None, j - 1))
                for gain, i, span in ending[j]:
                    if best[i][0] + gain > best[j][0]:
                        best[j] = (best[i][0] + gain, span, i)
            j = len(words)
            while j:
                _, span, before = best[j]
                if span:
                    out.append(span)
                j = before
        return out

    def spans(self, text: str | None) -> list[Span]:
        """Pattern matches and added spans, by kind and then start."""
        known = pattern_spans(text or "")
        if not text or not _SPOT.search(text):
            return known
        return sorted(known + self.added(text, known), key=lambda s: (KINDS.index(s[0]), s[1]))


# A training case: number of words, and of each candidate the words it spans,
# its features and its kind ("" when the patterns do not mark it).
Case = tuple[int, tuple[tuple[int, int, tuple[str, ...], str], ...]]


def _cases(text: str, known: dict[tuple[int, int], str]) -> Iterator[Case]:
    for words in islands(text):
        if len(words) <= 12:
            yield len(words), tuple(
                (i, j, span_features(text[s:e]), known.get((s, e), "")) for i, j, s, e in _candidates(text, words)
            )


def training_cases(text: str) -> Iterator[Case]:
    """The text's islands with the pattern matches as truth.

    Each phone number also counts once without its country code, the form that
    the patterns cannot see.
    """
    known = {(s, e): k for k, s, e in pattern_spans(text)}
    yield from _cases(text, known)
    for (start, end), kind in known.items():
        if kind == "phone" and (code := _COUNTRY.match(text, start)):
            local = text[code.end() : end]
            yield from _cases(local, {(0, len(local)): kind})


def _log_sum(a: float, b: float) -> float:
    top = max(a, b)
    return top + log(exp(a - top) + exp(b - top))


def fit(cases: Counter, rounds: int = 60, rate: float = 0.5, decay: float = 1e-3) -> SpanModel:
    """Maximise the likelihood of the marked segmentations by adaptive gradient steps."""
    weights = {k: defaultdict(float) for k in KINDS}
    model, total = SpanModel(weights), sum(cases.values())
    squares = {k: defaultdict(lambda: 1e-8) for k in KINDS}
    for _ in range(rounds if total else 0):
        slope = {k: defaultdict(float) for k in KINDS}
        for (n, spans), count in cases.items():
            scored = [(i, j, f, k, model.score(k, f), truth == k) for i, j, f, truth in spans for k in KINDS]
            before, after = [0.0] * (n + 1), [0.0] * (n + 1)
            by_end, by_start = defaultdict(list), defaultdict(list)
            for s in scored:
                by_end[s[1]].append(s)
                by_start[s[0]].append(s)
            for j in range(1, n + 1):
                before[j] = before[j - 1]
                for i, _, _, _, value, _ in by_end[j]:
                    before[j] = _log_sum(before[j], before[i] + value)
            for i in range(n - 1, -1, -1):
                after[i] = after[i + 1]
                for _, j, _, _, value, _ in by_start[i]:
                    after[i] = _log_sum(after[i], after[j] + value)
            for i, j, found, kind, value, true in scored:
                step = count / total * (true - exp(before[i] + value + after[j] - before[n]))
                for f in found:
                    slope[kind][f] += step
        for kind in KINDS:
            for f, g in slope[kind].items():
                g -= decay * weights[kind][f]
                squares[kind][f] += g * g
                weights[kind][f] += rate * g / squares[kind][f] ** 0.5
    return SpanModel({k: dict(w) for k, w in weights.items()} if total else None)


def train(docs: DataFrame, key: str, text: str, sample_bytes: int = SAMPLE_BYTES, most: int = 1500) -> SpanModel:
    """Fit the model on the pattern matches of a bounded sample of texts.

    Equal cases are counted together; the ``most`` frequent ones are used.
    """
    share = min(1.0, sample_bytes / max(1, total_bytes(docs, text)))
    chosen = docs.where(F.shiftrightunsigned(F.xxhash64(key, F.length(text)), 34) < int(share * (1 << 30)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = Counter(repr(c) for t in batch.column(0) for c in training_cases(t.as_py() or ""))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(count), pa.string()), pa.array(list(count.values()), pa.int64())], names=["islands", "n"]
            )

    counts = chosen.select(text).mapInArrow(run, "islands string, n long").groupBy("islands").agg(F.sum("n").alias("n"))
    rows = counts.sort(F.desc("n"), "islands").limit(most).collect()
    return fit(Counter({literal_eval(r.islands): r.n for r in rows}))


def span_finder(docs: DataFrame, key: str = "doc_id", text: str = "text", **how):
    """A function from a text column to array<struct<kind, start, end, fixed>>, in code points.

    ``fixed`` marks spans that follow the patterns.  Null and empty texts have none.
    """
    weights = docs.sparkSession.sparkContext.broadcast(train(docs, key, text, **how).weights)

    def find(texts: pa.Array) -> pa.Array:
        model, out = SpanModel(weights.value), []
        for t in texts:
            value = t.as_py() or ""
            fixed = set(pattern_spans(value))
            out.append([{"kind": k, "start": s, "end": e, "fixed": (k, s, e) in fixed} for k, s, e in model.spans(value)])
        return pa.array(out, pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("fixed", pa.bool_())]
        )))

    find.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(find, "array<struct<kind string, start bigint, end bigint, fixed boolean>>")


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlaps become one."""
    out, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            out += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def redacted(docs: DataFrame, key: str = "doc_id", text: str = "text", length: str = "n_chars", **how) -> DataFrame:
    """The documents with personal data replaced and their length brought up to date; columns as given."""
    weights = docs.sparkSession.sparkContext.broadcast(train(docs, key, text, **how).weights)

    def clean(texts: pa.Array) -> pa.Array:
        model = SpanModel(weights.value)
        return pa.array([None if t is None else redact(t, model.spans(t)) for t in texts.to_pylist()], pa.string())

    clean.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    out = docs.withColumn(text, F.arrow_udf(clean, "string")(F.col(text)))
    return out.withColumn(length, F.length(text).cast(docs.schema[length].dataType)) if length in docs.columns else out


def document_pii(spark: SparkSession, root: str) -> DataFrame:
    """Counts of fixed-pattern spans per document, their digest, and all spans found."""
    docs = load(spark, root, "documents")
    found = docs.select("doc_id", span_finder(docs)(F.col("text")).alias("spans"))
    fixed = F.filter("spans", lambda s: s.fixed)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter(fixed, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(fixed), 256).alias("base_sha256"), listed("spans").alias("spans"))

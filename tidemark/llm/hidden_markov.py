"""A hidden Markov language model, trained and applied over a whole corpus.

Latent states emit symbols: each frequent word is a symbol, and rarer words
share the symbol of their last two bytes, within which a word's probability
follows its count.  Baum-Welch counts are gathered per partition and added up
by symbol.  The scaled forward recursion gives a text's exact likelihood.

A text is its words, A-Z in lower case, and then one end token.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import text_bytes
from tidemark.sources.store import cut_lineage
from tidemark.sources.tables import load

STATES = 8
FREQUENT_WORDS = 20000
RARE_CLASSES = 512
# Training starts on about this many texts and then covers all of them.
START_TEXTS, START_ROUNDS, FULL_ROUNDS = 2000, 12, 3
# Words of overall frequency mixed into each state's counts.
SMOOTHING = 500.0
# Longer texts are trained in stretches of so many words; scores never are.  A stretch
# is read with words of CONTEXT on either side, after which the states no longer depend
# on where reading began; the words of the context are counted in their own stretch.
STRETCH, CONTEXT = 1024, 64
# Words whose forward values are held at once in training.
HELD = 250_000


@dataclass
class Model:
    """Start, transition and emission probabilities; emissions have a row per symbol."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def rare_class(word: bytes) -> int:
    return crc32(word[-2:]) % RARE_CLASSES


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over column ``text`` of bytes; summed in each task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()

        def part() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], names=["word", "n"]
            )

        for batch in batches:
            for text in batch.column(0):
                total.update(text.as_py().lower().split())
            if len(total) > 500_000:
                yield part()
                total.clear()
        yield part()

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _encode(texts: DataFrame, frequent: list[bytes]) -> DataFrame:
    """Add each text's symbols, the end token last, and its rare words in order."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)
    names = [c for c in texts.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {w: i for i, w in enumerate(shared.value)}
        first, end = len(number), len(number) + RARE_CLASSES
        for batch in batches:
            symbols, rare = [], []
            for text in batch.column(len(names)):
                words = text.as_py().lower().split()
                own = [number.get(w, -1) for w in words]
                missing = [i for i, s in enumerate(own) if s < 0]
                for i in missing:
                    own[i] = first + rare_class(words[i])
                own.append(end)
                symbols.append(np.array(own, np.int32))
                rare.append([words[i] for i in missing])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(names)], pa.array(symbols, pa.list_(pa.int32())), pa.array(rare, pa.list_(pa.binary()))],
                names=[*names, "symbols", "rare"],
            )

    empty = "cast(array() as array<{}>) as {}"
    schema = texts.selectExpr(*names, empty.format("int", "symbols"), empty.format("binary", "rare")).schema
    return texts.select(*names, "text").mapInArrow(run, schema)


class _Batch:
    """Sequences side by side, longest first, so that step t covers a shrinking head of them."""

    def __init__(self, flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(-sizes, kind="stable")
        self.flat, self.starts, sizes = flat, starts[self.order], sizes[self.order]
        longest = int(sizes[0]) if len(sizes) else 0
        self.active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(longest), "right")

    def step(self, t: int) -> np.ndarray:
        return self.flat[self.starts[: self.active[t]] + t]


def log_likelihoods(model: Model, flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Natural log probability of every sequence by the scaled forward recursion."""
    batch = _Batch(flat, starts, sizes)
    total = np.zeros(len(sizes))
    ahead = np.broadcast_to(model.start, (len(sizes), len(model.start)))
    for t, n in enumerate(batch.active):
        now = ahead[:n] * model.emits[batch.step(t)]
        scale = now.sum(axis=1)
        total[:n] += np.log(scale)
        ahead = (now / scale[:, None]) @ model.moves
    out = np.empty(len(sizes))
    out[batch.order] = total
    return out


def expected_counts(
    model: Model, flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
    first: np.ndarray | None = None, last: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of starts, moves (by where they lead) and emissions.

    Only the places from ``first`` up to ``last`` of each sequence are counted, all by
    default.  A sequence with ``first`` above 0 continues a text.
    """
    k = len(model.start)
    begin, moves, emits = np.zeros(k), np.zeros((k, k)), np.zeros(model.emits.shape)
    batch = _Batch(flat, starts, sizes)
    if not len(batch.active):
        return begin, moves, emits
    first = np.zeros_like(sizes) if first is None else first[batch.order]
    last = sizes[batch.order] if last is None else last[batch.order]
    # between these steps every sequence that is still active counts
    inner, outer = first.max(), min(last[last < sizes[batch.order]], default=len(batch.active))
    forward, scales, ahead = [], [], np.where(first[:, None] == 0, model.start, 1 / k)
    for t, n in enumerate(batch.active):
        now = ahead[:n] * model.emits[batch.step(t)]
        scale = now.sum(axis=1, keepdims=True)
        forward.append(now / scale)
        scales.append(scale)
        ahead = forward[-1] @ model.moves
    symbols, shares = [], []
    behind = np.ones((int(batch.active[-1]), k))
    for t in range(len(batch.active) - 1, -1, -1):
        n = int(batch.active[t])
        if len(behind) < n:  # sequences that end here
            behind = np.concatenate([behind, np.ones((n - len(behind), k))])
        symbols.append(batch.step(t))
        counted = 1 if inner <= t < outer else ((first[:n] <= t) & (t < last[:n]))[:, None]
        shares.append(forward[t] * behind * counted)
        if t:
            reach = model.emits[symbols[-1]] * behind / scales[t]
            moves += forward[t - 1][:n].T @ (reach * counted)
            behind = reach @ model.moves.T
    begin = shares[-1].sum(axis=0)
    where, share = np.concatenate(symbols), np.concatenate(shares)
    for i in range(k):
        emits[:, i] = np.bincount(where, share[:, i], len(emits))
    return begin, moves * model.moves, emits


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), offsets[:-1] - offsets[0], np.diff(offsets)


def stretches(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sequences cut into stretches with context: (starts, sizes, first and last place to count)."""
    parts = -(-sizes // STRETCH)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    whole = np.repeat(sizes, parts)
    begin, end = nth * STRETCH, np.minimum((nth + 1) * STRETCH, whole)
    opens, closes = np.maximum(begin - CONTEXT, 0), np.minimum(end + CONTEXT, whole)
    return np.repeat(starts, parts) + opens, closes - opens, begin - opens, end - opens


def _round(encoded: DataFrame, model: Model, usual: np.ndarray) -> Model:
    """One Baum-Welch step over all given texts."""
    k, n_symbols = len(model.start), len(model.emits)
    # plain arrays, which workers without this package can load too
    shared = encoded.sparkSession.sparkContext.broadcast((model.start, model.moves, model.emits))
    names = [f"c{i}" for i in range(k)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # rows: the symbols, then the moves out of each state, then the starts
        total = np.zeros((n_symbols + k + 1, k))
        for batch in batches:
            flat, starts, sizes = _flat(batch.column(0))
            starts, sizes, first, last = stretches(starts, sizes)
            group = np.cumsum(sizes) // HELD
            for g in np.unique(group):
                own = group == g
                begin, moves, emits = expected_counts(
                    Model(*shared.value), flat, starts[own], sizes[own], first[own], last[own]
                )
                total[:n_symbols] += emits
                total[n_symbols:-1] += moves
                total[-1] += begin
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(total[rows, i]) for i in range(k))], names=["row", *names])

    schema = "row long, " + ", ".join(f"{n} double" for n in names)
    counts = np.zeros((n_symbols + k + 1, k))
    for r in encoded.select("symbols").mapInArrow(run, schema).groupBy("row").agg(*[F.sum(n) for n in names]).collect():
        counts[r[0]] = r[1:]
    emits = counts[:n_symbols] + SMOOTHING * usual[:, None]
    moves, start = counts[n_symbols:-1] + 1, counts[-1] + 1
    return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def train(encoded: DataFrame, usual: np.ndarray, states: int = STATES) -> Model:
    """Fit the model to column ``symbols``; ``usual`` has the symbols' overall frequencies.

    The first rounds use a part of about ``START_TEXTS`` texts, chosen by hash,
    to tell the states apart; the later ones use every text.
    """
    rng = np.random.default_rng(1)
    emits = usual[:, None] * rng.uniform(0.5, 1.5, (len(usual), states))
    moves = np.full((states, states), 0.2 / states) + 0.8 * np.eye(states)
    model = Model(np.full(states, 1 / states), moves, emits / emits.sum(axis=0))
    texts = encoded.count()
    if not texts:
        return model
    share = min(1 << 30, int(START_TEXTS / texts * (1 << 30)))
    some = cut_lineage(encoded.where(F.shiftrightunsigned(F.xxhash64("symbols"), 34) < share).select("symbols"))
    for _ in range(START_ROUNDS):
        model = _round(some, model, usual)
    for _ in range(FULL_ROUNDS):
        model = _round(encoded, model, usual)
    return model


def _scorer(spark: SparkSession, model: Model, word_log: np.ndarray) -> Callable:
    """symbols -> (log10 likelihood of the symbols, sum of ``word_log`` over them)."""
    shared = spark.sparkContext.broadcast(((model.start, model.moves, model.emits), word_log.T.copy()))

    def score(symbols: pa.Array) -> pa.Array:
        arrays, log = shared.value
        flat, starts, sizes = _flat(symbols)
        # one column at a time: a batch can hold millions of words
        sums = [np.add.reduceat(column[flat], starts) if len(starts) else np.zeros(0) for column in log]
        kind = [pa.array(log_likelihoods(Model(*arrays), flat, starts, sizes) / np.log(10)), *map(pa.array, sums)]
        return pa.StructArray.from_arrays(kind, names=["hmm", "base", "inside", "known"])

    score.__annotations__ = {"symbols": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "struct<hmm double, base double, inside double, known double>")


def score_texts(docs: DataFrame, key: str, text: str, held_out) -> DataFrame:
    """Learn from the rows where ``held_out`` is false and score all rows.

    Returns key, held_out, n_tokens, n_known, train_tokens, base_score and
    score.  ``score`` is the log10 probability of the text by the model,
    ``base_score`` by add-one word frequencies.  Null texts are empty and hold
    the end token only; repeated rows are learned from and scored each time.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.xxhash64(text).alias("hash"), text_bytes(F.col(text)).alias("text"),
    )
    counts = cut_lineage(count_words(rows.where(~F.col("held_out"))))
    ends = rows.where(~F.col("held_out")).count()
    frequent = counts.sort(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()
    words = [bytes(r.word) for r in frequent]
    group = (F.crc32(F.substring("word", -2, 2)) % RARE_CLASSES).cast("int").alias("class")
    by_class = counts.groupBy(group).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    n_rare, v_rare = np.zeros(RARE_CLASSES), np.zeros(RARE_CLASSES)
    for r in by_class:
        n_rare[r["class"]], v_rare[r["class"]] = r.n, r.v
    n_top = np.array([r.n for r in frequent], float)
    tokens, kinds = int(n_rare.sum()) + ends, int(v_rare.sum()) + (ends > 0)
    for w, n in zip(words, n_top, strict=True):
        n_rare[rare_class(w)] -= n
        v_rare[rare_class(w)] -= 1
    usual = np.concatenate([n_top, n_rare, [ends]]) + 1
    encoded = cut_lineage(_encode(rows, words))
    model = train(encoded.where(~F.col("held_out")), usual / usual.sum())
    # per symbol: log10(count + 1) of single words; minus log10 of its class's size; whether it is known
    blank = np.zeros(RARE_CLASSES)
    log = np.stack([
        np.concatenate([np.log10(n_top + 1), blank, [np.log10(ends + 1)]]),
        np.concatenate([np.zeros(len(words)), -np.log10(n_rare + v_rare + 1), [0]]),
        np.concatenate([np.ones(len(words)), blank, [float(ends > 0)]]),
    ], axis=1)
    scored = encoded.select("key", "hash", "held_out", F.size("symbols").alias("n"), F.size("rare").alias("n_rare"),
                            _scorer(spark, model, log)("symbols").alias("s"))
    rare = encoded.select("key", "hash", F.explode("rare").alias("word")).join(counts, "word", "left")
    # equal rows share one sum, which is divided among them by their number of rare words
    sums = rare.groupBy(F.col("key").alias("k"), F.col("hash").alias("h")).agg(
        F.count("*").alias("all"), F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("log")
    )
    same = F.col("key").eqNullSafe(F.col("k")) & F.col("hash").eqNullSafe(F.col("h"))
    part = F.coalesce(F.col("n_rare") / F.nullif(F.col("all"), F.lit(0)), F.lit(0.0))
    rare_log, rare_known = part * F.coalesce("log", F.lit(0.0)), part * F.coalesce("known", F.lit(0))
    size = float(np.log10(tokens + kinds + 1))
    return scored.join(sums, same, "left").select(
        F.col("key").alias(key), "held_out", F.col("n").cast("long").alias("n_tokens"),
        F.round(F.col("s.known") + rare_known).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("s.base") + rare_log - F.col("n") * size).alias("base_score"),
        (F.col("s.hmm") + F.col("s.inside") + rare_log).alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(load(spark, root, "documents"), "doc_id", "text", held_out)

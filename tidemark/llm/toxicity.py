"""Toxicity scores from the nearest labelled examples.

A text is a TF-IDF vector over all its words that labelled examples hold, in which
words that go with a label weigh more.  Its nearest examples by cosine are found
exactly in an inverted index.  Rare words have short lists, which are read whole.
For common words the index keeps the greatest weight in each block of examples:
blocks whose bound cannot reach the current result are skipped.  Near examples
vote, nearer ones more, and are returned as evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.store import cut_lineage
from tidemark.sources.tables import load

# Labelled rows used, chosen by hash; the rest of the labels is not needed.
MAX_EXAMPLES = 8000
# G-squared statistic from which a word's association with the label counts, what each
# point beyond adds to the word's weight, and the least for a word to tell labels apart.
CHANCE, EMPHASIS, TELLING = 10.0, 0.2, 20.0
NEIGHBOURS = 15
BLOCK = 64
# Blocks whose scores are worked out at once.
AT_ONCE = 20
# A word is common if more than one in so many examples holds it.
COMMON = 8
# Shingle hashes by which copies among the examples are found.
SKETCHES = 4

_WORDS = re.compile(r"[^\W\d_]+")


def word_counts(text: str | None) -> Counter:
    return Counter(_WORDS.findall((text or "").lower()))


def _one_of_each_copy(rows: DataFrame) -> DataFrame:
    """Leave one of the examples that share a least shingle hash.

    Copies of one text would otherwise make its ordinary words look telling.
    Several hashes are tried in turn, so that few near copies remain; rows
    without a word all stay.
    """

    def sketch(keys: pa.Array, texts: pa.Array) -> pa.Array:
        out = []
        for key, text in zip(keys, texts, strict=True):
            words = _WORDS.findall((text.as_py() or "").lower())
            shingles = {" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else {f"\0{key}"}
            hashes = np.array([xxhash.xxh64_intdigest(s) for s in shingles], np.uint64)
            out.append([int((hashes * np.uint64(2 * i + 3) ^ (hashes >> np.uint64(7 + i))).min() >> np.uint64(1)) for i in range(SKETCHES)])
        return pa.array(out, pa.list_(pa.int64()))

    sketch.__annotations__ = {"keys": pa.Array, "texts": pa.Array, "return": pa.Array}
    rows = rows.withColumn("sketch", F.arrow_udf(sketch, "array<bigint>")("id", "text"))
    for i in range(SKETCHES):
        least = F.min(F.struct("id", "label", "text", "sketch")).alias("row")
        rows = rows.groupBy(F.col("sketch")[i]).agg(least).select("row.*")
    return rows.select("id", "text", "label")


def association(held: np.ndarray, size: np.ndarray) -> np.ndarray:
    """G-squared statistic of each word with the label.

    ``held`` has a row per label with the examples that hold each word, ``size`` how many
    examples the label has.
    """
    share = held.sum(axis=0) / size.sum()
    total = np.zeros(held.shape[1])
    for seen, n in zip(held, size):
        for hits, rate in ((seen, share), (n - seen, 1 - share)):
            total += hits * np.log(np.maximum(hits, 1) / np.maximum(rate * n, 1e-300))
    return 2 * total


class Examples:
    """Labelled examples in a block-max inverted index.

    ``counts`` has an entry per example and word: (example, word, occurrences) as three
    arrays; ``weight`` is each word's weight in a vector.
    """

    def __init__(self, keys: list, labels: np.ndarray, counts: tuple[np.ndarray, np.ndarray, np.ndarray],
                 weight: np.ndarray, neighbours: int = NEIGHBOURS, block: int = BLOCK):
        example, word, times = counts
        self.weight, self.k, self.block = weight, neighbours, block
        self.rate = (labels.sum() + 0.5) / (len(labels) + 1)
        value = (1 + np.log(times)) * weight[word]
        value /= np.sqrt(np.bincount(example, value**2, len(labels)))[example]
        held = np.bincount(word, minlength=len(weight))
        common = held * COMMON > len(labels)
        # examples that share their most frequent common words go together, so that blocks differ
        first = np.full(len(labels), -1)
        by_use = np.argsort(times * common[word], kind="stable")
        first[example[by_use]] = np.where(common[word[by_use]], word[by_use], -1)
        order = np.lexsort((np.bincount(example, minlength=len(labels)), first))
        place = np.empty(len(labels), np.int64)
        place[order] = np.arange(len(labels))
        self.keys, self.labels = [keys[i] for i in order], labels[order].astype(float)

        rare = np.flatnonzero(~common[word])
        rare = rare[np.argsort(word[rare], kind="stable")]
        self.starts = np.searchsorted(word[rare], np.arange(len(weight) + 1))
        self.members, self.values = place[example[rare]].astype(np.int32), value[rare].astype(np.float32)
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        often = np.flatnonzero(common[word])
        self.blocks = -(-len(labels) // block)
        table = np.zeros((self.blocks, int(common.sum()), block), np.float32)
        at = place[example[often]]
        table[at // block, self.column[word[often]], at % block] = value[often]
        self.table, self.greatest = table, np.ascontiguousarray(table.max(axis=2, initial=0).T)

    def vector(self, word: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Unit TF-IDF weights of a text's words."""
        w = (1 + np.log(times)) * self.weight[word]
        return w / np.sqrt((w * w).sum())

    def _listed(self, word: np.ndarray, own: np.ndarray) -> np.ndarray:
        """What these words' lists add to each example's cosine."""
        if not len(word):
            return np.zeros(self.blocks * self.block)
        start, stop = self.starts[word], self.starts[word + 1]
        lists = [slice(*ends) for ends in zip(start.tolist(), stop.tolist())]
        value = np.concatenate([self.values[x] for x in lists]) * np.repeat(own, stop - start)
        return np.bincount(np.concatenate([self.members[x] for x in lists]), value, self.blocks * self.block)

    def nearest(self, word: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the k nearest examples, ties to the first in the index."""
        own = self.vector(word, times)
        column = self.column[word]
        rare, often = column < 0, column >= 0
        known = self._listed(word[rare], own[rare]).reshape(self.blocks, self.block)
        column, own = column[often], own[often]
        bound = known.max(axis=1) + own @ self.greatest[column]
        order = np.argsort(-bound, kind="stable")
        place, score = np.zeros(0, np.int64), np.zeros(0)
        for i in range(0, self.blocks, AT_ONCE):
            # the margin allows for rounding in either sum
            some = order[i : i + AT_ONCE]
            some = some[bound[some] > (score[-1] - 1e-6 if len(score) == self.k else 0)]
            if not len(some):
                break
            exact = known[some] + np.einsum("w,bwe->be", own, self.table[some[:, None], column])
            b, e = np.nonzero(exact > (score[-1] if len(score) == self.k else 0) - 1e-6 * (len(score) == self.k))
            place = np.concatenate([place, some[b] * self.block + e])
            score = np.concatenate([score, exact[b, e]])
            best = np.lexsort((place, -score))[: self.k]
            place, score = place[best], score[best]
        return place, np.minimum(score, 1)

    def score(self, word: np.ndarray, times: np.ndarray) -> dict:
        place, near = self.nearest(word, times) if len(word) else (word, times)
        # votes by closeness; one vote of the overall rate keeps few or far examples modest
        votes = 1 / (0.2 + 1 - near)
        score = (votes @ self.labels[place] + self.rate) / (votes.sum() + 1)
        evidence = [{"id": self.keys[i], "similarity": float(s)} for i, s in zip(place[:5], near[:5])]
        return {"score": float(score), "evidence": evidence}


class Vocabulary:
    """Numbers the words that examples hold."""

    def __init__(self, words: list[str]):
        self.number = {w: i for i, w in enumerate(words)}

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and occurrences of a text's known words."""
        counts = word_counts(text)
        word = np.fromiter(map(self.number.get, counts, repeat(-1)), np.int64, len(counts))
        times = np.fromiter(counts.values(), np.int64, len(counts))
        return word[word >= 0], times[word >= 0]


def _document_frequency(docs: DataFrame, text: str, shared) -> tuple[np.ndarray, int]:
    """How many of all texts hold each word of the vocabulary, and how many texts there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        total = np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            for t in batch.column(0):
                total[vocabulary(t.as_py())[0]] += 1
            total[-1] += batch.num_rows
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["number", "n"])

    counts = docs.select(text).mapInArrow(run, "number long, n long").groupBy("number").agg(F.sum("n").alias("n"))
    found = counts.toArrow()  # at most one short row per word of the examples
    out = np.zeros(len(shared.value) + 1, np.int64)
    out[found.column("number").to_numpy()] = found.column("n").to_numpy()
    return out[:-1], int(out[-1])


class Labelled:
    """The labelled examples as arrays on the driver; ``max_examples`` bounds them."""

    def __init__(self, labelled: DataFrame, max_examples: int = MAX_EXAMPLES):
        labelled = labelled.where("label in (0, 1)").select("id", "text", F.col("label").cast("int").alias("label"))
        size = labelled.count()
        if size > max_examples:
            share = int(max_examples / size * (1 << 30))
            labelled = labelled.where(F.shiftrightunsigned(F.xxhash64("id"), 34) < share)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = [word_counts(t.as_py()) for t in batch.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array([list(c) for c in counts], pa.list_(pa.string())),
                     pa.array([list(c.values()) for c in counts], pa.list_(pa.int64()))],
                    names=["id", "label", "words", "times"],
                )

        rows = cut_lineage(_one_of_each_copy(labelled)).mapInArrow(
            count, "id long, label int, words array<string>, times array<long>"
        ).toArrow().combine_chunks()
        self.keys, self.labels = rows.column("id").to_pylist(), rows.column("label").to_numpy()
        words = pa.chunked_array(rows.column("words")).combine_chunks()
        coded = words.flatten().dictionary_encode()
        self.words = coded.dictionary.to_pylist()
        example = np.repeat(np.arange(len(self.keys)), words.value_lengths().to_numpy())
        times = pa.chunked_array(rows.column("times")).combine_chunks().flatten().to_numpy()
        self.counts = (example, coded.indices.to_numpy().astype(np.int64), times)
        size = np.bincount(self.labels, minlength=2)
        held = np.stack([np.bincount(self.counts[1][self.labels[example] == y], minlength=len(self.words)) for y in (0, 1)])
        self.association = association(held, size) if size.all() else np.zeros(len(self.words))

    def tell_labels_apart(self) -> bool:
        """Whether any word goes with one of the labels."""
        return bool((self.association >= TELLING).any())


def toxicity_scorer(docs: DataFrame, labelled: Labelled, text: str = "text", neighbours: int = NEIGHBOURS):
    """A function from a text column to (score, evidence), learned from examples.

    How rare a word is counts over every text of ``docs``.  Texts without a word that
    an example holds, also null and empty ones, get the examples' share of label 1;
    without any example every text scores 0.5.
    """
    context = docs.sparkSession.sparkContext
    words = context.broadcast(labelled.words)
    frequency, n = _document_frequency(docs, text, words)
    weight = (np.log((n + 1) / (frequency + 1)) + 1) * (1 + EMPHASIS * np.maximum(labelled.association - CHANCE, 0))
    shared = context.broadcast((labelled.keys, labelled.labels, labelled.counts, weight, neighbours))
    ready: list = []

    def score(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.extend([Vocabulary(words.value), Examples(*shared.value)])
        vocabulary, examples = ready
        return pa.array([examples.score(*vocabulary(t.as_py())) for t in texts], pa.struct([
            ("score", pa.float64()),
            ("evidence", pa.list_(pa.struct([("id", pa.int64()), ("similarity", pa.float64())]))),
        ]))

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "struct<score double, evidence array<struct<id bigint, similarity double>>>")


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their label, without the fifth of them that is held out."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.max("toxic").alias("label")
    )
    texts = docs.select(F.col("doc_id").alias("id"), "text").where(~held_out("id"))
    return texts.join(known, "id")


def held_out(key: str):
    """Whether a row's labels are kept for measuring, by its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5; columns as given.

    Every document stays when nothing tells toxic texts from others: without
    examples of both labels, or without a word that goes with one of them.
    """
    learned = Labelled(_labelled(docs, labels))
    if not learned.tell_labels_apart():
        return docs
    score = toxicity_scorer(docs, learned)
    return docs.where(score(F.col("text")).getField("score") < 0.5)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document with the examples it resembles."""
    docs, labels = load(spark, root, "documents"), load(spark, root, "labels")
    score = toxicity_scorer(docs, Labelled(_labelled(docs, labels)))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), score(F.col("text")).alias("s"))
    return scored.select(
        "doc_id", "held_out", "s.score", (F.col("s.score") >= 0.5).cast("int").alias("predicted"), "s.evidence"
    )

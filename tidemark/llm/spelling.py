"""Groups spelling variants: words that differ by one letter and the form they stand for.

Inserting, deleting or replacing one letter changes a word's letter counts by two at
most, so near words lie close together in the space of letter counts.  A k-d tree over
those counts finds them.  Its upper part is fitted on a bounded sample of the words and
cuts the space into cells of a few thousand words, which Spark spreads over its tasks;
every word is filed in its cell and also asked in the cells that come within reach.
Each cell builds its own tree, leaves out boxes out of reach, and compares the letters
of what is left.  Only a word's number of near words and the best of them leave a cell.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.store import cut_lineage

RUN = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters share this many counts; letters that share one can only bring words closer.
AXES = 32
# Words on which the upper part of the tree is fitted, and words a cell should hold.
SAMPLE, CELL = 100_000, 4096
LEAF = 48
FOUND = "word string, n_near long, form_n long, form string"


def word_counts(docs: DataFrame, text: str, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n): runs of Latin letters with A-Z in lower case, by how often they occur."""
    found = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(RUN), 0)).alias("word"))
    long = found.where(F.length("word") >= least_length)
    return (
        long.select(F.translate("word", UPPER, LOWER).alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
    )


def letters(words: list[str]) -> np.ndarray:
    """A row of code points per word; the words have one length."""
    return np.array(words, dtype=str).view(np.uint32).reshape(len(words), -1)


def letter_counts(points: np.ndarray) -> np.ndarray:
    """A row of ``AXES`` letter counts per row of code points."""
    at = points % AXES + AXES * np.arange(len(points), dtype=np.int64)[:, None]
    return np.bincount(at.ravel(), minlength=AXES * len(points)).reshape(-1, AXES).astype(np.int16)


def outside(own: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How far each count lies outside its bounds."""
    return np.maximum(low - own, 0) + np.maximum(own - high, 0)


class Box:
    """A part of the space of letter counts, cut in two until few words are left in it."""

    def __init__(self, counts: np.ndarray, rows: np.ndarray, most: float, low=None, high=None):
        self.low = np.zeros(AXES, np.int16) if low is None else low
        self.high = np.full(AXES, np.iinfo(np.int16).max // 2, np.int16) if high is None else high
        self.rows, self.halves, self.axis, self.number = rows, (), 0, 0
        if len(rows) <= most:
            return
        own = counts[rows]
        axis = int(own.var(axis=0).argmax())
        values = np.sort(own[:, axis])
        cut = values[len(values) // 2]
        cut = cut if cut > values[0] else cut + 1
        if cut > values[-1]:
            return  # all words here have the same letters
        below = own[:, axis] < cut
        high, low = self.high.copy(), self.low.copy()
        high[axis], low[axis], self.axis = cut - 1, cut, axis
        self.halves = (Box(counts, rows[below], most, self.low, high), Box(counts, rows[~below], most, low, self.high))

    def leaves(self) -> list[Box]:
        return [leaf for half in self.halves for leaf in half.leaves()] if self.halves else [self]

    def reached(self, counts: np.ndarray, asked: np.ndarray, reach: int, away: np.ndarray | None = None):
        """Yields each leaf with the rows of ``counts`` that come within ``reach`` of it.

        ``away`` is how far the asked rows are from this box, if that is known.
        """
        if away is None:
            away = outside(counts[asked], self.low, self.high).sum(axis=1)
        asked, away = asked[away <= reach], away[away <= reach]
        if not len(asked):
            return
        if not self.halves:
            yield self, asked
            return
        # the halves have the bounds of this box on all axes but one
        axis, own = self.axis, counts[asked, self.axis]
        others = away - outside(own, self.low[axis], self.high[axis])
        for half in self.halves:
            yield from half.reached(counts, asked, reach, others + outside(own, half.low[axis], half.high[axis]))


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(axis=1) == 1


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the longer word is the shorter one with a letter more: what they share
    at their starts and what they share at their ends covers the shorter one."""
    start = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return start + end >= short.shape[1]


def near_pairs(tree: Box, counts: np.ndarray, points: np.ndarray, asked_points: np.ndarray):
    """Yields (asked row, row of the tree) arrays of words that one edit separates."""
    shorter = asked_points.shape[1] < points.shape[1]
    reach, alike = (1, one_inserted) if shorter else (2, one_replaced)
    asked_counts = letter_counts(asked_points)
    # Lengths differ by a known number, so counts ``reach`` apart differ by one per letter
    # and the squared distance, which a matrix product gives, equals the distance.
    own, other = counts.astype(float), asked_counts.astype(float)
    own_square, other_square = (own**2).sum(axis=1), (other**2).sum(axis=1)
    for leaf, asked in tree.reached(asked_counts, np.arange(len(asked_points)), reach):
        for some in np.array_split(asked, len(asked) * len(leaf.rows) // 200_000 + 1):
            least = (other_square[some, None] + own_square[leaf.rows] - reach) / 2
            a, b = np.nonzero(other[some] @ own[leaf.rows].T >= least)
            a, b = some[a], leaf.rows[b]
            keep = alike(asked_points[a], points[b])
            yield a[keep], b[keep]


def _cells(words: DataFrame, rows: int) -> dict[int, Box]:
    """The upper part of the tree, by word length, fitted on about ``SAMPLE`` words at most."""
    one_in = rows // SAMPLE + 1
    sample = [r[0] for r in words.where(F.pmod(F.xxhash64("word"), F.lit(one_in)) == 0).select("word").collect()]
    by_length = pd.Series(sample, dtype=object).groupby([len(w) for w in sample])
    most = CELL * len(sample) / max(rows, 1)
    cells = {}
    for length, some in by_length:
        cells[length] = Box(letter_counts(letters(list(some))), np.arange(len(some)), most)
        for number, leaf in enumerate(cells[length].leaves()):
            leaf.number, leaf.rows = number, None  # the sample itself stays on the driver
    return cells


def _file(cells: dict[int, Box]):
    """Sends each word to its own cell, and as a question to every cell within reach."""

    def reached(counts, length, reach):
        everywhere = np.arange(len(counts))
        if length not in cells:  # a length that the sample lacks is one cell
            return [(0, everywhere)]
        return [(leaf.number, asked) for leaf, asked in cells[length].reached(counts, everywhere, reach)]

    def send(batches):
        for frame in batches:
            frame = frame.astype({"word": object})
            for size, some in frame.groupby(frame["word"].str.len()):
                counts = letter_counts(letters(list(some["word"])))
                for length, reach, asks in ((size, 0, False), (size, 2, True), (size + 1, 1, True)):
                    for cell, rows in reached(counts, length, reach):
                        yield some.iloc[rows].assign(length=length, cell=cell, asks=asks)

    return send


def _best(words: pd.DataFrame, row: np.ndarray, near: pd.DataFrame, near_row: np.ndarray) -> pd.DataFrame:
    """Per word: how many near words it has, and the one of most occurrences, then first by code points."""
    pairs = near.iloc[near_row].rename(columns={"word": "form", "n": "form_n"})[["form", "form_n"]]
    pairs["word"] = words["word"].to_numpy()[row]
    groups = pairs.sort_values(["form_n", "form"], ascending=[False, True]).groupby("word", sort=False)
    return groups.agg(n_near=("form", "size"), form_n=("form_n", "first"), form=("form", "first")).reset_index()


def _search(cell: pd.DataFrame) -> pd.DataFrame:
    """Near words between a cell's words and those asked there."""
    length = int(cell["length"].iloc[0])
    own, asked = cell[~cell["asks"]], cell[cell["asks"]]
    found = [pd.DataFrame({"word": [], "n_near": [], "form_n": [], "form": []})]
    if len(own):
        points = letters(list(own["word"]))
        counts = letter_counts(points)
        tree = Box(counts, np.arange(len(points)), LEAF)
        for size, some in asked.groupby(asked["word"].str.len()):
            pairs = list(near_pairs(tree, counts, points, letters(list(some["word"]))))
            if pairs:
                a, b = (np.concatenate(x) for x in zip(*pairs))
                found.append(_best(some, a, own, b))
                if size < length:  # the longer words are not asked among the shorter ones
                    found.append(_best(own, b, some, a))
    return pd.concat(found).astype({"word": object, "n_near": "int64", "form_n": "int64", "form": object})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form_n, form) for each word that has a near one: how many, and the
    most frequent of them (ties: first in code-point order).

    ``words`` has ``word``, each once, and ``n``.  Words differ in one inserted, deleted
    or replaced code point.
    """
    cells = _cells(words, words.count())
    filed = words.select("word", "n").mapInPandas(_file(cells), "length long, cell long, asks boolean, word string, n long")
    parts = filed.groupBy("length", "cell").applyInPandas(_search, FOUND)
    best = F.min_by(F.struct("form_n", "form"), F.struct(-F.col("form_n"), "form"))
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form_n", "best.form"
    )


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): follows ``form`` from word to word to the last one.

    Each pass doubles how far every word looks ahead.
    """
    ahead = forms.select("word", F.col("form").alias("root"))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = cut_lineage(ahead.join(further, "root", "left"))
        moved = not ahead.where("next IS NOT NULL").isEmpty()
        ahead = ahead.select("word", F.coalesce("next", "root").alias("root"))
        if not moved:
            return ahead


def spelling_variants(docs: DataFrame, text: str = "text", ratio: int = 5, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Every frequent word of the texts with the form it is a variant of.

    Words are runs of Latin letters, A-Z in lower case, of at least ``least_length``
    letters and ``least_count`` occurrences ``n``.  A word's ``form`` is its most
    frequent near word if that occurs at least ``ratio`` times as often, else null;
    ``root`` follows the forms to the last.  Null and empty texts have no words;
    repeated rows count as often as they occur; other columns are not read.
    """
    words = cut_lineage(word_counts(docs, text, least_length, least_count))
    joined = words.join(near_words(words), "word", "left")
    variant = F.col("form_n") >= ratio * F.col("n")
    found = cut_lineage(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(variant, F.col("form")).alias("form"), F.when(variant, F.col("form_n")).alias("form_n"),
    ))
    return found.join(roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash.  A source that must give a share of its words
takes the documents whose hash lies below a threshold, so a larger budget
always contains the smaller one and nothing is sorted.  The threshold comes
from histograms: words are summed by source and hash bucket, the bucket in
which the budget ends is found, and only that bucket is divided further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import boxed, word_count
from tidemark.sources.store import cut_lineage
from tidemark.sources.tables import load

WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_COPIES = 2
# Each refinement divides a bucket into 2**BITS; LEVELS of them use 30 hash bits.
BITS = 10
LEVELS = 3


def source_targets(
    totals: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = BUDGET_SHARE, most: float = MAX_COPIES
) -> DataFrame:
    """Add the words each source should give: (source, source_size, target).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``most`` times its source;
    the excess goes to the others by weight.  ``totals`` has a row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    weighed = weighed.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # sources fill up in order of cap to weight; the level per unit of weight is
    # the greatest that any prefix of full sources leaves for the rest
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    budget = F.least(
        F.sum("source_size").over(everything) * F.lit(float(share)), F.sum("cap").over(everything)
    )
    full = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = weighed.withColumn("level", (budget - full) / rest)
    return level.withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")
    )


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole copies of every document, and the hash cell where the rest ends."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("whole", whole.cast("int")).withColumn(
        "need", F.col("target") - F.col("whole") * F.col("source_size")
    ).withColumn("cell", F.lit(0).cast("long"))
    within = Window.partitionBy("source").orderBy("part")
    for level in range(1, LEVELS + 1):
        part = F.shiftright("hash", BITS * (LEVELS - level))
        inside = sized.where("size > 0").withColumn("part", part)
        if level > 1:
            edge = state.select(F.col("source").alias("_source"), F.col("cell").alias("_cell"))
            inside = inside.join(
                edge, F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("part", BITS) == F.col("_cell"))
            )
        sums = inside.groupBy("source", "part").agg(F.sum("size").alias("words"))
        sums = sums.withColumn("upto", F.sum("words").over(within)).withColumnRenamed("source", "_source")
        # the first bucket that reaches what is still needed
        reached = state.drop("cell", "words").join(
            sums, F.col("source").eqNullSafe(F.col("_source")) & (F.col("upto") >= F.col("need")), "left"
        )
        state = reached.groupBy("source", "source_size", "target", "whole", "need").agg(
            F.min(F.struct("part", "upto", "words")).alias("edge")
        )
        last = F.lit(1 << (BITS * level)).cast("long")  # beyond every bucket: take all
        state = state.select(
            "source", "source_size", "target", "whole",
            (F.col("need") - F.coalesce(F.col("edge.upto") - F.col("edge.words"), F.lit(0))).alias("need"),
            F.coalesce("edge.part", last).alias("cell"),
            F.col("edge.words").alias("words"),
        )
        state = cut_lineage(state)
    # the last cell is taken when that comes nearer to the budget than leaving it
    nearer = F.coalesce(F.col("need") * 2 > F.col("words"), F.lit(False))
    return state.withColumn("cell", F.col("cell") + nearer.cast("long"))


def _hash(key: Column) -> Column:
    """The fixed hash by which a document is taken or left."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - BITS * LEVELS)


def _source_cuts(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """A row per source (``_source``): its size, target, whole copies and hash cell where the rest ends."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return _thresholds(sized, source_targets(totals, weights, share, most)).withColumnRenamed("source", "_source")


def _copies(most: int) -> Column:
    """How often a row with a ``hash`` is taken, given the cuts of its source."""
    return F.least(F.col("whole") + (F.col("hash") < F.col("cell")).cast("int"), F.lit(most))


def _sized(rows: DataFrame) -> DataFrame:
    size = F.coalesce("size", F.lit(0)).cast("long").alias("size")
    return cut_lineage(rows.select("key", "source", size, _hash(F.col("key")).alias("hash")))


def mix_sources(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = BUDGET_SHARE, most: int = MAX_COPIES
) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    ``sized`` has ``key``, ``source`` and ``size`` (null counts as 0).  Returns
    these with ``source_size``, ``target`` and ``copies`` (0 to ``most``).  A
    null source is a source of its own.  Rows with equal keys are taken or left
    together; the same input always gives the same mix.
    """
    sized = _sized(sized)
    cuts = _source_cuts(sized, weights, share, most)
    return sized.join(cuts, F.col("source").eqNullSafe(F.col("_source"))).select(
        "key", "source", "size", "source_size", "target", _copies(most).alias("copies")
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    docs = load(spark, root, "documents")
    mixed = mix_sources(docs.select(F.col("doc_id").alias("key"), "source", word_count(F.col("text")).alias("size")))
    return mixed.select(
        F.col("key").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies", "source",
    )


def mixed_rows(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = BUDGET_SHARE, most: int = MAX_COPIES
) -> DataFrame:
    """The mix itself: each document as often as it is taken, numbered by ``copy``.

    ``docs`` has the columns of the documents table; a column named ``copy`` is
    replaced.  The texts stay where they are: only the cuts, a row per source, are
    joined to them.
    """
    rows = boxed(docs.drop("copy")).withColumn("key", F.struct("row.doc_id", F.xxhash64("row.text")))
    sized = _sized(rows.select("key", "row.source", word_count(F.col("row.text")).alias("size")))
    cuts = _source_cuts(sized, weights, share, most)
    taken = rows.withColumn("hash", _hash(F.col("key"))).join(
        cuts, F.col("row.source").eqNullSafe(F.col("_source"))
    ).select("row", _copies(most).alias("copies")).where("copies > 0")
    return taken.select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))

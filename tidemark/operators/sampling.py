"""Exact ranks, splits, folds and class rebalancing without one global window.

A window ordered over a whole table (or over one of six classes) runs in a
single task.  Here Spark first range-partitions the rows by group and order, in
as many partitions as it uses for shuffles; the rows per group and partition are
counted - a small table - and each row's exact rank is the count of all earlier
partitions plus its rank inside its own, which a window computes in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.store import cut_lineage


def exact_rank(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "rank", count: str | None = None
) -> DataFrame:
    """1-based rank of each row by ``order`` within ``group`` (``order`` must be
    unique within a group).  With ``count`` set, the group's row count is added too."""
    group = list(group)
    ranged = df.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id())
    ranged = cut_lineage(ranged)  # written once, so that no recomputation moves a row to another partition
    sizes = ranged.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_sz"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    added = {"_off": F.coalesce(F.sum("_sz").over(before), F.lit(0))}
    if count:
        added[count] = F.sum("_sz").over(Window.partitionBy(*group))
    keys = {c: f"_of_{c}" for c in [*group, "_part"]}
    offsets = sizes.withColumns(added).select(*[F.col(c).alias(k) for c, k in keys.items()], *added)
    joined = ranged.join(offsets, [F.col(c).eqNullSafe(F.col(k)) for c, k in keys.items()]).drop(*keys.values())
    w = Window.partitionBy(*group, "_part").orderBy(*order)
    return joined.withColumn(name, F.col("_off") + F.row_number().over(w)).drop("_part", "_off")


def split_by_order(df: DataFrame, order: str, fraction: float = 0.7, name: str = "split") -> DataFrame:
    """First floor(n * fraction) rows by ``order`` (double arithmetic) are
    ``train``, the rest ``test``; ``order`` is unique."""
    ranked = exact_rank(df, [], [F.col(order)], "_rk", count="_n")
    cut = F.floor(F.col("_n").cast("double") * F.lit(float(fraction)))
    return ranked.withColumn(
        name, F.when(F.col("_rk") <= cut, F.lit("train")).otherwise(F.lit("test"))
    ).drop("_rk", "_n")


def stratified_folds(df: DataFrame, label: str, order: str, k: int = 5, name: str = "fold") -> DataFrame:
    """Within each class, rows in ``order`` are cut into ``k`` consecutive chunks
    whose sizes differ by at most one, larger chunks first; chunk j is fold j."""
    ranked = exact_rank(df, [label], [F.col(order)], "_rk", count="_m")
    r = F.col("_rk") - 1
    q = F.floor(F.col("_m") / k)
    rem = F.col("_m") - q * k
    big = rem * (q + 1)
    fold = F.when(r < big, F.floor(r / (q + 1))).otherwise(rem + F.floor((r - big) / q))
    return ranked.withColumn(name, fold.cast("int")).drop("_rk", "_m")


def downsample_classes(
    df: DataFrame, label: str, fractions: Mapping[str, float], id_col: str, seed: int = 42
) -> DataFrame:
    """Remove exactly floor(m * fraction) rows of each listed class (m its row
    count, double arithmetic): those with the smallest MD5 of ``seed:id``.
    Rows of other classes, unknown or NULL labels all stay."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(id_col).cast("string")))
    listed = df.where(F.col(label).isin(list(fractions))).withColumn("_h", digest)
    ranked = exact_rank(listed, [label], [F.col("_h"), F.col(id_col)], "_rk", count="_m")
    frac = F.element_at(F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))]), F.col(label))
    kept = ranked.where(F.col("_rk") > F.floor(F.col("_m").cast("double") * frac)).drop("_h", "_rk", "_m")
    others = df.where(~F.col(label).isin(list(fractions)) | F.col(label).isNull())
    return kept.unionByName(others)


def downsample_sampled(
    df: DataFrame, label: str, keep: Mapping[str, float], seed: int = 42
) -> DataFrame:
    """Keep each row of a listed class with its probability (seeded Bernoulli
    sampling); rows of other classes, unknown or NULL labels all stay."""
    listed = df.where(F.col(label).isin(list(keep))).sampleBy(label, dict(keep), seed)
    others = df.where(~F.col(label).isin(list(keep)) | F.col(label).isNull())
    return listed.unionByName(others)

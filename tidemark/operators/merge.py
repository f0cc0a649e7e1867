"""Keyed merges as pure DataFrame functions.

The store (``tidemark.sources.store``) writes their results; keeping the merge
logic here means a replayed batch, a stream micro-batch and a batch job all run
the same plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.relational import exclude_keys


def keys_present(df: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def insert_only_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``source`` whose key is not yet in ``target`` (NULL keys rejected).

    ``source`` must already hold one row per key; existing target rows never
    change, so applying the result twice adds nothing the second time.
    """
    keys = list(keys)
    clean = source.where(keys_present(source, keys))
    return exclude_keys(clean, target, keys).select(*source.columns)


def type1_merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str] | None = None,
    action: str | None = "action",
) -> DataFrame:
    """Type-1 (overwrite in place) merge of ``source`` into ``target``.

    Both sides hold one row per key.  A key only in the source is inserted; a
    key in both is replaced by the source row when any compared column differs,
    NULL-safely (NULL to text is a change); target-only keys are kept; nothing
    is deleted.  With ``action`` set, a column tells what happened to each key:
    ``insert``, ``update``, ``unchanged`` or ``kept``.
    """
    keys = list(keys)
    cols = [c for c in target.columns if c not in keys]
    compare = list(compare) if compare is not None else cols
    s = source.where(keys_present(source, keys)).select(
        *keys, F.struct(*[F.col(c) for c in cols]).alias("_s")
    )
    t = target.select(*keys, F.struct(*[F.col(c) for c in cols]).alias("_t"))
    j = t.join(s, keys, "full_outer")
    same = F.lit(True)
    for c in compare:
        same = same & F.col("_s").getField(c).eqNullSafe(F.col("_t").getField(c))
    act = (
        F.when(F.col("_t").isNull(), F.lit("insert"))
        .when(F.col("_s").isNull(), F.lit("kept"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    j = j.withColumn("_a", act)
    row = F.when(F.col("_a").isin("insert", "update"), F.col("_s")).otherwise(F.col("_t"))
    out = j.select(*keys, row.alias("_r"), "_a")
    sel = [*keys, *[F.col("_r").getField(c).alias(c) for c in cols]]
    if action:
        sel.append(F.col("_a").alias(action))
    return out.select(*sel)

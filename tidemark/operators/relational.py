"""Joins, lookups, deduplication and column profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def lookup_key(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    key: str,
    default=-1,
    lookup_on: str | None = None,
) -> DataFrame:
    """Add ``key`` from ``lookup`` by exact (case-sensitive) match on ``on``;
    unknown or NULL names get ``default``.  ``lookup`` must be unique on its name."""
    return enrich_attributes(df, lookup, on, {key: default}, lookup_on=lookup_on)


def enrich_attributes(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    defaults: Mapping[str, object],
    lookup_on: str | None = None,
) -> DataFrame:
    """Add several lookup columns by exact match on ``on``, each with its default."""
    lookup_on = lookup_on or on
    side = lookup.select(
        F.col(lookup_on).alias("_lk_name"), *[F.col(c).alias(f"_lk_{c}") for c in defaults]
    )
    joined = df.join(side, df[on] == side["_lk_name"], "left")
    return joined.select(
        *[df[c] for c in df.columns if c not in defaults],
        *[
            F.coalesce(F.col(f"_lk_{c}"), F.lit(d).cast(lookup.schema[c].dataType)).alias(c)
            for c, d in defaults.items()
        ],
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """One whole row per key: the row with the smallest ``order`` tuple.

    Expressed as a ``min_by`` aggregate, so Spark pre-aggregates on the map side
    and a hot key never collects its rows in one place.  ``order`` should end
    with a unique tie-breaker.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    agg = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in rest]), ordering).alias("_row")
    )
    return agg.select(*keys, *[F.col("_row").getField(c).alias(c) for c in rest]).select(
        *df.columns
    )


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Rows per non-NULL value, most frequent first, ties by value."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.col(name).desc(), F.col(col).asc())
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Type and non-NULL count of every column, from a single aggregation pass."""
    names = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_n{i}") for i, c in enumerate(names)],
    )
    types = {c: df.schema[c].dataType.simpleString() for c in names}
    stack = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(types[c]).alias("data_type"),
                    F.col(f"_n{i}").alias("non_null"),
                )
                for i, c in enumerate(names)
            ]
        )
    )
    return counts.select(stack, F.col("_rows").alias("rows"))


def exclude_keys(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is absent from ``other``."""
    return df.join(other.select(*on), list(on), "left_anti")


def date_dimension(spark, start: str, end: str) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive with year, month, day and
    the short weekday name (``Wed``)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date")
    )
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.date_format("date", "E").alias("day_of_week"),
    )

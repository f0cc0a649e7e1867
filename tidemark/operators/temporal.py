"""Joins and runs over time: the nearest reading of another feed, consecutive days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_in_time(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, reach: int, name: str = "nearest"
) -> DataFrame:
    """Add to each ``left`` row the ``right`` row of its keys that is nearest in time.

    ``time`` is a column of whole seconds in both.  The struct ``name`` holds the
    time and the other columns of the ``right`` row; it is NULL if none lies within
    ``reach`` seconds.  Of two equally near rows the earlier one counts, of several
    at the same second the one with the smallest columns.

    Time is cut into slots of twice the reach.  A ``right`` row is listed in the two
    slots whose rows it can serve, so every ``left`` row meets all its candidates in
    one equi-join and a busy key is spread over its slots.
    """
    keys, width = list(keys), 2 * reach
    values = [c for c in right.columns if c not in keys and c != time]
    slots = F.array(*[F.floor((F.col(time) + shift) / width) for shift in (-reach, reach)])
    near = right.where(F.col(time).isNotNull()).select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.explode(slots).alias("_slot"),
        F.struct(time, *values).alias("_row"),
    ).groupBy(*[f"_{k}" for k in keys], "_slot").agg(F.collect_set("_row").alias("_rows"))
    same = F.floor(F.col(time) / width) == F.col("_slot")
    for k in keys:
        same &= F.col(k) == F.col(f"_{k}")
    ranked = F.transform("_rows", lambda r: F.struct(F.abs(r[time] - F.col(time)).alias("gap"), r.alias("row")))
    best = F.array_min(F.filter(ranked, lambda r: r["gap"] <= reach))["row"]
    return left.join(near, same, "left").select(*[left[c] for c in left.columns], best.alias(name))


def run_starts(df: DataFrame, keys: Sequence[str], day: str, flag: str, least: int, name: str) -> DataFrame:
    """Add the first day of the run of consecutive flagged days that a row belongs to.

    NULL outside runs and in runs of fewer than ``least`` days; a missing day ends a
    run.  Needs one row per key and day.
    """
    flagged = F.coalesce(F.col(flag), F.lit(False))
    order = Window.partitionBy(*keys, flagged).orderBy(day)
    # consecutive days move on with their row number, so the difference names the run
    numbered = df.withColumn("_run", F.date_sub(day, F.row_number().over(order)))
    run = Window.partitionBy(*keys, flagged, "_run")
    long_enough = flagged & (F.count(F.lit(1)).over(run) >= least)
    return numbered.withColumn(name, F.when(long_enough, F.min(day).over(run))).drop("_run")

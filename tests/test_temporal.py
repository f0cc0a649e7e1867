"""The nearest reading in time and runs of days, against plain loops."""

from __future__ import annotations

import datetime as dt
import random

from tidemark.operators.temporal import nearest_in_time, run_starts
from tidemark.plans.climate import day_number


def test_nearest_in_time_equals_a_full_scan(spark):
    rng = random.Random(5)
    left = [(i, rng.choice(["a", "b", None]), rng.choice([None, rng.randint(-9000, 20000)])) for i in range(400)]
    right = [(rng.choice("abc"), rng.randint(-9000, 20000), rng.choice([None, 1.5, 2.5])) for _ in range(60)]
    right += [("a", 600, 1.0), ("a", 600, 1.0), ("a", 1000, None), ("b", None, 3.0), (None, 5, 4.0)]
    left += [(900, "a", 800), (901, "b", 20000 + 301)]
    got = nearest_in_time(
        spark.createDataFrame(left, "id int, k string, t long"),
        spark.createDataFrame(right, "k string, t long, v double"), ["k"], "t", 300,
    ).collect()
    assert len(got) == len(left)
    for row in got:
        near = [
            (abs(t - row.t), t, v is not None, v or 0) for k, t, v in right
            if None not in (k, t, row.k, row.t) and k == row.k and abs(t - row.t) <= 300
        ]
        if not near:
            assert row.nearest is None
        else:
            _, t, known, v = min(near)
            assert row.nearest.t == t and row.nearest.v == (v if known else None)


def test_runs_end_at_missing_days_and_need_their_length(spark):
    first = dt.date(2024, 2, 26)
    flags = {0: True, 1: True, 2: True, 3: True, 4: False, 5: True, 6: True, 8: True, 9: None, 10: True, 11: True, 12: True}
    rows = [("a", first + dt.timedelta(n), flag) for n, flag in flags.items()] + [("b", first, True)]
    got = run_starts(spark.createDataFrame(rows, "k string, day date, hot boolean"), ["k"], "day", "hot", 3, "start")
    starts = {(r.day - first).days: (r.start - first).days for r in got.collect() if r.start}
    assert got.count() == len(rows)
    assert starts == {0: 0, 1: 0, 2: 0, 3: 0, 10: 10, 11: 10, 12: 10}


def test_leap_days_share_a_number(spark):
    days = ["2024-02-28", "2024-02-29", "2024-03-01", "2023-03-01", "2024-12-31", "2023-12-31", "2024-01-01"]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "day date")
    assert [r[0] for r in df.select(day_number(df.day)).collect()] == [59, 59, 60, 60, 365, 365, 1]

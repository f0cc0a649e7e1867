"""Agreement of the weather feeds over a few made-up readings."""

from __future__ import annotations

import datetime as dt

from tidemark.plans.climate import feed_agreement
from tidemark.sources.schemas import HISTORY, SNAPSHOTS

START = 1_735_689_600  # 2025-01-01
YEAR = 365 * 86_400


def write(spark, root, current, backfill):
    landed = dt.datetime(2025, 1, 1)

    def measures(temp):
        return {"temp": temp, "pressure": 1000}

    files = [{"file_path": f, "city": c, "landed_at": landed, "dt": t, "main": v and measures(v)} for f, c, t, v in current]
    lists = [
        {"file_path": f"{c}{i}", "city": c, "folder": "20250101_Week 1", "list": [{"dt": t, "main": measures(v)} for t, v in rows]}
        for i, (c, rows) in enumerate(backfill)
    ]
    spark.createDataFrame(files, SNAPSHOTS).write.parquet(f"{root}/weather_snapshots.parquet")
    spark.createDataFrame(lists, HISTORY).write.parquet(f"{root}/weather_history.parquet")
    spark.createDataFrame([("a", 1), ("b", 2)], "city string, city_id long").write.parquet(f"{root}/cities.parquet")


def test_backfill_outside_the_current_feed_is_left_out_early(spark, tmp_path):
    current = [
        ("f1", "a", START, 10.0), ("f1", "a", START, 10.0), ("f2", "a", START + 7200, 12.0),
        ("f3", "b", START + 3600, None), ("f4", "a", None, 5.0), ("f5", "x", START, 5.0),
    ]
    old = [(START - YEAR + 3600 * h, 1.0) for h in range(48)]
    # partners at the greatest distance before the first and after the last current reading
    backfill = [("a", [*old, (START - 1800, 9.0), (START + 7200 + 1800, 10.0), (START + 7200 + 1801, 0.0), (None, 1.0)]), ("b", old)]
    write(spark, tmp_path, current, backfill)
    got = feed_agreement(spark, str(tmp_path))
    rows = {(r.city_id, r.month_end): (r.readings, r.matched, r.temp_bias) for r in got.collect()}
    january = dt.date(2025, 1, 31)
    assert rows == {(1, january): (2, 2, 1.5), (2, january): (1, 0, None), (1, None): (1, 0, None)}
    # the filter by time stands below the choice of one reading per city and time
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("min_by(") < plan.index("scalar-subquery")


def test_no_current_readings_or_no_times(spark, tmp_path):
    backfill = [("a", [(START, 9.0)])]
    write(spark, tmp_path / "none", [], backfill)
    assert feed_agreement(spark, str(tmp_path / "none")).count() == 0
    write(spark, tmp_path / "untimed", [("f1", "a", None, 5.0)], backfill)
    assert [(r.readings, r.matched) for r in feed_agreement(spark, str(tmp_path / "untimed")).collect()] == [(1, 0)]

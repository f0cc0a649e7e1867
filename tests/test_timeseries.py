"""Series operators against hand-worked values and independent NumPy checks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidemark.operators import timeseries as ts


def _series(spark, values, key=1, start=dt.date(2024, 1, 1)):
    rows = [(key, start + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k long, day date, v double")


def test_resample_monthly_keeps_empty_months(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 1, 5), 1.0), (1, dt.date(2024, 1, 6), 3.0), (1, dt.date(2024, 3, 1), 5.0)],
        "k long, d date, v double",
    )
    got = [tuple(r) for r in ts.resample_monthly(df, ["k"], F.col("d"), ["v"]).orderBy("month_end").collect()]
    assert got == [(1, dt.date(2024, 1, 31), 2.0), (1, dt.date(2024, 2, 29), None), (1, dt.date(2024, 3, 31), 5.0)]


def test_undifference_rebuilds_and_voids(spark):
    df = _series(spark, [1, -2, 3, None, 4])
    out = ts.undifference(df, ["k"], "day", "v", F.lit(10.0), "level").orderBy("day")
    assert [r.level for r in out.collect()] == [11.0, 9.0, 12.0, None, None]


def test_acf_small_example(spark):
    got = ts.acf(_series(spark, [1, 2, 3, 4, 5]), ["k"], "day", "v", nlags=2).orderBy("lag").collect()
    assert [round(r.acf, 10) for r in got] == [1.0, 0.4, -0.1]
    assert got[0].band == 0.0 and abs(got[1].band - 1.96 / np.sqrt(5)) < 1e-12


def test_acf_statuses(spark):
    short = ts.acf(_series(spark, [1, 2, 3]), ["k"], "day", "v", nlags=5).collect()
    const = ts.acf(_series(spark, [2] * 20), ["k"], "day", "v", nlags=5).collect()
    assert [r.status for r in short] == ["too_short"] and [r.status for r in const] == ["constant"]


def test_pacf_matches_numpy_yule_walker(spark):
    rng = np.random.default_rng(1)
    y = np.zeros(300)
    for t in range(2, 300):
        y[t] = 0.6 * y[t - 1] - 0.3 * y[t - 2] + rng.normal()
    got = ts.pacf(_series(spark, y), ["k"], "day", "v", nlags=5).orderBy("lag").collect()
    z = y - y.mean()
    r = np.array([z[k:] @ z[: len(z) - k] for k in range(6)]) / (z @ z)
    for k in range(1, 6):
        R = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        want = np.linalg.solve(R, r[1:k + 1])[-1]
        assert abs(got[k].pacf - want) < 1e-9


def test_decomposition_recovers_line_plus_cycle(spark):
    cycle = [1.0, -2.0, 0.5, 0.5]
    y = [0.3 * t + cycle[t % 4] for t in range(24)]
    out = ts.seasonal_decompose(_series(spark, y), ["k"], "day", "v", 4).orderBy("day").collect()
    trends = [r.trend for r in out]
    assert trends[:2] == [None, None] and trends[-2:] == [None, None]
    for r in out:
        if r.trend is not None:
            assert abs(r.residual) < 1e-9
            assert abs(r.trend + r.seasonal + r.residual - r.v) < 1e-9
    assert abs(sum(r.seasonal for r in out[:4])) < 1e-9


def test_adf_verdicts(spark):
    rng = np.random.default_rng(7)
    noise = rng.normal(size=400)
    walk = np.cumsum(rng.normal(size=400))
    frames = _series(spark, noise, key=1).unionByName(_series(spark, walk, key=2)).unionByName(
        _series(spark, [3.0] * 50, key=3)
    )
    got = {r.k: r for r in ts.adf_test(frames, ["k"], "day", "v").collect()}
    assert got[1].stationary is True and got[1].p_value < 0.01
    assert got[2].stationary is False
    assert got[3].status == "constant" and got[3].stat is None


def test_adf_p_value_branches_meet():
    assert abs(ts.adf_p_value(-1.61) - ts.adf_p_value(-1.6100001)) < 1e-3
    assert ts.adf_p_value(-20) == 0.0 and ts.adf_p_value(3) == 1.0


def test_split_ordered_per_series(spark):
    df = _series(spark, range(10), key=1).unionByName(_series(spark, range(90), key=2))
    out = ts.split_ordered(df, ["k"], "day").where("split = 'train'").groupBy("k").count().collect()
    assert {r.k: r["count"] for r in out} == {1: 7, 2: 62}


def _plain_errors(params, w, order, seasonal):
    """One-step errors by the textbook recursion, term by term."""
    (p, _, q), (P, _, Q, s) = order, seasonal
    ar, ma, sar, sma = np.split(np.asarray(params), np.cumsum([p, q, P]))
    value = lambda x, t: x[t] if t >= 0 else 0.0
    v = [w[t] - sum(c * value(w, t - s * (i + 1)) for i, c in enumerate(sar)) for t in range(len(w))]
    e = np.zeros(len(w))
    u = np.zeros(len(w))  # errors after the seasonal moving average
    for t in range(p + s * P, len(w)):
        x = v[t] - sum(c * v[t - i - 1] for i, c in enumerate(ar))
        u[t] = x - sum(c * value(u, t - i - 1) for i, c in enumerate(ma))
        e[t] = u[t] - sum(c * value(e, t - s * (i + 1)) for i, c in enumerate(sma))
    return e


def test_adf_of_a_series_without_readings():
    assert ts.adf(np.full(40, np.nan)) == {"status": "too_short"}


def test_pacf_and_decomposition_status_rows(spark):
    rng = np.random.default_rng(2)
    frames = (
        _series(spark, rng.normal(size=30), key=1)
        .unionByName(_series(spark, [4.0] * 60, key=2))
        .unionByName(_series(spark, rng.normal(size=100), key=3))
    )
    p = {}
    for r in ts.pacf(frames, ["k"], "day", "v", nlags=20).collect():
        p.setdefault(r.k, []).append(r)
    assert [r.status for r in p[1]] == ["too_short"] and p[1][0].lag is None
    assert [r.status for r in p[2]] == ["constant"]
    assert len(p[3]) == 21 and {r.status for r in p[3]} == {"ok"}
    d = {}
    for r in ts.seasonal_decompose(frames, ["k"], "day", "v", 20).collect():
        d.setdefault(r.k, []).append(r)
    assert [(r.status, r.day, r.trend) for r in d[1]] == [("too_short", None, None)]
    assert len(d[3]) == 100 and {r.status for r in d[3]} == {"ok"}


def test_forecasts_without_differencing_keep_the_level(spark, data_root, monkeypatch):
    from tidemark.plans import forecast

    # every family takes the autoregressive orders, whose forecasts tend to the mean
    orders = dict.fromkeys(forecast.FAMILY_ORDERS, forecast.FAMILY_ORDERS["AR"])
    monkeypatch.setattr(forecast, "FAMILY_ORDERS", orders)
    root = f"{data_root}/sf0.1"
    series = forecast.monthly_series(spark, root).where("idx <= n_train")
    mean = {r.city_id: r.m for r in series.groupBy("city_id").agg({"value": "avg"}).toDF("city_id", "m").collect()}
    last = {}
    for r in forecast.forecast_job(spark, root).where("status = 'ok'").orderBy("month_end").collect():
        last[r.city_id] = r.prediction
    assert last
    for city, value in last.items():
        assert abs(value - mean[city]) < 1.0

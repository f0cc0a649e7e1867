"""Many series at once: resampling, differencing, trend, decomposition and
autocorrelation diagnostics.

A series table is long: ``(key..., time, value)``.  Window functions are
partitioned by the series key, so every series is handled by one task while the
series themselves spread over the cluster; resampled series (days or months of
one city) are short whatever the raw data volume.  Only the small per-series
solves (Durbin-Levinson, unit-root regressions) run in pandas.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


GROUP = "_g"


def spread_groups(df: DataFrame, keys) -> DataFrame:
    """Spread the series of ``df`` over all cores before a grouped pandas call.

    The input of a per-series solve is tiny but its work is not; left alone,
    adaptive execution merges such small partitions into one task and the
    series are solved one after another.  Rows get a group column ``_g`` (a
    hash of the keys) and are explicitly repartitioned on it, which adaptive
    execution keeps; callers group by ``_g`` plus the keys, so no further
    shuffle is added and later joins do not mistake ``_g`` for a key layout.
    """
    try:
        n = df.sparkSession.sparkContext.defaultParallelism
    except Exception:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(int(n), 1)
    ks = _keys(keys)
    tagged = df.withColumn(GROUP, F.xxhash64(*[F.col(k) for k in ks]))
    return tagged.repartition(n, GROUP)


# ----------------------------------------------------------------------------
# Resampling
# ----------------------------------------------------------------------------


def resample(
    df: DataFrame,
    keys: Sequence[str],
    period: Column,
    measures: Sequence[str],
    name: str,
    step: str = "1 day",
    label=None,
) -> DataFrame:
    """Mean of the non-NULL values per key and period, with every period from
    the key's first to its last present and NULL where nothing was read.

    ``period`` maps a row to the start of its period (a date); ``label`` maps
    the period start to the output label (for example the month end).
    """
    keys = _keys(keys)
    agg = df.groupBy(*keys, period.alias("_p")).agg(
        *[F.avg(F.col(m).cast("double")).alias(m) for m in measures]
    )
    # each present period also emits the empty periods up to the next present
    # one, so the gaps are filled in one pass over the aggregated rows
    w = Window.partitionBy(*keys).orderBy("_p")
    agg = agg.withColumn("_next", F.lead("_p").over(w))
    nxt = F.col("_next")
    last = F.date_add(nxt, -1) if step == "1 day" else F.add_months(nxt, -1)
    days = F.when(nxt.isNull(), F.array(F.col("_p"))).otherwise(
        F.sequence(F.col("_p"), last, F.expr(f"INTERVAL {step}"))
    )
    spread = agg.select(*keys, "_p", *measures, F.explode(days).alias("_d"))
    lab = F.col("_d") if label is None else label(F.col("_d"))
    return spread.select(
        *keys, lab.alias(name),
        *[F.when(F.col("_d") == F.col("_p"), F.col(m)).alias(m) for m in measures],
    )


def resample_daily(df, keys, day: Column, measures, name="day") -> DataFrame:
    """Daily means; empty days inside each key's span are NULL rows."""
    return resample(df, keys, day, measures, name, "1 day")


def resample_monthly(df, keys, day: Column, measures, name="month_end") -> DataFrame:
    """Monthly means of the raw rows, labelled by month end; empty months kept."""
    return resample(df, keys, F.trunc(day, "month"), measures, name, "1 month", F.last_day)


# ----------------------------------------------------------------------------
# Order-dependent transforms
# ----------------------------------------------------------------------------


def difference(df, keys, order: str, value: str, name: str = "diff", lag: int = 1) -> DataFrame:
    """value(t) - value(t - lag); NULL on the first rows and next to NULLs."""
    w = Window.partitionBy(*_keys(keys)).orderBy(order)
    return df.withColumn(name, F.col(value) - F.lag(value, lag).over(w))


def fill_mean(df, keys, value: str, name: str = "filled") -> DataFrame:
    """Replace NULLs by the mean of the series' non-NULL values."""
    w = Window.partitionBy(*_keys(keys))
    return df.withColumn(name, F.coalesce(F.col(value), F.avg(value).over(w)))


def undifference(df, keys, order: str, change: str, anchor: Column, name: str = "level") -> DataFrame:
    """anchor + running sum of ``change``; once a change is NULL, the level of
    that row and of every later row is NULL.  ``anchor`` is constant per key."""
    w = Window.partitionBy(*_keys(keys)).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = F.sum(F.coalesce(F.col(change), F.lit(0.0))).over(w)
    nulls = F.sum(F.col(change).isNull().cast("int")).over(w)
    return df.withColumn(name, F.when(nulls == 0, anchor + running))


def centered_average(df, keys, order: str, value: str, period: int, name: str = "trend") -> DataFrame:
    """Centred moving average, the trend of an additive decomposition.

    Odd ``period``: the plain mean of the ``period`` values around t.  Even
    ``period``: ``period + 1`` values with half weight on the two ends.  NULL
    where the window runs past either end of the series.
    """
    keys = _keys(keys)
    h = period // 2
    w = Window.partitionBy(*keys).orderBy(order)
    frame = w.rowsBetween(-h, h)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    rn = F.row_number().over(w)
    total = F.sum(value).over(frame)
    if period % 2:
        trend = total / F.lit(float(period))
    else:
        ends = F.lag(value, h).over(w) + F.lead(value, h).over(w)
        trend = (total - F.lit(0.5) * ends) / F.lit(float(period))
    inside = (rn > h) & (rn <= n - h)
    return df.withColumn(name, F.when(inside, trend))


def seasonal_decompose(df, keys, order: str, value: str, period: int) -> DataFrame:
    """Additive decomposition into trend, seasonal and residual parts.

    Seasonal: the mean of value - trend at each position modulo ``period``
    (positions counted from 0 at the series start), shifted so one period sums
    to zero.  Series shorter than two periods get one ``too_short`` row.
    """
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    base = df.select(
        *keys, order, value,
        ((F.row_number().over(w) - 1) % period).alias("_phase"),
        n.alias("_n"),
    )
    base = centered_average(base, keys, order, value, period)
    raw = (
        base.where(F.col("trend").isNotNull())
        .groupBy(*keys, "_phase")
        .agg(F.avg(F.col(value) - F.col("trend")).alias("_raw"))
    )
    shifted = raw.withColumn(
        "_seasonal", F.col("_raw") - F.avg("_raw").over(Window.partitionBy(*keys))
    )
    out = base.join(shifted, [*keys, "_phase"], "left")
    # a series shorter than two periods keeps just its first row, as a status
    # row; one branch, so the result keeps a single, consistent layout
    ok = F.col("_n") >= 2 * period
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(order)) == 1
    kept = out.withColumn("_first", first).where(ok | F.col("_first"))

    def part(c):
        return F.when(ok, c)

    return kept.select(
        *keys,
        part(F.col(order)).alias(order),
        part(F.col(value)).alias(value),
        part(F.col("trend")).alias("trend"),
        part(F.col("_seasonal")).alias("seasonal"),
        part(F.col(value) - F.col("trend") - F.col("_seasonal")).alias("residual"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("too_short")).alias("status"),
    )


# ----------------------------------------------------------------------------
# Autocorrelation
# ----------------------------------------------------------------------------


def _acf_rows(df, keys, order: str, value: str, nlags: int) -> DataFrame:
    """(keys, n, status, lag, acf): r(0..nlags) of usable series and one status
    row (lag NULL) for a too short or constant one, from a single aggregation."""
    wk = Window.partitionBy(*keys)
    w = wk.orderBy(order)
    centred = df.select(*keys, order, value, (F.col(value) - F.avg(value).over(wk)).alias("_z"))
    lagged = centred.select(
        *keys, value, "_z", *[F.lag("_z", k).over(w).alias(f"_l{k}") for k in range(1, nlags + 1)]
    )
    sums = lagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        (F.max(value) == F.min(value)).alias("_constant"),
        F.sum(F.col("_z") * F.col("_z")).alias("_s0"),
        *[F.sum(F.col("_z") * F.col(f"_l{k}")).alias(f"_s{k}") for k in range(1, nlags + 1)],
    )
    status = (
        F.when(F.col("n") <= nlags, F.lit("too_short"))
        .when(F.col("_constant"), F.lit("constant"))
        .otherwise(F.lit("ok"))
    )
    items = F.when(
        status == "ok",
        F.array(*[
            F.struct(F.lit(k).alias("lag"), (F.col(f"_s{k}") / F.col("_s0")).alias("acf"))
            for k in range(nlags + 1)
        ]),
    ).otherwise(F.array(F.struct(F.lit(None).cast("int").alias("lag"), F.lit(None).cast("double").alias("acf"))))
    return sums.select(*keys, "n", status.alias("status"), F.inline(items))


def acf(df, keys, order: str, value: str, nlags: int = 60) -> DataFrame:
    """Autocorrelation r(0..nlags) of each series with Bartlett's 95% band.

    r(k) = sum z(t) z(t-k) / sum z(t)^2 with z = value - mean, computed from
    lag columns and one grouped sum per lag; no pairwise join.  A series with
    n <= nlags gets a ``too_short`` row, a constant one a ``constant`` row.
    """
    keys = _keys(keys)
    rows = _acf_rows(df, keys, order, value, nlags)
    prior = Window.partitionBy(*keys).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    r2 = F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf")).otherwise(F.lit(0.0))
    cum = F.coalesce(F.sum(r2).over(prior), F.lit(0.0))
    band = F.when(F.col("status") != "ok", F.lit(None).cast("double")).when(
        F.col("lag") == 0, F.lit(0.0)
    ).otherwise(F.lit(1.96) * F.sqrt((F.lit(1.0) + F.lit(2.0) * cum) / F.col("n")))
    return rows.select(
        *keys, F.col("lag").cast("int"), "acf", band.alias("band"), "status"
    )


def durbin_levinson(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations pacf(0..len(r)-1) from autocorrelations r."""
    nlags = len(r) - 1
    out = np.zeros(nlags + 1)
    out[0] = 1.0
    if nlags == 0:
        return out
    phi = np.array([r[1]])
    out[1] = r[1]
    for k in range(2, nlags + 1):
        num = r[k] - np.dot(phi, r[k - 1:0:-1])
        den = 1.0 - np.dot(phi, r[1:k])
        pkk = num / den if den != 0 else np.nan
        phi = np.concatenate([phi - pkk * phi[::-1], [pkk]])
        out[k] = pkk
    return out


def pacf(df, keys, order: str, value: str, nlags: int = 60, adjusted: bool = False) -> DataFrame:
    """Partial autocorrelation by Durbin-Levinson on r(k) (times n/(n-k) when
    ``adjusted``), band 1.96/sqrt(n).  Needs nlags < n/2."""
    keys = _keys(keys)
    r = _acf_rows(df, keys, order, value, nlags)
    key_types = {k: df.schema[k].dataType for k in keys}
    schema = T.StructType(
        [T.StructField(k, t) for k, t in key_types.items()]
        + [
            T.StructField("lag", T.IntegerType()),
            T.StructField("pacf", T.DoubleType()),
            T.StructField("band", T.DoubleType()),
            T.StructField("status", T.StringType()),
        ]
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        n = int(pdf["n"].iloc[0])
        key_vals = {k: pdf[k].iloc[0] for k in keys}
        status = str(pdf["status"].iloc[0])
        if status == "constant" or nlags >= n / 2:
            out = pd.DataFrame([{**key_vals, "lag": None, "pacf": None, "band": None,
                                 "status": "constant" if status == "constant" and nlags < n / 2 else "too_short"}])
            out["lag"] = out["lag"].astype("Int32")
            return out
        pdf = pdf.sort_values("lag")
        rr = pdf["acf"].to_numpy(dtype=float)
        if adjusted:
            lags = np.arange(len(rr))
            rr = rr * n / (n - lags)
            rr[0] = 1.0
        p = durbin_levinson(rr)
        band = np.full(len(p), 1.96 / math.sqrt(n))
        band[0] = 0.0
        out = pd.DataFrame(key_vals, index=range(len(p)))
        out["lag"] = np.arange(len(p), dtype="int32")
        out["pacf"] = p
        out["band"] = band
        out["status"] = "ok"
        return out

    return spread_groups(r, keys).groupBy(GROUP, *keys).applyInPandas(solve, schema)


# ----------------------------------------------------------------------------
# Augmented Dickey-Fuller
# ----------------------------------------------------------------------------

# MacKinnon (2010) critical values for the constant-only test, as coefficients
# of 1, 1/T, 1/T^2, 1/T^3, at 1%, 5% and 10%.
ADF_CRITICAL = {
    "crit_1": (-3.43035, -6.5393, -16.786, -79.433),
    "crit_5": (-2.86154, -2.8903, -4.234, -40.040),
    "crit_10": (-2.56677, -1.5384, -2.809, 0.0),
}


def _norm_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def adf_p_value(stat: float) -> float:
    """MacKinnon (1994) approximate p-value of the constant-only ADF statistic."""
    if stat < -18.83:
        return 0.0
    if stat > 2.74:
        return 1.0
    if stat <= -1.61:
        return _norm_cdf(2.1659 + 1.4412 * stat + 0.038269 * stat**2)
    return _norm_cdf(1.7339 + 0.93202 * stat - 0.12745 * stat**2 - 0.010368 * stat**3)


def _adf_design(y: np.ndarray, p: int, rows: int | None = None):
    """Response dy(t) and regressors [1, y(t-1), dy(t-1..t-p)] of the last rows."""
    dy = np.diff(y)
    T_all = len(dy) - p
    T_use = T_all if rows is None else rows
    idx = np.arange(len(dy) - T_use, len(dy))
    X = [np.ones(T_use), y[idx]]
    for j in range(1, p + 1):
        X.append(dy[idx - j])
    return dy[idx], np.column_stack(X)


def _ols(yv, X):
    beta, *_ = np.linalg.lstsq(X, yv, rcond=None)
    resid = yv - X @ beta
    ssr = float(resid @ resid)
    return beta, ssr


def adf(y: np.ndarray, alpha: float = 0.05) -> dict:
    """ADF test with a constant; lag order by AIC on the common sample."""
    n = len(y)
    if n < 10 or not np.isfinite(y).all():  # a series without readings cannot be filled
        return {"status": "too_short"}
    if np.all(y == y[0]):
        return {"status": "constant"}
    m = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    m = max(m, 0)
    common = len(y) - 1 - m
    best, best_aic = 0, None
    for p in range(m + 1):
        yv, X = _adf_design(y, p, rows=common)
        _, ssr = _ols(yv, X)
        k = X.shape[1]
        llf = -common / 2.0 * (math.log(2 * math.pi) + math.log(ssr / common) + 1.0)
        aic = -2.0 * llf + 2.0 * k
        if best_aic is None or aic < best_aic:
            best, best_aic = p, aic
    yv, X = _adf_design(y, best)
    beta, ssr = _ols(yv, X)
    T_rows, k = X.shape
    sigma2 = ssr / (T_rows - k)
    cov = sigma2 * np.linalg.pinv(X.T @ X)
    stat = float(beta[1] / math.sqrt(cov[1, 1]))
    pval = adf_p_value(stat)
    out = {
        "stat": stat, "p_value": pval, "lags": best, "nobs": T_rows,
        "stationary": bool(pval < alpha), "status": "ok",
    }
    for name, c in ADF_CRITICAL.items():
        out[name] = c[0] + c[1] / T_rows + c[2] / T_rows**2 + c[3] / T_rows**3
    return out


def adf_test(df, keys, order: str, value: str, alpha: float = 0.05) -> DataFrame:
    """Augmented Dickey-Fuller test per series, one row per key."""
    keys = _keys(keys)
    fields = [
        ("stat", T.DoubleType()), ("p_value", T.DoubleType()), ("lags", T.IntegerType()),
        ("nobs", T.IntegerType()), ("crit_1", T.DoubleType()), ("crit_5", T.DoubleType()),
        ("crit_10", T.DoubleType()), ("stationary", T.BooleanType()), ("status", T.StringType()),
    ]
    schema = T.StructType(
        [T.StructField(k, df.schema[k].dataType) for k in keys]
        + [T.StructField(c, t) for c, t in fields]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        res = adf(pdf[value].to_numpy(dtype=float), alpha)
        row = {k: pdf[k].iloc[0] for k in keys}
        for c, _ in fields:
            row[c] = res.get(c)
        out = pd.DataFrame([row])
        for c in ("lags", "nobs"):
            out[c] = out[c].astype("Int32")
        return out

    spread = spread_groups(df.select(*keys, order, value), keys)
    return spread.groupBy(GROUP, *keys).applyInPandas(run, schema)


# ----------------------------------------------------------------------------
# Model choice
# ----------------------------------------------------------------------------


def recommend_model(
    decomposed: DataFrame,
    autocorr: DataFrame,
    partial: DataFrame,
    unit_root: DataFrame,
    keys,
    p_threshold: float = 0.05,
    strong: float = 0.5,
    ar_threshold: float = 0.5,
    ma_threshold: float = 0.5,
    seasonal_sd: float = 0.3,
) -> DataFrame:
    """SARIMA, ARIMA, AR, MA, ARMA or NULL per series from its diagnostics.

    First match wins: (1) seasonal sd > ``seasonal_sd`` or any |r(k>=1)| > 0.5
    -> SARIMA; (2) ADF p >= ``p_threshold`` -> ARIMA; (3) any |pacf| or |r| at
    lag >= 2 reaching ``strong`` -> NULL; (4) |pacf(1)| > ``ar_threshold`` -> AR,
    else |r(1)| > ``ma_threshold`` -> MA, else ARMA.  A diagnostic that could
    not run gives its status and a NULL model.
    """
    keys = _keys(keys)
    d = decomposed.groupBy(*keys).agg(
        F.stddev_samp("seasonal").alias("_sd"),
        F.max(F.when(F.col("status") != "ok", F.col("status"))).alias("_s1"),
    )
    a = autocorr.groupBy(*keys).agg(
        F.max(F.when(F.col("lag") >= 1, F.abs("acf"))).alias("_r_any"),
        F.max(F.when(F.col("lag") >= 2, F.abs("acf"))).alias("_r_2"),
        F.max(F.when(F.col("lag") == 1, F.abs("acf"))).alias("_r_1"),
        F.max(F.when(F.col("status") != "ok", F.col("status"))).alias("_s2"),
    )
    p = partial.groupBy(*keys).agg(
        F.max(F.when(F.col("lag") >= 2, F.abs("pacf"))).alias("_p_2"),
        F.max(F.when(F.col("lag") == 1, F.abs("pacf"))).alias("_p_1"),
        F.max(F.when(F.col("status") != "ok", F.col("status"))).alias("_s3"),
    )
    u = unit_root.select(*keys, F.col("p_value").alias("_pv"),
                         F.when(F.col("status") != "ok", F.col("status")).alias("_s4"))
    j = d.join(a, keys, "full_outer").join(p, keys, "full_outer").join(u, keys, "full_outer")
    status = F.coalesce("_s1", "_s2", "_s3", "_s4", F.lit("ok"))
    model = (
        F.when((F.col("_sd") > seasonal_sd) | (F.col("_r_any") > 0.5), "SARIMA")
        .when(F.col("_pv") >= p_threshold, "ARIMA")
        .when((F.col("_p_2") >= strong) | (F.col("_r_2") >= strong), F.lit(None))
        .when(F.col("_p_1") > ar_threshold, "AR")
        .when(F.col("_r_1") > ma_threshold, "MA")
        .otherwise("ARMA")
    )
    return j.select(
        *keys, F.when(status == "ok", model).cast("string").alias("model"), status.alias("status")
    )


# ----------------------------------------------------------------------------
# Ordered splits and samples of series
# ----------------------------------------------------------------------------


def split_ordered(df, keys, order: str, fraction: float = 0.7, name: str = "split") -> DataFrame:
    """First floor(n * fraction) rows of each series (double arithmetic) are
    ``train``, the rest ``test``; nothing is shuffled."""
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    cut = F.floor(n.cast("double") * F.lit(float(fraction)))
    return df.withColumn(
        name, F.when(F.row_number().over(w) <= cut, F.lit("train")).otherwise(F.lit("test"))
    )


def sample_exact(df, keys, rank_text: Column, n: int, order: str) -> DataFrame:
    """Exactly ``n`` rows per key (all when fewer): the smallest lower-case hex
    MD5 of ``rank_text``, returned in ``order``."""
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy(F.md5(rank_text), order)
    kept = df.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= n).drop("_rk")
    return kept.orderBy(*keys, order)

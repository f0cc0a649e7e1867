"""Temperature series from the hourly backfill: daily and monthly means per
city, their diagnostics (autocorrelation, unit root, decomposition), a model
family recommendation and seasonal ARIMA forecasts for every city at once.

The series are short (one value per city and day or month) however large the
raw feed is: the heavy part is the first deduplicate-and-average pass over the
readings, which Spark runs as two partial aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.scalars import epoch_to_utc_date, kelvin_to_celsius
from tidemark.operators import sarima
from tidemark.operators import timeseries as ts
from tidemark.operators.relational import first_per_key
from tidemark.plans.weather import history_readings
from tidemark.sources.store import TableStore, cut_lineage
from tidemark.sources.tables import load

KEY = "city_id"
DAILY_MEASURES = ["temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity"]
MONTHLY_MEASURES = ["temp", "feels_like", "temp_min", "temp_max"]
DEFAULT_ORDER = (1, 0, 1)
DEFAULT_SEASONAL = (0, 1, 1, 12)
REPORT_SEASONAL = (1, 1, 2, 12)
# Orders and seasonal orders (period 12) crossed by the forecast grid.
GRID_ORDERS = [(1, 0, 1), (1, 1, 1), (2, 0, 1), (2, 1, 1)]
GRID_SEASONAL = [(0, 1, 1, 12), (1, 1, 1, 12), (0, 1, 2, 12), (1, 1, 2, 12)]


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated backfill readings of known cities, Celsius rule applied.

    One reading per (city, dt): the first by window start, file path and
    position.  Temperatures above 100 are kelvin and lose 273.15.
    """
    cities = load(spark, root, "cities").select("city", "city_id")
    wanted = {"dt_epoch": "dt", **{f"main_{m}": f"main.{m}" for m in DAILY_MEASURES}}
    raw = history_readings(load(spark, root, "weather_history"), wanted)
    known = raw.join(cities, "city", "inner").select(
        "city_id", "dt_epoch", "window_start", "file_path", "pos",
        *[F.col(f"main_{m}").alias(m) for m in DAILY_MEASURES],
    )
    first = first_per_key(known, ["city_id", "dt_epoch"], ["window_start", "file_path", "pos"])
    return first.select(
        "city_id", "dt_epoch",
        *[kelvin_to_celsius(F.col(m)).alias(m) for m in ("temp", "feels_like", "temp_min", "temp_max")],
        "pressure", "humidity",
    )


def daily_means(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean readings per city; days without readings inside a city's span
    are NULL rows."""
    return ts.resample_daily(
        readings(spark, root), [KEY], epoch_to_utc_date("dt_epoch"), DAILY_MEASURES
    )


def monthly_means(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means of the raw readings per city, labelled by month end."""
    return ts.resample_monthly(
        readings(spark, root), [KEY], epoch_to_utc_date("dt_epoch"), MONTHLY_MEASURES
    )


def temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Each city's current daily temperature against what the backfill shows as
    normal for the calendar month, every reading of all years weighing the same."""
    cities = load(spark, root, "cities").select("city", "city_id")
    current = load(spark, root, "weather_snapshots").where("dt is not null").join(cities, "city").select(
        KEY, "dt", "landed_at", "file_path", kelvin_to_celsius(F.col("main.temp")).alias("temp")
    )
    first = first_per_key(current, [KEY, "dt"], ["landed_at", "file_path"])
    days = first.groupBy(KEY, epoch_to_utc_date("dt").alias("day")).agg(F.avg("temp").alias("temp"))
    normal = readings(spark, root).groupBy(KEY, F.month(epoch_to_utc_date("dt_epoch")).alias("month")).agg(
        F.avg("temp").alias("normal")
    )
    return days.withColumn("month", F.month("day")).join(normal, [KEY, "month"], "left").select(
        KEY, "day", "temp", "normal", (F.col("temp") - F.col("normal")).alias("anomaly")
    )


def filled_daily(spark: SparkSession, root: str) -> DataFrame:
    """(city_id, day, value): daily mean temperature, NULL days set to the city mean."""
    d = ts.fill_mean(daily_means(spark, root).select(KEY, "day", "temp"), [KEY], "temp", "value")
    return d.select(KEY, "day", "value")


def daily_difference(spark: SparkSession, root: str) -> DataFrame:
    """Today's mean temperature minus yesterday's, per city."""
    d = daily_means(spark, root).select(KEY, "day", "temp")
    return ts.difference(d, [KEY], "day", "temp", "diff")


def fill_mean(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean temperature with missing days filled by the city's mean."""
    d = daily_means(spark, root).select(KEY, "day", "temp")
    return ts.fill_mean(d, [KEY], "temp", "filled")


def undifference(spark: SparkSession, root: str) -> DataFrame:
    """Levels rebuilt from each city's first temperature and its daily changes."""
    d = daily_difference(spark, root)
    w = Window.partitionBy(KEY).orderBy("day")
    first = F.first("temp").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    change = F.when(F.row_number().over(w) == 1, F.lit(0.0)).otherwise(F.col("diff"))
    d = d.withColumn("_change", change).withColumn("_anchor", first)
    out = ts.undifference(d, [KEY], "day", "_change", F.col("_anchor"), "level")
    return out.select(KEY, "day", "level")


def centered_trend(spark: SparkSession, root: str, period: int = 60) -> DataFrame:
    """Centred moving average of the filled daily temperature."""
    return ts.centered_average(filled_daily(spark, root), [KEY], "day", "value", period).select(
        KEY, "day", "value", "trend"
    )


def seasonal_decompose(spark: SparkSession, root: str, period: int = 60) -> DataFrame:
    """Additive trend, seasonal and residual parts of the filled daily temperature."""
    return ts.seasonal_decompose(filled_daily(spark, root), [KEY], "day", "value", period)


def acf(spark: SparkSession, root: str, nlags: int = 60) -> DataFrame:
    """Autocorrelation of the filled daily temperature with Bartlett's band."""
    return ts.acf(filled_daily(spark, root), [KEY], "day", "value", nlags)


def pacf(spark: SparkSession, root: str, nlags: int = 60, adjusted: bool = False) -> DataFrame:
    """Partial autocorrelation of the filled daily temperature."""
    return ts.pacf(filled_daily(spark, root), [KEY], "day", "value", nlags, adjusted)


def adf_test(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    """Augmented Dickey-Fuller test of the filled daily temperature."""
    return ts.adf_test(filled_daily(spark, root), [KEY], "day", "value", alpha)


def model_recommendation(spark: SparkSession, root: str, period: int = 60, nlags: int = 60) -> DataFrame:
    """SARIMA, ARIMA, AR, MA, ARMA or NULL per city from its diagnostics."""
    series = cut_lineage(filled_daily(spark, root))
    out = ts.recommend_model(
        ts.seasonal_decompose(series, [KEY], "day", "value", period),
        ts.acf(series, [KEY], "day", "value", nlags),
        ts.pacf(series, [KEY], "day", "value", nlags, adjusted=True),
        ts.adf_test(series, [KEY], "day", "value"),
        [KEY],
    )
    return out


def sample_days(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Seeded exact sample of ``n`` days per city, in time order."""
    d = daily_means(spark, root).select(KEY, "day", "temp")
    text = F.concat_ws(":", F.lit(str(seed)), F.col(KEY).cast("string"), F.date_format("day", "yyyy-MM-dd"))
    return ts.sample_exact(d, [KEY], text, n, "day")


def split_ordered(spark: SparkSession, root: str, fraction: float = 0.7) -> DataFrame:
    """Chronological train/test split of each city's daily temperature."""
    d = daily_means(spark, root).select(KEY, "day", "temp")
    return ts.split_ordered(d, [KEY], "day", fraction)


# ----------------------------------------------------------------------------
# Monthly forecasting
# ----------------------------------------------------------------------------


def monthly_series(spark: SparkSession, root: str, fraction: float = 0.7) -> DataFrame:
    """(city_id, month_end, raw, value, idx, n, n_train): filled monthly temperature
    with its 1-based position and the training length floor(n * fraction)."""
    m = monthly_means(spark, root).select(KEY, "month_end", F.col("temp").alias("raw"))
    m = ts.fill_mean(m, [KEY], "raw", "value")
    w = Window.partitionBy(KEY).orderBy("month_end")
    n = F.count(F.lit(1)).over(Window.partitionBy(KEY))
    return m.select(
        KEY, "month_end", "raw", "value",
        F.row_number().over(w).alias("idx"),
        n.alias("n"),
        F.floor(n.cast("double") * F.lit(float(fraction))).cast("int").alias("n_train"),
    )


def sarima_fit(
    spark: SparkSession, root: str, order=DEFAULT_ORDER, seasonal=DEFAULT_SEASONAL
) -> DataFrame:
    """Coefficient table of each city's seasonal ARIMA over its training months."""
    s = monthly_series(spark, root)
    train = s.where(F.col("idx") <= F.col("n_train"))
    return sarima.fit_table(train, KEY, "month_end", "value", tuple(order), tuple(seasonal))


def _predictions(series: DataFrame, order, seasonal, horizon: int, test_only: bool) -> DataFrame:
    train = series.where(F.col("idx") <= F.col("n_train"))
    coefs = sarima.fit_table(train, KEY, "month_end", "value", tuple(order), tuple(seasonal))
    meta = series.groupBy(KEY).agg(
        F.max("n").alias("n"), F.max("n_train").alias("n_train"),
        F.max(F.when(F.col("idx") == F.col("n_train"), F.col("month_end"))).alias("_last"),
    )
    extra = 0 if test_only else horizon
    steps = meta.select(KEY, (F.col("n") - F.col("n_train") + F.lit(extra)).alias("steps"))
    pred = sarima.forecast_table(train, coefs, KEY, "month_end", "value", steps, tuple(order), tuple(seasonal))
    return pred.join(meta.select(KEY, "_last"), KEY).select(
        KEY, F.last_day(F.add_months("_last", F.col("step"))).alias("month_end"), "prediction"
    )


def sarima_forecast(
    spark: SparkSession, root: str, order=DEFAULT_ORDER, seasonal=DEFAULT_SEASONAL,
    horizon: int = 37,
) -> DataFrame:
    """Predictions over each city's test months and ``horizon`` months beyond,
    with the actual (filled) monthly value where the data has one."""
    series = cut_lineage(monthly_series(spark, root))
    pred = _predictions(series, order, seasonal, horizon, test_only=False)
    actual = series.select(KEY, "month_end", F.col("value").alias("actual"))
    return pred.join(actual, [KEY, "month_end"], "left").select(KEY, "month_end", "prediction", "actual")


def forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared forecast error per city where prediction and actual exist."""
    f = sarima_forecast(spark, root)
    both = F.col("prediction").isNotNull() & F.col("actual").isNotNull()
    return f.groupBy(KEY).agg(
        F.avg(F.when(both, F.pow(F.col("prediction") - F.col("actual"), 2))).alias("mse"),
        F.count(F.when(both, F.lit(1))).alias("n"),
    )


def align_series(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts beside the actual monthly means, months of either side kept."""
    pred = sarima_forecast(spark, root).select(KEY, "month_end", "prediction")
    actual = monthly_means(spark, root).select(KEY, "month_end", F.col("temp").alias("actual"))
    return pred.join(actual, [KEY, "month_end"], "full_outer").select(
        KEY, "month_end", "prediction", "actual"
    )


def grid_models():
    """The 16 (order, seasonal order) pairs, numbered from 1, seasonal fastest."""
    models, mid = [], 1
    for o in GRID_ORDERS:
        for s in GRID_SEASONAL:
            models.append((mid, o, s))
            mid += 1
    return models


def forecast_grid(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """All 16 models per city over the test months, with each model's MSE; the
    grid table is overwritten, no winner is picked."""
    store = store or TableStore.scratch(spark, "weather_forecast_grid")
    series = cut_lineage(monthly_series(spark, root))
    train = series.where(F.col("idx") <= F.col("n_train"))
    meta = series.groupBy(KEY).agg(
        (F.max("n") - F.max("n_train")).alias("steps"),
        F.max(F.when(F.col("idx") == F.col("n_train"), F.col("month_end"))).alias("_last"),
    )
    pred = sarima.fit_forecast_grid(
        train, KEY, "month_end", "value", meta.select(KEY, "steps"), grid_models()
    ).where(F.col("status") == "ok")
    rows = pred.join(meta.select(KEY, "_last"), KEY).select(
        KEY, "model_id", "order", "seasonal_order",
        F.last_day(F.add_months("_last", F.col("step"))).alias("month_end"), "prediction",
    )
    actual = series.select(KEY, "month_end", F.col("value").alias("actual"))
    rows = rows.join(actual, [KEY, "month_end"], "left")
    w = Window.partitionBy(KEY, "model_id")
    rows = rows.withColumn("mse", F.avg(F.pow(F.col("prediction") - F.col("actual"), 2)).over(w))
    out = rows.select(
        KEY, "model_id", "order", "seasonal_order", "month_end", "prediction", "actual", "mse"
    )
    return store.overwrite("forecast_grid", out)


def forecast_report(
    spark: SparkSession, root: str, store: TableStore | None = None,
    order=DEFAULT_ORDER, seasonal=REPORT_SEASONAL, fraction: float = 0.7,
) -> DataFrame:
    """Predicted against actual monthly changes over the test months, and the
    predicted level rebuilt from the last training level.  Overwrites the
    report table with float columns."""
    store = store or TableStore.scratch(spark, "weather_forecast_report")
    m = monthly_series(spark, root, fraction).select(KEY, "month_end", "value")
    m = ts.difference(m, [KEY], "month_end", "value", "change").where(F.col("change").isNotNull())
    w = Window.partitionBy(KEY).orderBy("month_end")
    n = F.count(F.lit(1)).over(Window.partitionBy(KEY))
    ch = m.select(
        KEY, "month_end", "value", "change",
        F.row_number().over(w).alias("idx"),
        F.floor(n.cast("double") * F.lit(float(fraction))).cast("int").alias("n_train"),
        n.alias("n"),
    )
    ch = cut_lineage(ch)
    train = ch.where(F.col("idx") <= F.col("n_train"))
    coefs = sarima.fit_table(train, KEY, "month_end", "change", tuple(order), tuple(seasonal))
    meta = ch.groupBy(KEY).agg(
        (F.max("n") - F.max("n_train")).alias("steps"),
        F.max(F.when(F.col("idx") == F.col("n_train"), F.col("value"))).alias("_anchor"),
    )
    pred = sarima.forecast_table(
        train, coefs, KEY, "month_end", "change", meta.select(KEY, "steps"), tuple(order), tuple(seasonal)
    )
    test = ch.where(F.col("idx") > F.col("n_train")).withColumn(
        "step", (F.col("idx") - F.col("n_train")).cast("int")
    )
    rows = test.join(pred, [KEY, "step"], "left").join(meta.select(KEY, "_anchor"), KEY)
    rows = ts.undifference(rows, [KEY], "month_end", "prediction", F.col("_anchor"), "undiff")
    out = rows.select(
        KEY,
        F.col("month_end").alias("dt"),
        F.col("prediction").cast("float").alias("prediction"),
        F.col("change").cast("float").alias("temp_diff"),
        F.col("undiff").cast("float").alias("undiff_prediction"),
    )
    return store.overwrite("forecast_report", out)


def forecast_backtest(
    spark: SparkSession, root: str, folds: int = 5, order=DEFAULT_ORDER, seasonal=DEFAULT_SEASONAL
) -> DataFrame:
    """Errors of the seasonal ARIMA model over ``folds`` successive test blocks per
    city, each forecast from the months before it, beside those of a forecast that
    repeats the latest known value of the same calendar month.

    The last ``folds`` blocks of floor(months / (folds + 1)) months are tested.
    Training months without a value take the mean of the others.
    """
    by_city, block = Window.partitionBy(KEY), Window.partitionBy(KEY, "fold")
    months = cut_lineage(monthly_means(spark, root).select(
        KEY, "month_end", F.col("temp").alias("actual"),
        F.row_number().over(by_city.orderBy("month_end")).alias("idx"),
        F.floor(F.count(F.lit(1)).over(by_city) / (folds + 1)).cast("int").alias("steps"),
        F.count(F.lit(1)).over(by_city).alias("n"),
    ).where("steps > 0"))
    # each city's months once per fold: those before the block train, later ones are unknown
    split = months.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds)))).withColumn(
        "step", (F.col("idx") - F.col("n") + (folds + 1 - F.col("fold")) * F.col("steps")).cast("int")
    ).where("step <= steps").withColumn("series", F.concat_ws(":", KEY, "fold"))
    known = F.when(F.col("step") <= 0, F.col("actual"))
    split = split.withColumn("value", F.coalesce(known, F.avg(known).over(block)))
    train = split.where("step <= 0 and value is not null")
    model = train.select("series", "steps").distinct()
    predicted = sarima.fit_forecast_grid(
        train, "series", "month_end", "value", model,
        model.select(
            "series", F.lit(1).alias("model_id"), F.array(*map(F.lit, order)).alias("ord"),
            F.array(*map(F.lit, seasonal)).alias("sord"),
        ),
    ).select("series", "step", "prediction", "status")
    status = predicted.groupBy("series").agg(F.first("status").alias("status"))
    naive = train.groupBy("series", F.month("month_end").alias("month")).agg(F.max_by("value", "month_end").alias("naive"))
    test = (
        split.where("step > 0").withColumn("month", F.month("month_end"))
        .join(predicted.drop("status"), ["series", "step"], "left").join(naive, ["series", "month"], "left")
    )
    tested = F.col("actual").isNotNull()
    errors = test.groupBy("series", KEY, "fold").agg(
        F.min("month_end").alias("test_start"),
        F.count("actual").cast("int").alias("n_test"),
        F.avg(F.abs(F.col("prediction") - F.col("actual"))).alias("mae"),
        F.when(
            F.count(F.when(tested & F.col("naive").isNull(), 1)) == 0, F.avg(F.abs(F.col("naive") - F.col("actual")))
        ).alias("naive_mae"),
    )
    return errors.join(status, "series", "left").select(
        KEY, "fold", "test_start", "n_test", "mae", "naive_mae", F.coalesce("status", F.lit("too_short")).alias("status")
    )


# Orders used for each recommended model family by the forecast job.
FAMILY_ORDERS = {
    "SARIMA": ((1, 0, 1), (0, 1, 1, 12)),
    "ARIMA": ((1, 1, 1), (0, 0, 0, 12)),
    "AR": ((1, 0, 0), (0, 0, 0, 12)),
    "MA": ((0, 0, 1), (0, 0, 0, 12)),
    "ARMA": ((1, 0, 1), (0, 0, 0, 12)),
}


def forecast_job(spark: SparkSession, root: str, store: TableStore | None = None, horizon: int = 37) -> DataFrame:
    """The whole forecast run for every city.

    Resamples the backfill, diagnoses each city's daily series, maps the
    recommended family to model orders (seasonal ARIMA when no family fits),
    fits on the first 70% of the monthly series, forecasts the test months and
    ``horizon`` months beyond, and stores predictions, actuals and the test MSE.
    """
    store = store or TableStore.scratch(spark, "weather_forecast_job")
    rec = store.overwrite("model_recommendation", model_recommendation(spark, root))
    series = cut_lineage(monthly_series(spark, root))
    mapping = spark.createDataFrame(
        [(fam, list(o), list(s)) for fam, (o, s) in FAMILY_ORDERS.items()],
        "model string, ord array<int>, sord array<int>",
    )
    default_o, default_s = FAMILY_ORDERS["SARIMA"]
    per_city = rec.join(F.broadcast(mapping), "model", "left").select(
        KEY,
        F.coalesce("model", F.lit("SARIMA")).alias("family"),
        F.lit(1).alias("model_id"),
        F.coalesce("ord", F.array(*[F.lit(v) for v in default_o])).alias("ord"),
        F.coalesce("sord", F.array(*[F.lit(v) for v in default_s])).alias("sord"),
    )
    meta = series.groupBy(KEY).agg(
        (F.max("n") - F.max("n_train") + F.lit(horizon)).alias("steps"),
        F.max(F.when(F.col("idx") == F.col("n_train"), F.col("month_end"))).alias("_last"),
    )
    train = series.where(F.col("idx") <= F.col("n_train"))
    # models without differencing have no constant: they see deviations from the mean
    undifferenced = F.col("ord")[1] + F.col("sord")[1] == 0
    levels = train.groupBy(KEY).agg(F.avg("value").alias("mean")).join(per_city, KEY).select(
        KEY, F.when(undifferenced, F.col("mean")).otherwise(0.0).alias("level")
    )
    deviations = train.join(levels, KEY).withColumn("value", F.col("value") - F.col("level")).drop("level")
    pred = sarima.fit_forecast_grid(
        deviations, KEY, "month_end", "value", meta.select(KEY, "steps"),
        per_city.select(KEY, "model_id", "ord", "sord"),
    )
    rows = pred.join(meta.select(KEY, "_last"), KEY).join(per_city.select(KEY, "family"), KEY).join(levels, KEY).select(
        KEY, "family", "order", "seasonal_order", "status",
        F.when(F.col("step").isNotNull(), F.last_day(F.add_months("_last", F.col("step")))).alias("month_end"),
        (F.col("prediction") + F.col("level")).alias("prediction"),
    )
    actual = series.select(KEY, "month_end", F.col("value").alias("actual"))
    rows = rows.join(actual, [KEY, "month_end"], "left")
    err = F.pow(F.col("prediction") - F.col("actual"), 2)
    rows = rows.withColumn("mse", F.avg(err).over(Window.partitionBy(KEY)))
    out = rows.select(KEY, "family", "order", "seasonal_order", "month_end", "prediction", "actual", "mse", "status")
    return store.overwrite("forecast_predictions", out)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, input tables registered as views by name)
# ----------------------------------------------------------------------------

# Deduplicated, Celsius-normalised readings of known cities, then daily means
# over each city's full span of days.
DAILY_MEANS_SQL = """
WITH r AS (
  SELECT city, file_path, strptime(substr(folder, 1, 8), '%Y%m%d') AS ws,
         unnest(list) AS rd, generate_subscripts(list, 1) AS pos
  FROM weather_history),
k AS (SELECT c.city_id, r.* FROM r JOIN cities c ON r.city = c.city),
d AS (SELECT city_id, rd.dt AS dt, rd.main AS m,
             row_number() OVER (PARTITION BY city_id, rd.dt ORDER BY ws, file_path, pos) AS rn FROM k),
x AS (SELECT city_id, DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER) AS day,
             CASE WHEN m.temp > 100 THEN m.temp - 273.15 ELSE m.temp END AS temp,
             CASE WHEN m.feels_like > 100 THEN m.feels_like - 273.15 ELSE m.feels_like END AS feels_like,
             CASE WHEN m.temp_min > 100 THEN m.temp_min - 273.15 ELSE m.temp_min END AS temp_min,
             CASE WHEN m.temp_max > 100 THEN m.temp_max - 273.15 ELSE m.temp_max END AS temp_max,
             m.pressure AS pressure, m.humidity AS humidity
      FROM d WHERE rn = 1),
a AS (SELECT city_id, day, avg(temp) AS temp, avg(feels_like) AS feels_like, avg(temp_min) AS temp_min,
             avg(temp_max) AS temp_max, avg(pressure) AS pressure, avg(humidity) AS humidity
      FROM x GROUP BY city_id, day),
s AS (SELECT city_id, min(day) AS lo, max(day) AS hi FROM a GROUP BY city_id),
g AS (SELECT city_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT g.city_id, g.day, a.temp, a.feels_like, a.temp_min, a.temp_max, a.pressure, a.humidity
FROM g LEFT JOIN a ON g.city_id = a.city_id AND g.day = a.day
"""

FILL_MEAN_SQL = f"""
WITH dm AS ({DAILY_MEANS_SQL})
SELECT city_id, day, temp, coalesce(temp, avg(temp) OVER (PARTITION BY city_id)) AS filled FROM dm
"""

DAILY_DIFFERENCE_SQL = f"""
WITH dm AS ({DAILY_MEANS_SQL})
SELECT city_id, day, temp, temp - lag(temp) OVER (PARTITION BY city_id ORDER BY day) AS diff FROM dm
"""

SPLIT_ORDERED_SQL = f"""
WITH dm AS ({DAILY_MEANS_SQL}),
r AS (SELECT city_id, day, temp, row_number() OVER (PARTITION BY city_id ORDER BY day) AS rn,
             count(*) OVER (PARTITION BY city_id) AS n FROM dm)
SELECT city_id, day, temp,
       CASE WHEN rn <= floor(n * CAST(0.7 AS DOUBLE)) THEN 'train' ELSE 'test' END AS split FROM r
"""

SAMPLE_DAYS_SQL = f"""
WITH dm AS ({DAILY_MEANS_SQL}),
r AS (SELECT city_id, day, temp,
             row_number() OVER (PARTITION BY city_id
                                ORDER BY md5('42:' || city_id || ':' || strftime(day, '%Y-%m-%d')), day) AS rk
      FROM dm)
SELECT city_id, day, temp FROM r WHERE rk <= 1000 ORDER BY city_id, day
"""

MONTHLY_MEANS_SQL = """
WITH r AS (
  SELECT city, file_path, strptime(substr(folder, 1, 8), '%Y%m%d') AS ws,
         unnest(list) AS rd, generate_subscripts(list, 1) AS pos
  FROM weather_history),
k AS (SELECT c.city_id, r.* FROM r JOIN cities c ON r.city = c.city),
d AS (SELECT city_id, rd.dt AS dt, rd.main AS m,
             row_number() OVER (PARTITION BY city_id, rd.dt ORDER BY ws, file_path, pos) AS rn FROM k),
x AS (SELECT city_id,
             last_day(DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER)) AS month_end,
             CASE WHEN m.temp > 100 THEN m.temp - 273.15 ELSE m.temp END AS temp,
             CASE WHEN m.feels_like > 100 THEN m.feels_like - 273.15 ELSE m.feels_like END AS feels_like,
             CASE WHEN m.temp_min > 100 THEN m.temp_min - 273.15 ELSE m.temp_min END AS temp_min,
             CASE WHEN m.temp_max > 100 THEN m.temp_max - 273.15 ELSE m.temp_max END AS temp_max
      FROM d WHERE rn = 1),
a AS (SELECT city_id, month_end, avg(temp) AS temp, avg(feels_like) AS feels_like,
             avg(temp_min) AS temp_min, avg(temp_max) AS temp_max FROM x GROUP BY city_id, month_end),
s AS (SELECT city_id, min(month_end) AS lo, max(month_end) AS hi FROM a GROUP BY city_id),
g AS (SELECT city_id, last_day(CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi),
             INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM s)
SELECT g.city_id, g.month_end, a.temp, a.feels_like, a.temp_min, a.temp_max
FROM g LEFT JOIN a ON g.city_id = a.city_id AND g.month_end = a.month_end
"""

UNDIFFERENCE_SQL = f"""
WITH dm AS ({DAILY_MEANS_SQL}),
d AS (SELECT city_id, day, temp,
             temp - lag(temp) OVER (PARTITION BY city_id ORDER BY day) AS diff,
             row_number() OVER (PARTITION BY city_id ORDER BY day) AS rn,
             first_value(temp) OVER (PARTITION BY city_id ORDER BY day) AS anchor FROM dm),
c AS (SELECT *, CASE WHEN rn = 1 THEN 0.0 ELSE diff END AS ch FROM d),
w AS (SELECT city_id, day, anchor,
             sum(coalesce(ch, 0.0)) OVER (PARTITION BY city_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS run,
             sum(CASE WHEN ch IS NULL THEN 1 ELSE 0 END)
               OVER (PARTITION BY city_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS nulls FROM c)
SELECT city_id, day, CASE WHEN nulls = 0 THEN anchor + run END AS level FROM w
"""

CENTERED_TREND_SQL = f"""
WITH dm AS ({DAILY_MEANS_SQL}),
f AS (SELECT city_id, day, coalesce(temp, avg(temp) OVER (PARTITION BY city_id)) AS value FROM dm),
w AS (SELECT city_id, day, value,
             row_number() OVER (PARTITION BY city_id ORDER BY day) AS rn,
             count(*) OVER (PARTITION BY city_id) AS n,
             sum(value) OVER (PARTITION BY city_id ORDER BY day ROWS BETWEEN 30 PRECEDING AND 30 FOLLOWING) AS s,
             lag(value, 30) OVER (PARTITION BY city_id ORDER BY day) AS lo,
             lead(value, 30) OVER (PARTITION BY city_id ORDER BY day) AS hi FROM f)
SELECT city_id, day, value,
       CASE WHEN rn > 30 AND rn <= n - 30 THEN (s - 0.5 * (lo + hi)) / 60.0 END AS trend
FROM w
"""

ACF_SQL = f"""
WITH dm AS ({DAILY_MEANS_SQL}),
f AS (SELECT city_id, day, coalesce(temp, avg(temp) OVER (PARTITION BY city_id)) AS v FROM dm),
z AS (SELECT city_id, row_number() OVER (PARTITION BY city_id ORDER BY day) AS t,
             v - avg(v) OVER (PARTITION BY city_id) AS z FROM f),
st AS (SELECT city_id, count(*) AS n, max(v) = min(v) AS constant FROM f GROUP BY city_id),
p AS (SELECT a.city_id, k.lag, sum(a.z * b.z) AS s
      FROM z a CROSS JOIN range(0, 61) k(lag) JOIN z b ON b.city_id = a.city_id AND b.t = a.t - k.lag
      GROUP BY a.city_id, k.lag),
r AS (SELECT p.city_id, CAST(p.lag AS INTEGER) AS lag, p.s / p0.s AS acf, st.n
      FROM p JOIN p p0 ON p0.city_id = p.city_id AND p0.lag = 0 JOIN st ON st.city_id = p.city_id
      WHERE st.n > 60 AND NOT st.constant),
b AS (SELECT city_id, lag, acf,
             CASE WHEN lag = 0 THEN 0.0 ELSE 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf ELSE 0 END)
               OVER (PARTITION BY city_id ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n)
             END AS band
      FROM r)
SELECT city_id, lag, acf, band, 'ok' AS status FROM b
UNION ALL
SELECT city_id, NULL, NULL, NULL, CASE WHEN n <= 60 THEN 'too_short' ELSE 'constant' END
FROM st WHERE n <= 60 OR constant
"""

TEMPERATURE_ANOMALIES_SQL = """
WITH c AS (SELECT k.city_id, s.dt, s.main.temp AS t,
                  row_number() OVER (PARTITION BY k.city_id, s.dt ORDER BY s.landed_at, s.file_path) AS rn
           FROM weather_snapshots s JOIN cities k ON s.city = k.city WHERE s.dt IS NOT NULL),
d AS (SELECT city_id, DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER) AS day,
             avg(CASE WHEN t > 100 THEN t - 273.15 ELSE t END) AS temp
      FROM c WHERE rn = 1 GROUP BY 1, 2),
r AS (SELECT city, file_path, substr(folder, 1, 8) AS ws, unnest(list) AS rd, generate_subscripts(list, 1) AS pos
      FROM weather_history),
h AS (SELECT k.city_id, rd.dt AS dt, rd.main.temp AS t,
             row_number() OVER (PARTITION BY k.city_id, rd.dt ORDER BY ws, file_path, pos) AS rn
      FROM r JOIN cities k ON r.city = k.city),
n AS (SELECT city_id, month(DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER)) AS m,
             avg(CASE WHEN t > 100 THEN t - 273.15 ELSE t END) AS normal
      FROM h WHERE rn = 1 GROUP BY 1, 2)
SELECT d.city_id, d.day, d.temp, n.normal, d.temp - n.normal AS anomaly
FROM d LEFT JOIN n ON d.city_id = n.city_id AND month(d.day) = n.m
"""

"""What the weather feeds say about themselves and the season: how well the two
feeds agree, and which days belong to heat waves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scalars import epoch_to_utc_date, kelvin_to_celsius
from tidemark.operators.temporal import nearest_in_time, run_starts
from tidemark.plans.forecast import KEY, readings
from tidemark.plans.weather import snapshot_files
from tidemark.sources.tables import load

DAYS_IN_YEAR = 365


def feed_agreement(spark: SparkSession, root: str, reach: int = 1800) -> DataFrame:
    """Current readings against the backfill reading nearest in time, per city and month.

    ``reach`` is the greatest distance in seconds.  Bias is the mean of current minus
    backfill, mae the mean of its absolute value; months without any partner stay.
    """
    cities = load(spark, root, "cities").select("city", KEY)
    current = snapshot_files(load(spark, root, "weather_snapshots")).join(cities, "city").select(
        KEY, "dt", kelvin_to_celsius(F.col("main.temp")).alias("temp"), F.col("main.pressure").alias("pressure")
    )
    backfill = readings(spark, root).select(KEY, F.col("dt_epoch").alias("dt"), "temp", "pressure")
    # the backfill goes back years before the current feed: leave those out before they are shuffled
    times = load(spark, root, "weather_snapshots")
    first, last = times.select(F.min("dt")).scalar(), times.select(F.max("dt")).scalar()
    backfill = backfill.where((F.col("dt") + reach >= first) & (F.col("dt") - reach <= last))
    pairs = nearest_in_time(current, backfill, [KEY], "dt", reach)
    measures = []
    for m in ("temp", "pressure"):
        gap = F.col(m) - F.col(f"nearest.{m}")
        measures += [F.avg(gap).alias(f"{m}_bias"), F.avg(F.abs(gap)).alias(f"{m}_mae")]
    return pairs.groupBy(KEY, F.last_day(epoch_to_utc_date("dt")).alias("month_end")).agg(
        F.count(F.lit(1)).alias("readings"), F.count("nearest").alias("matched"), *measures
    )


def day_number(day: Column) -> Column:
    """Place of a date in the year, 1 to 365 in every year: 29 February counts as the 28th."""
    leap = F.dayofyear(F.last_day(F.make_date(F.year(day), F.lit(12), F.lit(1)))) > DAYS_IN_YEAR
    return F.dayofyear(day) - (leap & (F.dayofyear(day) >= 60)).cast("int")


def heat_waves(
    spark: SparkSession, root: str, min_days: int = 3, quantile: float = 0.9, around: int = 7
) -> DataFrame:
    """Each city's days with their greatest temperature, what is hot for the time of
    year, and the first day of the heat wave they belong to.

    A day is hot above the ``quantile`` of the city's days of all years at most
    ``around`` days away in the calendar; a heat wave is ``min_days`` hot days running.
    """
    days = readings(spark, root).where("temp_max is not null").groupBy(
        KEY, epoch_to_utc_date("dt_epoch").alias("day")
    ).agg(F.round(F.max("temp_max"), 2).alias("temp_max")).withColumn("number", day_number(F.col("day")))
    # every day counts for the calendar days around it
    shifts = F.sequence(F.lit(-around), F.lit(around))
    served = F.transform(shifts, lambda s: F.pmod(F.col("number") - 1 + s, F.lit(DAYS_IN_YEAR)) + 1)
    thresholds = days.select(KEY, F.explode(served).alias("number"), "temp_max").groupBy(KEY, "number").agg(
        F.percentile("temp_max", F.lit(quantile)).alias("threshold")
    )
    marked = days.join(thresholds, [KEY, "number"]).withColumn("hot", F.col("temp_max") > F.col("threshold"))
    return run_starts(marked, [KEY], "day", "hot", min_days, "wave_start").select(
        KEY, "day", "temp_max", "threshold", "wave_start"
    )


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, input tables registered as views by name)
# ----------------------------------------------------------------------------

_READINGS_SQL = """
SELECT city_id, rd.dt AS dt, rd.main AS m FROM (
  SELECT c.city_id, r.rd, row_number() OVER (PARTITION BY c.city_id, r.rd.dt ORDER BY ws, file_path, pos) AS rn
  FROM (SELECT city, file_path, substr(folder, 1, 8) AS ws, unnest(list) AS rd, generate_subscripts(list, 1) AS pos
        FROM weather_history) r JOIN cities c ON r.city = c.city)
WHERE rn = 1
"""

FEED_AGREEMENT_SQL = f"""
WITH h AS (SELECT city_id, dt, CASE WHEN m.temp > 100 THEN m.temp - 273.15 ELSE m.temp END AS temp,
                  m.pressure AS pressure FROM ({_READINGS_SQL})),
s AS (SELECT DISTINCT ON (file_path) * FROM weather_snapshots),
c AS (SELECT k.city_id, s.file_path, s.dt, s.main.pressure AS pressure,
             CASE WHEN s.main.temp > 100 THEN s.main.temp - 273.15 ELSE s.main.temp END AS temp
      FROM s JOIN cities k ON s.city = k.city),
p AS (SELECT c.*, h.dt AS other, c.temp - h.temp AS t, c.pressure - h.pressure AS q,
             row_number() OVER (PARTITION BY c.file_path ORDER BY abs(c.dt - h.dt), h.dt) AS rn
      FROM c LEFT JOIN h ON c.city_id = h.city_id AND h.dt BETWEEN c.dt - 1800 AND c.dt + 1800)
SELECT city_id, last_day(DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER)) AS month_end, count(*) AS readings,
       count(other) AS matched, avg(t), avg(abs(t)), avg(q), avg(abs(q))
FROM p WHERE rn = 1 GROUP BY 1, 2
"""

HEAT_WAVES_SQL = f"""
WITH d AS (SELECT city_id, DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER) AS day,
                  max(round(CASE WHEN m.temp_max > 100 THEN m.temp_max - 273.15 ELSE m.temp_max END, 2)) AS temp_max
           FROM ({_READINGS_SQL}) WHERE m.temp_max IS NOT NULL GROUP BY 1, 2),
n AS (SELECT *, dayofyear(CAST('2025-' || CASE WHEN strftime(day, '%m-%d') = '02-29' THEN '02-28'
                          ELSE strftime(day, '%m-%d') END AS DATE)) AS number FROM d),
t AS (SELECT a.city_id, a.day, a.temp_max, quantile_cont(b.temp_max, 0.9) AS threshold
      FROM n a JOIN n b ON a.city_id = b.city_id
       AND least(abs(a.number - b.number), 365 - abs(a.number - b.number)) <= 7
      GROUP BY 1, 2, 3),
r AS (SELECT city_id, day, day - CAST(row_number() OVER (PARTITION BY city_id ORDER BY day) AS INTEGER) AS run
      FROM t WHERE temp_max > threshold),
w AS (SELECT city_id, run, min(day) AS wave_start FROM r GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT t.city_id, t.day, t.temp_max, t.threshold, w.wave_start
FROM t LEFT JOIN r USING (city_id, day) LEFT JOIN w ON r.city_id = w.city_id AND r.run = w.run
"""

"""Weather feeds: current snapshots and weekly hourly backfills into a star schema.

Inputs are the landed payload tables ``weather_snapshots`` (one row per current
weather JSON file) and ``weather_history`` (one row per weekly backfill file),
plus the ``cities`` lookup (folder name -> surrogate id and coordinates).

The silver layer flattens both feeds to one row per reading and condition, adds
the city id (-1 for names not in the lookup, matched exactly) and casts the
measures.  The gold layer holds a city and a condition dimension, three facts
keyed by (city_id, dt) loaded insert-only, a wide observation table that both
feeds append to, and a fact with surrogate city and date keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.scalars import (
    date_key,
    epoch_to_iso,
    epoch_to_timestamp,
    epoch_to_utc_date,
    kelvin_to_celsius,
    timestamp_to_epoch,
)
from tidemark.operators.nested import conform_schema, explode_aligned, flatten, unnest_records
from tidemark.operators.relational import (
    date_dimension,
    enrich_attributes,
    first_per_key,
    lookup_key,
    profile_columns,
    value_counts,
)
from tidemark.sources.json_tree import scan_json_tree
from tidemark.sources.schemas import HISTORY, SNAPSHOT_DOCUMENT, SNAPSHOTS
from tidemark.sources.store import TableStore, cut_lineage
from tidemark.sources.tables import load

FACT_KEYS = ["city_id", "dt"]
# UTC month (yyyyMM) by which the fact tables are laid out.
MONTH = "month"
CONDITION_KEYS = ["weather_id", "weather_main", "weather_description"]
TEMPERATURES = ["main_temp", "main_feels_like", "main_temp_min", "main_temp_max"]

# Flat columns of the current feed, in order, with their loaded types.
CURRENT_COLUMNS = [
    ("city", "string"), ("city_id", "bigint"), ("dt", "timestamp"),
    ("coord_lon", "float"), ("coord_lat", "float"),
    ("weather_id", "bigint"), ("weather_main", "string"),
    ("weather_description", "string"), ("weather_icon", "string"),
    ("main_temp", "float"), ("main_feels_like", "float"),
    ("main_temp_min", "float"), ("main_temp_max", "float"),
    ("main_pressure", "int"), ("main_humidity", "int"), ("visibility", "int"),
    ("wind_speed", "float"), ("wind_deg", "int"), ("wind_gust", "float"),
    ("clouds_all", "int"), ("rain_1h", "double"),
    ("sys_sunrise", "timestamp"), ("sys_sunset", "timestamp"),
    ("timezone", "int"), ("id", "int"), ("cod", "int"),
]

# Columns of loaded current-weather documents: those above that every document has once.
DOCUMENT_COLUMNS = [
    ("city", "string"), ("batch", "string"), ("malformed", "boolean"),
    *[(c, t) for c, t in CURRENT_COLUMNS if c not in ("city", "city_id") and not c.startswith("weather_")],
    ("conditions", "int"),
]

# Flat columns of the backfill feed, in order, with their loaded types.
HISTORY_COLUMNS = [
    ("city", "string"), ("city_id", "bigint"), ("dt", "timestamp"),
    ("coord_lat", "float"), ("coord_lon", "float"),
    ("weather_id", "bigint"), ("weather_main", "string"),
    ("weather_description", "string"), ("weather_icon", "string"),
    ("main_temp", "float"), ("main_feels_like", "float"),
    ("main_temp_min", "float"), ("main_temp_max", "float"),
    ("main_pressure", "int"), ("main_humidity", "int"),
    ("wind_speed", "float"), ("wind_deg", "int"), ("clouds_all", "int"),
]

FACT_COLUMNS = {
    "fact_temp": ["city_id", "weather_id", "dt", *TEMPERATURES],
    "fact_wind": ["city_id", "weather_id", "dt", "wind_speed", "wind_deg", "wind_gust"],
    "fact_metrics": ["city_id", "weather_id", "dt", "main_pressure", "main_humidity", "clouds_all"],
}

# Nested paths of one hourly backfill reading, by flat name.
READING_FIELDS = {
    "dt_epoch": "dt",
    "main_temp": "main.temp", "main_feels_like": "main.feels_like",
    "main_temp_min": "main.temp_min", "main_temp_max": "main.temp_max",
    "main_pressure": "main.pressure", "main_humidity": "main.humidity",
    "wind_speed": "wind.speed", "wind_deg": "wind.deg", "clouds_all": "clouds.all",
    "weather_ids": "weather.id", "weather_mains": "weather.main",
    "weather_descriptions": "weather.description", "weather_icons": "weather.icon",
}
ALIGNED_CONDITIONS = {
    "weather_id": "weather_ids", "weather_main": "weather_mains",
    "weather_description": "weather_descriptions", "weather_icon": "weather_icons",
}

CALENDAR_START = "2024-07-24"
CALENDAR_END = "2030-12-31"


def _cast(cols, types) -> list:
    return [F.col(c).cast(t).alias(c) if t else F.col(c) for c, t in zip(cols, types)]


# ----------------------------------------------------------------------------
# Current feed
# ----------------------------------------------------------------------------


def snapshot_files(snapshots: DataFrame) -> DataFrame:
    """One row per landed file: a file that landed twice holds identical rows."""
    return snapshots.dropDuplicates(["file_path"])


def latest_batches(snapshots: DataFrame) -> DataFrame:
    """Files of the numerically greatest batch folder of each city folder.

    City folders are compared exactly, so ``KESTRELFORD`` is a folder of its own.
    The per-folder maximum is a tiny aggregate joined back to the files.
    """
    newest = snapshots.groupBy("city").agg(
        F.max(F.col("batch").try_cast("bigint")).alias("_newest")
    )
    picked = snapshots.join(
        newest,
        (snapshots["city"] == newest["city"])
        & (snapshots["batch"].try_cast("bigint") == newest["_newest"]),
        "left_semi",
    )
    return snapshot_files(picked)


def current_rows(files: DataFrame, cities: DataFrame) -> DataFrame:
    """Flat, typed rows of the current feed: one per file and condition.

    A file with no condition gives one row with NULL condition fields.  Adds the
    lookup id and keeps ``landed_at``, ``file_path`` and ``cond`` (1-based
    condition position) for load ordering.
    """
    exploded = files.select(
        "*", F.posexplode_outer("weather").alias("_cpos", "_w")
    )
    flat = exploded.select(
        "city", "file_path", "landed_at",
        F.when(F.col("_w").isNotNull(), (F.col("_cpos") + 1).try_cast("int")).alias("cond"),
        epoch_to_timestamp("dt").alias("dt"),
        F.col("coord.lon").cast("float").alias("coord_lon"),
        F.col("coord.lat").cast("float").alias("coord_lat"),
        F.col("_w.id").try_cast("bigint").alias("weather_id"),
        F.col("_w.main").alias("weather_main"),
        F.col("_w.description").alias("weather_description"),
        F.col("_w.icon").alias("weather_icon"),
        *[F.col(f"main.{c[5:]}").cast("float").alias(c) for c in TEMPERATURES],
        F.col("main.pressure").try_cast("int").alias("main_pressure"),
        F.col("main.humidity").try_cast("int").alias("main_humidity"),
        F.col("visibility").try_cast("int").alias("visibility"),
        F.col("wind.speed").cast("float").alias("wind_speed"),
        F.col("wind.deg").try_cast("int").alias("wind_deg"),
        F.col("wind.gust").cast("float").alias("wind_gust"),
        F.col("clouds.all").try_cast("int").alias("clouds_all"),
        F.col("rain.`1h`").cast("double").alias("rain_1h"),
        epoch_to_timestamp("sys.sunrise").alias("sys_sunrise"),
        epoch_to_timestamp("sys.sunset").alias("sys_sunset"),
        F.col("timezone").try_cast("int").alias("timezone"),
        F.col("id").try_cast("int").alias("id"),
        F.col("cod").try_cast("int").alias("cod"),
    )
    with_id = lookup_key(flat, cities, "city", "city_id")
    return with_id.select(*[c for c, _ in CURRENT_COLUMNS], "file_path", "landed_at", "cond")


def current_load_order(rows: DataFrame) -> list:
    """Files in landing order, ties by path, conditions in array order."""
    return [F.col("landed_at"), F.col("file_path"), F.coalesce(F.col("cond"), F.lit(0))]


# ----------------------------------------------------------------------------
# Backfill feed
# ----------------------------------------------------------------------------


def window_start(folder_col: str = "folder"):
    """Window start date from a backfill folder like ``20200106_Week 1``."""
    return F.try_to_date(F.substring(F.col(folder_col), 1, 8), "yyyyMMdd")


def history_readings(history: DataFrame, fields: dict | None = None) -> DataFrame:
    """One row per hourly reading (condition arrays still nested); an empty file
    gives nothing.  Keeps the raw measure types and a 1-based ``pos``.
    ``fields`` narrows the nested fields pulled out (all by default)."""
    base = history.select(
        "file_path", "city", "folder", F.col("city_id").alias("payload_city_id"), "list"
    ).withColumn("window_start", window_start())
    return unnest_records(
        base, "list", READING_FIELDS if fields is None else fields,
        keep=["file_path", "city", "folder", "window_start", "payload_city_id"], pos="pos",
    )


def history_conditions(readings: DataFrame) -> DataFrame:
    """One row per reading and condition, the condition fields kept aligned; a
    reading without conditions gives one row with them NULL and ``cond`` NULL."""
    return explode_aligned(readings, ALIGNED_CONDITIONS, pos="cond")


def history_rows(history: DataFrame, cities: DataFrame) -> DataFrame:
    """Flat, typed backfill rows: one per reading and condition, duplicates kept,
    with city id and coordinates from the lookup (-1 for unknown folders)."""
    rows = history_conditions(history_readings(history))
    enriched = enrich_attributes(
        rows, cities, "city", {"city_id": -1, "lat": -1.0, "lon": -1.0}
    )
    return enriched.select(
        "city", "city_id",
        epoch_to_timestamp("dt_epoch").alias("dt"),
        F.col("lat").cast("float").alias("coord_lat"),
        F.col("lon").cast("float").alias("coord_lon"),
        F.col("weather_id").try_cast("bigint"), "weather_main", "weather_description", "weather_icon",
        *[F.col(c).cast("float").alias(c) for c in TEMPERATURES],
        F.col("main_pressure").try_cast("int"), F.col("main_humidity").try_cast("int"),
        F.col("wind_speed").cast("float"), F.col("wind_deg").try_cast("int"),
        F.col("clouds_all").try_cast("int"),
        "window_start", "file_path", "pos", "cond",
    )


def history_load_order() -> list:
    return [F.col("window_start"), F.col("file_path"), F.col("pos"),
            F.coalesce(F.col("cond"), F.lit(0))]


def history_backfill_rows(history: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per (city folder, dt): the first in load order (window start,
    file path, position, condition)."""
    rows = history_rows(history, cities)
    first = first_per_key(rows, ["city", "dt"], history_load_order())
    return first


# ----------------------------------------------------------------------------
# Fact and dimension loads
# ----------------------------------------------------------------------------


def utc_month(day):
    """A date's month as the number yyyyMM."""
    return F.year(day) * 100 + F.month(day)


def fact_source(rows: DataFrame, order: list, fact: str | None = None) -> DataFrame:
    """One row per (city_id, dt) of known cities, the first in ``order``, with the
    columns of ``fact`` (of all facts by default) and the month of ``dt``."""
    known = rows.where((F.col("city_id") != -1) & F.col("dt").isNotNull())
    chosen = [FACT_COLUMNS[fact]] if fact else FACT_COLUMNS.values()
    cols = list(dict.fromkeys(c for names in chosen for c in names))
    have = set(rows.columns)
    shaped = known.select(
        *[F.col(c) if c in have else F.lit(None).cast("float").alias(c) for c in cols],
        F.struct(*order).alias("_order"),
    )
    first = first_per_key(shaped, FACT_KEYS, [F.col("_order")])
    return first.select(*cols, utc_month(epoch_to_utc_date(F.unix_seconds("dt"))).alias(MONTH))


def load_facts(store: TableStore, rows: DataFrame, order: list) -> None:
    """Insert-only merge of ``rows`` into the three facts; a replay adds nothing.

    The first reading per city and time is chosen once and feeds all of them.
    """
    first = cut_lineage(fact_source(rows, order))
    for fact, cols in FACT_COLUMNS.items():
        store.merge_insert_only(fact, first.select(*cols, MONTH), FACT_KEYS, MONTH)


def condition_triples(rows: DataFrame) -> DataFrame:
    """Distinct (id, main, description) of rows that had a condition."""
    return rows.where(F.col("cond").isNotNull()).select(*CONDITION_KEYS).distinct()


def load_dim_weather(store: TableStore, rows: DataFrame) -> DataFrame:
    src = condition_triples(rows)
    if not store.exists("dim_weather"):
        return store.overwrite("dim_weather", src)
    # NULL fields inside a condition form their own triple, so compare NULL-safely
    target = store.read("dim_weather")
    cond = None
    for k in CONDITION_KEYS:
        c = src[k].eqNullSafe(target[k])
        cond = c if cond is None else cond & c
    new = src.join(target, cond, "left_anti")
    return store.append("dim_weather", new)


def dim_city_rows(rows: DataFrame) -> DataFrame:
    """One row per known city id with the coordinates of its smallest file path."""
    known = rows.where(F.col("city_id") != -1).select(
        "city_id", "city", "coord_lat", "coord_lon", "file_path"
    )
    first = first_per_key(known, ["city_id"], ["file_path"])
    return first.select("city_id", "city", "coord_lat", "coord_lon")


def current_refresh(
    spark: SparkSession, root: str, store: TableStore | None = None
) -> DataFrame:
    """Load each city folder's newest snapshot batch into the star schema.

    Overwrites ``dim_city``, merges ``dim_weather`` and the three facts
    insert-only (a rerun of the same batch changes no fact) and appends the
    wide rows to ``weather_wide`` with schema evolution.  Returns the batch's
    flat rows.
    """
    store = store or TableStore.scratch(spark, "weather_current")
    cities = load(spark, root, "cities")
    rows = current_rows(latest_batches(load(spark, root, "weather_snapshots", SNAPSHOTS)), cities)
    rows = cut_lineage(rows)
    store.overwrite("dim_city", dim_city_rows(rows))
    load_dim_weather(store, rows)
    load_facts(store, rows, current_load_order(rows))
    store.append("weather_wide", rows.select(*[c for c, _ in CURRENT_COLUMNS]), evolve=True)
    return store.read("weather_wide").select(*[c for c, _ in CURRENT_COLUMNS])


def _utc_seconds(c):
    """Epoch seconds as a timestamp; NULL outside the years 1 to 9999."""
    return F.when(F.col(c).between(-62135596800, 253402300799), epoch_to_timestamp(c))


def landed_snapshots(
    spark: SparkSession, landing: str, store: TableStore | None = None, files: str = "*.json", lines: bool = False
) -> DataFrame:
    """Load landed current-weather documents with their declared schema.

    Returns a row per document, with flat, typed columns and the number of its weather
    conditions.  A field that a document lacks is NULL, and so is a value outside its
    column's range.  A document that does not parse has ``malformed`` set and no values;
    it is kept in the table ``malformed_snapshots`` with its folders, file and text.
    """
    store = store or TableStore.scratch(spark, "weather_documents")
    schema = T.StructType.fromDDL(SNAPSHOT_DOCUMENT)
    # written once, as the loaded rows and the malformed documents both come from it
    docs = cut_lineage(scan_json_tree(spark, landing, schema, files, lines, malformed="malformed_text"))
    store.overwrite(
        "malformed_snapshots",
        docs.where("malformed_text IS NOT NULL").select(
            F.col("entity").alias("city"), F.col("batch_folder").alias("batch"), "source_file", "malformed_text"
        ),
    )
    usable = F.col("malformed_text").isNull()
    flat = {
        f"{f.name}_{g.name}": F.col(f"`{f.name}`.`{g.name}`")
        for f in schema if isinstance(f.dataType, T.StructType) for g in f.dataType
    } | {c: F.col(c) for c in ("visibility", "timezone", "id", "cod")}
    flat |= {
        "dt": _utc_seconds("dt"), "sys_sunrise": _utc_seconds("sys.sunrise"), "sys_sunset": _utc_seconds("sys.sunset"),
        "conditions": F.coalesce(F.size("weather"), F.lit(0)),
    }
    rows = docs.select(
        F.col("entity").alias("city"), F.col("batch_folder").alias("batch"), (~usable).alias("malformed"),
        *[F.when(usable, value).alias(name) for name, value in flat.items()],
    )
    return conform_schema(rows, DOCUMENT_COLUMNS)


def history_backfill(
    spark: SparkSession, root: str, store: TableStore | None = None
) -> DataFrame:
    """Load every weekly backfill file into hourly readings.

    Keeps one reading per (city folder, dt) - the first by window start, file
    path, position and condition - merges known cities into the three facts
    and ``dim_weather`` insert-only and appends every reading and condition to
    ``weather_wide``.  A second run adds no fact row.
    """
    store = store or TableStore.scratch(spark, "weather_history")
    cities = load(spark, root, "cities")
    rows = cut_lineage(history_rows(load(spark, root, "weather_history", HISTORY), cities))
    load_dim_weather(store, rows)
    store.append("weather_wide", rows.select(*[c for c, _ in HISTORY_COLUMNS]), evolve=True)
    first = cut_lineage(first_per_key(rows, ["city", "dt"], history_load_order()))
    load_facts(store, first, history_load_order())
    return store.overwrite("history_readings", first.select(*[c for c, _ in HISTORY_COLUMNS]))


def final_fact(spark: SparkSession, root: str, fact: str, store: TableStore | None = None) -> DataFrame:
    """A fact after loading the whole backfill, then every snapshot file.

    Insert-only by (city_id, dt): the first loaded row wins and is never changed.
    """
    store = store or TableStore.scratch(spark, f"weather_{fact}")
    cities = load(spark, root, "cities")
    hist = history_rows(load(spark, root, "weather_history", HISTORY), cities)
    store.merge_insert_only(fact, fact_source(hist, history_load_order(), fact), FACT_KEYS, MONTH)
    # identical copies of a file give identical candidates, so no file dedup is needed
    cur = current_rows(load(spark, root, "weather_snapshots", SNAPSHOTS), cities)
    store.merge_insert_only(fact, fact_source(cur, current_load_order(cur), fact), FACT_KEYS, MONTH)
    return store.read(fact)


def fact_wind(spark: SparkSession, root: str) -> DataFrame:
    """Final wind fact; backfill rows carry no gust."""
    return final_fact(spark, root, "fact_wind").select(*FACT_COLUMNS["fact_wind"])


def fact_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Final atmospheric fact: pressure, humidity and cloud cover, both feeds."""
    return final_fact(spark, root, "fact_metrics").select(*FACT_COLUMNS["fact_metrics"])


def dim_city(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """City dimension over all snapshots: known cities with feed coordinates."""
    store = store or TableStore.scratch(spark, "weather_dim_city")
    cities = load(spark, root, "cities")
    snaps = load(spark, root, "weather_snapshots", SNAPSHOTS).select("file_path", "city", "coord")
    rows = lookup_key(snaps, cities, "city", "city_id").select(
        "city_id", "city", "file_path",
        F.col("coord.lat").cast("float").alias("coord_lat"),
        F.col("coord.lon").cast("float").alias("coord_lon"),
    )
    return store.overwrite("dim_city", dim_city_rows(rows))


def dim_conditions(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Every distinct condition triple of either feed, merged insert-only."""
    store = store or TableStore.scratch(spark, "weather_dim_weather")
    snap = load(spark, root, "weather_snapshots", SNAPSHOTS).select(F.explode("weather").alias("w"))
    hist = load(spark, root, "weather_history", HISTORY).select(
        F.explode("list.weather").alias("ws")
    ).select(F.explode("ws").alias("w"))
    triples = snap.unionByName(hist).select(
        F.col("w.id").alias("weather_id"),
        F.col("w.main").alias("weather_main"),
        F.col("w.description").alias("weather_description"),
    ).distinct()
    src = triples.withColumn("cond", F.lit(1))
    load_dim_weather(store, src)
    load_dim_weather(store, src)
    return store.read("dim_weather")


# ----------------------------------------------------------------------------
# Single-purpose views of the raw feeds
# ----------------------------------------------------------------------------


def flatten_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot payload flattened, one row per condition, raw types kept."""
    return flatten(load(spark, root, "weather_snapshots", SNAPSHOTS))


def profile_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Type and non-NULL count of each column of the flattened snapshots."""
    return profile_columns(flatten_snapshots(spark, root))


def city_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot row with its city id (-1 when the name is not exactly known)."""
    snaps = load(spark, root, "weather_snapshots", SNAPSHOTS).select("file_path", "city")
    return lookup_key(snaps, load(spark, root, "cities"), "city", "city_id")


def city_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Every backfill file with its city's coordinates (-1 when unknown)."""
    hist = load(spark, root, "weather_history", HISTORY).select("file_path", "city")
    return enrich_attributes(hist, load(spark, root, "cities"), "city", {"lat": -1.0, "lon": -1.0})


def temperature_celsius(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot temperatures with readings above 100 taken as kelvin."""
    snaps = load(spark, root, "weather_snapshots", SNAPSHOTS)
    return snaps.select(
        "file_path", "dt",
        *[kelvin_to_celsius(F.col(f"main.{c}")).cast("double").alias(c)
          for c in ("temp", "feels_like", "temp_min", "temp_max")],
    )


def time_fields(spark: SparkSession, root: str) -> DataFrame:
    """Observation and sun times as UTC timestamps, ISO text, epoch and date key."""
    snaps = load(spark, root, "weather_snapshots", SNAPSHOTS)
    return snaps.select(
        "file_path",
        epoch_to_timestamp("dt").alias("dt_ts"),
        epoch_to_iso("dt").alias("dt_iso"),
        timestamp_to_epoch(epoch_to_timestamp("dt")).alias("dt_epoch"),
        date_key("dt").alias("date_key"),
        epoch_to_timestamp("sys.sunrise").alias("sunrise_ts"),
        epoch_to_timestamp("sys.sunset").alias("sunset_ts"),
    )


def latest_batch_files(spark: SparkSession, root: str) -> DataFrame:
    """Files of each city folder's newest batch, as the current refresh reads them."""
    return latest_batches(load(spark, root, "weather_snapshots", SNAPSHOTS)).select(
        "city", "batch", "file_path", "landed_at", "dt"
    )


def unnest_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per backfill reading and condition, conditions aligned."""
    rows = history_conditions(history_readings(load(spark, root, "weather_history", HISTORY)))
    return rows.select(
        "file_path", "city", F.col("payload_city_id").alias("city_id"), "pos", "cond",
        epoch_to_timestamp("dt_epoch").alias("dt"),
        *TEMPERATURES, "main_pressure", "main_humidity", "wind_speed", "wind_deg",
        "clouds_all", *ALIGNED_CONDITIONS,
    )


def condition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each main weather group over all backfill readings."""
    hist = load(spark, root, "weather_history", HISTORY).select(F.explode("list.weather").alias("ws"))
    mains = hist.select(F.explode("ws.main").alias("weather_main"))
    return value_counts(mains, "weather_main")


def append_feeds(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    """Append the whole backfill, then every snapshot file once, to the wide table
    of ``store``, with a ``source`` tag.

    The second append adds the columns that the backfill lacks; rows written
    before hold NULL there.
    """
    cities = load(spark, root, "cities")
    cur = current_rows(snapshot_files(load(spark, root, "weather_snapshots", SNAPSHOTS)), cities)
    hist = history_rows(load(spark, root, "weather_history", HISTORY), cities)
    for source, rows, columns in (("history", hist, HISTORY_COLUMNS), ("current", cur, CURRENT_COLUMNS)):
        tagged = rows.select(F.lit(source).alias("source"), *[c for c, _ in columns])
        store.append("weather_wide", tagged, evolve=True)
    return store.read("weather_wide")


def union_feeds(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The measures of both feeds stacked by column name, with their source."""
    wide = append_feeds(spark, root, store or TableStore.scratch(spark, "weather_union"))
    return wide.select(
        "source", "city", "city_id", "dt", "weather_id", "main_temp", "main_pressure",
        "wind_speed", "wind_gust", "rain_1h", "visibility",
    )


def wide_table(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Every observation of both feeds with all its columns, one row per condition."""
    wide = append_feeds(spark, root, store or TableStore.scratch(spark, "weather_wide"))
    return wide.select(*[c for c, _ in CURRENT_COLUMNS])


def star_build(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Gold fact: both feeds with surrogate city and date keys, overwritten per run.

    Rows whose city is unknown or whose UTC date lies outside the calendar drop
    out (inner joins against both dimensions).
    """
    store = store or TableStore.scratch(spark, "weather_gold")
    cities = load(spark, root, "cities")
    cols = ["city_id", "dt", "weather_id", *TEMPERATURES]
    cur = current_rows(snapshot_files(load(spark, root, "weather_snapshots", SNAPSHOTS)), cities).select(*cols)
    hist = history_rows(load(spark, root, "weather_history", HISTORY), cities).select(*cols)
    wide = cur.unionByName(hist).withColumn("date", epoch_to_utc_date(F.unix_seconds("dt")))
    calendar = store.overwrite("dim_date", date_dimension(spark, CALENDAR_START, CALENDAR_END))
    city_keys = cities.select("city_id")
    fact = (
        wide.join(F.broadcast(calendar.select("date")), "date", "inner")
        .join(city_keys, "city_id", "inner")
        .select("city_id", "date", "dt", "weather_id", *TEMPERATURES)
    )
    return store.overwrite("fact_weather", fact)


# 2026-01-01 00:00:00 UTC as epoch seconds: the default end of the backfill.
BACKFILL_END = 1767225600
WEEK_SECONDS = 604800


def backfill_manifest(
    spark: SparkSession, root: str, end: int = BACKFILL_END, weeks: int = 52
) -> DataFrame:
    """Backfill requests: each city x ``weeks`` consecutive seven-day windows
    ending one second before ``end``, with inclusive epoch bounds and the
    landing folder name (``yyyyMMdd_Week i``).  Windows are generated per city
    row, so no join is needed."""
    cities = load(spark, root, "cities").select("city")
    i = F.col("_i")
    start = F.lit(end) - (F.lit(weeks + 1) - i) * F.lit(WEEK_SECONDS)
    label = F.concat(F.lit("Week "), i.cast("string"))
    return cities.select("city", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("_i")).select(
        "city",
        label.alias("week"),
        start.cast("bigint").alias("start_epoch"),
        (start + F.lit(WEEK_SECONDS - 1)).cast("bigint").alias("end_epoch"),
        F.concat(date_key(start), F.lit("_"), label).alias("folder"),
    )


def backfill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of whole hours that the backfill lacks for a city, to be requested again.

    The span reaches from the first to the last weekly window of any file.  Each
    city's covered hours are reduced to distinct ones before they are ordered, so
    a city's share of the window never exceeds the hours of the span.
    """
    history = load(spark, root, "weather_history", HISTORY)
    start = F.unix_date(window_start()) * 24
    first, last = history.agg(F.min(start), F.max(start)).first()
    cities = load(spark, root, "cities").select("city").where("city is not null").distinct()
    if first is None:
        first = last = 0
        cities = cities.limit(0)
    end = last + WEEK_SECONDS // 3600
    covered = history.select("city", F.explode("list.dt").alias("dt")).select(
        "city", F.floor(F.col("dt") / 3600).cast("bigint").alias("hour")
    ).where(F.col("hour").between(first, end - 1)).distinct().join(cities, "city", "left_semi")
    # the hours just outside the span close the first and the last run
    edges = cities.select("city", F.explode(F.lit([first - 1, end]).cast("array<bigint>")).alias("hour"))
    before = F.lag("hour").over(Window.partitionBy("city").orderBy("hour"))
    hours = F.col("hour") - F.col("before") - 1
    return covered.union(edges).withColumn("before", before).where(hours > 0).select(
        "city",
        ((F.col("before") + 1) * 3600).alias("start_epoch"),
        (F.col("hour") * 3600 - 1).alias("end_epoch"),
        hours.alias("hours"),
    )


def dim_date(spark: SparkSession, root: str, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """The calendar dimension of the gold fact: each day from ``start`` to ``end`` with
    the number of readings that both feeds have for it."""
    current = snapshot_files(load(spark, root, "weather_snapshots", SNAPSHOTS).select("file_path", "dt")).select("dt")
    past = load(spark, root, "weather_history", HISTORY).select(F.explode("list.dt").alias("dt"))
    per_day = current.unionAll(past).groupBy(epoch_to_utc_date("dt").alias("date")).agg(F.count("dt").alias("readings"))
    days = date_dimension(spark, start, end).join(per_day, "date", "left")
    return days.withColumn("readings", F.coalesce("readings", F.lit(0)))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, input tables registered as views by name)
# ----------------------------------------------------------------------------

LATEST_BATCH_FILES_SQL = """
WITH f AS (SELECT DISTINCT ON (file_path) city, batch, file_path, landed_at, dt FROM weather_snapshots),
m AS (SELECT city, max(TRY_CAST(batch AS BIGINT)) AS b FROM weather_snapshots GROUP BY city)
SELECT f.city, f.batch, f.file_path, f.landed_at, f.dt
FROM f JOIN m ON f.city = m.city AND TRY_CAST(f.batch AS BIGINT) = m.b
"""

CITY_LOOKUP_SQL = """
SELECT s.file_path, s.city, coalesce(c.city_id, -1) AS city_id
FROM weather_snapshots s LEFT JOIN cities c ON s.city = c.city
"""

CITY_ENRICH_SQL = """
SELECT h.file_path, h.city, coalesce(c.lat, -1) AS lat, coalesce(c.lon, -1) AS lon
FROM weather_history h LEFT JOIN cities c ON h.city = c.city
"""

TEMPERATURE_CELSIUS_SQL = """
SELECT file_path, dt,
  CASE WHEN main.temp > 100 THEN main.temp - 273.15 ELSE main.temp END AS temp,
  CASE WHEN main.feels_like > 100 THEN main.feels_like - 273.15 ELSE main.feels_like END AS feels_like,
  CASE WHEN main.temp_min > 100 THEN main.temp_min - 273.15 ELSE main.temp_min END AS temp_min,
  CASE WHEN main.temp_max > 100 THEN main.temp_max - 273.15 ELSE main.temp_max END AS temp_max
FROM weather_snapshots
"""

CONDITION_COUNTS_SQL = """
WITH r AS (SELECT unnest(list) AS rd FROM weather_history),
w AS (SELECT unnest(rd.weather) AS c FROM r)
SELECT c.main AS weather_main, count(*) AS n FROM w WHERE c.main IS NOT NULL
GROUP BY 1 ORDER BY n DESC, weather_main
"""

DIM_CITY_SQL = """
WITH s AS (SELECT city, coord, row_number() OVER (PARTITION BY city ORDER BY file_path) AS rn
           FROM weather_snapshots)
SELECT c.city_id, s.city, CAST(s.coord.lat AS FLOAT) AS coord_lat, CAST(s.coord.lon AS FLOAT) AS coord_lon
FROM s JOIN cities c ON s.city = c.city WHERE s.rn = 1
"""

DIM_CONDITIONS_SQL = """
WITH snap AS (SELECT unnest(weather) AS w FROM weather_snapshots),
r AS (SELECT unnest(list) AS rd FROM weather_history),
hist AS (SELECT unnest(rd.weather) AS w FROM r),
u AS (SELECT w FROM snap UNION ALL SELECT w FROM hist)
SELECT DISTINCT w.id AS weather_id, w.main AS weather_main, w.description AS weather_description FROM u
"""

BACKFILL_MANIFEST_SQL = """
WITH w AS (SELECT i, 1767225600 - (53 - i) * 604800 AS s FROM range(1, 53) t(i))
SELECT c.city, 'Week ' || w.i AS week, w.s AS start_epoch, w.s + 604799 AS end_epoch,
  strftime(DATE '1970-01-01' + CAST(w.s // 86400 AS INTEGER), '%Y%m%d') || '_Week ' || w.i AS folder
FROM cities c CROSS JOIN w
"""

TIME_FIELDS_SQL = """
SELECT file_path,
  make_timestamp(CAST(dt AS BIGINT) * 1000000) AS dt_ts,
  strftime(make_timestamp(CAST(dt AS BIGINT) * 1000000), '%Y-%m-%dT%H:%M:%S') AS dt_iso,
  dt AS dt_epoch,
  strftime(make_timestamp(CAST(dt AS BIGINT) * 1000000), '%Y%m%d') AS date_key,
  make_timestamp(CAST(sys.sunrise AS BIGINT) * 1000000) AS sunrise_ts,
  make_timestamp(CAST(sys.sunset AS BIGINT) * 1000000) AS sunset_ts
FROM weather_snapshots
"""

# Readings with conditions give one row per condition; readings without any
# give one row with the condition fields NULL.
UNNEST_READINGS_SQL = """
WITH r AS (SELECT file_path, city, city_id, unnest(list) AS rd, generate_subscripts(list, 1) AS pos
           FROM weather_history),
with_c AS (SELECT file_path, city, city_id, pos, rd, unnest(rd.weather) AS w,
                  generate_subscripts(rd.weather, 1) AS cond
           FROM r WHERE len(rd.weather) > 0),
none_c AS (SELECT file_path, city, city_id, pos, rd, NULL AS w, NULL AS cond
           FROM r WHERE rd.weather IS NULL OR len(rd.weather) = 0),
u AS (SELECT file_path, city, city_id, pos, rd, w.id AS wid, w.main AS wmain, w.description AS wdesc,
             w.icon AS wicon, cond FROM with_c
      UNION ALL
      SELECT file_path, city, city_id, pos, rd, NULL, NULL, NULL, NULL, NULL FROM none_c)
SELECT file_path, city, city_id, CAST(pos AS INTEGER) AS pos, CAST(cond AS INTEGER) AS cond,
       make_timestamp(CAST(rd.dt AS BIGINT) * 1000000) AS dt,
       rd.main.temp AS main_temp, rd.main.feels_like AS main_feels_like,
       rd.main.temp_min AS main_temp_min, rd.main.temp_max AS main_temp_max,
       rd.main.pressure AS main_pressure, rd.main.humidity AS main_humidity,
       rd.wind.speed AS wind_speed, rd.wind.deg AS wind_deg, rd.clouds."all" AS clouds_all,
       CAST(wid AS BIGINT) AS weather_id, wmain AS weather_main, wdesc AS weather_description,
       wicon AS weather_icon
FROM u
"""

# Backfill readings and conditions in load order (window start, file, position,
# condition), with the lookup id and coordinates (-1 for unknown folders).
_HISTORY_ROWS_SQL = """
WITH r AS (SELECT city, file_path, strptime(substr(folder, 1, 8), '%Y%m%d') AS ws,
                  unnest(list) AS rd, generate_subscripts(list, 1) AS pos FROM weather_history),
wc AS (SELECT r.*, unnest(rd.weather) AS w, generate_subscripts(rd.weather, 1) AS cond
       FROM r WHERE len(rd.weather) > 0),
nc AS (SELECT r.*, NULL AS w, NULL AS cond FROM r WHERE rd.weather IS NULL OR len(rd.weather) = 0),
u AS (SELECT city, file_path, ws, pos, rd, w.id AS wid, w.main AS wmain, w.description AS wdesc,
             w.icon AS wicon, cond FROM wc
      UNION ALL SELECT city, file_path, ws, pos, rd, NULL, NULL, NULL, NULL, NULL FROM nc)
SELECT u.city, coalesce(c.city_id, -1) AS city_id,
       make_timestamp(CAST(rd.dt AS BIGINT) * 1000000) AS dt,
       CAST(coalesce(c.lat, -1) AS FLOAT) AS coord_lat, CAST(coalesce(c.lon, -1) AS FLOAT) AS coord_lon,
       CAST(wid AS BIGINT) AS weather_id, wmain AS weather_main, wdesc AS weather_description,
       wicon AS weather_icon,
       CAST(rd.main.temp AS FLOAT) AS main_temp, CAST(rd.main.feels_like AS FLOAT) AS main_feels_like,
       CAST(rd.main.temp_min AS FLOAT) AS main_temp_min, CAST(rd.main.temp_max AS FLOAT) AS main_temp_max,
       CAST(rd.main.pressure AS INTEGER) AS main_pressure, CAST(rd.main.humidity AS INTEGER) AS main_humidity,
       CAST(rd.wind.speed AS FLOAT) AS wind_speed, CAST(rd.wind.deg AS INTEGER) AS wind_deg,
       CAST(rd.clouds."all" AS INTEGER) AS clouds_all, NULL::FLOAT AS wind_gust,
       0 AS feed, ws AS t1, file_path, pos, coalesce(cond, 0) AS cond
FROM u LEFT JOIN cities c ON u.city = c.city
"""

# Snapshot files (each once) and conditions in load order (landed, file, condition).
_SNAPSHOT_ROWS_SQL = """
WITH f AS (SELECT DISTINCT ON (file_path) * FROM weather_snapshots),
wc AS (SELECT f.*, unnest(weather) AS w, generate_subscripts(weather, 1) AS cond FROM f WHERE len(weather) > 0),
nc AS (SELECT f.*, NULL AS w, NULL AS cond FROM f WHERE weather IS NULL OR len(weather) = 0),
u AS (SELECT * FROM wc UNION ALL SELECT * FROM nc)
SELECT u.city, coalesce(c.city_id, -1) AS city_id, make_timestamp(CAST(dt AS BIGINT) * 1000000) AS dt,
       CAST(w.id AS BIGINT) AS weather_id,
       CAST(main.temp AS FLOAT) AS main_temp, CAST(main.feels_like AS FLOAT) AS main_feels_like,
       CAST(main.temp_min AS FLOAT) AS main_temp_min, CAST(main.temp_max AS FLOAT) AS main_temp_max,
       CAST(main.pressure AS INTEGER) AS main_pressure, CAST(main.humidity AS INTEGER) AS main_humidity,
       CAST(wind.speed AS FLOAT) AS wind_speed, CAST(wind.deg AS INTEGER) AS wind_deg,
       CAST(clouds."all" AS INTEGER) AS clouds_all, CAST(wind.gust AS FLOAT) AS wind_gust,
       1 AS feed, landed_at AS t1, file_path, 0 AS pos, coalesce(cond, 0) AS cond
FROM u LEFT JOIN cities c ON u.city = c.city
"""

HISTORY_BACKFILL_SQL = f"""
WITH h AS ({_HISTORY_ROWS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY city, dt ORDER BY t1, file_path, pos, cond) AS rn FROM h)
SELECT city, city_id, dt, coord_lat, coord_lon, weather_id, weather_main, weather_description, weather_icon,
       main_temp, main_feels_like, main_temp_min, main_temp_max, main_pressure, main_humidity,
       wind_speed, wind_deg, clouds_all
FROM r WHERE rn = 1
"""

_BOTH_FEEDS_SQL = f"""
SELECT city_id, dt, weather_id, main_pressure, main_humidity, wind_speed, wind_deg, clouds_all, wind_gust,
       feed, t1, file_path, pos, cond FROM ({_HISTORY_ROWS_SQL})
UNION ALL
SELECT city_id, dt, weather_id, main_pressure, main_humidity, wind_speed, wind_deg, clouds_all, wind_gust,
       feed, t1, file_path, pos, cond FROM ({_SNAPSHOT_ROWS_SQL})
"""

FACT_WIND_SQL = f"""
WITH b AS ({_BOTH_FEEDS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY city_id, dt ORDER BY feed, t1, file_path, pos, cond) AS rn
      FROM b WHERE city_id <> -1 AND dt IS NOT NULL)
SELECT city_id, weather_id, dt, wind_speed, wind_deg, wind_gust FROM r WHERE rn = 1
"""

FACT_METRICS_SQL = f"""
WITH b AS ({_BOTH_FEEDS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY city_id, dt ORDER BY feed, t1, file_path, pos, cond) AS rn
      FROM b WHERE city_id <> -1 AND dt IS NOT NULL)
SELECT city_id, weather_id, dt, main_pressure, main_humidity, clouds_all FROM r WHERE rn = 1
"""

STAR_BUILD_SQL = f"""
WITH u AS (
  SELECT city_id, dt, weather_id, main_temp, main_feels_like, main_temp_min, main_temp_max
  FROM ({_HISTORY_ROWS_SQL})
  UNION ALL
  SELECT city_id, dt, weather_id, main_temp, main_feels_like, main_temp_min, main_temp_max
  FROM ({_SNAPSHOT_ROWS_SQL}))
SELECT u.city_id, CAST(u.dt AS DATE) AS date, u.dt, u.weather_id,
       u.main_temp, u.main_feels_like, u.main_temp_min, u.main_temp_max
FROM u JOIN cities c ON u.city_id = c.city_id
WHERE CAST(u.dt AS DATE) BETWEEN DATE '2024-07-24' AND DATE '2030-12-31'
"""

CURRENT_REFRESH_SQL = """
WITH m AS (SELECT city, max(TRY_CAST(batch AS BIGINT)) AS b FROM weather_snapshots GROUP BY city),
f AS (SELECT DISTINCT ON (s.file_path) s.* FROM weather_snapshots s
      JOIN m ON s.city = m.city AND TRY_CAST(s.batch AS BIGINT) = m.b),
wc AS (SELECT f.*, unnest(weather) AS w FROM f WHERE len(weather) > 0),
nc AS (SELECT f.*, NULL AS w FROM f WHERE weather IS NULL OR len(weather) = 0),
u AS (SELECT * FROM wc UNION ALL SELECT * FROM nc)
SELECT u.city, coalesce(c.city_id, -1) AS city_id, make_timestamp(CAST(dt AS BIGINT) * 1000000) AS dt,
       CAST(coord.lon AS FLOAT) AS coord_lon, CAST(coord.lat AS FLOAT) AS coord_lat,
       CAST(w.id AS BIGINT) AS weather_id, w.main AS weather_main, w.description AS weather_description,
       w.icon AS weather_icon,
       CAST(main.temp AS FLOAT) AS main_temp, CAST(main.feels_like AS FLOAT) AS main_feels_like,
       CAST(main.temp_min AS FLOAT) AS main_temp_min, CAST(main.temp_max AS FLOAT) AS main_temp_max,
       CAST(main.pressure AS INTEGER) AS main_pressure, CAST(main.humidity AS INTEGER) AS main_humidity,
       CAST(visibility AS INTEGER) AS visibility, CAST(wind.speed AS FLOAT) AS wind_speed,
       CAST(wind.deg AS INTEGER) AS wind_deg, CAST(wind.gust AS FLOAT) AS wind_gust,
       CAST(clouds."all" AS INTEGER) AS clouds_all, CAST(rain."1h" AS DOUBLE) AS rain_1h,
       make_timestamp(CAST(sys.sunrise AS BIGINT) * 1000000) AS sys_sunrise,
       make_timestamp(CAST(sys.sunset AS BIGINT) * 1000000) AS sys_sunset,
       CAST(timezone AS INTEGER) AS timezone, CAST(id AS INTEGER) AS id, CAST(cod AS INTEGER) AS cod
FROM u LEFT JOIN cities c ON u.city = c.city
"""

FLATTEN_SNAPSHOTS_SQL = """
WITH wc AS (SELECT s.*, unnest(weather) AS w FROM weather_snapshots s WHERE len(weather) > 0),
nc AS (SELECT s.*, NULL AS w FROM weather_snapshots s WHERE weather IS NULL OR len(weather) = 0),
u AS (SELECT * FROM wc UNION ALL SELECT * FROM nc)
SELECT file_path, city, batch, landed_at, coord.lon AS coord_lon, coord.lat AS coord_lat,
       w.id AS weather_id, w.main AS weather_main, w.description AS weather_description, w.icon AS weather_icon,
       main.temp AS main_temp, main.feels_like AS main_feels_like, main.temp_min AS main_temp_min,
       main.temp_max AS main_temp_max, main.pressure AS main_pressure, main.humidity AS main_humidity,
       visibility, wind.speed AS wind_speed, wind.deg AS wind_deg, wind.gust AS wind_gust,
       clouds."all" AS clouds_all, rain."1h" AS rain_1h, sys.sunrise AS sys_sunrise, sys.sunset AS sys_sunset,
       dt, timezone, id, cod
FROM u
"""

UNION_FEEDS_SQL = f"""
WITH f AS (SELECT DISTINCT ON (file_path) * FROM weather_snapshots),
wc AS (SELECT f.*, unnest(weather) AS w FROM f WHERE len(weather) > 0),
nc AS (SELECT f.*, NULL AS w FROM f WHERE weather IS NULL OR len(weather) = 0),
cur AS (SELECT * FROM wc UNION ALL SELECT * FROM nc),
h AS ({_HISTORY_ROWS_SQL})
SELECT 'current' AS source, cur.city, coalesce(c.city_id, -1) AS city_id,
       make_timestamp(CAST(dt AS BIGINT) * 1000000) AS dt, CAST(w.id AS BIGINT) AS weather_id,
       CAST(main.temp AS FLOAT) AS main_temp, CAST(main.pressure AS INTEGER) AS main_pressure,
       CAST(wind.speed AS FLOAT) AS wind_speed, CAST(wind.gust AS FLOAT) AS wind_gust,
       CAST(rain."1h" AS DOUBLE) AS rain_1h, CAST(visibility AS INTEGER) AS visibility
FROM cur LEFT JOIN cities c ON cur.city = c.city
UNION ALL
SELECT 'history', city, city_id, dt, weather_id, main_temp, main_pressure, wind_speed,
       NULL::FLOAT, NULL::DOUBLE, NULL::INTEGER
FROM h
"""

PROFILE_COLUMNS_SQL = f"""
WITH f AS ({FLATTEN_SNAPSHOTS_SQL})
SELECT column_name, data_type, non_null, (SELECT count(*) FROM f) AS rows FROM (
  SELECT 'file_path' AS column_name, 'string' AS data_type, count(file_path) AS non_null FROM f
  UNION ALL SELECT 'city', 'string', count(city) FROM f
  UNION ALL SELECT 'batch', 'string', count(batch) FROM f
  UNION ALL SELECT 'landed_at', 'timestamp', count(landed_at) FROM f
  UNION ALL SELECT 'coord_lon', 'double', count(coord_lon) FROM f
  UNION ALL SELECT 'coord_lat', 'double', count(coord_lat) FROM f
  UNION ALL SELECT 'weather_id', 'bigint', count(weather_id) FROM f
  UNION ALL SELECT 'weather_main', 'string', count(weather_main) FROM f
  UNION ALL SELECT 'weather_description', 'string', count(weather_description) FROM f
  UNION ALL SELECT 'weather_icon', 'string', count(weather_icon) FROM f
  UNION ALL SELECT 'main_temp', 'double', count(main_temp) FROM f
  UNION ALL SELECT 'main_feels_like', 'double', count(main_feels_like) FROM f
  UNION ALL SELECT 'main_temp_min', 'double', count(main_temp_min) FROM f
  UNION ALL SELECT 'main_temp_max', 'double', count(main_temp_max) FROM f
  UNION ALL SELECT 'main_pressure', 'bigint', count(main_pressure) FROM f
  UNION ALL SELECT 'main_humidity', 'bigint', count(main_humidity) FROM f
  UNION ALL SELECT 'visibility', 'bigint', count(visibility) FROM f
  UNION ALL SELECT 'wind_speed', 'double', count(wind_speed) FROM f
  UNION ALL SELECT 'wind_deg', 'bigint', count(wind_deg) FROM f
  UNION ALL SELECT 'wind_gust', 'double', count(wind_gust) FROM f
  UNION ALL SELECT 'clouds_all', 'bigint', count(clouds_all) FROM f
  UNION ALL SELECT 'rain_1h', 'double', count(rain_1h) FROM f
  UNION ALL SELECT 'sys_sunrise', 'bigint', count(sys_sunrise) FROM f
  UNION ALL SELECT 'sys_sunset', 'bigint', count(sys_sunset) FROM f
  UNION ALL SELECT 'dt', 'bigint', count(dt) FROM f
  UNION ALL SELECT 'timezone', 'bigint', count(timezone) FROM f
  UNION ALL SELECT 'id', 'bigint', count(id) FROM f
  UNION ALL SELECT 'cod', 'bigint', count(cod) FROM f)
"""

# Every hour of the span per city, less the covered ones, in runs.
BACKFILL_GAPS_SQL = """
WITH w AS (SELECT epoch(strptime(substr(folder, 1, 8), '%Y%m%d'))::BIGINT // 3600 AS h FROM weather_history),
s AS (SELECT c.city, unnest(range((SELECT min(h) FROM w), (SELECT max(h) + 168 FROM w))) AS hour
      FROM (SELECT DISTINCT city FROM cities WHERE city IS NOT NULL) c),
r AS (SELECT city, unnest(list) AS rd FROM weather_history),
k AS (SELECT DISTINCT city, CAST(floor(rd.dt / 3600) AS BIGINT) AS hour FROM r),
m AS (SELECT city, hour, hour - row_number() OVER (PARTITION BY city ORDER BY hour) AS run
      FROM s ANTI JOIN k USING (city, hour))
SELECT city, min(hour) * 3600 AS start_epoch, max(hour) * 3600 + 3599 AS end_epoch, count(*) AS hours
FROM m GROUP BY city, run
"""

WIDE_TABLE_SQL = f"""
WITH f AS (SELECT DISTINCT ON (file_path) * FROM weather_snapshots),
wc AS (SELECT f.*, unnest(weather) AS w FROM f WHERE len(weather) > 0),
nc AS (SELECT f.*, NULL AS w FROM f WHERE weather IS NULL OR len(weather) = 0),
u AS (SELECT * FROM wc UNION ALL SELECT * FROM nc),
h AS ({_HISTORY_ROWS_SQL})
{CURRENT_REFRESH_SQL[CURRENT_REFRESH_SQL.index("SELECT u.city"):]}
UNION ALL
SELECT city, city_id, dt, coord_lon, coord_lat, weather_id, weather_main, weather_description, weather_icon,
       main_temp, main_feels_like, main_temp_min, main_temp_max, main_pressure, main_humidity, NULL,
       wind_speed, wind_deg, NULL, clouds_all, NULL, NULL, NULL, NULL, NULL, NULL
FROM h
"""

DIM_DATE_SQL = """
WITH r AS (SELECT DISTINCT file_path, dt FROM weather_snapshots),
a AS (SELECT dt FROM r UNION ALL SELECT unnest(list).dt FROM weather_history),
n AS (SELECT CAST(make_timestamp(dt * 1000000) AS DATE) AS date, count(*) AS readings FROM a GROUP BY 1),
d AS (SELECT CAST(unnest(generate_series(DATE '2024-07-24', DATE '2030-12-31', INTERVAL 1 DAY)) AS DATE) AS date)
SELECT date, CAST(year(date) AS INTEGER), CAST(month(date) AS INTEGER), CAST(day(date) AS INTEGER),
       left(dayname(date), 3), coalesce(readings, 0)
FROM d LEFT JOIN n USING (date)
"""

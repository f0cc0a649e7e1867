"""Edge cases of the building blocks, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import scalars as S
from tidemark.functions.text import tokenize
from tidemark.operators import merge as M
from tidemark.operators import nested as N
from tidemark.operators import relational as R
from tidemark.operators import sampling
from tidemark.operators import text as TX
from tidemark.sources.store import TableStore


def test_kelvin_rule(spark):
    df = spark.createDataFrame([(100.0,), (283.15,), (None,)], "t double")
    got = [r[0] for r in df.select(S.kelvin_to_celsius("t")).collect()]
    assert got[0] == 100.0 and abs(got[1] - 10.0) < 1e-9 and got[2] is None


def test_strip_parenthetical_is_greedy_and_trims(spark):
    # made-up titles
    rows = [("Alpha (Beta) Gamma (1999)",), ("\tNo Year  ",), ("Open (paren",), (None,)]
    df = spark.createDataFrame(rows, "title string")
    got = [r[0] for r in df.select(S.strip_parenthetical("title")).collect()]
    assert got == ["Alpha", "No Year", "Open (paren", None]


def test_split_list_literal_pipe(spark):
    df = spark.createDataFrame([("A|B| C",), ("(no genres listed)",), (None,)], "g string")
    got = [r[0] for r in df.select(S.split_list("g")).collect()]
    assert got == [["A", "B", " C"], ["(no genres listed)"], None]


def test_decode_labels_keeps_other_values(spark):
    df = spark.createDataFrame([(0,), (5,), (6,), (None,)], "label int")
    got = [r[0] for r in df.select(S.decode_labels("label")).collect()]
    assert got == ["sadness", "surprise", "6", None]


def test_time_fields_ignore_session_zone(spark):
    df = spark.createDataFrame([(1735719420,)], "dt long")
    prev = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        r = df.select(S.epoch_to_iso("dt"), S.date_key("dt"), S.epoch_to_utc_date("dt")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    assert r[0] == "2025-01-01T08:17:00" and r[1] == "20250101" and r[2] == dt.date(2025, 1, 1)


def test_parse_iso_instant_rejects_malformed(spark):
    rows = [("2025-03-04T10:22:00.000Z",), ("n/a",), ("2025-02-30T00:00:00.000Z",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(F.unix_seconds(S.parse_iso_instant("s"))).collect()
    assert got[0][0] == 1741083720 and got[1][0] is None and got[2][0] is None and got[3][0] is None


def test_flatten_empty_array_and_sibling_arrays(spark):
    schema = "id int, a array<int>, b array<int>, s struct<x: int, y: struct<z: int>>"
    df = spark.createDataFrame([(1, [], [1, 2, 3], (1, (2,))), (2, [1, 2], [1, 2, 3], None)], schema)
    out = N.flatten(df)
    assert out.columns == ["id", "a", "b", "s_x", "s_y_z"]
    counts = {r.id: r["count"] for r in out.groupBy("id").count().collect()}
    assert counts == {1: 3, 2: 6}
    assert out.where("id = 1 and a is null").count() == 3


def test_flatten_rejects_name_collision(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b: int>, a_b int")
    with pytest.raises(ValueError):
        N.flatten(df)


def test_unnest_empty_list_gives_nothing_and_conditions_stay_aligned(spark):
    schema = "f string, list array<struct<dt: long, w: array<struct<id: long, main: string>>>>"
    df = spark.createDataFrame(
        [("a", []), ("b", [(1, [(500, "Rain"), (701, "Mist")]), (2, [])])], schema
    )
    readings = N.unnest_records(df, "list", {"dt": "dt", "ids": "w.id", "mains": "w.main"}, ["f"], pos="pos")
    assert readings.count() == 2
    rows = N.explode_aligned(readings, {"id": "ids", "main": "mains"}, pos="cond").orderBy("pos", "cond").collect()
    assert [(r.pos, r.cond, r.id, r.main) for r in rows] == [
        (1, 1, 500, "Rain"), (1, 2, 701, "Mist"), (2, None, None, None)
    ]


def test_conform_schema_adds_typed_nulls(spark):
    df = spark.createDataFrame([("3", "x")], "a string, b string")
    out = N.conform_schema(df, [("a", "int"), ("b", "int"), ("rain_1h", "double")])
    r = out.first()
    assert (r.a, r.b, r.rain_1h) == (3, None, None)
    assert out.schema["rain_1h"].dataType == T.DoubleType()


def test_lookup_key_is_exact_and_defaults(spark):
    cities = spark.createDataFrame([("kestrelford", 1)], "city string, city_id long")
    df = spark.createDataFrame([("kestrelford",), ("KESTRELFORD",), ("Kestrelford",), (None,)], "city string")
    got = [r.city_id for r in R.lookup_key(df, cities, "city", "city_id").collect()]
    assert sorted(got) == [-1, -1, -1, 1]


def test_first_per_key_takes_smallest_order(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (2, 5, "z")], "k int, o int, v string")
    got = {r.k: r.v for r in R.first_per_key(df, ["k"], ["o"]).collect()}
    assert got == {1: "a", 2: "z"}




def test_date_dimension_rows(spark):
    d = R.date_dimension(spark, "2024-07-24", "2030-12-31")
    assert d.count() == 2352
    first = d.orderBy("date").first()
    assert first.date == dt.date(2024, 7, 24) and first.day_of_week == "Wed"


def test_profile_columns(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a bigint, b string")
    got = {r.column_name: (r.data_type, r.non_null, r.rows) for r in R.profile_columns(df).collect()}
    assert got == {"a": ("bigint", 2, 2), "b": ("string", 1, 2)}


def test_insert_only_merge_is_idempotent(spark):
    store = TableStore.scratch(spark, "test_merge")
    src = spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (None, 30, "c")], "city_id long, dt long, v string")
    store.merge_insert_only("fact", src, ["city_id", "dt"])
    store.merge_insert_only("fact", src, ["city_id", "dt"])
    later = spark.createDataFrame([(1, 10, "changed"), (3, 30, "d")], "city_id long, dt long, v string")
    out = {(r.city_id, r.dt): r.v for r in store.merge_insert_only("fact", later, ["city_id", "dt"]).collect()}
    assert out == {(1, 10): "a", (2, 20): "b", (3, 30): "d"}


def test_type1_merge_actions_and_null_safety(spark):
    schema = "link string, snippet string, source string"
    target = spark.createDataFrame([("a", None, "S"), ("b", "x", "S"), ("c", "y", "S")], schema)
    source = spark.createDataFrame([("a", "now text", "S"), ("b", "x", "S"), ("d", "new", "T")], schema)
    got = {r.link: (r.snippet, r.action) for r in M.type1_merge(target, source, ["link"]).collect()}
    assert got == {
        "a": ("now text", "update"), "b": ("x", "unchanged"), "c": ("y", "kept"), "d": ("new", "insert")
    }


def test_store_overwrite_reads_itself_and_append_evolves(spark):
    store = TableStore.scratch(spark, "test_store")
    store.overwrite("t", spark.createDataFrame([(1,), (2,)], "a int"))
    store.overwrite("t", store.read("t").withColumn("a", F.col("a") * 10))
    assert sorted(r.a for r in store.read("t").collect()) == [10, 20]
    store.append("t", spark.createDataFrame([(3, "x")], "a int, b string"), evolve=True)
    rows = sorted((r.a, r.b) for r in store.read("t").collect())
    assert rows == [(3, "x"), (10, None), (20, None)]


def test_downsample_removes_exact_counts(spark):
    rows = [(i, e) for e, base in (("joy", 0), ("sadness", 100), ("fear", 200)) for i in range(base, base + 10)]
    rows.append((999, None))
    df = spark.createDataFrame(rows, "text_id long, emotion string")
    out = sampling.downsample_classes(df, "emotion", {"joy": 0.3, "sadness": 0.2}, "text_id")
    counts = {r.emotion: r["count"] for r in out.groupBy("emotion").count().collect()}
    assert counts == {"joy": 7, "sadness": 8, "fear": 10, None: 1}


def test_exact_rank_matches_a_plain_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("x"), (F.col("id") % 3).alias("g"))
    ranked = sampling.exact_rank(df, ["g"], [F.col("x")], "rk")
    got = {(r.g, r.x): r.rk for r in ranked.collect()}
    for g in range(3):
        xs = sorted(x for (gg, x) in got if gg == g)
        assert [got[(g, x)] for x in xs] == list(range(1, len(xs) + 1))


def test_split_by_order_uses_double_arithmetic(spark):
    for n, cut in ((10, 7), (90, 62)):
        df = spark.range(n).withColumnRenamed("id", "text_id")
        out = sampling.split_by_order(df, "text_id")
        train = sorted(r.text_id for r in out.where("split = 'train'").collect())
        assert train == list(range(cut))


def test_stratified_folds_sizes(spark):
    rows = [(i, "a") for i in range(13)] + [(100 + i, "b") for i in range(4)]
    df = spark.createDataFrame(rows, "text_id long, emotion string")
    out = sampling.stratified_folds(df, "emotion", "text_id", 5)
    a = [r.fold for r in out.where("emotion = 'a'").orderBy("text_id").collect()]
    assert a == [0, 0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 4, 4]
    b = [r.fold for r in out.where("emotion = 'b'").orderBy("text_id").collect()]
    assert b == [0, 1, 2, 3]


@pytest.mark.parametrize("others", [0, 10_000])
def test_stopwords_tokens_lemmas_and_polarity(spark, others):
    lexicon = spark.createDataFrame(
        [(f"other{i}", "NN", "other", 1.0, True) for i in range(others)] +
        [("the", "DT", "the", None, True), ("cats", "NNS", "cat", None, False),
         ("glad", "JJ", "glad", 0.5, False), ("sad", "JJ", "sad", -0.75, False)],
        "token string, tag string, lemma string, polarity double, stop boolean",
    )
    df = spark.createDataFrame(
        [(1, "The cat the, hat"), (2, "  Cats  glad\tcafé!"), (3, None), (4, "the THE")],
        "id long, text string",
    )
    removed = {r.id: r.text for r in TX.remove_stopwords(df, "text", lexicon).collect()}
    assert removed == {1: "cat the, hat", 2: "Cats glad café!", 3: None, 4: ""}
    prepared = {r.id: r.prepared for r in TX.prepare_text(df, "text", lexicon).collect()}
    assert prepared == {1: "cat the , hat", 2: "cat glad café !", 3: None, 4: ""}
    scored = {r.id: r.score for r in TX.polarity_score(df, "text", lexicon).collect()}
    assert scored == {1: 0.0, 2: 0.5, 3: None, 4: 0.0}


def test_tokenize_keeps_accents_together(spark):
    df = spark.createDataFrame([("café, déjà-vu",)], "t string")
    assert df.select(tokenize("t")).first()[0] == ["café", ",", "déjà", "-", "vu"]


def test_insert_only_merge_by_partition(spark):
    store = TableStore.scratch(spark, "test_merge_parts")
    schema = "k long, v string, month int"
    merge = lambda rows: store.merge_insert_only("fact", spark.createDataFrame(rows, schema), ["k"], "month")
    merge([(1, "a", 202401), (2, "b", 202402), (None, "x", 202402)])
    out = merge([(2, "changed", 202402), (3, "c", 202402), (4, "d", 202403)])
    assert {r.k: r.v for r in out.collect()} == {1: "a", 2: "b", 3: "c", 4: "d"}
    assert merge([]).count() == 4


def test_numbers_outside_a_column_type_load_as_null(spark, odd):
    from tidemark.plans import weather
    from tidemark.sources.tables import load

    # a made-up visibility that no int holds
    files = load(spark, odd, "weather_snapshots").withColumn("visibility", F.lit(1 << 40))
    rows = weather.current_rows(files, load(spark, odd, "cities"))
    assert rows.count() > 0 and rows.where("visibility is not null").count() == 0


def test_partitioned_type1_merge_rewrites_only_touched_partitions(spark):
    store = TableStore.scratch(spark, "test_type1_parts")
    schema = "link string, snippet string"
    first = [(f"l{i}", f"s{i}") for i in range(40)] + [("n", None)]

    def rows(data):
        return spark.createDataFrame(data, schema).withColumn("part", F.crc32("link") % 8)

    store.merge_type1("t", rows(first), ["link"], partition="part")
    before = {r.part: r.file for r in store.read("t").selectExpr("part", "input_file_name() as file").distinct().collect()}
    later = rows([("n", "now text"), ("l3", "s3"), ("new", "x"), (None, "dropped")])
    out = store.merge_type1("t", later, ["link"], partition="part")
    got = {r.link: r.snippet for r in out.collect()}
    want = {f"l{i}": f"s{i}" for i in range(40)}
    want.update({"n": "now text", "new": "x"})
    assert got == want
    touched = {r.part for r in later.where("link is not null").collect()}
    after = {r.part: r.file for r in out.selectExpr("part", "input_file_name() as file").distinct().collect()}
    assert {p for p in after if after[p] != before.get(p)} == touched
    again = store.merge_type1("t", later, ["link"], partition="part")
    assert {r.link: r.snippet for r in again.collect()} == want

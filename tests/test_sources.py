"""Reading landed JSON trees, written here from made-up payloads."""

from __future__ import annotations

import csv
import json
import os
import tempfile

from pyspark.sql import types as T

from tidemark.plans import weather
from tidemark.sources.store import TableStore
from tidemark.sources.tables import scan_csv

SCHEMA = T.StructType([T.StructField("dt", T.LongType()), T.StructField("temp", T.DoubleType())])


def _land(root, entity, batch, name, payload):
    folder = os.path.join(root, entity, batch)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(json.dumps(payload, indent=2))


def _tree():
    root = tempfile.mkdtemp(prefix="tree-")
    _land(root, "alpha", "20250101", "a.json", {"dt": 1, "temp": 1.5})
    _land(root, "alpha", "20250103", "b.json", {"dt": 2, "temp": 2.5})
    _land(root, "alpha", "20250103", "c.json", {"dt": 3, "temp": 3.5})
    _land(root, "beta", "20250102", "d.json", {"dt": 4, "temp": 4.5})
    _land(root, "beta", "20250102_Week 1", "e.json", {"dt": 5, "temp": 5.5})
    with open(os.path.join(root, "alpha", "20250103", "notes.txt"), "w") as fh:
        fh.write("not a payload")
    return root


def test_landed_snapshots_keep_bad_documents_apart(spark):
    root = tempfile.mkdtemp(prefix="snapshots-")
    # made-up payloads: complete, nearly empty, with values out of range, and cut short
    _land(root, "Alpha", "20250101", "a.json", {"dt": 3600, "main": {"temp": 1.5, "pressure": 1000}, "weather": [{"id": 1}, {}]})
    _land(root, "Alpha", "20250101", "b.json", {})
    _land(root, "beta", "20250102", "c.json", {"dt": 10**17, "visibility": 2**40, "wind": {"speed": 1e300, "deg": None}})
    with open(os.path.join(root, "beta", "20250102", "d.json"), "w") as fh:
        fh.write('{"dt": 5, "main": {"temp"')
    store = TableStore.scratch(spark, "landed")
    got = {(r.city, r.malformed, r.conditions): r for r in weather.landed_snapshots(spark, root, store).collect()}
    assert set(got) == {("Alpha", False, 2), ("Alpha", False, 0), ("beta", False, 0), ("beta", True, None)}
    full = got["Alpha", False, 2]
    assert (full.batch, full.dt.timestamp(), full.main_temp, full.main_pressure, full.rain_1h) == ("20250101", 3600, 1.5, 1000, None)
    for key in (("Alpha", False, 0), ("beta", False, 0), ("beta", True, None)):
        assert set(got[key][3:-1]) == {None}
    bad = store.read("malformed_snapshots").collect()
    assert [(r.city, r.batch, r.malformed_text[:8]) for r in bad] == [("beta", "20250102", '{"dt": 5')]


def test_csv_values_survive(spark):
    # made-up texts with everything that CSV readers tend to change
    texts = ['a, "b"', "back\\slash\\", 'ends in quote"', "line\nbreak\r\nand more", " outer blanks\t", "", "Élan", "\\\"", "#x"]
    rows = [(i, t) for i, t in enumerate(texts)]
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "texts.csv")
    with open(path, "w", newline="") as fh:
        out = csv.writer(fh, quoting=csv.QUOTE_ALL, lineterminator="\n")
        out.writerow(["id", "text"])
        out.writerows(rows)
    assert sorted(tuple(r) for r in scan_csv(spark, path, "id bigint, text string").collect()) == rows


def test_number_exports_are_read_by_many_tasks(spark):
    path = tempfile.mkdtemp(prefix="csv-")
    spark.range(200_000).selectExpr("id", "id / 7 as share").coalesce(1).write.csv(f"{path}/scores.csv", header=True, quoteAll=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500k")
    try:
        read = scan_csv(spark, f"{path}/scores.csv", "id bigint, share double", split=True)
        assert read.rdd.getNumPartitions() > 4
        assert read.selectExpr("count(*)", "sum(id)", "max(share)").first()[:] == (200_000, 19_999_900_000, 199_999 / 7)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

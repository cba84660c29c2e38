"""CSV export parsing on hand-written file bodies (all made up for the test), checked against Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from tracklens import catalog
from tracklens.sources import csv_export as X

HEADER = ",".join(catalog.RAW_DATA_COLUMNS)


def _line(idx, tid, **over):
    vals = {"track_id": tid, "artists": "Some Band", "album_name": "LP", "track_name": "Tune", "popularity": "50",
            "duration_ms": "200000", "explicit": "False", "danceability": "0.5", "energy": "0.6", "key": "5",
            "loudness": "-6.5", "mode": "1", "speechiness": "0.05", "acousticness": "0.1",
            "instrumentalness": "0.0", "liveness": "0.1", "valence": "0.4", "tempo": "120.0",
            "time_signature": "4", "track_genre": "pop"}
    vals.update(over)
    fields = [vals[c] for c in catalog.RAW_DATA_COLUMNS]
    return ",".join(([str(idx)] if idx is not None else []) + fields)


BODY_WITH_INDEX = "\n".join([
    "," + HEADER,
    _line(0, "a1", track_name='"x ""y"", z"', artists="NA"),
    _line(1, "a2", track_name='"two\nlines"', explicit="TRUE"),
    _line(2, "a3", popularity="12O"),
    _line(3, "a4") + ",extra",
    _line(4, "a5", danceability="-1.#IND", energy="1e-3", album_name='""'),
    _line(5, "a6", duration_ms='"1,234"'),
    _line(6, "a7", key="", mode="null", explicit="false"),
]) + "\r\n"

BODY_NO_INDEX = "\r\n".join([HEADER, _line(None, "b1"), _line(None, "b2", tempo="--"),
                             _line(None, "b3", explicit="yes")])


def _files(spark):
    t = dt.datetime(2026, 3, 2)
    return spark.createDataFrame([(1, "one.csv", t, BODY_WITH_INDEX), (2, "two.csv", t, BODY_NO_INDEX)],
                                 "file_id long, file_name string, exported_at timestamp, body string")


def test_scan_and_quarantine(spark):
    files = _files(spark)
    good = {r["track_id"]: r for r in X.csv_scan(files).collect()}
    bad = sorted((r["file_id"], r["record_no"], r["reason"]) for r in X.csv_quarantine(files).collect())
    assert bad == [(1, 2, "bad_value:popularity"), (1, 3, "field_count"), (1, 5, "bad_value:duration_ms"),
                   (2, 1, "bad_value:tempo"), (2, 2, "bad_value:explicit")]
    assert set(good) == {"a1", "a2", "a5", "a7", "b1"}
    assert good["a1"]["track_name"] == 'x "y", z' and good["a1"]["artists"] is None
    assert good["a1"]["row_id"] == 0 and good["a1"]["record_no"] == 0
    assert good["a2"]["track_name"] == "two\nlines" and good["a2"]["explicit"] is True
    assert good["a5"]["danceability"] is None and good["a5"]["energy"] == 0.001 and good["a5"]["album_name"] is None
    assert good["a7"]["key"] is None and good["a7"]["mode"] is None and good["a7"]["explicit"] is False
    assert good["b1"]["row_id"] is None and good["b1"]["record_no"] == 0 and good["b1"]["time_signature"] == 4


def test_every_record_is_good_or_quarantined(spark):
    files = _files(spark)
    records = 0
    for body in (BODY_WITH_INDEX, BODY_NO_INDEX):
        records += len(list(csv.reader(io.StringIO(body, newline="")))) - 1
    assert X.csv_scan(files).count() + X.csv_quarantine(files).count() == records


def test_real_export_files_round_trip(spark, sf001):
    files = spark.read.parquet(f"{sf001}/export_files.parquet")
    bodies = files.select("body").collect()
    records = sum(len(list(csv.reader(io.StringIO(r["body"], newline="")))) - 1 for r in bodies)
    assert X.csv_scan(files).count() + X.csv_quarantine(files).count() == records


def test_quotes_inside_and_unclosed_fields_lose_no_record(spark):
    body = "\n".join(["," + HEADER, _line(0, "c1", track_name='7" mix'), _line(1, "c2", track_name='12" mix', album_name='"a, ""b"""'),
                      _line(2, "c3"), _line(3, "c4", track_name='"open')]) + "\n"
    files = spark.createDataFrame([(1, "q.csv", dt.datetime(2026, 3, 2), body)],
                                  "file_id long, file_name string, exported_at timestamp, body string")
    good = {r["track_id"]: r for r in X.csv_scan(files).collect()}
    assert good["c1"]["track_name"] == '7" mix' and good["c2"]["track_name"] == '12" mix'
    assert good["c2"]["album_name"] == 'a, "b"' and "c3" in good
    assert len(good) + X.csv_quarantine(files).count() == 4


def test_bodies_stored_together_are_split_by_several_tasks(spark):
    bodies = [(k, None, f",track_id\n0,made-up-{k}\n1,\"a\nb\"\n") for k in range(12)] + [(12, None, ""), (13, None, None), (14, None, ",track_id\n")]
    files = spark.createDataFrame(bodies, "file_id long, exported_at timestamp, body string").coalesce(1)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        found = X.split_records(files).select("file_id", "record_no", "record", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert len({r["task"] for r in found}) > 1
    assert sorted((r["file_id"], r["record_no"], r["record"]) for r in found) == [
        x for k in range(12) for x in ((k, 0, f"0,made-up-{k}"), (k, 1, '1,"a\nb"'))]

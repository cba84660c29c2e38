"""Batch ETL: published tables equal the queries, reruns replace outputs, missing input writes nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from tracklens import catalog
from tracklens.plans import analytics as A
from tracklens.plans import cleaning_jobs as CJ
from tracklens.plans import etl


def _same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_etl_publishes_tables_and_report(spark, sf0001):
    out = tempfile.mkdtemp(prefix="etl-")
    for _ in range(2):  # a rerun replaces every output
        report = etl.etl_job(spark, sf0001, out).first()
    assert _same(spark.read.parquet(os.path.join(out, "tracks")), CJ.clean_tracks(spark, sf0001))
    assert _same(spark.read.parquet(os.path.join(out, "genre_summary")), A.genre_summary(spark, sf0001))
    assert _same(spark.read.parquet(os.path.join(out, "artist_summary")), A.artist_summary(spark, sf0001))
    audit = {r["rule"]: r["rows_removed"] for r in CJ.cleaning_audit(spark, sf0001).collect()}
    raw_rows = spark.read.parquet(f"{sf0001}/track_rows.parquet").count()
    assert report["start_rows"] == raw_rows
    assert report["end_rows"] == raw_rows - sum(audit.values())
    assert report["issues_fixed"][0] == "Dropped unnamed index column"
    assert len(spark.read.json(os.path.join(out, "quality_report")).collect()) == 1
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert _same(rejects, CJ.cleaning_rejects(spark, sf0001))
    assert rejects.count() == raw_rows - report["end_rows"]


def test_etl_fails_and_writes_nothing_without_input(spark):
    empty = tempfile.mkdtemp(prefix="no-input-")
    out = os.path.join(tempfile.mkdtemp(prefix="etl-"), "out")
    with pytest.raises(AnalysisException):
        etl.etl_job(spark, empty, out)
    assert not os.path.exists(out)


def test_csv_etl_matches_cleaning_of_parsed_records(spark, sf001):
    out = tempfile.mkdtemp(prefix="csv-etl-")
    report = etl.csv_etl_job(spark, sf001, out).first()
    scanned = etl.csv_scan(spark, sf001).count()
    tracks = spark.read.parquet(os.path.join(out, "tracks")).count()
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert report["start_rows"] == scanned and report["end_rows"] == tracks
    rejects = spark.read.parquet(os.path.join(out, "rejects")).count()
    assert rejects + tracks == scanned
    assert quarantined == etl.csv_quarantine(spark, sf001).count()


def test_folder_of_csv_files_gives_the_same_tracks(spark, sf0001):
    """Ordinary files, with LF or CR LF as record end, against the export files held in a table."""
    want = tempfile.mkdtemp(prefix="csv-etl-")
    etl.csv_etl_job(spark, sf0001, want)
    rows = spark.read.parquet(f"{sf0001}/export_files.parquet").orderBy("exported_at", "file_id").collect()
    for ends in (lambda t: t, lambda t: t.replace("\r\n", "\n")):
        folder, out = tempfile.mkdtemp(prefix="exports-"), tempfile.mkdtemp(prefix="folder-etl-")
        for k, r in enumerate(rows):
            with open(os.path.join(folder, f"part {k:05d}.CSV" if k % 2 else f"part {k:05d}.csv"), "w", encoding="utf-8", newline="") as f:
                f.write(("\ufeff" if k == 1 else "") + ends(r["body"]))
        with open(os.path.join(folder, "readme.txt"), "w") as f:
            f.write("not an export")
        tracks = etl.csv_folder_etl(spark, folder, out)
        assert _same(tracks, spark.read.parquet(os.path.join(want, "tracks"))) and tracks.count() > 50
        for table in ("genre_summary", "artist_summary"):
            assert _same(spark.read.parquet(os.path.join(out, table)), spark.read.parquet(os.path.join(want, table)))
        assert spark.read.parquet(os.path.join(out, "quarantine")).count() == etl.csv_quarantine(spark, sf0001).count()


def test_folder_without_csv_files_fails_and_writes_nothing(spark):
    folder, out = tempfile.mkdtemp(prefix="exports-"), os.path.join(tempfile.mkdtemp(prefix="folder-etl-"), "out")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("no export")
    with pytest.raises(ValueError):
        etl.csv_folder_etl(spark, folder, out)
    assert not os.path.exists(out)


def test_index_column_is_noticed_in_a_file_with_only_a_header(spark):
    header = ",".join(catalog.RAW_DATA_COLUMNS)
    schema = "file_id long, exported_at timestamp, body string"
    for first, dropped in ((",", True), ("", False)):
        files = spark.createDataFrame([(1, None, first + header + "\n"), (2, None, header + "\n")], schema)
        report = etl.publish_exports(files, tempfile.mkdtemp(prefix="header-")).first()
        assert ("Dropped unnamed index column" in report["issues_fixed"]) == dropped and report["start_rows"] == 0


@pytest.mark.parametrize("job", [A.genre_summary, A.artist_summary, CJ.cleaning_rejects, etl.csv_quarantine, CJ.quality_report],
                         ids=lambda job: job.__name__)
def test_single_outputs_are_written_and_replaced(spark, sf001, job):
    out = os.path.join(tempfile.mkdtemp(prefix="single-"), "table")
    for _ in range(2):
        returned = job(spark, sf001, out)
    written = spark.read.json(out) if job is CJ.quality_report else spark.read.parquet(out)
    assert written.count() == returned.count() > 0 and sorted(written.columns) == sorted(returned.columns)


def test_outputs_of_different_inputs_stay_apart(spark, sf0001, odd_dir):
    first = A.genre_summary(spark, sf0001)
    before = sorted(map(repr, first.collect()))
    A.genre_summary(spark, odd_dir)
    assert sorted(map(repr, first.collect())) == before


def test_leaderboard_pages_cover_the_board(spark, sf0001):
    pages = [A.leaderboard_page(spark, sf0001, "artists", True, k).collect() for k in (0, 1, 2)]
    assert [r["position"] for p in pages for r in sorted(p)] == list(range(1, 26)) and not pages[2]
    names = [r["artists"] for p in pages for r in sorted(p)]
    assert names == sorted(names)

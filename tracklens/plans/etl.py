"""Batch ETL: clean the raw catalog and publish tracks, genre and artist summaries and the report.

The kept listings (one row per track id, with the rule each fails) are
computed once and checkpointed to the shared checkpoint folder; the clean
tracks, the audit and the report all read that checkpoint, and the summaries
read the published tracks table, so no step repeats the dedup shuffle.
Every output is replaced whole on a rerun.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklens.operators import cleaning as C
from tracklens.plans.analytics import artist_summary_of, genre_summary_of
from tracklens.session import work_dir
from tracklens.sources import csv_export as X
from tracklens.sources.tables import (
    default_output, overwrite_all, overwrite_parquet, published, read_table, read_track_rows, write_json_report,
)

REPORT_SCHEMA = T.StructType([
    T.StructField("start_rows", T.LongType()),
    T.StructField("issues_fixed", T.ArrayType(T.StringType())),
    T.StructField("end_rows", T.LongType()),
    T.StructField("rows_removed", T.LongType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("timestamp", T.StringType()),
])


def publish_catalog(raw: DataFrame, out_dir: str, order: str = "row_id",
                    index_column_dropped: Column | bool = True) -> DataFrame:
    """Clean `raw` and write `tracks`, `genre_summary`, `artist_summary`, `rejects` and `quality_report`.

    `raw` carries `_pos`, a unique position of each physical record, which
    tells repeated copies of a record apart in `rejects` (the quarantine of
    removed rows with the rule each failed). Returns the report as written.
    """
    spark = raw.sparkSession
    work_dir(spark)
    # one grouped pass: the kept copy of every track with its reason, pinned in the checkpoint folder
    listings = C.first_listings(raw, order=[order, "_pos"]).checkpoint(eager=True)
    overwrite_parquet(C.cleaning_rejects(raw, "_pos", order, listings=listings),
                      os.path.join(out_dir, "rejects"))
    raw = raw.drop("_pos")
    tracks_path = os.path.join(out_dir, "tracks")
    overwrite_parquet(C.finish_clean(listings.where(F.col("reason").isNull())), tracks_path)
    tracks = spark.read.parquet(tracks_path)
    overwrite_all([(genre_summary_of(tracks), os.path.join(out_dir, "genre_summary")),
                   (artist_summary_of(tracks), os.path.join(out_dir, "artist_summary"))])
    audit = C.cleaning_audit(raw, listings)
    report = C.quality_report(raw, audit, index_column_dropped=index_column_dropped)
    report_path = os.path.join(out_dir, "quality_report")
    write_json_report(report, report_path)
    return spark.read.schema(REPORT_SCHEMA).json(report_path)


def etl_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean `track_rows` and publish the tables and the quality report; returns the report.

    Fails before writing anything when the input table is missing.
    """
    raw = read_track_rows(spark, tables_dir, with_position=True)
    out = out_dir or default_output(spark, "etl_job", tables_dir)
    return publish_catalog(raw, out)


def csv_etl_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ETL from raw CSV export files: parse, quarantine bad records, clean, publish; returns the report.

    File order (exported_at, then file_id, then record position) replaces the
    index column when keeping the first listing of a track.
    """
    files = read_table(spark, tables_dir, "export_files", ["file_id", "exported_at", "body"])
    if files.isEmpty():
        raise ValueError("no export files to load")
    return publish_exports(files, out_dir or default_output(spark, "csv_etl_job", tables_dir))


def csv_folder_etl(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The same ETL from a folder of ordinary CSV files; returns the published tracks.

    File names, then positions in the file, give the order of listings. Fails
    before writing anything when the folder holds no CSV file.
    """
    out = out_dir or default_output(spark, "csv_folder_etl", folder)
    publish_exports(X.read_csv_folder(spark, folder), out)
    return spark.read.parquet(os.path.join(out, "tracks"))


def publish_exports(files: DataFrame, out: str) -> DataFrame:
    """Parse export files (file_id, exported_at, body), write `quarantine`, and publish the catalog of the good records."""
    work_dir(files.sparkSession)
    parsed = X.parse_records(X.split_records(files)).checkpoint(eager=True)
    overwrite_parquet(parsed.where(F.col("reason").isNotNull()).select("file_id", "record_no", "reason"),
                      os.path.join(out, "quarantine"))
    raw = _ordered_records(parsed)
    # the header tells, also in files without records
    any_index = files.select(F.bool_or(F.col("body").startswith(","))).scalar()
    body = raw.drop("file_id", "record_no")
    return publish_catalog(body, out, order="_order", index_column_dropped=any_index)


def _ordered_records(parsed: DataFrame) -> DataFrame:
    """The good records with their place among all files (`_order`) and their identity (`_pos`)."""
    return parsed.where(F.col("reason").isNull()).select(
        *X.SCAN_COLUMNS, F.struct("exported_at", "file_id", "record_no").alias("_order"), F.struct("file_id", "record_no").alias("_pos"))


def clean_export_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracks that `csv_etl_job` publishes, without publishing them."""
    files = read_table(spark, tables_dir, "export_files", ["file_id", "exported_at", "body"])
    raw = _ordered_records(X.parse_records(X.split_records(files))).drop("file_id", "record_no", "_pos")
    return C.finish_clean(C.first_listings(raw, order="_order").where(F.col("reason").isNull()))


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed track records of the raw CSV export files (missing-value tokens as NULL)."""
    return X.csv_scan(read_table(spark, tables_dir, "export_files", ["file_id", "exported_at", "body"]))


def csv_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine the malformed records of the CSV export files with the reason each was rejected; returns the quarantine table."""
    rejects = X.csv_quarantine(read_table(spark, tables_dir, "export_files", ["file_id", "exported_at", "body"]))
    return published(rejects, out_dir or default_output(spark, "csv_quarantine", tables_dir))

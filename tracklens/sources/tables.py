"""Reading and publishing catalog tables (Parquet) and the JSON quality report."""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens import catalog
from tracklens.session import work_dir


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    base = tables_dir.rstrip("/")
    single = f"{base}/{name}.parquet"
    return single


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read a stored table, whole or only `columns`; fails if it is missing.

    Only the listed columns reach the Parquet reader (`ReadSchema`), and
    filters applied later are pushed into the scan by Catalyst.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_track_rows(spark: SparkSession, tables_dir: str, with_position: bool = False) -> DataFrame:
    """The raw catalog (`track_rows`), typed as the catalog schema.

    With `with_position`, adds `_pos`: the record's file and row index in the
    Parquet file. It tells apart repeated copies of one record and is stable
    when a task is retried, unlike an id made after a shuffle.
    """
    df = read_table(spark, tables_dir, "track_rows")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in catalog.RAW_SCHEMA.fields]
    cols += [F.col(c) for c in catalog.LINEAGE_COLUMNS if c in df.columns]
    if with_position:
        cols.append(F.struct(F.col("_metadata.file_path").alias("file"),
                             F.col("_metadata.row_index").alias("row")).alias("_pos"))
    return df.select(*cols)


def read_track_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored hold-out rows: one row per (model, track_id) with label, prediction and score."""
    return read_table(spark, tables_dir, "track_scores",
                      ["score_id", "model", "track_id", "label", "prediction", "score"])


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Publish `df` at `path`, replacing what was there.

    Spark's file commit protocol writes the new files under a temporary
    folder and moves them in on job commit, so a rerun, or a run restarted
    after a failure, leaves one complete copy and never an appended or mixed one.
    """
    df.write.mode("overwrite").parquet(path)


def published(df: DataFrame, path: str) -> DataFrame:
    """Publish `df` at `path`, replacing what was there, and return the written table."""
    overwrite_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def default_output(spark: SparkSession, job: str, source: str) -> str:
    """Where a job writes when it is given no folder: one place per job and source, so that sources do not replace each other."""
    return work_dir(spark, "outputs", job, hashlib.md5(source.rstrip("/").encode()).hexdigest()[:16])


def write_json_report(report: DataFrame, path: str) -> None:
    """Write a one-row report as one JSON document (a single JSON-lines file)."""
    report.coalesce(1).write.mode("overwrite").json(path)


def overwrite_all(outputs: list[tuple[DataFrame, str]], parallel: int = 4) -> None:
    """Publish several independent tables; their Spark jobs run side by side.

    A Spark application runs jobs submitted from several threads at once, so
    small outputs share the cluster instead of waiting for each other.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(outputs)))) as pool:
        for f in [pool.submit(overwrite_parquet, df, path) for df, path in outputs]:
            f.result()

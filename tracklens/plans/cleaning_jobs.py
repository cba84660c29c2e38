"""Cleaning and validation jobs over the raw catalog table `track_rows`.

Each public function takes a SparkSession and the folder holding the tables
and returns a lazy DataFrame. The `*_SQL` constants state the same results in
DuckDB SQL over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens import catalog
from tracklens.operators import cleaning as C
from tracklens.plans.sql_text import CLEAN_CTES, is_nan_sql, normalize_sql, with_clean
from tracklens.sources.tables import default_output, published, read_track_rows, write_json_report


def clean_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean catalog: first listing per track, valid rows only, clipped and derived columns."""
    return C.clean_tracks(read_track_rows(spark, tables_dir))


CLEAN_TRACKS_SQL = with_clean("SELECT * FROM clean")


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first listing (smallest row_id) of every track id, unchanged, before any other rule."""
    return C.dedup_keep_first(read_track_rows(spark, tables_dir))


DEDUP_KEEP_FIRST_SQL = """SELECT * FROM track_rows
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY row_id) = 1"""


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed by each cleaning rule, each row charged to the first rule it fails."""
    return C.cleaning_audit(read_track_rows(spark, tables_dir))


CLEANING_AUDIT_SQL = f"""WITH {CLEAN_CTES},
counts AS (
  SELECT (SELECT count(*) FROM track_rows) - count(*) AS duplicate,
         count(*) FILTER (WHERE reason = 'null_required') AS null_required,
         count(*) FILTER (WHERE reason = 'bad_duration') AS bad_duration,
         count(*) FILTER (WHERE reason = 'too_long') AS too_long
  FROM listings
)
SELECT CAST(1 AS INTEGER) AS rule_order, 'duplicate' AS rule, CAST(duplicate AS BIGINT) AS rows_removed FROM counts
UNION ALL SELECT 2, 'null_required', null_required FROM counts
UNION ALL SELECT 3, 'bad_duration', bad_duration FROM counts
UNION ALL SELECT 4, 'too_long', too_long FROM counts"""


def cleaning_audit_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning audit per source file (dedup still runs over the whole table)."""
    return C.cleaning_audit_by_file(read_track_rows(spark, tables_dir))


CLEANING_AUDIT_BY_FILE_SQL = f"""WITH {CLEAN_CTES},
per_file AS (SELECT source_file, count(*) AS rows FROM track_rows GROUP BY source_file),
kept AS (
  SELECT source_file, count(*) AS listings,
         count(*) FILTER (WHERE reason IS NULL) AS kept,
         count(*) FILTER (WHERE reason = 'null_required') AS null_required,
         count(*) FILTER (WHERE reason = 'bad_duration') AS bad_duration,
         count(*) FILTER (WHERE reason = 'too_long') AS too_long
  FROM listings GROUP BY source_file
)
SELECT p.source_file, CAST(p.rows AS BIGINT) AS rows, CAST(coalesce(k.kept, 0) AS BIGINT) AS kept,
       CAST(p.rows - coalesce(k.listings, 0) AS BIGINT) AS duplicate,
       CAST(coalesce(k.null_required, 0) AS BIGINT) AS null_required,
       CAST(coalesce(k.bad_duration, 0) AS BIGINT) AS bad_duration,
       CAST(coalesce(k.too_long, 0) AS BIGINT) AS too_long
FROM per_file p LEFT JOIN kept k USING (source_file)"""


def cleaning_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine every raw row that cleaning removes, with the first rule it fails; returns the quarantine table."""
    rejects = C.cleaning_rejects(read_track_rows(spark, tables_dir, with_position=True))
    return published(rejects, out_dir or default_output(spark, "cleaning_rejects", tables_dir))


CLEANING_REJECTS_SQL = f"""WITH {CLEAN_CTES},
tagged AS (
  SELECT row_id, track_id,
         row_number() OVER (PARTITION BY track_id ORDER BY row_id) AS rn,
         CASE WHEN track_name IS NULL OR artists IS NULL OR track_genre IS NULL OR popularity IS NULL
              THEN 'null_required' WHEN duration_ms IS NULL OR duration_ms <= 0 THEN 'bad_duration'
              WHEN duration_ms > {catalog.MAX_DURATION_MS} THEN 'too_long' END AS reason
  FROM raw
)
SELECT row_id, track_id, CASE WHEN rn > 1 THEN 'duplicate' ELSE reason END AS reason
FROM tagged WHERE rn > 1 OR reason IS NOT NULL"""


def quality_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The one-row data quality report of cleaning the raw catalog, as written in one JSON document."""
    raw = read_track_rows(spark, tables_dir)
    report, path = C.quality_report(raw, C.cleaning_audit(raw)), out_dir or default_output(spark, "quality_report", tables_dir)
    write_json_report(report, path)
    return spark.read.schema(report.schema).json(path)


def duplicate_track_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track ids listed on several raw rows: how often, under how many genres, which listing is kept."""
    return C.duplicate_track_groups(read_track_rows(spark, tables_dir))


DUPLICATE_TRACK_GROUPS_SQL = f"""SELECT track_id, count(*) AS records, count(DISTINCT row_id) AS listings,
       count(DISTINCT {normalize_sql('track_genre')}) AS genres,
       min(row_id) AS kept_row_id, arg_min_null(track_genre, row_id) AS kept_genre
FROM track_rows WHERE track_id IS NOT NULL
GROUP BY track_id HAVING count(*) > 1"""


def genre_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw genre spelling with its normalized genre and the raw rows using it."""
    return C.genre_normalization(read_track_rows(spark, tables_dir))


GENRE_NORMALIZATION_SQL = f"""SELECT track_genre AS raw_genre, {normalize_sql('track_genre')} AS genre,
       count(*) AS rows
FROM track_rows WHERE track_genre IS NOT NULL GROUP BY track_genre"""


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column: missing, out-of-range and distinct values."""
    return C.raw_column_profile(read_track_rows(spark, tables_dir))


def _profile_sql() -> str:
    parts = []
    for c in catalog.RAW_DATA_COLUMNS:
        v = f"CASE WHEN {is_nan_sql(c)} THEN NULL ELSE {c} END" if c in catalog.DOUBLE_COLUMNS else c
        if c in catalog.RANGE_CHECKS:
            lo, hi = catalog.RANGE_CHECKS[c]
            oor = f"CAST(count(*) FILTER (WHERE {v} < {lo} OR {v} > {hi}) AS BIGINT)"
        elif c == "duration_ms":
            oor = f"CAST(count(*) FILTER (WHERE {v} <= 0 OR {v} > {catalog.MAX_DURATION_MS}) AS BIGINT)"
        else:
            oor = "CAST(NULL AS BIGINT)"
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) FILTER (WHERE {v} IS NULL) AS BIGINT) AS missing, {oor} AS out_of_range, "
            f"CAST(count(DISTINCT {v}) AS BIGINT) AS distinct_values FROM track_rows")
    return "\nUNION ALL ".join(parts)


RAW_COLUMN_PROFILE_SQL = _profile_sql()


def model_input_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean tracks with all 14 model features and the hit label present."""
    return C.model_input_rows(clean_tracks(spark, tables_dir))


_FEATURE_LIST = ", ".join(catalog.MODEL_FEATURES)
_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in [*catalog.MODEL_FEATURES, "is_hit"])
MODEL_INPUT_ROWS_SQL = with_clean(
    f"SELECT track_id, {_FEATURE_LIST}, is_hit FROM clean WHERE {_NOT_NULL}")


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and hit rate of the modelling set."""
    rows = model_input_rows(spark, tables_dir)
    return rows.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("is_hit") == F.lit(1)).alias("hits")).select(
        "rows", "hits", F.try_divide(F.col("hits"), F.col("rows")).alias("hit_rate"))


CLASS_BALANCE_SQL = with_clean(
    f"SELECT count(*) AS rows, count(*) FILTER (WHERE is_hit = 1) AS hits, "
    f"CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE is_hit = 1)) / count(*) END AS hit_rate "
    f"FROM clean WHERE {_NOT_NULL}")

"""Jobs over the landing days of the raw catalog, and over tracks and artists that go under several names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens import catalog
from tracklens.functions.columns import name_set_key, normalize_text, utc_date
from tracklens.operators import cleaning as C
from tracklens.operators.change_feed import track_changes
from tracklens.operators.comparison import category_overlap, distribution_gaps
from tracklens.plans.cleaning_jobs import clean_tracks
from tracklens.plans.etl import clean_export_tracks
from tracklens.plans.sql_text import normalize_sql, with_clean
from tracklens.sources.scratch import Scratch
from tracklens.sources.tables import default_output, published, read_track_rows

DRIFT_FEATURES = ["danceability", "energy", "valence", "acousticness", "speechiness", "instrumentalness", "liveness"]


def catalog_change_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the tracks that each landing day added to, updated in or removed from the clean catalog; returns the change log."""
    return published(track_changes(read_track_rows(spark, tables_dir)), out_dir or default_output(spark, "catalog_change_feed", tables_dir))


def genre_drift_by_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean tracks and their mean audio features per genre and the UTC day on which the kept listing landed."""
    kept = C.first_listings(read_track_rows(spark, tables_dir)).where("reason is null")
    clean = C.finish_clean(kept, "landed_at")
    return clean.groupBy(utc_date("landed_at").alias("landing_day"), "track_genre").agg(
        F.count(F.lit(1)).alias("tracks"), *[F.avg(f).alias(f) for f in DRIFT_FEATURES])


GENRE_DRIFT_BY_LANDING_DAY_SQL = with_clean(
    "SELECT CAST(l.landed_at AS DATE) AS landing_day, c.track_genre, count(*) AS tracks, "
    + ", ".join(f"avg(c.{f}) AS {f}" for f in DRIFT_FEATURES)
    + " FROM clean c JOIN listings l ON c.track_id IS NOT DISTINCT FROM l.track_id GROUP BY ALL")


def artist_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists strings that differ only by case, outer white space or order of the names, each with its clean tracks."""
    strings = clean_tracks(spark, tables_dir).groupBy("artists").agg(F.count(F.lit(1)).alias("tracks")).withColumn("artists_key", name_set_key("artists"))
    keys = strings.groupBy("artists_key").agg(F.count(F.lit(1)).alias("_strings"), F.sum("tracks").alias("key_tracks")).where("_strings > 1")
    return strings.join(keys, "artists_key").select("artists_key", "artists", "tracks", "key_tracks")


_ARTISTS_KEY_SQL = f"array_to_string(list_sort(list_transform(string_split(artists, ';'), lambda x: {normalize_sql('x')})), ';')"
ARTIST_NAME_VARIANTS_SQL = with_clean(
    f""", s AS (SELECT {_ARTISTS_KEY_SQL} AS artists_key, artists, count(*) AS tracks FROM clean GROUP BY ALL)
SELECT artists_key, artists, tracks, CAST(sum(tracks) OVER (PARTITION BY artists_key) AS BIGINT) AS key_tracks
FROM s QUALIFY count(*) OVER (PARTITION BY artists_key) > 1""")


def songs_with_several_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs that the clean catalog holds under several track ids: same title and artists, whatever their spelling."""
    songs = clean_tracks(spark, tables_dir).groupBy(normalize_text("track_name").alias("song"), name_set_key("artists").alias("artists_key"))
    return songs.agg(F.count(F.lit(1)).alias("tracks"), F.count_distinct("track_genre").alias("genres"), F.count_if(F.col(catalog.LABEL) == 1).alias("hits"),
                     F.min("popularity").alias("min_popularity"), F.max("popularity").alias("max_popularity")).where("tracks > 1")


SONGS_WITH_SEVERAL_IDS_SQL = with_clean(
    f"SELECT {normalize_sql('track_name')} AS song, {_ARTISTS_KEY_SQL} AS artists_key, count(*) AS tracks,"
    " count(DISTINCT track_genre) AS genres, count(*) FILTER (WHERE is_hit = 1) AS hits,"
    " min(popularity) AS min_popularity, max(popularity) AS max_popularity FROM clean GROUP BY ALL HAVING count(*) > 1")


def genre_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres that list the same tracks in the raw catalog, before the cleaning keeps one genre per track."""
    listed = read_track_rows(spark, tables_dir).select("track_id", normalize_text("track_genre").alias("genre"))
    return category_overlap(listed, "track_id", "genre").toDF("genre_a", "genre_b", "shared_tracks", "tracks_a", "tracks_b", "overlap")


GENRE_OVERLAP_SQL = f"""WITH l AS (SELECT DISTINCT track_id, {normalize_sql('track_genre')} AS genre FROM track_rows
    WHERE track_id IS NOT NULL AND track_genre IS NOT NULL),
sizes AS (SELECT genre, count(*) AS n FROM l GROUP BY genre),
pairs AS (SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS shared_tracks
    FROM l a JOIN l b ON a.track_id = b.track_id AND a.genre < b.genre GROUP BY ALL)
SELECT genre_a, genre_b, shared_tracks, a.n AS tracks_a, b.n AS tracks_b, shared_tracks / (a.n + b.n - shared_tracks) AS overlap
FROM pairs JOIN sizes a ON a.genre = genre_a JOIN sizes b ON b.genre = genre_b"""


def export_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each model feature of the tracks in new export files departs from the catalog that the models learned from."""
    gaps = distribution_gaps(clean_tracks(spark, tables_dir), clean_export_tracks(spark, tables_dir), catalog.MODEL_FEATURES, Scratch(spark, "feature-drift"))
    return gaps.toDF("feature", "catalog_values", "catalog_missing", "export_values", "export_missing", "max_gap")

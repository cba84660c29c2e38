"""The analytic questions and dashboard tables over the clean catalog.

Functions named `*_of` take the clean tracks DataFrame (so a report can clean
once and reuse it); the others take a SparkSession and the tables folder.
Each `*_SQL` constant states the same result in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklens import catalog
from tracklens.functions.columns import exact_mean, keyword_tag, label_map
from tracklens.operators import distributions as D
from tracklens.operators.summaries import (
    Mean, grouped_summary, leaderboard_page as page_of, rank_rows, segment_comparison, to_long, top_k,
)
from tracklens.plans.cleaning_jobs import clean_tracks
from tracklens.plans.sql_text import rounded_mean_sql as rm, with_clean
from tracklens.sources.tables import default_output, published

CORRELATION_COLUMNS = [*catalog.AUDIO_FEATURES, "popularity", "tempo", "loudness"]
BOX_FEATURES = ["popularity", "danceability", "energy", "valence", "loudness"]
REGION_METRICS = ["avg_popularity", "avg_danceability", "avg_energy", "avg_valence"]


def _region(c: str = "track_genre"):
    return keyword_tag(c, catalog.SOUTH_ASIAN_KEYWORDS, catalog.SOUTH_ASIAN_REGION, catalog.GLOBAL_REGION)


_REGION_SQL = ("CASE WHEN " + " OR ".join(f"contains(track_genre, '{k}')" for k in catalog.SOUTH_ASIAN_KEYWORDS)
               + f" THEN '{catalog.SOUTH_ASIAN_REGION}' ELSE '{catalog.GLOBAL_REGION}' END")


# --- published summaries ----------------------------------------------------

def genre_summary_of(clean: DataFrame) -> DataFrame:
    means = [Mean("avg_popularity", "popularity", 3, integral=True),
             Mean("avg_danceability", "danceability", 3),
             Mean("avg_energy", "energy", 3),
             Mean("hit_rate", "is_hit", 3, integral=True)]
    return grouped_summary(clean, "track_genre", means, count_column="track_id")


def genre_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish per genre: tracks, mean popularity, danceability and energy, and hit rate (3 decimals); returns the table."""
    return published(genre_summary_of(clean_tracks(spark, tables_dir)), out_dir or default_output(spark, "genre_summary", tables_dir))


GENRE_SUMMARY_SQL = with_clean(
    f"SELECT track_genre, count(track_id) AS total_tracks, {rm('popularity', 3, integral=True)} AS avg_popularity,"
    f" {rm('danceability', 3)} AS avg_danceability, {rm('energy', 3)} AS avg_energy,"
    f" {rm('is_hit', 3, integral=True)} AS hit_rate FROM clean GROUP BY track_genre")


def _artist_board(clean: DataFrame, k: int) -> DataFrame:
    agg = grouped_summary(clean, "artists", [Mean("avg_popularity", "popularity", 2, integral=True)],
                          count_column="track_id")
    ranked = top_k(agg, [F.col("total_tracks").desc(), F.col("artists").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "artists", "total_tracks", "avg_popularity")


def artist_summary_of(clean: DataFrame) -> DataFrame:
    return _artist_board(clean, 500)


def artist_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the 500 artists with the most clean tracks and their mean popularity (2 decimals); returns the table."""
    return published(artist_summary_of(clean_tracks(spark, tables_dir)), out_dir or default_output(spark, "artist_summary", tables_dir))


def _artist_board_sql(k: int) -> str:
    return with_clean(
        f", g AS (SELECT artists, count(track_id) AS total_tracks,"
        f" {rm('popularity', 2, integral=True)} AS avg_popularity FROM clean GROUP BY artists)"
        f" SELECT CAST(row_number() OVER (ORDER BY total_tracks DESC, artists) AS INTEGER) AS rank,"
        f" artists, total_tracks, avg_popularity FROM g ORDER BY total_tracks DESC, artists LIMIT {k}"
    )


ARTIST_SUMMARY_SQL = _artist_board_sql(500)


def artist_leaderboard_of(clean: DataFrame) -> DataFrame:
    return _artist_board(clean, 25)


def artist_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard artist tab: the 25 artists with the most clean tracks."""
    return artist_leaderboard_of(clean_tracks(spark, tables_dir))


ARTIST_LEADERBOARD_SQL = _artist_board_sql(25)


# --- the six questions ---------------------------------------------------------

def top_genres_of(clean: DataFrame) -> DataFrame:
    agg = grouped_summary(clean, "track_genre",
                          [Mean("avg_popularity", "popularity", 2, "half_up", integral=True)],
                          min_count=100)
    ranked = top_k(agg, [F.col("avg_popularity").desc(), F.col("track_genre").asc()], 15)
    return ranked.select(F.col("rank").cast("int"), "track_genre", "avg_popularity", "total_tracks")


def top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q1: the 15 most popular genres among genres with at least 100 clean tracks."""
    return top_genres_of(clean_tracks(spark, tables_dir))


TOP_GENRES_SQL = with_clean(
    f", g AS (SELECT track_genre, {rm('popularity', 2, 'half_up', True)} AS avg_popularity,"
    f" count(*) AS total_tracks FROM clean GROUP BY track_genre HAVING count(*) >= 100)"
    f" SELECT CAST(row_number() OVER (ORDER BY avg_popularity DESC, track_genre) AS INTEGER) AS rank,"
    f" track_genre, avg_popularity, total_tracks FROM g ORDER BY avg_popularity DESC, track_genre LIMIT 15")


def explicit_vs_clean_of(clean: DataFrame) -> DataFrame:
    agg = grouped_summary(clean, "explicit", [
        Mean("avg_popularity", "popularity", 2, "half_up", True),
        Mean("avg_danceability", "danceability", 3, "half_up"),
        Mean("avg_energy", "energy", 3, "half_up")])
    return agg.select("explicit", label_map("explicit", catalog.EXPLICIT_LABELS).alias("label"),
                      "total_tracks", "avg_popularity", "avg_danceability", "avg_energy")


def explicit_vs_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q2: popularity, danceability and energy of explicit versus clean tracks."""
    return explicit_vs_clean_of(clean_tracks(spark, tables_dir))


EXPLICIT_VS_CLEAN_SQL = with_clean(
    f"SELECT explicit, CASE explicit WHEN 0 THEN 'Clean' WHEN 1 THEN 'Explicit' END AS label,"
    f" count(*) AS total_tracks, {rm('popularity', 2, 'half_up', True)} AS avg_popularity,"
    f" {rm('danceability', 3, 'half_up')} AS avg_danceability, {rm('energy', 3, 'half_up')} AS avg_energy"
    f" FROM clean GROUP BY explicit")


def hit_feature_profile_of(clean: DataFrame) -> DataFrame:
    agg = clean.groupBy("is_hit").agg(*[Mean(f, f, 3, "half_up").expr() for f in catalog.AUDIO_FEATURES])
    return agg.select("is_hit", label_map("is_hit", catalog.HIT_PROFILE_LABELS).alias("label"),
                      *catalog.AUDIO_FEATURES)


def hit_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q3: mean audio features of hits versus non-hits (3 decimals)."""
    return hit_feature_profile_of(clean_tracks(spark, tables_dir))


HIT_FEATURE_PROFILE_SQL = with_clean(
    "SELECT is_hit, CASE is_hit WHEN 0 THEN 'Non-Hit (popularity < 70)' WHEN 1 THEN 'Hit (popularity ≥ 70)' END"
    " AS label, " + ", ".join(f"{rm(f, 3, 'half_up')} AS {f}" for f in catalog.AUDIO_FEATURES)
    + " FROM clean GROUP BY is_hit")


def hit_profile_long_of(clean: DataFrame) -> DataFrame:
    return to_long(hit_feature_profile_of(clean), ["label"], catalog.AUDIO_FEATURES, "Feature", "Score")


def hit_profile_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q3 in long form: (label, Feature, Score)."""
    return hit_profile_long_of(clean_tracks(spark, tables_dir))


HIT_PROFILE_LONG_SQL = with_clean(
    ", p AS (SELECT is_hit, CASE is_hit WHEN 0 THEN 'Non-Hit (popularity < 70)' WHEN 1 THEN "
    "'Hit (popularity ≥ 70)' END AS label, "
    + ", ".join(f"{rm(f, 3, 'half_up')} AS {f}" for f in catalog.AUDIO_FEATURES)
    + " FROM clean GROUP BY is_hit) "
    + " UNION ALL ".join(f"SELECT label, '{f}' AS Feature, {f} AS Score FROM p" for f in catalog.AUDIO_FEATURES))


def top_artists_of(clean: DataFrame) -> DataFrame:
    agg = grouped_summary(clean, "artists", [Mean("avg_popularity", "popularity", 1, "half_up", True)])
    ranked = top_k(agg, [F.col("total_tracks").desc(), F.col("artists").asc()], 15)
    return ranked.select(F.col("rank").cast("int"), "artists", "total_tracks", "avg_popularity")


def top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q4: the 15 artists with the most clean tracks, mean popularity to 1 decimal."""
    return top_artists_of(clean_tracks(spark, tables_dir))


TOP_ARTISTS_SQL = with_clean(
    f", g AS (SELECT artists, count(*) AS total_tracks, {rm('popularity', 1, 'half_up', True)} AS avg_popularity"
    f" FROM clean GROUP BY artists)"
    f" SELECT CAST(row_number() OVER (ORDER BY total_tracks DESC, artists) AS INTEGER) AS rank,"
    f" artists, total_tracks, avg_popularity FROM g ORDER BY total_tracks DESC, artists LIMIT 15")


def genre_region_stats_of(clean: DataFrame) -> DataFrame:
    agg = grouped_summary(clean, "track_genre", [
        Mean("avg_popularity", "popularity", 2, "half_up", True),
        Mean("avg_danceability", "danceability", 3, "half_up"),
        Mean("avg_energy", "energy", 3, "half_up"),
        Mean("avg_valence", "valence", 3, "half_up")], min_count=50)
    ranked = rank_rows(agg.withColumn("region", _region()),
                       [F.col("avg_popularity").desc(), F.col("track_genre").asc()])
    return ranked.select(F.col("rank").cast("int"), "track_genre", "avg_popularity", "avg_danceability",
                         "avg_energy", "avg_valence", "total_tracks", "region")


def genre_region_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q5 first half: genres with at least 50 tracks, their means and region."""
    return genre_region_stats_of(clean_tracks(spark, tables_dir))


_GRS_CTE = (
    f", grs AS (SELECT CAST(row_number() OVER (ORDER BY avg_popularity DESC, track_genre) AS INTEGER) AS rank, *"
    f" FROM (SELECT track_genre, {rm('popularity', 2, 'half_up', True)} AS avg_popularity,"
    f" {rm('danceability', 3, 'half_up')} AS avg_danceability, {rm('energy', 3, 'half_up')} AS avg_energy,"
    f" {rm('valence', 3, 'half_up')} AS avg_valence, count(*) AS total_tracks, {_REGION_SQL} AS region"
    f" FROM clean GROUP BY track_genre HAVING count(*) >= 50))")

GENRE_REGION_STATS_SQL = with_clean(
    _GRS_CTE + " SELECT rank, track_genre, avg_popularity, avg_danceability, avg_energy, avg_valence,"
    " total_tracks, region FROM grs")


def top_global_genres_of(clean: DataFrame) -> DataFrame:
    grs = genre_region_stats_of(clean).where(F.col("region") == F.lit(catalog.GLOBAL_REGION))
    ranked = top_k(grs.drop("rank"), [F.col("avg_popularity").desc(), F.col("track_genre").asc()], 10,
                   "segment_rank")
    return ranked.select(F.col("segment_rank").cast("int"), "track_genre", "avg_popularity",
                         "avg_danceability", "avg_energy", "avg_valence", "total_tracks")


def top_global_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most popular Global genres among genres with at least 50 tracks."""
    return top_global_genres_of(clean_tracks(spark, tables_dir))


TOP_GLOBAL_GENRES_SQL = with_clean(
    _GRS_CTE + " SELECT CAST(row_number() OVER (ORDER BY rank) AS INTEGER) AS segment_rank, track_genre,"
    " avg_popularity, avg_danceability, avg_energy, avg_valence, total_tracks FROM grs"
    f" WHERE region = '{catalog.GLOBAL_REGION}' ORDER BY rank LIMIT 10")


def region_comparison_of(clean: DataFrame) -> DataFrame:
    both = segment_comparison(genre_region_stats_of(clean), "region", catalog.GLOBAL_REGION, 10)
    return both.select("track_genre", "avg_popularity", "avg_danceability", "avg_energy", "avg_valence",
                       "total_tracks", "region")


def region_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q5 second half: the 10 best Global genres plus every South Asian genre."""
    return region_comparison_of(clean_tracks(spark, tables_dir))


_RC_CTE = _GRS_CTE + (
    f", rc AS (SELECT * FROM (SELECT * FROM grs WHERE region = '{catalog.GLOBAL_REGION}' ORDER BY rank LIMIT 10)"
    f" UNION ALL SELECT * FROM grs WHERE region <> '{catalog.GLOBAL_REGION}')")

REGION_COMPARISON_SQL = with_clean(
    _RC_CTE + " SELECT track_genre, avg_popularity, avg_danceability, avg_energy, avg_valence, total_tracks,"
    " region FROM rc")


def region_metric_ranking_of(clean: DataFrame) -> DataFrame:
    rc = region_comparison_of(clean)
    metrics = ["avg_popularity", "avg_danceability"]
    long = rc.select("track_genre", "region", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])).alias("_m"))
    long = long.select("_m.metric", "track_genre", "_m.value", "region")
    # one pass over the compared genres: best 20 per metric, then positions in ascending order
    best = Window.partitionBy("metric").orderBy(F.col("value").desc(), F.col("track_genre").asc())
    top = long.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= F.lit(20))
    n = F.count(F.lit(1)).over(Window.partitionBy("metric"))
    return top.select("metric", (n + F.lit(1) - F.col("_r")).cast("int").alias("position"),
                      "track_genre", "value", "region")


def region_metric_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q5 charts: the 20 highest compared genres by popularity and by danceability, ascending."""
    return region_metric_ranking_of(clean_tracks(spark, tables_dir))


REGION_METRIC_RANKING_SQL = with_clean(
    _RC_CTE + " " + " UNION ALL ".join(
        f"SELECT * FROM (SELECT '{m}' AS metric, CAST(count(*) OVER () + 1 - row_number() OVER"
        f" (ORDER BY {m} DESC, track_genre) AS INTEGER) AS position, track_genre, {m} AS value, region"
        f" FROM (SELECT * FROM rc ORDER BY {m} DESC, track_genre LIMIT 20))"
        for m in ("avg_popularity", "avg_danceability")))


def genre_regions_of(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("track_genre").agg(F.count(F.lit(1)).alias("tracks"))
            .select("track_genre", _region().alias("region"), "tracks"))


def genre_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean genre tagged South Asian or Global by keyword, with its track count."""
    return genre_regions_of(clean_tracks(spark, tables_dir))


GENRE_REGIONS_SQL = with_clean(
    f"SELECT track_genre, {_REGION_SQL} AS region, count(*) AS tracks FROM clean GROUP BY track_genre")


# --- dashboard tables -----------------------------------------------------------

def genre_stats_of(clean: DataFrame) -> DataFrame:
    agg = grouped_summary(clean, "track_genre", [
        Mean("avg_popularity", "popularity", 3, integral=True),
        Mean("avg_danceability", "danceability", 3),
        Mean("avg_energy", "energy", 3),
        Mean("avg_valence", "valence", 3),
        Mean("avg_acousticness", "acousticness", 3),
        Mean("hit_rate", "is_hit", 3, integral=True)], count_column="track_id", min_count=50)
    ranked = rank_rows(agg, [F.col("avg_popularity").desc(), F.col("track_genre").asc()])
    return ranked.select(F.col("rank").cast("int"), "track_genre", "avg_popularity", "avg_danceability",
                         "avg_energy", "avg_valence", "avg_acousticness", "total_tracks", "hit_rate")


def genre_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard genre table: genres with at least 50 tracks, five means, count and hit rate."""
    return genre_stats_of(clean_tracks(spark, tables_dir))


_GS_CTE = (
    f", gs AS (SELECT CAST(row_number() OVER (ORDER BY avg_popularity DESC, track_genre) AS INTEGER) AS rank, *"
    f" FROM (SELECT track_genre, {rm('popularity', 3, integral=True)} AS avg_popularity,"
    f" {rm('danceability', 3)} AS avg_danceability, {rm('energy', 3)} AS avg_energy,"
    f" {rm('valence', 3)} AS avg_valence, {rm('acousticness', 3)} AS avg_acousticness,"
    f" count(track_id) AS total_tracks, {rm('is_hit', 3, integral=True)} AS hit_rate"
    f" FROM clean GROUP BY track_genre HAVING count(track_id) >= 50))")

GENRE_STATS_SQL = with_clean(_GS_CTE + " SELECT * FROM gs")


def genre_leaderboard_of(clean: DataFrame) -> DataFrame:
    return genre_stats_of(clean).where(F.col("rank") <= F.lit(20))


def genre_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard overview: the 20 most popular genres among those with at least 50 tracks."""
    return genre_leaderboard_of(clean_tracks(spark, tables_dir))


GENRE_LEADERBOARD_SQL = with_clean(_GS_CTE + " SELECT * FROM gs WHERE rank <= 20")


def region_comparison_wide_of(clean: DataFrame) -> DataFrame:
    gs = genre_stats_of(clean).withColumn("region", _region())
    both = segment_comparison(gs, "region", catalog.GLOBAL_REGION, 15)
    return both.select("track_genre", "avg_popularity", "avg_danceability", "avg_energy", "avg_valence",
                       "avg_acousticness", "total_tracks", "hit_rate", "region")


def region_comparison_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard region tab: the 15 best Global genres plus every South Asian genre."""
    return region_comparison_wide_of(clean_tracks(spark, tables_dir))


_RCW_CTE = _GS_CTE + (
    f", rcw AS (SELECT * FROM (SELECT *, '{catalog.GLOBAL_REGION}' AS region FROM gs WHERE"
    f" ({_REGION_SQL}) = '{catalog.GLOBAL_REGION}' ORDER BY rank LIMIT 15)"
    f" UNION ALL SELECT *, {_REGION_SQL} AS region FROM gs WHERE ({_REGION_SQL}) <> '{catalog.GLOBAL_REGION}')")

REGION_COMPARISON_WIDE_SQL = with_clean(
    _RCW_CTE + " SELECT track_genre, avg_popularity, avg_danceability, avg_energy, avg_valence, avg_acousticness,"
    " total_tracks, hit_rate, region FROM rcw")


def region_averages_of(clean: DataFrame) -> DataFrame:
    rcw = region_comparison_wide_of(clean)
    return rcw.groupBy("region").agg(*[Mean(m, m, 3).expr() for m in REGION_METRICS])


def region_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, the plain mean of the compared genres' rounded means."""
    return region_averages_of(clean_tracks(spark, tables_dir))


REGION_AVERAGES_SQL = with_clean(
    _RCW_CTE + " SELECT region, " + ", ".join(f"{rm(m, 3)} AS {m}" for m in REGION_METRICS)
    + " FROM rcw GROUP BY region")


def region_averages_long_of(clean: DataFrame) -> DataFrame:
    return to_long(region_averages_of(clean), ["region"], REGION_METRICS, "metric", "score")


def region_averages_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region averages in long form, one row per region and metric."""
    return region_averages_long_of(clean_tracks(spark, tables_dir))


REGION_AVERAGES_LONG_SQL = with_clean(
    _RCW_CTE + ", ra AS (SELECT region, " + ", ".join(f"{rm(m, 3)} AS {m}" for m in REGION_METRICS)
    + " FROM rcw GROUP BY region) "
    + " UNION ALL ".join(f"SELECT region, '{m}' AS metric, {m} AS score FROM ra" for m in REGION_METRICS))


def kpi_summary_of(clean: DataFrame) -> DataFrame:
    hits = F.count_if(F.col("is_hit") == F.lit(1))
    return clean.agg(
        F.count(F.lit(1)).alias("total_songs"),
        F.count_distinct("track_genre").alias("genres"),
        F.count_distinct("artists").alias("artists"),
        exact_mean("popularity", integral=True).alias("avg_popularity"),
        hits.alias("hit_songs"),
        F.try_divide(hits * F.lit(100.0), F.count(F.lit(1))).alias("hit_rate_pct"))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard headline figures: songs, genres, artists, mean popularity, hits, hit rate."""
    return kpi_summary_of(clean_tracks(spark, tables_dir))


KPI_SUMMARY_SQL = with_clean(
    "SELECT count(*) AS total_songs, count(DISTINCT track_genre) AS genres, count(DISTINCT artists) AS artists,"
    " avg(popularity) AS avg_popularity, count(*) FILTER (WHERE is_hit = 1) AS hit_songs,"
    " 100.0 * (count(*) FILTER (WHERE is_hit = 1)) / count(*) AS hit_rate_pct FROM clean")


def distinct_genres_of(clean: DataFrame) -> DataFrame:
    g = clean.select("track_genre").distinct()
    return rank_rows(g, [F.col("track_genre").asc()], "position").select(
        F.col("position").cast("int"), "track_genre")


def distinct_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted list of the clean catalog's genres."""
    return distinct_genres_of(clean_tracks(spark, tables_dir))


DISTINCT_GENRES_SQL = with_clean(
    "SELECT CAST(row_number() OVER (ORDER BY track_genre) AS INTEGER) AS position, track_genre"
    " FROM (SELECT DISTINCT track_genre FROM clean)")


def leaderboard_page_of(clean: DataFrame, sort_column: str = "avg_popularity", ascending: bool = False,
                        page: int = 1) -> DataFrame:
    board = artist_leaderboard_of(clean).drop("rank")
    return page_of(board, sort_column, ascending, page).select(
        F.col("position").cast("int"), "artists", "total_tracks", "avg_popularity")


def leaderboard_page(spark: SparkSession, tables_dir: str, sort_column: str = "avg_popularity", ascending: bool = False,
                     page: int = 1) -> DataFrame:
    """A page of 15 rows (the first is 0) of the artist leaderboard sorted by a column; by default positions 16-25 by mean popularity."""
    return leaderboard_page_of(clean_tracks(spark, tables_dir), sort_column, ascending, page)


LEADERBOARD_PAGE_SQL = with_clean(
    f", g AS (SELECT artists, count(track_id) AS total_tracks,"
    f" {rm('popularity', 2, integral=True)} AS avg_popularity FROM clean GROUP BY artists"
    f" ORDER BY total_tracks DESC, artists LIMIT 25),"
    f" p AS (SELECT CAST(row_number() OVER (ORDER BY avg_popularity DESC NULLS LAST, artists) AS INTEGER)"
    f" AS position, artists, total_tracks, avg_popularity FROM g)"
    f" SELECT * FROM p WHERE position > 15 AND position <= 30")


# --- distributions ------------------------------------------------------------------

def popularity_histogram_of(clean: DataFrame) -> DataFrame:
    return D.equal_width_histogram(clean, "popularity", 50)


def popularity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q6a: clean tracks in 50 equal-width popularity bins."""
    return popularity_histogram_of(clean_tracks(spark, tables_dir))


POPULARITY_HISTOGRAM_SQL = with_clean(
    """, r AS (SELECT CASE WHEN min(popularity) = max(popularity) THEN min(popularity) - 0.5
                      ELSE min(popularity) END::DOUBLE AS lo,
                 CASE WHEN min(popularity) = max(popularity) THEN max(popularity) + 0.5
                      ELSE max(popularity) END::DOUBLE AS hi FROM clean),
 e AS (SELECT b.i AS bin, CASE WHEN b.i >= 50 THEN r.hi ELSE r.lo + b.i * ((r.hi - r.lo) / 50.0) END AS s,
              CASE WHEN b.i + 1 >= 50 THEN r.hi ELSE r.lo + (b.i + 1) * ((r.hi - r.lo) / 50.0) END AS t
       FROM range(50) b(i), r)
 SELECT CAST(e.bin AS INTEGER) AS bin, e.s AS bin_start, e.t AS bin_end,
        CAST((SELECT count(*) FROM clean c WHERE c.popularity >= e.s AND
              (c.popularity < e.t OR (e.bin = 49 AND c.popularity <= e.t))) AS BIGINT) AS tracks
 FROM e""")


def popularity_buckets_of(clean: DataFrame) -> DataFrame:
    return D.bucket_counts(clean, "popularity", catalog.POPULARITY_BUCKETS)


def popularity_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q6b: clean tracks per popularity bucket, empty buckets included."""
    return popularity_buckets_of(clean_tracks(spark, tables_dir))


POPULARITY_BUCKETS_SQL = with_clean(
    ", b(bucket_order, bucket, lo, hi) AS (VALUES " + ", ".join(
        f"({o}, '{n}', {(-1 if lo is None else lo)}, {hi})" for o, n, lo, hi in catalog.POPULARITY_BUCKETS)
    + ") SELECT CAST(bucket_order AS INTEGER) AS bucket_order, bucket,"
    " CAST((SELECT count(*) FROM clean c WHERE c.popularity > b.lo AND c.popularity <= b.hi) AS BIGINT) AS tracks"
    " FROM b")


def hit_distribution_of(clean: DataFrame) -> DataFrame:
    return D.class_shares(clean, "is_hit", catalog.HIT_PIE_LABELS)


def hit_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard hit tab: number and share of hits and non-hits."""
    return hit_distribution_of(clean_tracks(spark, tables_dir))


HIT_DISTRIBUTION_SQL = with_clean(
    "SELECT is_hit, CASE is_hit WHEN 0 THEN 'Not a Hit' WHEN 1 THEN 'Hit (≥70)' END AS label,"
    " count(*) AS tracks, count(*) / sum(count(*)) OVER () AS share FROM clean GROUP BY is_hit")


def correlation_matrix_of(clean: DataFrame) -> DataFrame:
    return D.correlation_matrix(clean, CORRELATION_COLUMNS)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations among audio features, popularity, tempo and loudness (long form)."""
    return correlation_matrix_of(clean_tracks(spark, tables_dir))


CORRELATION_MATRIX_SQL = with_clean(
    ", r AS (SELECT row_number() OVER () AS rid, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in CORRELATION_COLUMNS)
    + " FROM clean), long AS (SELECT rid, name, v FROM r UNPIVOT INCLUDE NULLS (v FOR name IN ("
    + ", ".join(CORRELATION_COLUMNS) + "))) "
    "SELECT x.name AS row_feature, y.name AS col_feature, "
    "CASE WHEN regr_count(x.v, y.v) >= 2 AND regr_sxx(x.v, y.v) > 0 AND regr_syy(x.v, y.v) > 0 THEN "
    "CASE WHEN x.name = y.name THEN 1.0 ELSE greatest(-1.0, least(1.0, regr_sxy(x.v, y.v) / "
    "sqrt(regr_sxx(x.v, y.v) * regr_syy(x.v, y.v)))) END END AS correlation "
    "FROM long x JOIN long y USING (rid) GROUP BY x.name, y.name")


def box_plot_stats_of(clean: DataFrame) -> DataFrame:
    return D.box_plot_stats(clean, "is_hit", BOX_FEATURES)


def box_plot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box-plot statistics of five features for hits versus non-hits."""
    return box_plot_stats_of(clean_tracks(spark, tables_dir))


def _hazen_sql(name: str, p: float) -> str:
    h = f"(n * {p} + 0.5)"
    lo = f"max(CASE WHEN r = CAST(least(greatest(floor({h}), 1), n) AS BIGINT) THEN v END)"
    hi = f"max(CASE WHEN r = CAST(least(floor({h}) + 1, n) AS BIGINT) THEN v END)"
    return (f"CASE WHEN max({h}) < 1 OR max({h}) >= max(n) THEN {lo} "
            f"ELSE {lo} + (max({h}) - floor(max({h}))) * ({hi} - {lo}) END AS {name}")


BOX_PLOT_STATS_SQL = with_clean(
    ", long AS (SELECT is_hit, feature, v FROM (SELECT is_hit, "
    + ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in BOX_FEATURES)
    + " FROM clean) UNPIVOT (v FOR feature IN (" + ", ".join(BOX_FEATURES) + "))),"
    " ranked AS (SELECT *, row_number() OVER (PARTITION BY is_hit, feature ORDER BY v) AS r,"
    " count(*) OVER (PARTITION BY is_hit, feature) AS n FROM long),"
    " q AS (SELECT is_hit, feature, max(n) AS n, " + _hazen_sql("q1", 0.25) + ", " + _hazen_sql("median", 0.5)
    + ", " + _hazen_sql("q3", 0.75) + " FROM ranked GROUP BY is_hit, feature),"
    " t AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lt, q3 + 1.5 * (q3 - q1) AS ut FROM q)"
    " SELECT CAST(t.is_hit AS INTEGER) AS is_hit, t.feature, CAST(t.n AS BIGINT) AS n, t.q1, t.median, t.q3,"
    " min(CASE WHEN l.v >= t.lt THEN l.v END) AS lower_fence, max(CASE WHEN l.v <= t.ut THEN l.v END) AS upper_fence,"
    " CAST(count(*) FILTER (WHERE l.v < t.lt OR l.v > t.ut) AS BIGINT) AS outliers"
    " FROM t JOIN long l ON l.is_hit = t.is_hit AND l.feature = t.feature"
    " GROUP BY t.is_hit, t.feature, t.n, t.q1, t.median, t.q3")


def hit_radar_profile_of(clean: DataFrame) -> DataFrame:
    return D.class_feature_means(clean, "is_hit", catalog.AUDIO_FEATURES)


def hit_radar_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded mean of each audio feature for hits and non-hits, long form."""
    return hit_radar_profile_of(clean_tracks(spark, tables_dir))


HIT_RADAR_PROFILE_SQL = with_clean(
    "SELECT is_hit, feature, mean FROM (SELECT is_hit, "
    + ", ".join(f"avg({f}) AS {f}" for f in catalog.AUDIO_FEATURES)
    + " FROM clean GROUP BY is_hit) UNPIVOT INCLUDE NULLS (mean FOR feature IN ("
    + ", ".join(catalog.AUDIO_FEATURES) + "))")

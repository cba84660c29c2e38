"""Approximate versions of the headline figures, percentiles, box statistics and top artists.

They trade a bounded error for work that does not grow with the number of
distinct values: sketches are merged instead of shuffling every distinct key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.columns import exact_mean
from tracklens.operators import approximate as AP
from tracklens.operators.summaries import top_k
from tracklens.plans.analytics import BOX_FEATURES
from tracklens.plans.cleaning_jobs import clean_tracks

QUANTILE_FEATURES = ["popularity", "duration_min", "danceability", "energy", "valence", "acousticness",
                     "speechiness", "instrumentalness", "liveness", "tempo", "loudness"]
QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_kpi_summary_of(clean: DataFrame) -> DataFrame:
    hits = F.count_if(F.col("is_hit") == F.lit(1))
    return clean.agg(
        F.count(F.lit(1)).alias("total_songs"),
        AP.approx_distinct("track_genre").alias("genres_est"),
        AP.approx_distinct("artists").alias("artists_est"),
        exact_mean("popularity", integral=True).alias("avg_popularity"),
        hits.alias("hit_songs"),
        F.try_divide(hits * F.lit(100.0), F.count(F.lit(1))).alias("hit_rate_pct"))


def approx_kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures with HyperLogLog distinct counts of genres and artists."""
    return approx_kpi_summary_of(clean_tracks(spark, tables_dir))


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched percentiles of popularity, duration and the audio features of the clean catalog."""
    return AP.approx_quantiles(clean_tracks(spark, tables_dir), QUANTILE_FEATURES, QUANTILE_PROBS)


def approx_box_plot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics for hits versus non-hits with sketched quartiles."""
    return AP.approx_box_plot_stats(clean_tracks(spark, tables_dir), "is_hit", BOX_FEATURES)


def approx_top_artists_of(clean: DataFrame, k: int = 15) -> DataFrame:
    hh = AP.heavy_hitters(clean, "artists")
    ranked = top_k(hh.withColumnRenamed("est", "est_tracks"),
                   [F.col("est_tracks").desc(), F.col("artists").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "artists", F.col("est_tracks").cast("bigint"))


def approx_top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 artists with the most clean tracks, from merged Misra-Gries summaries."""
    return approx_top_artists_of(clean_tracks(spark, tables_dir))

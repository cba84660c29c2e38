"""Report jobs: the six analytic questions, and every table behind the dashboard, each written once.

The raw catalog is cleaned once and checkpointed to the shared checkpoint
folder; every question or tab then reads that clean table, so the dedup
shuffle runs once per report instead of once per table. Each result is
written under the output folder (replacing an earlier run) and the job
returns an index of what it wrote.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.plans import analytics as A
from tracklens.plans.cleaning_jobs import clean_tracks
from tracklens.session import work_dir
from tracklens.sources.tables import default_output, overwrite_all

# The six analytic questions (Q1-Q6), with the tables each publishes.
ANALYTICS_QUESTIONS: list[tuple[str, str, Callable[[DataFrame], DataFrame]]] = [
    ("Q1", "top_genres", A.top_genres_of),
    ("Q2", "explicit_vs_clean", A.explicit_vs_clean_of),
    ("Q3", "hit_feature_profile", A.hit_feature_profile_of),
    ("Q3", "hit_profile_long", A.hit_profile_long_of),
    ("Q4", "top_artists", A.top_artists_of),
    ("Q5", "genre_region_stats", A.genre_region_stats_of),
    ("Q5", "top_global_genres", A.top_global_genres_of),
    ("Q5", "region_comparison", A.region_comparison_of),
    ("Q5", "region_metric_ranking", A.region_metric_ranking_of),
    ("Q6", "popularity_histogram", A.popularity_histogram_of),
    ("Q6", "popularity_buckets", A.popularity_buckets_of),
]

# Dashboard tabs and the tables behind each.
DASHBOARD_TABLES: list[tuple[str, str, Callable[[DataFrame], DataFrame]]] = [
    ("overview", "kpi_summary", A.kpi_summary_of),
    ("overview", "genre_leaderboard", A.genre_leaderboard_of),
    ("overview", "genre_stats", A.genre_stats_of),
    ("audio_features", "correlation_matrix", A.correlation_matrix_of),
    ("audio_features", "hit_radar_profile", A.hit_radar_profile_of),
    ("artists", "artist_leaderboard", A.artist_leaderboard_of),
    ("artists", "leaderboard_page", A.leaderboard_page_of),
    ("regions", "region_comparison_wide", A.region_comparison_wide_of),
    ("regions", "region_averages", A.region_averages_of),
    ("regions", "region_averages_long", A.region_averages_long_of),
    ("hit_insights", "hit_distribution", A.hit_distribution_of),
    ("hit_insights", "box_plot_stats", A.box_plot_stats_of),
    ("filters", "distinct_genres", A.distinct_genres_of),
]


def _publish_all(spark: SparkSession, tables_dir: str, out_dir: str,
                 tables: list[tuple[str, str, Callable[[DataFrame], DataFrame]]], group_col: str) -> DataFrame:
    work_dir(spark)
    clean = clean_tracks(spark, tables_dir).checkpoint(eager=True)
    index = [(group, name, os.path.join(out_dir, name)) for group, name, _ in tables]
    overwrite_all([(build(clean), path) for (_, _, build), (_, _, path) in zip(tables, index)])
    listing = spark.createDataFrame(index, f"{group_col} string, table_name string, path string")
    counts = None
    for _, name, path in index:
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return listing.join(counts, "table_name").select(group_col, "table_name", "rows", "path")


def analytics_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer the six analytic questions over one clean catalog; returns (question, table_name, rows, path)."""
    out = out_dir or default_output(spark, "analytics_report", tables_dir)
    return _publish_all(spark, tables_dir, out, ANALYTICS_QUESTIONS, "question")


def dashboard_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every table behind the dashboard tabs; returns (tab, table_name, rows, path)."""
    out = out_dir or default_output(spark, "dashboard_tables", tables_dir)
    return _publish_all(spark, tables_dir, out, DASHBOARD_TABLES, "tab")

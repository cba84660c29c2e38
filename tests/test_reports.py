"""Report jobs publish every table they list, each equal to its own query."""

from __future__ import annotations

import tempfile

from tracklens.plans import analytics as A
from tracklens.plans import reports as R


def _same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_analytics_report_publishes_the_questions(spark, sf001):
    out = tempfile.mkdtemp(prefix="report-")
    index = {r["table_name"]: r for r in R.analytics_report(spark, sf001, out).collect()}
    assert set(index) == {name for _, name, _ in R.ANALYTICS_QUESTIONS}
    for name in ("top_genres", "region_comparison", "popularity_buckets"):
        written = spark.read.parquet(index[name]["path"])
        assert written.count() == index[name]["rows"]
        assert _same(written, getattr(A, name)(spark, sf001))


def test_dashboard_tables_publish_every_tab(spark, sf001):
    out = tempfile.mkdtemp(prefix="dashboard-")
    index = {r["table_name"]: r for r in R.dashboard_tables(spark, sf001, out).collect()}
    assert {r["tab"] for r in index.values()} == {"overview", "audio_features", "artists", "regions",
                                                  "hit_insights", "filters"}
    for name in ("kpi_summary", "genre_leaderboard", "box_plot_stats", "region_averages"):
        assert _same(spark.read.parquet(index[name]["path"]), getattr(A, name)(spark, sf001))

"""Approximate summaries stay within their stated error bounds of the exact figures."""

from __future__ import annotations

import numpy as np

from tracklens.operators import approximate as AP
from tracklens.plans import analytics as A
from tracklens.plans import approximate_jobs as J
from tracklens.plans.cleaning_jobs import clean_tracks


def test_approx_kpi_within_two_percent(spark, sf001):
    exact = A.kpi_summary(spark, sf001).first()
    approx = J.approx_kpi_summary(spark, sf001).first()
    for e, a in (("genres", "genres_est"), ("artists", "artists_est")):
        assert abs(approx[a] - exact[e]) <= 0.02 * exact[e]
    assert approx["total_songs"] == exact["total_songs"] and approx["hit_songs"] == exact["hit_songs"]


def test_heavy_hitters_bound(spark):
    rng = np.random.default_rng(1)
    keys = [f"k{int(v)}" for v in rng.zipf(1.3, size=20000) if v < 5000]
    df = spark.createDataFrame([(k,) for k in keys], "artists string").repartition(8)
    est = {r["artists"]: r["est"] for r in AP.heavy_hitters(df, "artists", k=64).collect()}
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    bound = len(keys) / 65
    for k, e in est.items():
        assert exact[k] - bound <= e <= exact[k]
    top = sorted(exact.values(), reverse=True)
    for k, c in exact.items():
        if c > bound:
            assert k in est


def test_approx_top_artists_contains_clear_leaders(spark, sf001):
    clean = clean_tracks(spark, sf001)
    n = clean.count()
    exact = A.top_artists(spark, sf001).collect()
    approx = {r["artists"]: r["est_tracks"] for r in J.approx_top_artists(spark, sf001).collect()}
    fifteenth = exact[-1]["total_tracks"]
    for r in exact:
        if r["total_tracks"] > fifteenth + 0.002 * n:
            assert r["artists"] in approx
            assert abs(approx[r["artists"]] - r["total_tracks"]) <= 0.001 * n


def test_approx_quantile_rank_error(spark, sf001):
    clean = clean_tracks(spark, sf001)
    vals = np.array([r["popularity"] for r in clean.select("popularity").collect()])
    out = J.approx_feature_quantiles(spark, sf001).where("feature = 'popularity'").collect()
    n = len(vals)
    for r in out:
        lo, hi = (vals < r["value"]).sum() + 1, (vals <= r["value"]).sum()
        target = r["p"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n

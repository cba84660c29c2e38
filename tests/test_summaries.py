"""Rounded means, minimum group sizes, ties at the limit, buckets, histogram, correlation, box statistics."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracklens import catalog
from tracklens.functions.columns import exact_rounded_mean
from tracklens.operators import distributions as D
from tracklens.operators.summaries import Mean, grouped_summary, top_k
from tracklens.plans import analytics as A


def test_exact_mean_rounds_ties_by_rule(spark):
    # mean 41.085 exactly: half to even gives 41.08, half away from zero 41.09
    vals = [41] * 183 + [42] * 17
    assert sum(vals) == 8217 and len(vals) == 200
    df = spark.createDataFrame([(v,) for v in vals], "p int")
    row = df.agg(exact_rounded_mean("p", 2, "half_even", integral=True).alias("e"),
                 exact_rounded_mean("p", 2, "half_up", integral=True).alias("u")).first()
    assert (row["e"], row["u"]) == (41.08, 41.09)


def test_exact_mean_of_doubles_and_negatives(spark):
    df = spark.createDataFrame([(-0.0015,), (-0.0005,)], "x double")
    row = df.agg(exact_rounded_mean("x", 3, "half_even").alias("e"),
                 exact_rounded_mean("x", 3, "half_up").alias("u")).first()
    # mean -0.001 exactly
    assert (row["e"], row["u"]) == (-0.001, -0.001)
    df = spark.createDataFrame([(-0.0025,), (None,)], "x double")
    row = df.agg(exact_rounded_mean("x", 3, "half_even").alias("e"),
                 exact_rounded_mean("x", 3, "half_up").alias("u")).first()
    assert (row["e"], row["u"]) == (-0.002, -0.003)


def test_empty_group_mean_is_null(spark):
    df = spark.createDataFrame([(1, None)], "k int, x double")
    assert df.groupBy("k").agg(exact_rounded_mean("x", 3).alias("m")).first()["m"] is None


def test_min_count_thresholds(spark):
    rows = []
    for g, n in (("g49", 49), ("g50", 50), ("g99", 99), ("g100", 100)):
        rows += [(g, 10)] * n
    df = spark.createDataFrame(rows, "track_genre string, popularity int")
    q1 = {r["track_genre"] for r in grouped_summary(df, "track_genre", [], min_count=100).collect()}
    q5 = {r["track_genre"] for r in grouped_summary(df, "track_genre", [], min_count=50).collect()}
    assert q1 == {"g100"} and q5 == {"g50", "g99", "g100"}


def test_ties_at_the_limit_go_to_the_smaller_key(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 3), ("d", 9)], "k string, n long")
    out = top_k(df, [F.col("n").desc(), F.col("k").asc()], 3).orderBy("rank").collect()
    assert [(r["rank"], r["k"]) for r in out] == [(1, "d"), (2, "a"), (3, "b")]


def test_popularity_buckets_are_right_closed(spark):
    df = spark.createDataFrame([(p,) for p in (0, 20, 21, 70, 100)], "popularity int")
    out = {r["bucket"]: r["tracks"] for r in D.bucket_counts(df, "popularity", catalog.POPULARITY_BUCKETS).collect()}
    assert out == {"0-20": 2, "21-40": 1, "41-60": 0, "61-70": 1, "71-80": 0, "81-100": 1}


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(7)
    vals = rng.integers(3, 97, size=500).tolist()
    df = spark.createDataFrame([(int(v),) for v in vals], "popularity int")
    out = D.equal_width_histogram(df, "popularity", 50).orderBy("bin").collect()
    counts, edges = np.histogram(vals, bins=50)
    assert [r["tracks"] for r in out] == counts.tolist()
    assert [r["bin_start"] for r in out] == pytest.approx(edges[:-1].tolist())
    assert sum(r["tracks"] for r in out) == len(vals)


def test_histogram_of_one_value_widens_the_range(spark):
    df = spark.createDataFrame([(40,), (40,)], "popularity int")
    out = D.equal_width_histogram(df, "popularity", 50).orderBy("bin").collect()
    assert out[0]["bin_start"] == 39.5 and out[-1]["bin_end"] == 40.5
    assert sum(r["tracks"] for r in out) == 2


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 6.3, 5.0), (None, 1.0, 5.0)],
                               "a double, b double, c double")
    out = {(r["row_feature"], r["col_feature"]): r["correlation"]
           for r in D.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert out[("a", "c")] is None and out[("c", "c")] is None
    assert out[("a", "a")] == 1.0
    assert out[("a", "b")] == pytest.approx(np.corrcoef([1, 2, 3], [2.0, 4.1, 6.3])[0, 1])
    assert out[("a", "b")] == out[("b", "a")]


def test_box_plot_quartiles_hazen(spark):
    df = spark.createDataFrame([(0, float(v)) for v in (1, 2, 3, 4)], "is_hit int, x double")
    r = D.box_plot_stats(df, "is_hit", ["x"]).first()
    assert (r["q1"], r["median"], r["q3"]) == (1.5, 2.5, 3.5)
    assert (r["lower_fence"], r["upper_fence"], r["outliers"], r["n"]) == (1.0, 4.0, 0, 4)


def test_box_plot_outliers_and_fences(spark):
    vals = [1, 2, 2, 3, 3, 3, 4, 4, 5, 40]
    df = spark.createDataFrame([(1, float(v)) for v in vals], "is_hit int, x double")
    r = D.box_plot_stats(df, "is_hit", ["x"]).first()
    xs = np.sort(np.array(vals, dtype=float))
    q = [np.interp(len(xs) * p + 0.5, np.arange(1, len(xs) + 1), xs) for p in (0.25, 0.5, 0.75)]
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx(q)
    lt, ut = q[0] - 1.5 * (q[2] - q[0]), q[2] + 1.5 * (q[2] - q[0])
    assert r["lower_fence"] == xs[xs >= lt].min() and r["upper_fence"] == xs[xs <= ut].max()
    assert r["outliers"] == int(((xs < lt) | (xs > ut)).sum())


def test_region_tagging_by_substring(spark):
    df = spark.createDataFrame([(g,) for g in ("sound-design", "indie", "punjabi-pop", "desire-core")],
                               "track_genre string")
    out = {r["track_genre"]: r["region"] for r in A.genre_regions_of(df).collect()}
    assert out == {"sound-design": "Indian/South Asian", "indie": "Global",
                   "punjabi-pop": "Indian/South Asian", "desire-core": "Indian/South Asian"}


def test_segment_comparison_is_disjoint(spark, sf001):
    rc = A.region_comparison(spark, sf001).collect()
    names = [r["track_genre"] for r in rc]
    assert len(names) == len(set(names))
    assert sum(r["region"] == "Global" for r in rc) <= 10


def test_leaderboard_page_positions(spark, sf001):
    page = A.leaderboard_page(spark, sf001).orderBy("position").collect()
    assert [r["position"] for r in page] == list(range(16, 26))
    pops = [r["avg_popularity"] for r in page]
    assert pops == sorted(pops, reverse=True)


def test_summary_groups_by_exact_artist_text(spark):
    df = spark.createDataFrame([("A;B", "t1", 10), ("A;B ", "t2", 20), ("a;b", "t3", 30)],
                               "artists string, track_id string, popularity int")
    out = grouped_summary(df, "artists", [Mean("m", "popularity", 2, integral=True)], count_column="track_id")
    assert out.count() == 3

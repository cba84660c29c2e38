"""Plan shape: built-in expressions only, pruned scans, aggregation before any shuffle of raw rows."""

from __future__ import annotations

from tracklens.plans import analytics as A
from tracklens.plans import cleaning_jobs as CJ
from tracklens.plans import evaluation_jobs as E


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_catalog_queries(spark, sf001):
    for q in (CJ.clean_tracks, CJ.cleaning_audit, A.top_genres, A.genre_stats, A.correlation_matrix,
              A.box_plot_stats, E.roc_auc, E.roc_curve):
        plan = _plan(q(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, q.__name__


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(E.accuracy(spark, sf001))
    assert "ReadSchema: struct<model:string,label:int,prediction:int>" in plan


def test_dedup_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(CJ.clean_tracks(spark, sf001))
    # a partial aggregate runs in each map task ahead of the exchange on track_id
    assert "partial_min" in plan
    assert "Window" not in plan


def test_clean_reads_only_the_columns_a_query_uses(spark, sf001):
    plan = _plan(A.top_genres(spark, sf001))
    assert "album_name" not in plan and "danceability" not in plan
    assert "partial_min_by" in plan

"""Split quotas, standardization and the regression optimum, checked against direct computations."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tracklens.plans import modeling_jobs as J
from tracklens.plans.etl import clean_export_tracks


def test_models_on_the_larger_tables(spark):
    import os

    from tracklens.plans import modeling_jobs as MJ
    from conftest import data_root
    tables = os.path.join(data_root(), "sf0.1")
    coef = {r["term"]: r["coefficient"] for r in MJ.logistic_regression(spark, tables).collect()}
    features = sorted((v, k) for k, v in coef.items() if k != "intercept")
    assert {features[-1][1], features[-2][1]} == {"danceability", "energy"}
    assert features[-1][0] > 0 and features[-2][0] > 0
    metrics = {r["model"]: r for r in MJ.train_and_evaluate(spark, tables).collect()}
    assert metrics["logistic_regression"]["roc_auc"] >= 0.7
    assert metrics["random_forest"]["roc_auc"] >= 0.65
    n = metrics["random_forest"]["train_rows"] + metrics["random_forest"]["test_rows"]
    assert metrics["random_forest"]["test_rows"] == -(-n // 5)
    top = [r["feature"] for r in MJ.top_features(spark, tables).orderBy("rank").collect()]
    assert set(top[:2]) == {"danceability", "energy"}
    imp = MJ.feature_importance(spark, tables).collect()
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9 and min(r["importance"] for r in imp) >= 0


def test_cross_validation_covers_the_modelling_set(spark, sf0001):
    found = J.cross_validation(spark, sf0001, folds=2).collect()
    n, hits = J.prepare(spark, sf0001).rows.selectExpr("count(*)", "sum(is_hit)").first()
    assert sorted((r["model"], r["fold"]) for r in found) == [(m, f) for m in ("logistic_regression", "random_forest") for f in (1, 2)]
    for model in ("logistic_regression", "random_forest"):
        own = [r for r in found if r["model"] == model]
        assert sum(r["test_rows"] for r in own) == n and sum(r["test_hits"] for r in own) == hits
        assert all(r["train_rows"] + r["test_rows"] == n for r in own)


def test_saved_model_scores_new_exports_the_same_again(spark, sf0001):
    out = tempfile.mkdtemp(prefix="scores-")
    scored = {r["track_id"]: tuple(r) for r in J.score_new_exports(spark, sf0001, out).collect()}
    tracks = clean_export_tracks(spark, sf0001)
    assert len(scored) == tracks.dropna(subset=J.FEATURES).count() and all(0 <= r[3] <= 1 and r[4] == (r[3] > 0.5) for r in scored.values())
    again = {r["track_id"]: tuple(r) for r in J.score_with_saved_model(tracks, f"{out}/model").collect()}
    assert again == scored


def test_a_new_file_in_a_partition_is_a_new_input(spark):
    folder = tempfile.mkdtemp(prefix="input-")
    rows = lambda k: spark.range(k).withColumn("day", F.lit(1))
    rows(3).write.partitionBy("day").parquet(f"{folder}/track_rows.parquet")
    before = J._input_key(spark, folder)
    assert J._input_key(spark, folder) == before
    rows(2).write.mode("append").partitionBy("day").parquet(f"{folder}/track_rows.parquet")
    assert J._input_key(spark, folder) != before

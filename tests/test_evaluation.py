"""Classifier metrics on fixed scores, checked against brute-force pair counting."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracklens.operators import evaluation as E


def _scored(spark, model, labels, scores, preds=None):
    preds = preds if preds is not None else [int(s > 0.5) for s in scores]
    return spark.createDataFrame(
        [(model, f"t{i}", int(l), int(p), float(s)) for i, (l, p, s) in enumerate(zip(labels, preds, scores))],
        "model string, track_id string, label int, prediction int, score double")


def _brute_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _brute_roc(labels, scores):
    labels, scores = np.array(labels), np.array(scores)
    thr = np.sort(np.unique(scores))[::-1]
    tps = np.array([((scores >= t) & (labels == 1)).sum() for t in thr])
    fps = np.array([((scores >= t) & (labels == 0)).sum() for t in thr])
    keep = np.r_[True, np.logical_or(np.diff(fps, 2), np.diff(tps, 2)), True]
    tps, fps, thr = tps[keep], fps[keep], thr[keep]
    P, N = (labels == 1).sum(), (labels == 0).sum()
    return [(0, np.inf, 0.0, 0.0)] + [(i + 1, t, f / N, p / P) for i, (t, f, p) in enumerate(zip(thr, fps, tps))]


def test_auc_ties_count_half(spark):
    df = _scored(spark, "m", [0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9])
    r = E.roc_auc(df).first()
    assert r["roc_auc"] == 0.875 and (r["positives"], r["negatives"]) == (2, 2)


def test_auc_and_roc_match_brute_force(spark):
    rng = np.random.default_rng(3)
    labels = (rng.random(400) < 0.2).astype(int).tolist()
    # coarse scores so many tie, as a forest's do
    scores = (np.round(rng.random(400) * 40) / 40).tolist()
    df = _scored(spark, "m", labels, scores)
    assert E.roc_auc(df).first()["roc_auc"] == pytest.approx(_brute_auc(labels, scores))
    got = sorted((r["point"], r["threshold"], r["fpr"], r["tpr"]) for r in E.roc_curve(df).collect())
    want = _brute_roc(labels, scores)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0] and g[1] == w[1] and g[2] == pytest.approx(w[2]) and g[3] == pytest.approx(w[3])


def test_auc_null_when_a_class_is_missing(spark):
    df = _scored(spark, "m", [0, 0, 0], [0.1, 0.2, 0.3])
    assert E.roc_auc(df).first()["roc_auc"] is None


def test_no_predicted_hits(spark):
    df = _scored(spark, "m", [0, 0, 1], [0.1, 0.2, 0.3], preds=[0, 0, 0])
    cm = {(r["actual"], r["predicted"]): r["rows"] for r in E.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 0}
    rep = {r["class"]: r for r in E.classification_report(df).collect()}
    assert rep["1"]["precision"] == 0.0 and rep["1"]["recall"] == 0.0 and rep["1"]["f1"] == 0.0
    assert rep["0"]["precision"] == pytest.approx(2 / 3) and rep["0"]["recall"] == 1.0
    assert rep["weighted avg"]["support"] == 3
    assert rep["weighted avg"]["recall"] == pytest.approx(2 / 3)


def test_prefix_below_matches_sorting(spark):
    rng = np.random.default_rng(11)
    vals = rng.random(300)
    df = spark.createDataFrame([("p", float(v), 1) for v in vals], "part string, x double, one int")
    out = E.prefix_below(df, ["part"], "x", F.floor(F.col("x") * 16).cast("int"), ["one"]).collect()
    ranks = {r["x"]: r["one_below"] for r in out}
    for i, v in enumerate(np.sort(vals)):
        assert ranks[float(v)] == i


def test_model_comparison_columns(spark):
    df = _scored(spark, "m", [0, 1, 1, 0], [0.2, 0.7, 0.4, 0.6])
    r = E.model_comparison(df).first()
    assert r["accuracy"] == 0.5 and r["roc_auc"] == 0.75


def test_best_threshold_with_ties_equals_trying_every_score(spark):
    draw = random.Random(3)
    rows = [("a", l, 0, s) for l, s in ((1, 0.4), (0, 0.3), (1, 0.2), (0, 0.1))] + [("no hits", 0, 0, 0.5), ("no hits", 0, 0, 0.7)]
    rows += [("b", int(draw.random() < 0.3), 0, draw.randint(0, 12) / 5 - 0.7) for _ in range(300)]
    found = {r["model"]: tuple(r) for r in E.best_threshold(spark.createDataFrame(rows, "model string, label int, prediction int, score double")).collect()}
    assert found["a"] == ("a", 0.2, 3, 2, 2, 2 / 3, 1.0, 0.8) and found["no hits"] == ("no hits", 0.7, 1, 0, 0, 0.0, 0.0, 0.0)
    own = [(l, s) for m, l, _, s in rows if m == "b"]
    hits = sum(l for l, _ in own)
    tried = [(2 * sum(l for l, x in own if x >= s) / (sum(x >= s for _, x in own) + hits), s) for s in {x for _, x in own}]
    assert (found["b"][7], found["b"][1]) == max(tried)

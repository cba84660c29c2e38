"""Overlap of categories, distance of distributions and track records against brute force, on rows made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from tracklens.operators import comparison
from tracklens.operators.comparison import category_overlap, distribution_gaps
from tracklens.operators.track_record import with_records
from tracklens.plans import modeling_jobs as J
from tracklens.sources.scratch import Scratch


def test_overlap_counts_each_member_once(spark):
    rows = [("t1", "a"), ("t1", "a"), ("t1", "b"), ("t1", ""), ("t2", "b"), ("t2", "a"), ("t3", "a"), (None, "a"), (None, "b"), ("t4", None)]
    got = category_overlap(spark.createDataFrame(rows, "m string, c string"), "m", "c").collect()
    assert sorted(map(tuple, got)) == [("", "a", 1, 1, 3, 1 / 3), ("", "b", 1, 1, 2, 1 / 2), ("a", "b", 2, 3, 2, 2 / 3)]


@pytest.mark.parametrize("ranges", [2, 5, 256])
def test_distribution_gaps_equal_comparison_at_every_value(spark, monkeypatch, ranges):
    monkeypatch.setattr(comparison, "VALUE_RANGES", ranges)
    draw = random.Random(ranges)
    value = lambda top: None if draw.random() < 0.1 else draw.randrange(top) / 4
    first = [(value(9), value(400), 1.0, None, 1.0) for _ in range(300)]
    second = [(value(12), value(300), 2.0, 3.0, 1.0) for _ in range(170)]
    table = lambda rows: spark.createDataFrame(rows, "a double, b double, apart double, one_side double, same double")
    got = {r["feature"]: tuple(r)[1:] for r in distribution_gaps(table(first), table(second), ["a", "b", "apart", "one_side", "same"], Scratch(spark, "gaps")).collect()}
    for k, feature in enumerate(["a", "b", "apart", "one_side", "same"]):
        x, y = ([r[k] for r in rows if r[k] is not None] for rows in (first, second))
        gap = max(abs(sum(v <= at for v in x) / len(x) - sum(v <= at for v in y) / len(y)) for at in x + y) if x and y else None
        assert got[feature] == (len(x), len(first) - len(x), len(y), len(second) - len(y), gap if gap is None else pytest.approx(gap, abs=1e-12))
    none = distribution_gaps(table(first).limit(0), table(second).limit(0), ["a"], Scratch(spark, "none")).collect()
    assert list(map(tuple, none)) == [("a", 0, 0, 0, 0, None)]


def test_records_use_training_outcomes_of_other_rows_only(spark):
    draw = random.Random(3)
    rows = [(f"t{k}", f"g{draw.randrange(40)}", draw.randrange(100), draw.choice(["train", "train", "test"])) for k in range(400)] + [("new", "unknown", 5, "test")]
    table = lambda rows: with_records(spark.createDataFrame(rows, "track_id string, g string, popularity int, split string"), {"g": "g"}, "popularity")
    got = {r["track_id"]: r for r in table(rows).collect()}
    assert len(got) == len(rows) and (got["new"]["g_rows"], got["new"]["g_mean"]) == (0, None)
    for key, group, _, split in rows:
        of_group = [p for _, g, p, s in rows if g == group and s == "train"]
        if split == "test":
            assert got[key]["g_rows"] == len(of_group) and got[key]["g_mean"] == (pytest.approx(sum(of_group) / len(of_group)) if of_group else None)
        else:
            assert got[key]["g_rows"] < len(of_group)
    # Another outcome of one training row leaves its own record as it was.
    key, group, popularity, _ = next(r for r in rows if r[3] == "train" and got[r[0]]["g_rows"])
    changed = {r["track_id"]: r for r in table([(k, g, 100 - p if k == key else p, s) for k, g, p, s in rows]).collect()}
    assert (changed[key]["g_mean"], changed[key]["g_level"]) == (got[key]["g_mean"], got[key]["g_level"])


def test_track_record_helps_to_find_hits(spark):
    from tracklens.operators.evaluation import roc_auc
    scored = J.hit_model_with_track_record(spark, os.path.join(data_root(), "sf0.1"))
    assert scored.where("score not between 0 and 1 or prediction <> int(score > 0.5)").isEmpty()
    assert roc_auc(scored.withColumn("model", F.lit("forest"))).first()["roc_auc"] >= 0.85

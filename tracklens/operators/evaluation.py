"""Classifier evaluation from scored rows (model, label, prediction, score).

Counting metrics (accuracy, confusion matrix, precision/recall/F1) are one
grouped aggregate per model. Rank metrics (exact ROC AUC, ROC curve) need,
for every distinct score, how many positives and negatives score lower. A
single window ordered by score would put a whole model in one task, so the
scores are first grouped by value into fixed-width buckets: bucket totals
give each bucket's offset, and windows run only inside a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.columns import small_lookup

# Number of equal-width score buckets over [0, 1] for the rank metrics.
SCORE_BUCKETS = 1 << 16


def _score_bucket(score: Column, buckets: int = SCORE_BUCKETS) -> Column:
    return F.least(F.greatest(F.floor(score * F.lit(float(buckets))), F.lit(0)), F.lit(buckets - 1)).cast("int")


def score_counts(scored: DataFrame, model: str = "model", label: str = "label",
                 score: str = "score") -> DataFrame:
    """Positives and negatives per model and distinct score."""
    return (scored.groupBy(F.col(model).alias("model"), F.col(score).alias("score"))
            .agg(F.count_if(F.col(label) == F.lit(1)).alias("pos"),
                 F.count_if(F.col(label) == F.lit(0)).alias("neg")))


def prefix_below(df: DataFrame, part: Sequence[str], order: str, bucket: Column,
                 sums: Sequence[str]) -> DataFrame:
    """For each row, the totals of `sums` over rows of its `part` with a smaller `order`.

    `order` values must be distinct within a part and `bucket` must be a
    non-decreasing function of `order`. Bucket totals (one row per bucket)
    are ranked per part; the exact ranks are then finished inside each bucket.
    """
    part = list(part)
    b = df.withColumn("_bkt", bucket)
    totals = b.groupBy(*part, "_bkt").agg(*[F.sum(c).alias(c) for c in sums])
    wb = Window.partitionBy(*part).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, "_bkt", *[F.coalesce(F.sum(c).over(wb), F.lit(0)).alias(f"_off_{c}")
                                             for c in sums])
    j = b.join(offsets, [*part, "_bkt"])
    wi = Window.partitionBy(*part, "_bkt").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return j.select(*[F.col(c) for c in b.columns if c != "_bkt"], "_bkt",
                    *[(F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(wi), F.lit(0))).alias(f"{c}_below")
                      for c in sums])


def roc_auc(scored: DataFrame) -> DataFrame:
    """Exact ROC AUC per model: share of (positive, negative) pairs ranked right, ties half.

    NULL when a model lacks either class.
    """
    counts = score_counts(scored)
    ranked = prefix_below(counts, ["model"], "score", _score_bucket(F.col("score")), ["neg"])
    wins = (F.col("pos").cast("decimal(38,0)")
            * (F.col("neg_below") * F.lit(2) + F.col("neg")).cast("decimal(38,0)"))
    per_model = ranked.groupBy("model").agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(wins).alias("_twice_wins"))
    denom = F.col("positives").cast("double") * F.col("negatives").cast("double") * F.lit(2.0)
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_twice_wins").cast("double") / denom)
    return per_model.select("model", F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                            auc.alias("roc_auc"))


def roc_curve(scored: DataFrame) -> DataFrame:
    """ROC points per model at each distinct score threshold, collinear inner points dropped.

    Points run from the highest score down; tp and fp count positives and
    negatives scoring at least the threshold. An inner point is dropped when
    tp and fp change by the same amounts before and after it. A first point
    (0, 0) with threshold +Infinity is prepended.
    """
    counts = score_counts(scored)
    bucket = _score_bucket(F.col("score"))
    ranked = prefix_below(counts, ["model"], "score", bucket, ["pos", "neg"])
    # counts of the next lower distinct score: inside the bucket, else the top of the previous non-empty bucket
    tops = (ranked.groupBy("model", "_bkt")
            .agg(F.max_by(F.struct("pos", "neg"), "score").alias("_top")))
    wb = Window.partitionBy("model").orderBy("_bkt")
    tops = tops.select("model", "_bkt", F.lag("_top").over(wb).alias("_prev_top"))
    wi = Window.partitionBy("model", "_bkt").orderBy("score")
    j = ranked.join(tops, ["model", "_bkt"])
    lower = F.coalesce(F.lag(F.struct("pos", "neg")).over(wi), F.col("_prev_top"))
    j = j.withColumn("_lower", lower)
    # per-model totals (one row per model) reach the rows as a map-valued scalar, not a join on the model
    totals = counts.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                                         F.max("score").alias("_hi"), F.min("score").alias("_lo"))
    per_model = F.element_at(F.col("_tot"), F.struct(F.col("model")))
    j = j.select("*", small_lookup(totals, ["model"], ["P", "N", "_hi", "_lo"]).alias("_tot")).select(
        *j.columns, per_model.getField("P").alias("P"), per_model.getField("N").alias("N"),
        per_model.getField("_hi").alias("_hi"), per_model.getField("_lo").alias("_lo"))
    same = (F.col("_lower.pos") == F.col("pos")) & (F.col("_lower.neg") == F.col("neg"))
    keep = (F.col("score") == F.col("_hi")) | (F.col("score") == F.col("_lo")) | ~same
    kept = (j.withColumn("_keep", keep.cast("int"))
            .select("model", "score", "pos_below", "neg_below", "pos", "neg", "P", "N", "_keep"))
    # position of each kept point from the top: 1 + kept points with a higher score
    idx = prefix_below(kept, ["model"], "score", _score_bucket(F.col("score")), ["_keep"])
    kept_totals = kept.groupBy("model").agg(F.sum("_keep").alias("_k"))
    k = F.element_at(F.col("_kt"), F.struct(F.col("model"))).getField("_k")
    idx = (idx.where(F.col("_keep") == F.lit(1))
           .select("*", small_lookup(kept_totals, ["model"], ["_k"]).alias("_kt")))
    tp = F.col("P") - F.col("pos_below")
    fp = F.col("N") - F.col("neg_below")
    points = idx.select(
        "model",
        (k - F.col("_keep_below")).cast("int").alias("point"),
        F.col("score").alias("threshold"),
        F.when(F.col("N") > 0, fp / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, tp / F.col("P")).alias("tpr"))
    start = totals.select("model", F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"),
                          F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                          F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return start.unionByName(points)


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Wide per-model confusion cells n_<actual><predicted>."""
    a, p = F.col("label"), F.col("prediction")
    return scored.groupBy("model").agg(*[
        F.count_if((a == F.lit(x)) & (p == F.lit(y))).alias(f"n{x}{y}") for x in (0, 1) for y in (0, 1)])


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """2 x 2 confusion counts per model, all four cells present."""
    wide = confusion_counts(scored)
    cells = [F.struct(F.lit(x).alias("actual"), F.lit(y).alias("predicted"), F.col(f"n{x}{y}").alias("rows"))
             for x in (0, 1) for y in (0, 1)]
    return wide.select("model", F.inline(F.array(*cells))).select(
        "model", F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("rows").cast("bigint"))


def _class_scores(c: int):
    tp = F.col(f"n{c}{c}")
    predicted = F.col(f"n0{c}") + F.col(f"n1{c}")
    support = F.col(f"n{c}0") + F.col(f"n{c}1")
    precision = F.when(predicted > 0, tp / predicted).otherwise(F.lit(0.0))
    recall = F.when(support > 0, tp / support).otherwise(F.lit(0.0))
    f1 = F.when((precision + recall) > 0, F.lit(2.0) * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    return precision, recall, f1, support


def classification_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and weighted averages, per model."""
    wide = confusion_counts(scored)
    p0, r0, f0, s0 = _class_scores(0)
    p1, r1, f1, s1 = _class_scores(1)
    total = s0 + s1

    def weighted(a, b):
        return F.when(total > 0, (a * s0 + b * s1) / total).otherwise(F.lit(0.0))

    rows = [
        F.struct(F.lit("0").alias("class"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1"),
                 s0.alias("support")),
        F.struct(F.lit("1").alias("class"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1"),
                 s1.alias("support")),
        F.struct(F.lit("macro avg").alias("class"), ((p0 + p1) / 2).alias("precision"),
                 ((r0 + r1) / 2).alias("recall"), ((f0 + f1) / 2).alias("f1"), total.alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), weighted(p0, p1).alias("precision"),
                 weighted(r0, r1).alias("recall"), weighted(f0, f1).alias("f1"), total.alias("support")),
    ]
    return wide.select("model", F.inline(F.array(*rows))).select(
        "model", "class", "precision", "recall", "f1", F.col("support").cast("bigint"))


def accuracy(scored: DataFrame) -> DataFrame:
    """Share of correct predictions per model."""
    agg = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
    return agg.select("model", "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy"))


def model_comparison(scored: DataFrame) -> DataFrame:
    """One row per model: accuracy, exact AUC and support-weighted precision, recall and F1."""
    acc = accuracy(scored).select("model", "accuracy")
    auc = roc_auc(scored).select("model", "roc_auc")
    rep = (classification_report(scored).where(F.col("class") == F.lit("weighted avg"))
           .select("model", "precision", "recall", "f1"))
    return acc.join(auc, "model").join(rep, "model").select(
        "model", "accuracy", "roc_auc", "precision", "recall", "f1")


def score_calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Per model and equal-width score bin over [0, 1]: rows, mean predicted probability, observed hit rate.

    Bin i holds i/bins <= score < (i+1)/bins; the last bin also holds 1. A
    well-calibrated model has a mean score close to the hit rate in every bin.
    """
    b = F.least(F.floor(F.col("score") * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    return (scored.groupBy("model", b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"),
                 F.avg(F.col("label").cast("double")).alias("hit_rate"))
            .select("model", "bin", (F.col("bin") / F.lit(float(bins))).alias("bin_start"),
                    ((F.col("bin") + F.lit(1)) / F.lit(float(bins))).alias("bin_end"),
                    "rows", "mean_score", "hit_rate"))


def best_threshold(scored: DataFrame) -> DataFrame:
    """Per model the score from which on calling rows hits gives the greatest F1, on a tie the highest one.

    Every distinct score is a candidate. Rows above it are counted with
    bucket totals, so no task sorts a whole model. `called` are the rows from
    the threshold on, `found` the hits among them, `hits` all hits.
    """
    counts = score_counts(scored)
    ranked = prefix_below(counts, ["model"], "score", _score_bucket(F.col("score")), ["pos", "neg"])
    totals = counts.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    own = F.element_at(F.col("_totals"), F.struct("model"))
    points = ranked.select("*", small_lookup(totals, ["model"], ["P", "N"]).alias("_totals")).select(
        "model", "score", own.getField("P").alias("hits"), (own.getField("P") - F.col("pos_below")).alias("found"),
        (own.getField("P") + own.getField("N") - F.col("pos_below") - F.col("neg_below")).alias("called"))
    f1 = 2 * F.col("found") / (F.col("called") + F.col("hits"))
    best = points.groupBy("model").agg(F.max(F.struct(f1.alias("f1"), "score", "called", "found", "hits")).alias("b"))
    return best.select("model", F.col("b.score").alias("threshold"), "b.called", "b.found", "b.hits", (F.col("b.found") / F.col("b.called")).alias("precision"),
                       F.when(F.col("b.hits") > 0, F.col("b.found") / F.col("b.hits")).otherwise(0.0).alias("recall"), "b.f1")


def errors_by(scored: DataFrame, group: str) -> DataFrame:
    """Per model and `group`: scored rows, hits, missed hits, false alarms and mean score; null is a group of its own."""
    label, prediction = F.col("label"), F.col("prediction")
    return scored.groupBy("model", group).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(label == 1).alias("hits"), F.count_if((label == 1) & (prediction == 0)).alias("missed_hits"),
        F.count_if((label == 0) & (prediction == 1)).alias("false_alarms"), F.avg("score").alias("mean_score"))

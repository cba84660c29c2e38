"""Modelling jobs: split, standardize, fit both hit classifiers, score and evaluate.

The split is written to the shared checkpoint folder before any model
is fitted, so both models, and every report of one run, see the same rows.
Within one Spark application the split and the fitted models are kept per
input table (identified by the names, sizes and times of all its files), so the
reports that share a model (scores, importances, the evaluation job) fit it
once.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens import catalog
from tracklens.operators import evaluation as E
from tracklens.operators import forest as RF
from tracklens.operators import modeling as M
from tracklens.operators.cleaning import model_input_rows
from tracklens.operators.track_record import with_records
from tracklens.plans.cleaning_jobs import clean_tracks
from tracklens.plans.etl import clean_export_tracks
from tracklens.sources.scratch import Scratch
from tracklens.sources.tables import default_output, overwrite_parquet, published, table_path

FEATURES = catalog.MODEL_FEATURES
LABEL = catalog.LABEL


@dataclass
class Prepared:
    rows: DataFrame        # modelling rows with their split, as written
    train: DataFrame
    test: DataFrame


_FITTED: dict[tuple, dict] = {}


def _input_key(spark: SparkSession, tables_dir: str) -> tuple:
    path = table_path(tables_dir, "track_rows")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    # only the listing is read, not the content
    state = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return (spark.sparkContext.applicationId, path, *state)


def _memo(spark: SparkSession, tables_dir: str) -> dict:
    return _FITTED.setdefault(_input_key(spark, tables_dir), {})


def prepare(spark: SparkSession, tables_dir: str) -> Prepared:
    """Modelling rows of the clean catalog with a persisted stratified split."""
    memo = _memo(spark, tables_dir)
    if "prepared" not in memo:
        # the split reads its input three times (ranks, bucket totals, class quotas):
        # materialize the modelling rows once so the cleaning shuffle runs once
        scratch = Scratch(spark, "split")
        rows = scratch.save(model_input_rows(clean_tracks(spark, tables_dir)), "rows")
        split = scratch.save(M.stratified_split(rows), "split")
        scratch.drop("rows")
        memo["prepared"] = Prepared(split, split.where(F.col("split") == F.lit("train")).drop("split"),
                                    split.where(F.col("split") == F.lit("test")).drop("split"))
    return memo["prepared"]


def fitted_forest(spark: SparkSession, tables_dir: str):
    memo = _memo(spark, tables_dir)
    if "forest" not in memo:
        memo["forest"] = RF.fit_forest(prepare(spark, tables_dir).train, FEATURES, LABEL)
    return memo["forest"]


def fitted_logistic(spark: SparkSession, tables_dir: str):
    memo = _memo(spark, tables_dir)
    if "logistic" not in memo:
        memo["logistic"] = _logistic(prepare(spark, tables_dir).train)
    return memo["logistic"]


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split of the modelling set that keeps the class proportions."""
    return prepare(spark, tables_dir).rows.select("track_id", "is_hit", "split")


def feature_standardization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of each model feature over the training rows."""
    return M.standardization(prepare(spark, tables_dir).train, FEATURES)


def _logistic(train: DataFrame):
    stats = M.standardization(train, FEATURES)
    # Every pass of the fit, and each scoring, reads these few rows, so they are computed once.
    stats = train.sparkSession.createDataFrame(stats.collect(), stats.schema)
    model = M.fit_logistic(M.apply_standardization(train, stats, FEATURES), FEATURES, LABEL, train.count())
    return model, stats


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the L2 logistic regression on standardized features (14 terms and the intercept)."""
    model, _ = fitted_logistic(spark, tables_dir)
    return M.coefficients(model, FEATURES, spark)


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 200-tree forest fitted on the training rows, scored on the test rows."""
    p = prepare(spark, tables_dir)
    return M.score_forest(fitted_forest(spark, tables_dir), p.test, FEATURES, LABEL).drop("model")


def _both_scores(spark: SparkSession, tables_dir: str):
    p = prepare(spark, tables_dir)
    model, stats = fitted_logistic(spark, tables_dir)
    forest = fitted_forest(spark, tables_dir)
    lr_scores = M.score(model, M.apply_standardization(p.test, stats, FEATURES), FEATURES, LABEL,
                        "logistic_regression")
    rf_scores = M.score_forest(forest, p.test, FEATURES, LABEL)
    return lr_scores.unionByName(rf_scores), forest


def score_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both classifiers applied to the test rows: (model, track_id, label, prediction, score)."""
    scores, _ = _both_scores(spark, tables_dir)
    return scores.select("model", "track_id", "label", "prediction", "score")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of each feature in the fitted forest, descending."""
    return RF.importances(fitted_forest(spark, tables_dir), FEATURES)


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most important forest features."""
    return feature_importance(spark, tables_dir).where(F.col("rank") <= F.lit(5))


def train_and_evaluate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole modelling job: split, scale, fit both models, score the test rows once, report.

    Publishes `feature_importance` of the forest and `metrics` per model, and returns the latter.
    """
    out = out_dir or default_output(spark, "train_and_evaluate", tables_dir)
    p = prepare(spark, tables_dir)
    scores, forest = _both_scores(spark, tables_dir)
    scores = published(scores, os.path.join(out, "test_scores"))
    published(RF.importances(forest, FEATURES), os.path.join(out, "feature_importance"))
    sizes = p.rows.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                       F.count_if(F.col("split") == "test").alias("test_rows"),
                       F.count_if((F.col("split") == "test") & (F.col(LABEL) == 1)).alias("test_hits"))
    metrics = E.model_comparison(scores)
    size = sizes.select(F.struct("train_rows", "test_rows", "test_hits")).scalar()
    report = metrics.select("*", size.alias("_size")).select(
        "model", F.col("_size.train_rows").alias("train_rows"), F.col("_size.test_rows").alias("test_rows"),
        F.col("_size.test_hits").alias("test_hits"), "accuracy", "roc_auc", "precision", "recall", "f1")
    return published(report, os.path.join(out, "metrics"))


def _fold_scores(rows: DataFrame, fold: int, name: str) -> DataFrame:
    """The model called `name`, fitted without the rows of `fold` and applied to them."""
    train, test = rows.where(F.col("fold") != fold).drop("fold"), rows.where(F.col("fold") == fold).drop("fold")
    if name == "random_forest":
        scores = M.score_forest(RF.fit_forest(train, FEATURES, LABEL), test, FEATURES, LABEL)
    else:
        model, stats = _logistic(train)
        scores = M.score(model, M.apply_standardization(test, stats, FEATURES), FEATURES, LABEL, name)
    return scores.withColumn("fold", F.lit(fold))


def cross_validation(spark: SparkSession, tables_dir: str, folds: int = 5, side_by_side: int = 10) -> DataFrame:
    """Accuracy and AUC of both models on each of `folds` parts of the modelling set, fitted on the other parts.

    The fits do not depend on each other; `side_by_side` of them share the cluster at a time.
    """
    out = default_output(spark, "cross_validation", tables_dir)
    rows = published(M.stratified_folds(prepare(spark, tables_dir).rows.drop("split"), folds), os.path.join(out, "folds"))
    fits = [(k, name) for name in ("random_forest", "logistic_regression") for k in range(1, folds + 1)]
    with ThreadPoolExecutor(max_workers=side_by_side) as pool:
        scored = list(pool.map(lambda fit: published(_fold_scores(rows, *fit), os.path.join(out, f"scores-{fit[0]}-{fit[1]}")), fits))
    every = scored[0]
    for more in scored[1:]:
        every = every.unionByName(more)
    # a fit is known by its model and fold, as the metrics compare by one name
    fits = every.withColumn("model", F.concat_ws("/", "model", "fold"))
    metrics = E.accuracy(fits).select("model", F.col("rows").alias("test_rows"), "accuracy").join(
        E.roc_auc(fits).select("model", F.coalesce("positives", F.lit(0)).alias("test_hits"), "roc_auc"), "model")
    name = F.split("model", "/")
    return metrics.select(name[0].alias("model"), name[1].cast("int").alias("fold"), (F.lit(rows.count()) - F.col("test_rows")).alias("train_rows"),
                          "test_rows", "test_hits", "accuracy", "roc_auc")


def save_hit_model(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Fit the forest on the whole modelling set and save it at `path`, replacing an earlier one."""
    overwrite_parquet(RF.fit_forest(prepare(spark, tables_dir).rows.drop("split"), FEATURES, LABEL), path)


def score_with_saved_model(tracks: DataFrame, path: str) -> DataFrame:
    """(track_id, artists, track_name, score, prediction) of the clean tracks that have all features, by the forest saved at `path`."""
    complete = tracks.dropna(subset=FEATURES)
    return RF.predict(tracks.sparkSession.read.schema(RF.NODES).parquet(path), complete, FEATURES, "track_id", "artists", "track_name")


def score_new_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the forest on the whole catalog, save it under `model`, and publish the scores of the CSV exports' tracks under `scores`."""
    out = out_dir or default_output(spark, "score_new_exports", tables_dir)
    save_hit_model(spark, tables_dir, os.path.join(out, "model"))
    return published(score_with_saved_model(clean_export_tracks(spark, tables_dir), os.path.join(out, "model")), os.path.join(out, "scores"))


def hit_model_with_track_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test tracks scored by a forest that knows, besides a track's sound, how its artist and genre did among the training tracks."""
    scratch = Scratch(spark, "track-record")
    clean = clean_tracks(spark, tables_dir).select("track_id", *FEATURES, LABEL, "artists", "track_genre", "popularity")
    split = M.stratified_split(scratch.save(clean.na.drop(subset=[*FEATURES, LABEL]), "tracks"))
    rows = scratch.save(with_records(scratch.save(split, "split"), {"artist": "artists", "genre": "track_genre"}, "popularity"), "records")
    known = [*FEATURES, "artist_rows", "artist_level", "genre_rows", "genre_level"]
    forest = RF.fit_forest(rows.where("split = 'train'"), known, LABEL, num_trees=100, max_depth=10, features_per_split=5)
    scored = RF.predict(forest, rows.where("split = 'test'"), known, "track_id", LABEL, "artist_rows", "artist_mean", "genre_rows", "genre_mean")
    return scored.select("track_id", F.col(LABEL).cast("int").alias("label"), F.col("artist_rows").alias("artist_tracks"), F.col("artist_mean").alias("artist_popularity"),
                         F.col("genre_rows").alias("genre_tracks"), F.col("genre_mean").alias("genre_popularity"), "score", "prediction")

"""Evaluation reports over the scored hold-out rows (`track_scores`).

Each function takes a SparkSession and the tables folder; each `*_SQL`
constant states the same result in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklens.operators import evaluation as E
from tracklens.plans.cleaning_jobs import clean_tracks
from tracklens.plans.sql_text import with_clean
from tracklens.sources.tables import read_track_scores


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of correct predictions per model."""
    return E.accuracy(read_track_scores(spark, tables_dir))


ACCURACY_SQL = """SELECT model, count(*) AS rows, count(*) FILTER (WHERE prediction = label) AS correct,
       (count(*) FILTER (WHERE prediction = label)) / count(*) AS accuracy
FROM track_scores GROUP BY model"""


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2 x 2 confusion counts per model."""
    return E.confusion_matrix(read_track_scores(spark, tables_dir))


CONFUSION_MATRIX_SQL = """WITH m AS (SELECT DISTINCT model FROM track_scores),
cells AS (SELECT model, a.x AS actual, p.y AS predicted FROM m, (VALUES (0), (1)) a(x), (VALUES (0), (1)) p(y))
SELECT c.model, CAST(c.actual AS INTEGER) AS actual, CAST(c.predicted AS INTEGER) AS predicted,
       CAST(count(s.score_id) AS BIGINT) AS rows
FROM cells c LEFT JOIN track_scores s
  ON s.model = c.model AND s.label = c.actual AND s.prediction = c.predicted
GROUP BY c.model, c.actual, c.predicted"""


_CLASS_CTES = """WITH w AS (
  SELECT model,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS n00,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS n01,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS n10,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS n11
  FROM track_scores GROUP BY model
), c AS (
  SELECT model, n00 + n01 AS s0, n10 + n11 AS s1,
    CASE WHEN n00 + n10 > 0 THEN n00 / (n00 + n10) ELSE 0.0 END AS p0,
    CASE WHEN n00 + n01 > 0 THEN n00 / (n00 + n01) ELSE 0.0 END AS r0,
    CASE WHEN n01 + n11 > 0 THEN n11 / (n01 + n11) ELSE 0.0 END AS p1,
    CASE WHEN n10 + n11 > 0 THEN n11 / (n10 + n11) ELSE 0.0 END AS r1
  FROM w
), f AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
            CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1,
            s0 + s1 AS t
  FROM c
)"""


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class with macro and weighted averages, per model."""
    return E.classification_report(read_track_scores(spark, tables_dir))


CLASSIFICATION_REPORT_SQL = _CLASS_CTES + """
SELECT model, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT model, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, t FROM f
UNION ALL SELECT model, 'weighted avg',
  CASE WHEN t > 0 THEN (p0 * s0 + p1 * s1) / t ELSE 0.0 END,
  CASE WHEN t > 0 THEN (r0 * s0 + r1 * s1) / t ELSE 0.0 END,
  CASE WHEN t > 0 THEN (f0 * s0 + f1 * s1) / t ELSE 0.0 END, t FROM f"""


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC per model (ties count one half)."""
    return E.roc_auc(read_track_scores(spark, tables_dir))


_SCORE_CTES = """WITH sc AS (
  SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM track_scores GROUP BY model, score
), r AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
            coalesce(sum(pos) OVER (PARTITION BY model ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_below,
            sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
  FROM sc
)"""

ROC_AUC_SQL = _SCORE_CTES + """
SELECT model, CAST(max(P) AS BIGINT) AS positives, CAST(max(N) AS BIGINT) AS negatives,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN
         CAST(sum(pos * (2 * neg_below + neg)) AS DOUBLE) / (2.0 * max(P) * max(N)) END AS roc_auc
FROM r GROUP BY model"""


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points per model at each distinct score, collinear inner points dropped."""
    return E.roc_curve(read_track_scores(spark, tables_dir))


ROC_CURVE_SQL = _SCORE_CTES + """, k AS (
  SELECT *, lag(pos) OVER (PARTITION BY model ORDER BY score) AS lpos,
            lag(neg) OVER (PARTITION BY model ORDER BY score) AS lneg,
            max(score) OVER (PARTITION BY model) AS hi, min(score) OVER (PARTITION BY model) AS lo
  FROM r
), kept AS (
  SELECT * FROM k WHERE score = hi OR score = lo OR NOT (lpos = pos AND lneg = neg)
)
SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY score DESC) AS INTEGER) AS point,
       score AS threshold,
       CASE WHEN N > 0 THEN (N - neg_below) / N END AS fpr,
       CASE WHEN P > 0 THEN (P - pos_below) / P END AS tpr
FROM kept
UNION ALL
SELECT model, 0, 'Infinity'::DOUBLE, CASE WHEN sum(neg) > 0 THEN 0.0 END, CASE WHEN sum(pos) > 0 THEN 0.0 END
FROM sc GROUP BY model"""


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: accuracy, AUC and weighted precision, recall and F1."""
    return E.model_comparison(read_track_scores(spark, tables_dir))


MODEL_COMPARISON_SQL = _CLASS_CTES + ", " + _SCORE_CTES[len("WITH "):] + """, a AS (
  SELECT model, CASE WHEN max(P) > 0 AND max(N) > 0 THEN
         CAST(sum(pos * (2 * neg_below + neg)) AS DOUBLE) / (2.0 * max(P) * max(N)) END AS roc_auc
  FROM r GROUP BY model
), acc AS (
  SELECT model, (count(*) FILTER (WHERE prediction = label)) / count(*) AS accuracy
  FROM track_scores GROUP BY model
)
SELECT f.model, acc.accuracy, a.roc_auc,
       CASE WHEN t > 0 THEN (p0 * s0 + p1 * s1) / t ELSE 0.0 END AS precision,
       CASE WHEN t > 0 THEN (r0 * s0 + r1 * s1) / t ELSE 0.0 END AS recall,
       CASE WHEN t > 0 THEN (f0 * s0 + f1 * s1) / t ELSE 0.0 END AS f1
FROM f JOIN acc USING (model) JOIN a USING (model)"""


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibration of each model: rows, mean predicted probability and observed hit rate per score decile."""
    return E.score_calibration(read_track_scores(spark, tables_dir))


SCORE_CALIBRATION_SQL = """SELECT model, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin,
       least(floor(score * 10), 9) / 10.0 AS bin_start, (least(floor(score * 10), 9) + 1) / 10.0 AS bin_end,
       count(*) AS rows, avg(score) AS mean_score, avg(CAST(label AS DOUBLE)) AS hit_rate
FROM track_scores GROUP BY model, least(floor(score * 10), 9)"""


def hit_threshold_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score cut-off per model that finds hits best by F1, with its precision and recall."""
    return E.best_threshold(read_track_scores(spark, tables_dir))


HIT_THRESHOLD_CHOICE_SQL = """WITH s AS (
  SELECT model, score, count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos FROM track_scores GROUP BY ALL
), c AS (
  SELECT model, score, CAST(sum(n) OVER above AS BIGINT) AS called, CAST(sum(pos) OVER above AS BIGINT) AS found,
         CAST(sum(pos) OVER (PARTITION BY model) AS BIGINT) AS hits
  FROM s WINDOW above AS (PARTITION BY model ORDER BY score DESC)
)
SELECT model, score AS threshold, called, found, hits, found / called AS precision,
       CASE WHEN hits > 0 THEN found / hits ELSE 0.0 END AS recall, 2 * found / (called + hits) AS f1
FROM c QUALIFY row_number() OVER (PARTITION BY model ORDER BY 2 * found / (called + hits) DESC, score DESC) = 1"""


def model_errors_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missed hits and false alarms per model and genre; scored tracks that the clean catalog lacks form the null genre."""
    genres = clean_tracks(spark, tables_dir).where("track_id is not null").select("track_id", "track_genre")
    return E.errors_by(read_track_scores(spark, tables_dir).join(genres, "track_id", "left"), "track_genre")


MODEL_ERRORS_BY_GENRE_SQL = with_clean("""SELECT s.model, c.track_genre, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS hits,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS missed_hits,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS false_alarms, avg(score) AS mean_score
FROM track_scores s LEFT JOIN clean c ON s.track_id = c.track_id GROUP BY ALL""")

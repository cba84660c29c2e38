"""Approximate summaries for catalogs too large for exact distinct counts or per-group sorts.

- distinct counts: HyperLogLog sketches (`hll_sketch_agg`, 2^lg_k buckets, relative
  standard error about 1.04 / sqrt(2^lg_k); exact below a few thousand values);
- quantiles: Greenwald-Khanna sketches (`percentile_approx`), rank error n / accuracy;
- heavy hitters: Misra-Gries summaries built per partition and merged, count
  error at most N / (k + 1), with one pass and no shuffle of all distinct keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# log2 of the HyperLogLog bucket count: 2^16 buckets, relative standard error about 0.4 %.
DISTINCT_LG_K = 16
# Rank accuracy of the quantile sketches: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Counters kept per Misra-Gries summary.
HEAVY_HITTER_COUNTERS = 4096


def approx_distinct(c: str, lg_k: int = DISTINCT_LG_K):
    """Aggregate: sketched distinct count. The sketch is a compact binary buffer merged
    across tasks, so the cost does not grow with the number of distinct values."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k))


def approx_quantiles(df: DataFrame, features: Sequence[str], probs: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(feature, p, n, value): approximate p-quantiles of each feature's non-null values."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.count(x).alias(f"n__{f}"),
                 F.percentile_approx(x, list(probs), accuracy).alias(f"q__{f}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(f).alias("feature"), F.lit(float(p)).alias("p"), F.col(f"n__{f}").alias("n"),
                     F.col(f"q__{f}")[i].alias("value"))
            for f in features for i, p in enumerate(probs)]
    return wide.select(F.inline(F.array(*rows))).select("feature", "p", F.col("n").cast("bigint"), "value")


def approx_box_plot_stats(df: DataFrame, by: str, features: Sequence[str], accuracy: int = 1000) -> DataFrame:
    """Box-plot statistics with sketched quartiles; fences and outliers exact given those quartiles."""
    stacked = df.select(F.col(by), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features
    ])).alias("_kv")).select(by, "_kv.feature", "_kv.value").where(
        F.col("value").isNotNull() & ~F.isnan("value"))
    q = (stacked.groupBy(by, "feature")
         .agg(F.count(F.lit(1)).alias("n"),
              F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
         .select(by, "feature", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3")))
    q = q.withColumn("_lt", F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))) \
         .withColumn("_ut", F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")))
    v = F.col("value")
    # fences and outliers from counts per distinct value, joined with one row per (class, feature)
    counts = stacked.groupBy(by, "feature", "value").agg(F.count(F.lit(1)).alias("cnt"))
    fences = (counts.join(q.select(by, "feature", "_lt", "_ut"), [by, "feature"])
              .groupBy(by, "feature")
              .agg(F.min(F.when(v >= F.col("_lt"), v)).alias("lower_fence"),
                   F.max(F.when(v <= F.col("_ut"), v)).alias("upper_fence"),
                   F.sum(F.when((v < F.col("_lt")) | (v > F.col("_ut")), F.col("cnt")).otherwise(F.lit(0)))
                   .alias("outliers")))
    return q.join(fences, [by, "feature"]).select(
        F.col(by).cast("int").alias(by), "feature", F.col("n").cast("bigint"), "q1", "median", "q3",
        "lower_fence", "upper_fence", F.col("outliers").cast("bigint"))


def _misra_gries(pdf_counts: pd.Series, k: int) -> pd.Series:
    """Reduce exact counts to a Misra-Gries summary of at most k counters."""
    if len(pdf_counts) <= k:
        return pdf_counts
    ordered = pdf_counts.sort_values(ascending=False, kind="stable")
    cut = ordered.iloc[k]
    kept = ordered.iloc[:k] - cut
    return kept[kept > 0]


def heavy_hitters(df: DataFrame, key: str, k: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """(key, est): Misra-Gries estimates of the most frequent keys; est undercounts by at most N/(k+1).

    Each partition counts its own keys and keeps a summary of at most k
    counters; the summaries (k rows per partition) are merged by key and
    reduced once more. No shuffle ever carries all distinct keys.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = None
        for b in batches:
            vc = b[key].value_counts(dropna=False)
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > 4 * k:
                counts = _misra_gries(counts, k)
        if counts is not None:
            s = _misra_gries(counts, k)
            yield pd.DataFrame({key: s.index.astype(object), "est": s.values.astype("int64")})

    local = df.select(key).mapInPandas(summarize, f"{key} string, est long")
    merged = local.groupBy(key).agg(F.sum("est").alias("est"))
    # reduce the merged counters once more to k (subtract the (k+1)-th largest)
    w = Window.orderBy(F.col("est").desc(), F.col(key).asc())
    top = merged.orderBy(F.col("est").desc(), F.col(key).asc()).limit(k + 1)
    ranked = top.withColumn("_r", F.row_number().over(w))
    cut = ranked.select(F.coalesce(F.max(F.when(F.col("_r") == F.lit(k + 1), F.col("est"))), F.lit(0))).scalar()
    return (ranked.where(F.col("_r") <= F.lit(k))
            .select(key, (F.col("est") - cut).alias("est"))
            .where(F.col("est") > F.lit(0)))

"""Distributions: histogram, right-closed buckets, class shares, correlations, box statistics.

Each operator first reduces the rows to counts per distinct value (a grouped
aggregate with map-side combine); the order-dependent steps (bin edges,
cumulative counts, quantile positions) then run on those counts. Their size
is bounded by the values' precision (popularity has 101 values, a six-decimal
feature at most a million), not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklens.functions.columns import exact_mean, right_closed_bucket
from tracklens.session import work_dir


def value_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per distinct non-null value (and grouping columns)."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*by, F.col(value).alias("value"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def equal_width_histogram(df: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """Counts in `bins` equal-width bins from the least to the greatest value.

    Edges are e_i = lo + i * (hi - lo) / bins in double arithmetic, with the
    last edge exactly hi; bin i holds e_i <= v < e_(i+1) and the last bin also
    holds hi. When all values are equal the range is widened by 0.5 each way.
    Always `bins` rows; empty bins count 0.
    """
    spark: SparkSession = df.sparkSession
    # the counts per distinct value feed three branches (range, bins, grid): materialize them once
    # in the shared checkpoint folder, so the work that produced `df` runs once
    work_dir(spark)
    counts = value_counts(df, value).withColumn("value", F.col("value").cast("double")).checkpoint(eager=True)
    # the range enters once, as a one-row scalar subquery projected into columns
    rng = counts.select(F.struct(F.min("value").alias("lo"), F.max("value").alias("hi"))).scalar()

    def with_range(frame: DataFrame) -> DataFrame:
        r = frame.select("*", rng.alias("_rng"))
        lo0, hi0 = F.col("_rng.lo"), F.col("_rng.hi")
        same = lo0 == hi0
        return r.select(*frame.columns,
                        F.when(same, lo0 - F.lit(0.5)).otherwise(lo0).alias("_lo"),
                        F.when(same, hi0 + F.lit(0.5)).otherwise(hi0).alias("_hi"))

    lo, hi = F.col("_lo"), F.col("_hi")
    width = (hi - lo) / F.lit(float(bins))

    def edge(i):
        return F.when(i >= F.lit(bins), hi).otherwise(lo + i.cast("double") * width)

    v = F.col("value")
    guess = F.least(F.greatest(F.floor((v - lo) / width).cast("int"), F.lit(0)), F.lit(bins - 1))
    per_bin = (with_range(counts).withColumn("_g", guess)
               .withColumn("bin", F.when(v < edge(F.col("_g")), F.col("_g") - F.lit(1))
                           .when((F.col("_g") < F.lit(bins - 1)) & (v >= edge(F.col("_g") + F.lit(1))),
                                 F.col("_g") + F.lit(1))
                           .otherwise(F.col("_g")).cast("int"))
               .groupBy("bin").agg(F.sum("cnt").alias("tracks")))
    grid = with_range(spark.range(bins).select(F.col("id").cast("int").alias("bin")))
    b = F.col("bin")
    return (grid.join(per_bin, "bin", "left")
            .select(b, edge(b).alias("bin_start"), edge(b + F.lit(1)).alias("bin_end"),
                    F.coalesce(F.col("tracks"), F.lit(0)).cast("bigint").alias("tracks")))


def bucket_counts(df: DataFrame, value: str, buckets: Sequence[tuple]) -> DataFrame:
    """Rows per right-closed bucket, every bucket present (0 when empty), in bucket order."""
    spark: SparkSession = df.sparkSession
    order, label = right_closed_bucket(value, buckets)
    counts = (df.select(order.alias("bucket_order"))
              .where(F.col("bucket_order").isNotNull())
              .groupBy("bucket_order").agg(F.count(F.lit(1)).alias("tracks")))
    grid = spark.createDataFrame([(int(o), str(name)) for o, name, _, _ in buckets],
                                 "bucket_order int, bucket string")
    return (grid.join(counts, "bucket_order", "left")
            .select("bucket_order", "bucket",
                    F.coalesce(F.col("tracks"), F.lit(0)).cast("bigint").alias("tracks")))


def class_shares(df: DataFrame, cls: str, labels: dict) -> DataFrame:
    """Rows and share of all rows per class value present."""
    from tracklens.functions.columns import label_map
    counts = df.groupBy(cls).agg(F.count(F.lit(1)).alias("tracks"))
    total = F.sum("tracks").over(Window.partitionBy())
    return counts.select(F.col(cls), label_map(cls, labels).alias("label"), "tracks",
                         (F.col("tracks") / total).alias("share"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, in long form.

    Each pair uses the rows where both values are present. A pair with fewer
    than two such rows, or a constant side, gives NULL instead of an error.
    Every row yields one (pair, x, y) entry per unordered pair inside the
    scan stage; a grouped aggregate of four co-moments per pair combines them
    map-side, so only one partial row per pair and task is shuffled.
    """
    cols = list(columns)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    entries = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                                 F.col(cols[i]).cast("double").alias("y"), F.col(cols[j]).cast("double").alias("x"))
                        for i, j in pairs])
    moments = (df.select(F.inline(entries))
               .where(F.col("x").isNotNull() & F.col("y").isNotNull())
               .groupBy("i", "j")
               .agg(F.count(F.lit(1)).alias("n"), F.regr_sxx("y", "x").alias("sxx"),
                    F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy")))
    grid = df.sparkSession.createDataFrame([(i, j) for i, j in pairs], "i int, j int")
    m = grid.join(moments, ["i", "j"], "left")
    ok = (F.col("n") >= F.lit(2)) & (F.col("sxx") > F.lit(0)) & (F.col("syy") > F.lit(0))
    r = F.least(F.greatest(F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))), F.lit(-1.0)),
                F.lit(1.0))
    r = F.when(ok, F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(r))
    names = F.array(*[F.lit(c) for c in cols])
    both = m.select(F.explode(F.array(
        F.struct(F.col("i").alias("a"), F.col("j").alias("b"), r.alias("correlation")),
        F.struct(F.col("j").alias("a"), F.col("i").alias("b"), r.alias("correlation")))).alias("_p"))
    return (both.select("_p.*").distinct()
            .select(F.element_at(names, F.col("a") + F.lit(1)).alias("row_feature"),
                    F.element_at(names, F.col("b") + F.lit(1)).alias("col_feature"), "correlation"))


def _long_values(df: DataFrame, by: str, features: Sequence[str]) -> DataFrame:
    stacked = df.select(F.col(by), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features
    ])).alias("_kv"))
    return (stacked.select(by, "_kv.feature", "_kv.value")
            .where(F.col("value").isNotNull() & ~F.isnan("value")))


def box_plot_stats(df: DataFrame, by: str, features: Sequence[str]) -> DataFrame:
    """Exact box-plot statistics per class and feature.

    Quartiles sit at 1-based position n*p + 0.5 (interpolated, held within
    [x_1, x_n]); fences are the furthest values within 1.5 IQR of the
    quartiles; outliers are the values beyond the fences. Ranks come from
    cumulative counts over distinct values, not from sorting the rows.
    """
    counts = (_long_values(df, by, features)
              .groupBy(by, "feature", "value").agg(F.count(F.lit(1)).alias("cnt")))
    w = Window.partitionBy(by, "feature").orderBy("value")
    ranked = (counts.withColumn("_cum", F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_n", F.sum("cnt").over(Window.partitionBy(by, "feature"))))
    cum, prev, n = F.col("_cum"), F.col("_cum") - F.col("cnt"), F.col("_n")

    def at(pos):
        k = F.least(F.greatest(pos, F.lit(1)), n)
        return F.min(F.when((prev < k) & (cum >= k), F.col("value")))

    aggs = [F.max(n).alias("n")]
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        h = n.cast("double") * F.lit(p) + F.lit(0.5)
        aggs += [at(F.floor(h).cast("bigint")).alias(f"{name}_lo"),
                 at(F.floor(h).cast("bigint") + F.lit(1)).alias(f"{name}_hi"),
                 F.max(h - F.floor(h)).alias(f"{name}_f"),
                 F.max(h).alias(f"{name}_h")]
    stats = ranked.groupBy(by, "feature").agg(*aggs)
    for name in ("q1", "median", "q3"):
        lo_v, hi_v, f, h = (F.col(f"{name}_{s}") for s in ("lo", "hi", "f", "h"))
        interp = F.when(F.col(f"{name}_h") < F.lit(1.0), lo_v).when(
            F.col(f"{name}_h") >= F.col("n").cast("double"), lo_v).otherwise(lo_v + f * (hi_v - lo_v))
        stats = stats.withColumn(name, interp)
    stats = stats.select(by, "feature", "n", "q1", "median", "q3",
                         (F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("_lt"),
                         (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("_ut"))
    v = F.col("value")
    # both sides hold counts per distinct value, so each (class, feature) key is bounded by the
    # values' precision; adaptive execution broadcasts the one-row-per-key side
    fences = (counts.join(stats.select(by, "feature", "_lt", "_ut"), [by, "feature"])
              .groupBy(by, "feature")
              .agg(F.min(F.when(v >= F.col("_lt"), v)).alias("lower_fence"),
                   F.max(F.when(v <= F.col("_ut"), v)).alias("upper_fence"),
                   F.sum(F.when((v < F.col("_lt")) | (v > F.col("_ut")), F.col("cnt")).otherwise(F.lit(0)))
                   .alias("outliers")))
    return (stats.join(fences, [by, "feature"])
            .select(F.col(by).cast("int").alias(by), "feature", F.col("n").cast("bigint"),
                    "q1", "median", "q3", "lower_fence", "upper_fence",
                    F.col("outliers").cast("bigint")))


def class_feature_means(df: DataFrame, by: str, features: Sequence[str]) -> DataFrame:
    """Unrounded mean of each feature per class, long form (class, feature, mean)."""
    wide = df.groupBy(by).agg(*[exact_mean(f).alias(f) for f in features])
    return wide.unpivot([by], list(features), "feature", "mean")

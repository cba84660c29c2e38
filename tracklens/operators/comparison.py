"""Comparisons: which categories share their members, and how far two tables differ feature by feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.functions.columns import small_lookup
from tracklens.operators.evaluation import prefix_below
from tracklens.sources.scratch import Scratch

# Ranges of values in which the rows of a feature are ranked side by side.
VALUE_RANGES = 256


def category_overlap(members: DataFrame, member: str, category: str) -> DataFrame:
    """(a, b, shared, in_a, in_b, overlap) for each pair of categories, a < b, that have common members.

    Rows that repeat a member's category count once; rows without member or
    category count nowhere. Members are first counted by their whole set of
    categories, so pairs are made once per different set, not per member.
    """
    sets = members.select(member, category).na.drop().distinct().groupBy(member).agg(F.array_sort(F.collect_list(category)).alias("all"))
    sets = sets.groupBy("all").agg(F.count(F.lit(1)).alias("n"))
    pairs = sets.select("n", "all", F.explode("all").alias("a")).select("n", "a", F.explode(F.filter("all", lambda c: c >= F.col("a"))).alias("b"))
    pairs = pairs.groupBy("a", "b").agg(F.sum("n").alias("shared"))
    # A category paired with itself gives its size.
    size = lambda side: pairs.where("a = b").select(F.col("a").alias(side), F.col("shared").alias(f"in_{side}"))
    return pairs.where("a < b").join(size("a"), "a").join(size("b"), "b").select(
        "a", "b", "shared", "in_a", "in_b", (F.col("shared") / (F.col("in_a") + F.col("in_b") - F.col("shared"))).alias("overlap"))


def distribution_gaps(first: DataFrame, second: DataFrame, features: Sequence[str], scratch: Scratch) -> DataFrame:
    """(feature, first_values, first_missing, second_values, second_missing, max_gap), one row per feature.

    max_gap is the greatest difference, at any value, between the shares of
    the two tables' values up to it (the Kolmogorov-Smirnov distance); null if
    one of them has no value. It is exact: all different values are compared,
    ranked in `VALUE_RANGES` ranges of about as many values each.
    """
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    both = first.select(F.lit(1).alias("x"), F.lit(0).alias("y"), F.inline(values)).union(second.select(F.lit(0), F.lit(1), F.inline(values)))
    counts = scratch.save(both.groupBy("feature", "value").agg(F.sum("x").alias("x"), F.sum("y").alias("y")), "values")
    known = counts.where("value is not null")
    per_feature = known.groupBy("feature").agg(
        F.sum("x").alias("all_x"), F.sum("y").alias("all_y"), F.percentile_approx("value", [k / VALUE_RANGES for k in range(1, VALUE_RANGES)]).alias("cuts"))
    per_feature = scratch.save(per_feature, "features")
    of_feature = F.element_at(F.col("_features"), F.struct("feature"))
    known = known.select("*", small_lookup(per_feature, ["feature"], ["all_x", "all_y", "cuts"]).alias("_features"))
    known = known.select("feature", "value", "x", "y", of_feature.alias("of"))
    ranked = prefix_below(known, ["feature"], "value", F.size(F.filter("of.cuts", lambda c: c < F.col("value"))), ["x", "y"])
    # Null where a table has no value; shares are compared where at least one of them changes.
    share = lambda side: (F.col(f"{side}_below") + F.col(side)) / F.nullif(F.col(f"of.all_{side}"), F.lit(0))
    gaps = ranked.groupBy("feature").agg(F.max(F.abs(share("x") - share("y"))).alias("max_gap"))
    missing = counts.where("value is null").select("feature", F.col("x").alias("no_x"), F.col("y").alias("no_y"))
    every = first.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    zero = lambda c, name: F.coalesce(c, F.lit(0)).cast("long").alias(name)
    return every.join(per_feature, "feature", "left").join(missing, "feature", "left").join(gaps, "feature", "left").select(
        "feature", zero("all_x", "first_values"), zero("no_x", "first_missing"), zero("all_y", "second_values"), zero("no_y", "second_missing"), "max_gap")

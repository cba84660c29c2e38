"""Past success of the groups that a row belongs to, as model features that never hold the row's own outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD_FOLDS = 10
# A group's mean counts for as many rows of the overall mean as this, besides its own.
PRIOR_ROWS = 3


def with_records(rows: DataFrame, groups: dict[str, str], outcome: str, key: str = "track_id") -> DataFrame:
    """`rows` with `<name>_rows`, `<name>_mean` and `<name>_level` for each name and column in `groups`.

    They are the number of training rows (split = 'train') of the row's group,
    their mean `outcome`, null if there are none, and that mean drawn towards
    the overall one where the group is small. A training row's record leaves
    out its whole fold (a tenth of the training rows, by a hash of `key`), as
    leaving out the row alone would let a model tell its outcome from what is
    missing. Outcomes of other rows are never used. `outcome` must be integral.
    """
    fold = F.when(F.col("split") == "train", F.pmod(F.xxhash64(F.lit("fold"), key), F.lit(RECORD_FOLDS)).cast("int") + 1).otherwise(0)
    out = rows.withColumn("_fold", fold)
    train = out.where("_fold > 0")
    sums = [F.count(F.lit(1)).alias("n"), F.sum(F.col(outcome).cast("long")).alias("s")]
    of_fold = {r["_fold"]: (r["n"], r["s"] or 0) for r in train.groupBy("_fold").agg(*sums).collect()}
    n, s = (sum(x) for x in zip(*of_fold.values(), (0, 0)))
    # The overall mean, without the fold itself.
    means = [(s - t) / max(n - m, 1) for m, t in (of_fold.get(f, (0, 0)) for f in range(RECORD_FOLDS + 1))]
    prior = F.element_at(F.array(*map(F.lit, means)), F.col("_fold") + 1)
    for name, group in groups.items():
        folds = train.groupBy(group, "_fold").agg(*sums)
        whole = folds.groupBy(group).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        mine = Window.partitionBy(group)
        rest = folds.select(group, "_fold", (F.sum("n").over(mine) - F.col("n")).alias("n"), (F.sum("s").over(mine) - F.col("s")).alias("s"))
        records = rest.unionByName(whole.withColumn("_fold", F.lit(0))).where("n > 0").select(
            group, "_fold", F.col("n").alias(f"{name}_rows"), (F.col("s") / F.col("n")).alias(f"{name}_mean"))
        count, mean = F.col(f"{name}_rows"), F.col(f"{name}_mean")
        level = (count * F.coalesce(mean, F.lit(0)) + PRIOR_ROWS * prior) / (count + PRIOR_ROWS)
        out = out.join(records, [group, "_fold"], "left").fillna(0, [f"{name}_rows"]).withColumn(f"{name}_level", level)
    return out.drop("_fold")

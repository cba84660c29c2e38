"""Mixing sources to target weights: how many copies of each text a training mix takes.

Each source gets a target number of words from its weight. Its texts then all
need the same, usually fractional, number of copies. The fractions are settled
by pivotal rounding: two texts meet, mass moves at random from one to the
other (in words, so that the source's total stays as it is) until one of them
has a whole number, and the other meets the next text. Texts meet in small
random groups; what is left of each group meets on the next level of a
reduction tree, up to one last text per source. A source therefore misses its
target by at most the size of one text, and every text's expected share is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.sources.scratch import Scratch

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
GROUP = 64
_SPACES = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of runs without white space; null: 0."""
    runs = F.regexp_replace(text, r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x")
    return F.coalesce(F.length(F.translate(runs, _SPACES, "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from rows (source, size): the total of all sizes, shared by weight.

    Sources in code-point order, null last, take the weights in turn. No target
    exceeds `most` times its source; what is cut off goes to the others by
    weight. The windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    per = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
           .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)))
    # A source is cut off at `most * source_size / weight` per unit of weight. In that order, `level` is what a unit
    # of weight gets if all sources before are cut off; the first source above its level ends the cutting.
    cut = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after, whole = cut.rowsBetween(Window.unboundedPreceding, -1), cut.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    level = ((F.sum("source_size").over(whole) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after))
    per = per.withColumn("level", level).withColumn("free", F.col("level") < most * F.col("source_size") / F.col("weight"))
    level = F.min(F.when(F.col("free"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(whole)["level"]
    target = F.least(F.coalesce(level, F.lit(0)) * F.col("weight"), (most * F.col("source_size")).cast("double"))
    return per.select("source", "source_size", target.cast("double").alias("target"))


def _meet(state: Column, other: Column, seed: int) -> Column:
    """One step: `state.held` and `other` exchange mass until one of them is whole; that one is settled."""
    i, j = state["held"], other
    rate = j["size"] / i["size"]
    have, room = j["part"] * rate, (1 - j["part"]) * rate
    rise, fall = F.least(1 - i["part"], have), F.least(i["part"], room)
    chance = F.pmod(F.xxhash64(i["doc_id"], j["doc_id"], i["size"], j["size"], F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    up = chance * (rise + fall) < fall
    row = lambda x, part: F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), part.cast("double").alias("part"))
    one, nil = F.lit(1.0), F.lit(0.0)
    case = lambda a, b, c, d: F.when(up & (1 - i["part"] <= have), a).when(up, b).when(i["part"] <= room, c).otherwise(d)
    settled = case(row(i, one), row(j, nil), row(i, nil), row(j, one))
    held = case(row(j, j["part"] - (1 - i["part"]) / rate), row(i, i["part"] + have), row(j, j["part"] + i["part"] / rate), row(i, i["part"] - room))
    return F.struct(held.alias("held"), F.concat(state["settled"], F.array(settled)).alias("settled"))


def _settle(rows: DataFrame, seed: int) -> DataFrame:
    """One level of the tree: per group, the settled texts and the one still held."""
    row = F.struct("doc_id", "size", "part")
    groups = rows.groupBy("place", "groups", "group").agg(F.array_sort(F.collect_list(F.struct(
        F.xxhash64("doc_id", F.lit(seed)).alias("draw"), "doc_id", "size", "part"))).alias("all"))
    plain = F.transform("all", lambda x: F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), x["part"].alias("part")))
    groups = groups.select("place", "groups", "group", plain.alias("all"))
    start = F.struct(F.element_at("all", 1).alias("held"), F.slice("all", 1, 0).alias("settled"))
    return groups.select("place", "groups", "group", F.aggregate(F.slice("all", 2, 1 << 30), start, lambda s, x: _meet(s, x, seed)).alias("end"))


def mix_sources(docs: DataFrame, scratch: Scratch, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 1) -> DataFrame:
    """(doc_id, size, source_size, target, copies, taken) for each row of `docs` (doc_id, text, source).

    size counts the text's words, taken is `copies * size`, and copies is at
    most `most`. The same rows give the same mix. Texts without words (null,
    empty, white space) are taken as often as the source's whole copies, for no words.
    """
    sizes = scratch.save(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sizes, weights, most).select(F.col("source").alias("of"), "source_size", "target")
    counts = sizes.where("size > 0").groupBy(F.col("source").alias("counted")).agg(F.count("*").alias("n"))
    targets = targets.join(counts, F.col("of").eqNullSafe(F.col("counted")), "left").drop("counted")
    targets = scratch.save(targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
                           .withColumn("place", F.xxhash64(F.coalesce("of", F.lit("")), F.col("of").isNull()))
                           .withColumn("whole", F.floor(F.col("rate") + 1e-12)), "targets")
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("part", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)))
    open_ = (F.col("size") > 0) & (F.col("part") > 1e-12)
    done = rows.where(~open_).select("place", "doc_id", "size", F.lit(0.0).alias("part"))

    groups = F.ceil(F.col("n") / GROUP)
    level = rows.where(open_).select("place", "doc_id", "size", "part", groups.alias("groups"),
                                     F.pmod(F.xxhash64("doc_id", F.lit(seed)), groups).alias("group"))
    step = 0
    while True:
        tree = scratch.save(_settle(level, seed + step), f"level-{step}")
        done = done.union(tree.select("place", F.explode("end.settled").alias("x")).select("place", "x.*"))
        top = F.col("groups") <= 1
        last = tree.where(top).select("place", "end.held.*", )
        chance = F.pmod(F.xxhash64("doc_id", F.lit(seed - 1)), F.lit(1 << 30)) / float(1 << 30)
        done = done.union(last.select("place", "doc_id", "size", F.when(chance < F.col("part"), 1.0).otherwise(0.0)))
        rest = tree.where(~top)
        if rest.isEmpty():
            break
        fewer = F.ceil(F.col("groups") / GROUP)
        level = rest.select("place", "end.held.*", fewer.alias("groups"), F.pmod(F.col("group"), fewer).alias("group"))
        step += 1
    copies = (F.col("whole") + F.col("part")).cast("long")
    return done.join(targets.drop("n", "of", "rate"), "place").select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))

"""Cleaning the raw catalog: keep-first dedup, validity rules, clipping, derived columns.

The rules apply in order, each to the survivors of the previous one:

1. `duplicate`: per track id keep only the first listing (smallest `row_id`);
   NULL track ids form one group.
2. `null_required`: drop rows missing a required field.
3. `bad_duration`: drop rows whose duration is missing or not positive.
4. `too_long`: drop rows longer than the maximum duration.

Because dedup comes first, only the kept listing of a track is checked by rules
2-4, so one grouped pass gives the kept listing of every track, and every
other number (audit, rejects, report) follows from it without another sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens import catalog
from tracklens.functions.columns import (
    clip, flag, ms_to_minutes, nan_to_null, normalize_text,
)


def null_nans(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in the double columns (NaN means missing in the raw data)."""
    cols = columns if columns is not None else [
        f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")
    ]
    return df.withColumns({c: nan_to_null(c) for c in cols})


def dedup_keep_first(raw: DataFrame, key: str = "track_id",
                     order: str | list[str] = "row_id") -> DataFrame:
    """One row per `key` (NULL is one value): the row with the smallest `order`.

    Each column is taken with `min_by(column, order)` in one grouped
    aggregate. It is an aggregate, so each map task keeps only its own first
    row per key before the shuffle: a key that holds a third of the table
    sends one row per task, not a third of the table, to a single reducer.
    One aggregate per column also lets Catalyst drop the columns a query
    never uses, so the scan and the shuffle carry only the needed ones.
    Rows that share the smallest `order` are repeated copies of one record
    (they are equal), so every column comes from the same record.
    """
    order = [order] if isinstance(order, str) else list(order)
    ordering = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    firsts = [F.min(ordering).alias("_order")]
    firsts += [F.min_by(F.col(c), ordering).alias(c) for c in raw.columns if c != key and c not in order]
    agg = raw.groupBy(key).agg(*firsts)
    order_cols = [F.col(f"_order.{c}").alias(c) for c in order] if len(order) > 1 else [F.col("_order").alias(order[0])]
    cols = []
    for c in raw.columns:
        if c == key:
            cols.append(F.col(key))
        elif c in order:
            cols.append(order_cols[order.index(c)])
        else:
            cols.append(F.col(c))
    return agg.select(*cols)


def reject_reason(required: list[str] | None = None, duration: str = "duration_ms",
                  max_duration: int = catalog.MAX_DURATION_MS) -> Column:
    """The first of rules 2-4 a (deduplicated) row fails, or NULL when it passes."""
    required = required or catalog.REQUIRED_COLUMNS
    missing = None
    for c in required:
        term = F.col(c).isNull()
        missing = term if missing is None else missing | term
    d = F.col(duration)
    return (F.when(missing, F.lit("null_required"))
            .when(d.isNull() | (d <= F.lit(0)), F.lit("bad_duration"))
            .when(d > F.lit(max_duration), F.lit("too_long")))


def first_listings(raw: DataFrame, order: str | list[str] = "row_id") -> DataFrame:
    """Kept listing of every track id with `reason`: NULL if it is clean, else the rule it fails."""
    # Rules are applied before the grouping, and kept as numbers: text columns are then grouped only where a query returns them.
    rules, reason = ["null_required", "bad_duration", "too_long"], reject_reason()
    number = F.coalesce(*(F.when(reason == rule, i) for i, rule in enumerate(rules)))
    kept = dedup_keep_first(null_nans(raw).withColumn("_rule", number), order=order)
    return kept.withColumn("reason", F.coalesce(*(F.when(F.col("_rule") == i, rule) for i, rule in enumerate(rules)))).drop("_rule")


def finish_clean(df: DataFrame, *lineage: str) -> DataFrame:
    """Clip ranges, derive minutes and the hit flag, tidy the genre; the 22 published columns, after any `lineage` columns."""
    lo, hi = catalog.POPULARITY_RANGE
    popularity = clip("popularity", lo, hi).cast("int")
    derived = {
        "popularity": popularity,
        "explicit": flag(F.col("explicit")),
        "track_genre": normalize_text("track_genre"),
        "duration_min": ms_to_minutes("duration_ms"),
        "is_hit": flag(popularity >= F.lit(catalog.HIT_THRESHOLD)),
        **{c: clip(c, 0.0, 1.0) for c in catalog.UNIT_FEATURES},
    }
    return df.select(*lineage, *[derived[c].alias(c) if c in derived else F.col(c)
                       for c in catalog.CLEAN_COLUMNS])


def clean_tracks(raw: DataFrame) -> DataFrame:
    """The clean catalog: one row per track that survives all four rules."""
    return finish_clean(first_listings(raw).where(F.col("reason").isNull()))


def cleaning_audit(raw: DataFrame, listings: DataFrame | None = None) -> DataFrame:
    """Rows removed by each rule (four rows, always), each row charged to the first rule it fails.

    Every raw row that is not the kept listing of its track is a duplicate, so
    the duplicate count is the raw count minus the number of track ids.
    """
    listings = listings if listings is not None else first_listings(raw)
    raw_rows = raw.select(F.count(F.lit(1))).scalar()
    per_rule = listings.agg(
        F.count(F.lit(1)).alias("tracks"),
        *[F.count_if(F.col("reason") == F.lit(name)).alias(name)
          for _, name, _ in catalog.CLEANING_RULES[1:]],
    )
    rows = [F.struct(F.lit(1).alias("rule_order"), F.lit("duplicate").alias("rule"),
                     (raw_rows - F.col("tracks")).alias("rows_removed"))]
    rows += [F.struct(F.lit(o).alias("rule_order"), F.lit(name).alias("rule"),
                      F.col(name).alias("rows_removed"))
             for o, name, _ in catalog.CLEANING_RULES[1:]]
    return per_rule.select(F.inline(F.array(*rows))).select(
        F.col("rule_order").cast("int"), "rule", F.col("rows_removed").cast("bigint"))


def cleaning_audit_by_file(raw: DataFrame, listings: DataFrame | None = None,
                           file_col: str = "source_file") -> DataFrame:
    """Per source file: raw rows, kept rows and rows charged to each rule.

    Dedup runs over the whole table (a track's first listing may sit in
    another file). Both sides are per-file aggregates, so the join is small.
    """
    listings = listings if listings is not None else first_listings(raw)
    rows = raw.groupBy(file_col).agg(F.count(F.lit(1)).alias("rows"))
    kept = listings.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("_listings"),
        F.count_if(F.col("reason").isNull()).alias("kept"),
        *[F.count_if(F.col("reason") == F.lit(name)).alias(name)
          for _, name, _ in catalog.CLEANING_RULES[1:]],
    )
    j = rows.join(kept, file_col, "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        F.col(file_col),
        F.col("rows").cast("bigint"),
        F.coalesce("kept", zero).alias("kept"),
        (F.col("rows") - F.coalesce("_listings", zero)).alias("duplicate"),
        *[F.coalesce(name, zero).alias(name) for _, name, _ in catalog.CLEANING_RULES[1:]],
    )


def cleaning_rejects(raw: DataFrame, position: str = "_pos", order: str = "row_id",
                     listings: DataFrame | None = None) -> DataFrame:
    """Every raw row that cleaning removes, with the first rule it fails.

    `position` identifies each physical row: repeated copies of one record
    share a `row_id` but not a position. The kept copy of each track is the
    one with the smallest (order, position); every other row of the track is
    a duplicate, and the kept copy carries the reason of rules 2-4, if any.
    `listings` may pass in the kept copies already computed (as
    `first_listings(raw, order=[order, position])` does); otherwise one
    grouped pass finds them. The join back to the raw rows is on the track
    id, and adaptive execution splits a hot track id across tasks.
    """
    if listings is None:
        listings = first_listings(raw, order=[order, position])
    kept = listings.select(F.col("track_id").alias("_ktid"), F.col(order).alias("_kord"),
                           F.col(position).alias("_kpos"), "reason")
    j = raw.select("row_id", "track_id", order, position).join(
        kept, raw["track_id"].eqNullSafe(kept["_ktid"]))
    is_kept_copy = (F.col(order) == F.col("_kord")) & (F.col(position) == F.col("_kpos"))
    reason = F.when(~is_kept_copy, F.lit("duplicate")).otherwise(F.col("reason"))
    return (j.select("row_id", "track_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def quality_report(raw: DataFrame, audit: DataFrame, clean_rows: Column | None = None,
                   index_column_dropped: Column | bool = True,
                   start_rows: Column | None = None) -> DataFrame:
    """The one-row data quality report of a cleaning run.

    `issues_fixed` lists one message per rule that removed rows, in rule
    order; `timestamp` is the local date and time of the run in ISO 8601.
    """
    start = start_rows if start_rows is not None else raw.select(F.count(F.lit(1))).scalar()
    idx = index_column_dropped if isinstance(index_column_dropped, Column) else F.lit(bool(index_column_dropped))
    a = audit.agg(*[F.max(F.when(F.col("rule") == F.lit(name), F.col("rows_removed"))).alias(name)
                    for _, name, _ in catalog.CLEANING_RULES])
    # scalar inputs are projected into columns once, so each subquery runs once
    a = a.select("*", start.cast("bigint").alias("_start"), idx.alias("_idx"))
    messages = [F.when(F.col("_idx"), F.lit(catalog.INDEX_COLUMN_MESSAGE))]
    for _, name, text in catalog.CLEANING_RULES:
        before, after = text.split("{n}")
        messages.append(F.when(F.col(name) > F.lit(0),
                               F.concat(F.lit(before), F.col(name).cast("string"), F.lit(after))))
    removed = sum((F.col(name) for _, name, _ in catalog.CLEANING_RULES), F.lit(0))
    end = clean_rows if clean_rows is not None else (F.col("_start") - removed)
    return a.select(
        F.col("_start").alias("start_rows"),
        F.array_compact(F.array(*messages)).alias("issues_fixed"),
        end.cast("bigint").alias("end_rows"),
        (F.col("_start") - end).cast("bigint").alias("rows_removed"),
        F.array(*[F.lit(c) for c in catalog.CLEAN_COLUMNS]).alias("columns"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
    )


def duplicate_track_groups(raw: DataFrame) -> DataFrame:
    """Track ids listed on more than one raw row: rows, listings, genres and the kept listing."""
    return (raw.where(F.col("track_id").isNotNull())
            .groupBy("track_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("row_id").alias("listings"),
                 F.count_distinct(normalize_text("track_genre")).alias("genres"),
                 F.min(F.struct("row_id", "track_genre")).alias("_kept"))
            .where(F.col("records") > F.lit(1))
            .select("track_id", "records", "listings", "genres",
                    F.col("_kept.row_id").alias("kept_row_id"),
                    F.col("_kept.track_genre").alias("kept_genre")))


def genre_normalization(raw: DataFrame, genre: str = "track_genre") -> DataFrame:
    """Each raw genre spelling, its normalized form, and how many raw rows use it."""
    return (raw.where(F.col(genre).isNotNull())
            .groupBy(F.col(genre).alias("raw_genre"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_genre", normalize_text("raw_genre").alias("genre"), "rows"))


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Per raw data column: rows, missing (NULL or NaN), out-of-range and distinct values.

    Each column is counted by value on its own, so a task holds the different
    values of one column and reads no other.
    """
    body, value = null_nans(raw), F.col("value")
    ranges = {**catalog.RANGE_CHECKS, "duration_ms": (1, catalog.MAX_DURATION_MS)}
    total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")

    def profile(c: str) -> DataFrame:
        outside = total(F.when(~value.between(*ranges[c]), F.col("n"))) if c in ranges else F.lit(None).cast("bigint")
        return body.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n")).agg(
            total("n").alias("rows"), total(F.when(value.isNull(), F.col("n"))).alias("missing"), outside.alias("out_of_range"),
            F.count("value").alias("distinct_values")).select(F.lit(c).alias("column_name"), "*")
    return reduce(DataFrame.unionAll, map(profile, catalog.RAW_DATA_COLUMNS))


def model_input_rows(clean: DataFrame, features: list[str] | None = None,
                     label: str = catalog.LABEL) -> DataFrame:
    """Clean tracks that have every model feature and the label (a NULL drops the row)."""
    features = features or catalog.MODEL_FEATURES
    return clean.select("track_id", *features, label).na.drop(subset=[*features, label])

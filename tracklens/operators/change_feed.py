"""How the clean catalog changed from day to day, without building it anew for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklens import catalog
from tracklens.functions.columns import utc_date
from tracklens.operators.cleaning import finish_clean, null_nans, reject_reason


def track_changes(raw: DataFrame) -> DataFrame:
    """(landing_day, change, the clean columns): each track that a day's landings added, updated or removed.

    A track shows its first listing, so only a day that lands an earlier one
    can change it. Each day's first listing per track is taken in a grouped
    aggregate; a window then sees at most one row per track and day. A track
    whose new first listing fails the cleaning rules is removed. Null is a
    track id like any other. Applied in order of the days, the changes give
    the clean catalog.
    """
    rows = null_nans(raw).withColumn("landing_day", utc_date("landed_at"))
    listing = [c for c in ("row_id", *catalog.RAW_DATA_COLUMNS) if c != "track_id"]
    daily = rows.groupBy("track_id", "landing_day").agg(F.min_by(F.struct(*listing), "row_id").alias("first")).select("track_id", "landing_day", "first.*")

    days = Window.partitionBy("track_id").orderBy("landing_day")
    earlier = F.min("row_id").over(days.rowsBetween(Window.unboundedPreceding, -1))
    turns = daily.withColumn("_earlier", earlier).where("_earlier is null or row_id < _earlier").withColumn("_clean", reject_reason().isNull())

    values = [c for c in catalog.CLEAN_COLUMNS if c != "track_id"]
    states = finish_clean(turns, "landing_day", "_clean").select("landing_day", "track_id", F.when(F.col("_clean"), F.struct(*values)).alias("new"))
    old = F.lag("new").over(days)
    change = (F.when(F.col("new").isNull(), F.when(F.col("old").isNotNull(), "removed"))
              .when(F.col("old").isNull(), "added").when(~F.col("new").eqNullSafe(F.col("old")), "updated"))
    changed = states.withColumn("old", old).withColumn("change", change).where("change is not null")
    return changed.select("landing_day", "change", *[F.col(c) if c == "track_id" else F.col(f"new.{c}") for c in catalog.CLEAN_COLUMNS])

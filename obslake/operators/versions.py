"""The publishable fact before and after a point in time.

Every document is read once.  A write may be the current object of its key at
the earlier time, now, or both, so each typed row carries two flags, and one
grouped aggregate per station hour keeps the best valid row of either time.
The aggregate is reduced map-side, so a station hour that many documents repeat
stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.operators.quality import invalid_condition
from obslake.operators.series import KEY, READINGS, observations_with_lineage
from obslake.sources.landing import LOG_COLUMNS, only_raw


def current_then_and_now(log: DataFrame, since: str) -> DataFrame:
    """``landing_id, then, now`` of writes that are their key's current object
    at ``since`` (``then``), at present (``now``), or both."""
    write = F.struct("landed_at", "landing_id")
    in_time = F.col("landed_at") <= F.to_timestamp(F.lit(since))
    winners = log.groupBy("object_key").agg(
        F.max(F.when(in_time, write)).alias("old"), F.max(write).alias("new")
    )
    old_id, new_id = F.col("old.landing_id"), F.col("new.landing_id")
    same = F.coalesce(old_id == new_id, F.lit(False))
    kept = F.when(same, F.array(F.struct(new_id.alias("landing_id"), F.lit(True).alias("then"),
                                         F.lit(True).alias("now")))).otherwise(
        F.array(
            F.struct(old_id.alias("landing_id"), F.lit(True).alias("then"), F.lit(False).alias("now")),
            F.struct(new_id.alias("landing_id"), F.lit(False).alias("then"), F.lit(True).alias("now")),
        )
    )
    return winners.select(F.inline(kept)).filter(F.col("landing_id").isNotNull())


def hours_then_and_now(log: DataFrame, since: str) -> DataFrame:
    """Per station hour with a valid row: the fact's row at ``since`` (``old``)
    and now (``new``), each a struct or NULL, and ``touched``, whether an
    object that was written after ``since`` carries the hour in either version."""
    rows = observations_with_lineage(only_raw(log.select(*LOG_COLUMNS))).filter(~invalid_condition())
    flagged = rows.join(current_then_and_now(log, since), "landing_id")
    best = F.struct("ingested_at", "landed_at", "landing_id", "pos", *READINGS)
    return flagged.groupBy(*KEY).agg(
        F.max(F.when(F.col("then"), best)).alias("old"),
        F.max(F.when(F.col("now"), best)).alias("new"),
        F.max(F.col("then") != F.col("now")).alias("touched"),
    )


def fact_change_feed(log: DataFrame, since: str) -> DataFrame:
    """Station hours inserted, updated or deleted since a time.

    Applied to the fact of that time, the feed gives today's.  A later fetch
    with equal readings is no change; NaN equals NaN."""
    return changed_hours(hours_then_and_now(log, since))


def changed_hours(hours: DataFrame) -> DataFrame:
    """The change feed of hours with their row then (``old``) and now (``new``)."""
    old, new = F.col("old"), F.col("new")
    same = old.isNotNull() & new.isNotNull()
    for name in READINGS:
        same = same & old[name].eqNullSafe(new[name])
    change = F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    latest = F.coalesce(new, old)
    return hours.filter(~same).select(
        *KEY, change.alias("change"), *[latest[name].alias(name) for name in READINGS]
    )


def touched_days(log: DataFrame, since: str) -> DataFrame:
    """Days whose fact rows may have changed since a time, with their row
    counts then and now (``day, rows_before, rows_after``)."""
    return (
        hours_then_and_now(log, since)
        .groupBy(F.to_date("observed_at").alias("day"))
        .agg(
            F.count("old").alias("rows_before"),
            F.count("new").alias("rows_after"),
            F.max("touched").alias("touched"),
        )
        .filter("touched")
        .drop("touched")
    )

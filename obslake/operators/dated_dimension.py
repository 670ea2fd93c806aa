"""The location dimension with validity periods, and the fact joined to it.

A plain dimension holds a row for every set of attributes that a station ever had, so
a join with it repeats the hours of stations that moved or were renamed.  Here
each set is valid from the fetch that first carried it to the one that changed it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obslake.operators.series import DESCRIPTIVE


def dated_dimension(rows: DataFrame) -> DataFrame:
    """Periods of unchanged attributes of every station, from typed rows:
    ``location_id, valid_from, valid_to``, city, state, latitude and longitude.

    ``valid_to`` is exclusive.  A station's first period has no start and its last
    no end, so they cover all time and never overlap.  Rows without a station or a
    fetch time are left out; of several with one fetch time, the smallest attributes count."""
    fetches = rows.where(F.col("location_id").isNotNull() & F.col("ingested_at").isNotNull()).groupBy(
        "location_id", "ingested_at").agg(F.min(F.struct(*DESCRIPTIVE)).alias("now"))
    history = Window.partitionBy("location_id").orderBy("ingested_at")
    before = F.lag("now").over(history)
    same = reduce(lambda a, b: a & b, [F.col("before")[c].eqNullSafe(F.col("now")[c]) for c in DESCRIPTIVE])
    changes = fetches.withColumn("before", before).where(F.col("before").isNull() | ~same)
    return changes.select(
        "location_id",
        F.when(F.col("before").isNotNull(), F.col("ingested_at")).alias("valid_from"),
        F.lead("ingested_at").over(history).alias("valid_to"),
        "now.*",
    )


def join_dated(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every fact hour with the station attributes valid at it, one row each.

    Hours without a station or a time are left out; a station that the dimension
    lacks has NULL attributes."""
    at = F.col("f.observed_at")
    valid = (F.col("f.location_id") == F.col("d.location_id")) & (
        F.col("d.valid_from").isNull() | (at >= F.col("d.valid_from"))) & (
        F.col("d.valid_to").isNull() | (at < F.col("d.valid_to")))
    hours = fact.where(F.col("location_id").isNotNull() & F.col("observed_at").isNotNull())
    return hours.alias("f").join(dimension.alias("d"), valid, "left").select(
        "f.location_id", "f.observed_at", "f.temperature_c", "f.precipitation_mm", *[f"d.{c}" for c in DESCRIPTIVE])

"""Repair plan for the archive: what to request again so that the fact is whole.

A run asks for every station's hours of a period.  Replies may be lost, cut or
invalid, so the fact can lack hours that the runs should have delivered.  Days with
such hours are joined into as few requests per station as possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obslake.operators.runs import request_url, valid_periods

HOURS_A_DAY = 24


def expected_days(runs: DataFrame) -> DataFrame:
    """``day``: every date that a run which has started should have delivered."""
    started = valid_periods(runs.filter(F.col("state") != "queued"))
    return started.select(F.explode(F.sequence("start_date", "end_date")).alias("day")).distinct()


def refetch_plan(stations: DataFrame, runs: DataFrame, fact: DataFrame) -> DataFrame:
    """``location_id, start_date, end_date, missing_hours, request_url``: one row per request.

    ``fact`` holds one valid row per station hour.  A day is asked for if any of its 24
    whole UTC hours is missing; a complete day, or one that no run covers, ends a request.
    The fact is counted per station and day before it meets the expected days, so the
    windows hold at most one row per station and calendar day."""
    present = (
        fact.filter(F.col("observed_at") == F.date_trunc("hour", "observed_at"))
        .groupBy("location_id", F.to_date("observed_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("hours"))
    )
    expected = stations.select("location_id").distinct().crossJoin(expected_days(runs))
    incomplete = expected.join(present, ["location_id", "day"], "left").select(
        "location_id", "day", (HOURS_A_DAY - F.coalesce("hours", F.lit(0))).alias("missing")
    ).filter(F.col("missing") > 0)
    # Days that follow each other keep the same distance to their rank.
    rank = F.row_number().over(Window.partitionBy("location_id").orderBy("day"))
    requests = (
        incomplete.withColumn("run", F.date_sub("day", rank))
        .groupBy("location_id", "run")
        .agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"),
             F.sum("missing").alias("missing_hours"))
    )
    positions = stations.select("location_id", "latitude", "longitude").distinct()
    return requests.join(positions, "location_id").select(
        "location_id", "start_date", "end_date", "missing_hours", request_url().alias("request_url"))

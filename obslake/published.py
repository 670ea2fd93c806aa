"""Reports over the published lake: the partitioned fact and the dimension.

The fact is written partitioned by ``year/month/day`` without the station's
descriptive columns, and the dimension beside it.  These reports read those
tables, from the catalog (``database``) or straight from a curated folder,
so a filter on the partition columns prunes whole day directories and a
report never re-parses RAW documents:

``summary_all``         rows and mean temperature over every partition
``summary_day``         the same for one day partition (one directory read)
``city_month_summary``  one month joined to the dimension, per city
``duplicate_keys``      station hours present more than once (none after a
                        healthy load)
``partition_row_count`` rows of one day partition, the post-load check

They mirror the equally named reports of :mod:`obslake.reports`, which
derive FACT from the landing log instead.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.operators import quality, summaries
from obslake.plans.publish import DIMENSION_DIR, FACT_DIR
from obslake.session import ensure_utc


class PublishedLake:
    """The published fact and dimension, from a catalog database or a folder."""

    def __init__(self, spark: SparkSession, database: str | None = None,
                 curated_path: str | None = None):
        if (database is None) == (curated_path is None):
            raise ValueError("give exactly one of database or curated_path")
        ensure_utc(spark)
        self.spark = spark
        self.database = database
        self.curated_path = curated_path.rstrip("/") if curated_path else None

    def _read(self, name: str) -> DataFrame:
        if self.database:
            return self.spark.table(f"`{self.database}`.`{name}`")
        return self.spark.read.parquet(f"{self.curated_path}/{name}")

    @property
    def fact(self) -> DataFrame:
        return self._read(FACT_DIR)

    @property
    def dimension(self) -> DataFrame:
        return self._read(DIMENSION_DIR)


def _day(year: int, month: int, day: int | None = None):
    cond = (F.col("year") == year) & (F.col("month") == month)
    return cond & (F.col("day") == day) if day is not None else cond


def summary_all(lake: PublishedLake) -> DataFrame:
    return summaries.summary(lake.fact.select("temperature_c"), "rows_all_periods")


def summary_day(lake: PublishedLake, year: int, month: int, day: int) -> DataFrame:
    fact = lake.fact.filter(_day(year, month, day)).select("temperature_c")
    return summaries.summary(fact, "rows_one_day")


def city_month_summary(lake: PublishedLake, year: int, month: int) -> DataFrame:
    """Per city of the dimension, for one month (only that month's day
    directories are read).  The month is first reduced to one row per
    station, then joined to the size-checked dimension."""
    per_station = (
        lake.fact.filter(_day(year, month))
        .groupBy("location_id")
        .agg(
            F.sum("temperature_c").alias("t_sum"),
            F.count("temperature_c").alias("t_n"),
            F.sum("precipitation_mm").alias("p_sum"),
            F.count("precipitation_mm").alias("p_n"),
        )
    )
    joined = per_station.join(lake.dimension.select("location_id", "city"), "location_id")
    return (
        joined.groupBy("city")
        .agg(
            (F.sum("t_sum") / F.when(F.sum("t_n") > 0, F.sum("t_n"))).alias("t"),
            F.when(F.sum("p_n") > 0, F.sum("p_sum")).alias("p"),
        )
        .select(
            "city",
            F.round("t", 1).alias("avg_temperature_c"),
            F.round("p", 1).alias("precipitation_mm"),
        )
        .orderBy(F.col("avg_temperature_c").desc_nulls_last(), F.col("city").asc_nulls_last())
    )


def duplicate_keys(lake: PublishedLake) -> DataFrame:
    return quality.duplicate_keys(lake.fact.select("location_id", "observed_at"))


def partition_row_count(lake: PublishedLake, year: int, month: int, day: int) -> DataFrame:
    return lake.fact.filter(_day(year, month, day)).agg(
        F.lit(year).alias("year"), F.lit(month).alias("month"), F.lit(day).alias("day"),
        F.count(F.lit(1)).alias("rows"),
    )


REPORT_SCHEMA = "report string, city string, rows long, avg_temperature_c double, precipitation_mm double"


def _totals(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.lit(None).cast("string").alias("city"),
        F.count(F.lit(1)).alias("rows"),
        F.round(F.avg("temperature_c"), 2).alias("avg_temperature_c"),
        F.lit(None).cast("double").alias("precipitation_mm"),
    )


def _city_month(lake: PublishedLake, year: int, month: int) -> DataFrame:
    """Rows, mean temperature and precipitation per city of the dimension; a
    station with several dimension rows counts once for each."""
    per_station = lake.fact.filter(_day(year, month)).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("temperature_c").alias("t_n"),
        F.sum("temperature_c").alias("t"),
        F.sum("precipitation_mm").alias("p"),
    )
    return (
        per_station.join(lake.dimension.select("location_id", "city"), "location_id")
        .groupBy("city")
        .agg(
            F.sum("n").alias("rows"),
            F.round(F.try_divide(F.sum("t"), F.sum("t_n")), 1).alias("avg_temperature_c"),
            F.round(F.sum("p"), 1).alias("precipitation_mm"),
        )
    )


def standing_reports(lake: PublishedLake, evidence: str, year: int, month: int, day: int) -> DataFrame:
    """Totals of the whole fact and of one day, one month per city, and the
    count of station hours stored twice, one ``report`` each.

    Every report is saved as JSON under ``evidence``, and its run time under
    ``evidence/timings``; the result is read back from there."""
    twice = duplicate_keys(lake).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(None).cast("string").alias("city"), "rows",
        F.lit(None).cast("double").alias("avg_temperature_c"),
        F.lit(None).cast("double").alias("precipitation_mm"),
    )
    reports = {
        "all_periods": _totals(lake.fact),
        "one_day": _totals(lake.fact.filter(_day(year, month, day))),
        "city_month": _city_month(lake, year, month),
        "duplicate_keys": twice,
    }
    timings = []
    for name, report in reports.items():
        start = time.perf_counter()
        report.withColumn("report", F.lit(name)).write.mode("overwrite").json(f"{evidence}/{name}")
        timings.append((name, time.perf_counter() - start))
    lake.spark.createDataFrame(timings, "report string, seconds double").coalesce(1).write.mode(
        "overwrite").json(f"{evidence}/timings")
    return lake.spark.read.schema(REPORT_SCHEMA).json([f"{evidence}/{name}" for name in reports])

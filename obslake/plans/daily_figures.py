"""Daily figures per station, kept as a table that later writes update in part.

The table holds sums and counts, which add up to figures of any longer period, in a
partition per day.  Late data replaces only the days on which it changes the fact.
Months are added up from the table, so a restated month needs no old documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.operators.series import KEY, READINGS
from obslake.operators.versions import changed_hours, hours_then_and_now
from obslake.session import ensure_utc, hadoop_exists, shared_dir

SCHEMA = (
    "location_id string, hours long, temperatures long, temperature_sum double, "
    "precipitation_mm double, date date"
)
MONTH = ("location_id", "year", "month")


def daily_figures(hours: DataFrame) -> DataFrame:
    """Per station and UTC day of ``observed_at``: hours, how many have a temperature
    and their sum, and the precipitation.  NaN counts as no value."""
    def value(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name))

    return hours.groupBy("location_id", F.to_date("observed_at").alias("date")).agg(
        F.count(F.lit(1)).alias("hours"), F.count(value("temperature_c")).alias("temperatures"),
        F.sum(value("temperature_c")).alias("temperature_sum"), F.sum(value("precipitation_mm")).alias("precipitation_mm"),
    ).select("location_id", "hours", "temperatures", "temperature_sum", "precipitation_mm", "date")


def month_figures(days: DataFrame, suffix: str = "") -> DataFrame:
    """Daily figures added up per station and month; names of figures get ``suffix``."""
    return days.groupBy("location_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("hours").alias(f"hours{suffix}"),
        F.try_divide(F.sum("temperature_sum"), F.sum("temperatures")).alias(f"avg_temperature{suffix}_c"),
        F.sum("precipitation_mm").alias(f"precipitation{suffix}_mm"),
    )


def read_figures(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path).where(F.col("location_id").isNotNull())


def replace_days(figures: DataFrame, days: DataFrame, path: str) -> None:
    """Replace the partitions of ``days`` (date) with ``figures``.

    Each gets a row without a station, so that a day which has lost all of its hours
    is replaced too."""
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in (part.split() for part in SCHEMA.split(", ")[:-1])]
    (figures.unionByName(days.select(*empty, "date")).repartition("date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path))


def restate(log: DataFrame, path: str, since: str) -> DataFrame:
    """Bring the daily figures at ``path`` up to date with the writes after ``since``.

    Without a table there, one is made as of ``since`` first.  Returns each station
    month in which an hour was inserted, updated or deleted: ``location_id, year, month``
    and its hours, mean temperature and precipitation before and after.  A rerun gives
    the same table and the same rows."""
    spark = log.sparkSession
    ensure_utc(spark)
    shared_dir(spark)
    hours = hours_then_and_now(log, since).select(
        *KEY, *[F.when(F.col(v).isNotNull(), F.struct(*[F.col(v)[r].alias(r) for r in READINGS])).alias(v) for v in ("old", "new")]
    ).checkpoint()

    def figures(version: str) -> DataFrame:
        return daily_figures(hours.where(F.col(version).isNotNull()).select(*KEY, f"{version}.*"))

    if not hadoop_exists(spark, path):
        replace_days(figures("old"), figures("old").select("date").distinct(), path)
    changed = changed_hours(hours).select("location_id", F.to_date("observed_at").alias("date")).distinct().checkpoint()
    days = changed.select("date").distinct()
    untouched = read_figures(spark, path).join(days, "date", "left_anti")
    before = month_figures(untouched.unionByName(figures("old").join(days, "date", "left_semi")), "_before").checkpoint()
    replace_days(figures("new").join(days, "date", "left_semi"), days, path)
    after = month_figures(read_figures(spark, path), "_after")
    months = changed.select("location_id", F.year("date").alias("year"), F.month("date").alias("month")).distinct()
    names = [f"{figure}_{when}{unit}" for figure, unit in (("hours", ""), ("avg_temperature", "_c"), ("precipitation", "_mm"))
             for when in ("before", "after")]
    return months.join(before, list(MONTH), "left").join(after, list(MONTH), "left").fillna(
        0, ["hours_before", "hours_after"]).select(*MONTH, *names)

"""Sinks of the CURATED layer: the partitioned fact, the dimension and the
quality report.

The fact is written partitioned by ``year/month/day`` with dynamic partition
overwrite, so a write replaces exactly the days present in its input and
leaves every other day alone.  Before writing, rows are rebalanced on the
partition columns: adaptive execution splits an oversized day into several
files of the advisory size and merges small days, instead of one task per
day.  Rows are sorted by station and hour inside each file so Parquet
statistics make station and time filters skip row groups.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from obslake.operators.series import DIMENSION_COLUMNS, PUBLISHED_FACT_COLUMNS
from obslake.session import hadoop_exists

FACT_DIR = "fact_weather_hourly"
DIMENSION_DIR = "dim_location"
PARTITION_COLUMNS = ("year", "month", "day")


def fact_path(curated: str) -> str:
    return f"{curated.rstrip('/')}/{FACT_DIR}"


def dimension_path(curated: str) -> str:
    return f"{curated.rstrip('/')}/{DIMENSION_DIR}"


def write_fact(fact: DataFrame, path: str, replace_all: bool = False) -> None:
    """Replace the day partitions present in ``fact`` under ``path``, or with
    ``replace_all`` the whole table."""
    (
        fact.select(*PUBLISHED_FACT_COLUMNS)
        .hint("rebalance", *PARTITION_COLUMNS)
        .sortWithinPartitions(*PARTITION_COLUMNS, "location_id", "observed_at")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def clear_day(fact: DataFrame, path: str, year: int, month: int, day: int) -> None:
    """Leave no rows in one day partition under ``path``, if it is there.

    A dynamic overwrite replaces only partitions that have new rows, so a day
    that has lost all of its rows is overwritten on its own; ``fact`` gives
    the columns."""
    partition = f"{path.rstrip('/')}/year={year}/month={month}/day={day}"
    if hadoop_exists(fact.sparkSession, partition):
        columns = [c for c in PUBLISHED_FACT_COLUMNS if c not in PARTITION_COLUMNS]
        fact.select(*columns).limit(0).write.mode("overwrite").parquet(partition)


def write_dimension(dim: DataFrame, path: str) -> None:
    """Replace the whole dimension with one Parquet file.

    The dimension holds one row per distinct station tuple, a few rows per
    station, so a single file stays small."""
    dim.select(*DIMENSION_COLUMNS).repartition(1).write.mode("overwrite").parquet(path)


def merge_dimension(spark: SparkSession, new_rows: DataFrame, path: str) -> DataFrame:
    """Add to the dimension at ``path`` the tuples of ``new_rows`` it lacks.

    Only the missing tuples are appended (a NULL-safe anti-join against the
    current dimension), so nothing is ever deleted: a load stopped half-way
    loses no row, and a rerun appends exactly what is still missing.
    Returns the dimension read back."""
    candidates = new_rows.select(*DIMENSION_COLUMNS).distinct()
    try:
        current = spark.read.parquet(path).select(*DIMENSION_COLUMNS)
    except Exception as exc:
        # No dimension has been published yet.
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        current = None
    if current is not None:
        same = None
        for c in DIMENSION_COLUMNS:
            cond = candidates[c].eqNullSafe(current[c])
            same = cond if same is None else same & cond
        candidates = candidates.join(current, same, "left_anti")
        if candidates.isEmpty():
            return current
    candidates.coalesce(1).write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*DIMENSION_COLUMNS)


def utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat()


def write_report(spark: SparkSession, metrics: dict, path: str, checked_at: str | None = None):
    """Replace the quality report with one JSON line: the counts and
    ``checked_at`` (UTC ISO 8601)."""
    report = dict(metrics, checked_at=checked_at or utc_now_iso())
    spark.createDataFrame([report]).select(*report.keys()).coalesce(1).write.mode(
        "overwrite"
    ).json(path)
    return report


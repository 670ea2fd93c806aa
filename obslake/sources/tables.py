"""Readers for the lake's input tables.

The operational tables of the weather lake are kept as Parquet, one folder or
file per table under a common directory:

``locations``         station master, one row per station
``load_runs``         scheduler runs, one row per run
``raw_landings``      every write to the landing bucket, in landing order
``object_events``     bucket notifications, in arrival order
``source_responses``  the archive source's replies, one row per attempt

Readers return lazy DataFrames; Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obslake.session import ensure_utc

TABLES = ("locations", "load_runs", "raw_landings", "object_events", "source_responses")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table from ``tables_dir``."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "locations")


def load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_runs")


def raw_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_landings")


def object_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "object_events")


def source_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "source_responses")

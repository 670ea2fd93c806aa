"""Rebuild and refresh of a dirty lake: bad data is set aside, the rest published.

:mod:`obslake.plans.rebuild` stops at the first invalid row.  Here broken
documents and invalid rows go to a quarantine table with their reasons, and
every other row is published, so an older valid reading survives a newer broken
one.

Command line::

    python -m obslake.plans.quarantine --raw-path LOG --curated-path CURATED \
        --quarantine-path QUARANTINE --quality-path QUALITY [--strict]
"""

from __future__ import annotations

import argparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.json_rules import RAGGED
from obslake.operators.documents import schema_contract
from obslake.operators.quality import broken_rules, enforce, invalid_condition, quality_metrics
from obslake.operators.series import latest_per_key
from obslake.operators.summaries import location_dimension
from obslake.operators.versions import touched_days
from obslake.plans.maintenance import add_partition, create_tables, drop_partition
from obslake.plans.publish import (
    clear_day,
    dimension_path,
    fact_path,
    merge_dimension,
    write_dimension,
    write_fact,
    write_report,
)
from obslake.plans.rebuild import rows_from_log
from obslake.session import ensure_utc, shared_dir
from obslake.sources.landing import current_results, only_raw


class BrokenDocumentsError(ValueError):
    """Raised by a strict rebuild; ``object_keys`` names every broken document."""

    def __init__(self, object_keys: list[str]):
        super().__init__(f"{len(object_keys)} broken documents: {', '.join(object_keys)}")
        self.object_keys = object_keys


def broken_documents(log: DataFrame) -> DataFrame:
    """Current RAW documents that cannot be unpacked: ``object_key, problem``."""
    found = current_results(log, lambda writes: schema_contract(only_raw(writes)))
    return found.filter(F.col("problem") != RAGGED).select("object_key", "problem")


def quarantined(broken: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per broken document (no position) and per invalid typed row:
    ``object_key, position, reasons``."""
    documents = broken.select(
        "object_key", F.lit(None).cast("int").alias("position"), F.array("problem").alias("reasons")
    )
    rejected = rows.filter(invalid_condition()).select(
        "object_key", (F.col("pos") + 1).cast("int").alias("position"), broken_rules().alias("reasons")
    )
    return documents.unionByName(rejected)


def rebuild_with_quarantine(
    spark: SparkSession, log: DataFrame, curated_path: str, quarantine_path: str, quality_path: str,
    strict: bool = False, checked_at: str | None = None, gated: bool = False,
) -> DataFrame:
    """Publish every valid row of the landing log; returns the quarantine.

    The fact, the dimension and the quarantine are replaced whole, and the
    quality report is written last.  With ``strict`` a broken document stops
    the run before anything is written, with ``gated`` an invalid row does."""
    ensure_utc(spark)
    broken = broken_documents(log)
    if strict:
        names = [r.object_key for r in broken.select("object_key").sort("object_key").collect()]
        if names:
            raise BrokenDocumentsError(names)
    rows = rows_from_log(log).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if gated:
            enforce(quality_metrics(rows).first().asDict())
        fact = latest_per_key(rows.filter(~invalid_condition()))
        write_fact(fact, fact_path(curated_path), replace_all=True)
        write_dimension(location_dimension(fact), dimension_path(curated_path))
        quarantined(broken, rows).write.mode("overwrite").parquet(quarantine_path)
        row_count = rows.count()
    finally:
        rows.unpersist()
    aside = spark.read.parquet(quarantine_path)
    counts = aside.agg(
        F.count("position").alias("rows"), F.count_if(F.col("position").isNull()).alias("documents")
    ).first()
    write_report(
        spark,
        {
            "row_count": row_count,
            "published_count": spark.read.parquet(fact_path(curated_path)).count(),
            "quarantined_rows": counts.rows,
            "quarantined_documents": counts.documents,
        },
        quality_path,
        checked_at,
    )
    return aside


def refresh_lake(
    spark: SparkSession, log: DataFrame, curated_path: str, quarantine_path: str, since: str,
    database: str = "weather_lake",
) -> DataFrame:
    """Bring a lake published at ``since`` up to date with all later writes.

    Only the days that those writes touch are replaced; the dimension gains new
    tuples and loses none.  Nothing depends on what an earlier, stopped run has
    written, so a rerun gives the same lake.  Returns ``day, rows_before,
    rows_after`` for every replaced day."""
    ensure_utc(spark)
    shared_dir(spark)
    days = touched_days(log, since).checkpoint()
    rows = rows_from_log(log).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        on_touched = rows.filter(~invalid_condition()).withColumn("day", F.to_date("observed_at")).join(
            days.select("day"), "day", "left_semi")
        fact = latest_per_key(on_touched.drop("day"))
        write_fact(fact, fact_path(curated_path))
        merge_dimension(spark, location_dimension(fact), dimension_path(curated_path))
        quarantined(broken_documents(log), rows).write.mode("overwrite").parquet(quarantine_path)
        create_tables(spark, curated_path, database)
        for d in days.collect():  # one row per calendar day
            parts = (d.day.year, d.day.month, d.day.day)
            if d.rows_after:
                add_partition(spark, database, *parts)
            else:
                clear_day(fact, fact_path(curated_path), *parts)
                drop_partition(spark, database, *parts)
    finally:
        rows.unpersist()
    return days


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("--raw-path", required=True, help="Parquet landing log")
    parser.add_argument("--curated-path", required=True)
    parser.add_argument("--quarantine-path", required=True)
    parser.add_argument("--quality-path", required=True)
    parser.add_argument("--strict", action="store_true", help="fail on any broken document")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("obslake-quarantine").getOrCreate()
    ensure_utc(spark)
    rebuild_with_quarantine(
        spark, spark.read.parquet(args.raw_path), args.curated_path, args.quarantine_path,
        args.quality_path, args.strict,
    ).groupBy("reasons").count().show(truncate=False)


if __name__ == "__main__":
    main()

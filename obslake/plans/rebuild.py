"""Full rebuild of the CURATED layer from every RAW document.

Steps: read RAW objects (JSON files under a path, or a landing log table),
unpack them into typed rows, count quality once, stop on any invalid row
before writing anything, keep the newest row per station hour, then publish
the fact (replacing only the days present), the dimension (replaced whole)
and last the quality report.  A rerun on the same input leaves the same
tables.

The typed rows are persisted once and feed both the quality counts (one
action) and the deduplicated fact; a lost executor only means recomputing
its blocks from the RAW input.

Command line::

    python -m obslake.plans.rebuild --raw-path RAW --curated-path CURATED \
        --quality-path QUALITY [--raw-log]
"""

from __future__ import annotations

import argparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.operators.quality import QualityGateError, enforce, quality_metrics
from obslake.operators.series import latest_per_key, observations_with_lineage
from obslake.operators.summaries import location_dimension
from obslake.plans.publish import (
    dimension_path,
    fact_path,
    write_dimension,
    write_fact,
    write_report,
)
from obslake.session import ensure_utc
from obslake.sources.landing import current_bodies, current_results, is_raw_key, only_raw

REPORT_SCHEMA = (
    "row_count bigint, invalid_count bigint, duplicate_count bigint, "
    "output_row_count bigint, published boolean"
)


def read_raw_files(spark: SparkSession, raw_path: str) -> DataFrame:
    """RAW documents stored as files under ``raw_path`` (recursively).

    Each file is read whole as UTF-8 text and becomes one object whose key
    is its path below ``raw_path``; Spark's file sources skip hidden and
    marker files (names starting with ``_`` or ``.``)."""
    ensure_utc(spark)
    base = raw_path.rstrip("/")
    files = (
        spark.read.option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .text(base)
        .select(
            F.col("value").alias("body"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )
    )
    relative = F.regexp_extract(F.col("path"), r"^(?:file:)?/*(.*)$", 1)
    root = F.regexp_extract(F.lit(base), r"^(?:file:)?/*(.*)$", 1)
    return files.select(
        F.xxhash64("path").alias("landing_id"),
        F.url_decode(F.replace(F.substring(relative, F.length(root) + 2, F.length(relative)), F.lit("+"), F.lit("%2B"))).alias("object_key"),
        "landed_at",
        "body",
    )


def raw_objects_from_log(log: DataFrame) -> DataFrame:
    """Current RAW objects of a landing log (latest write per key)."""
    return current_bodies(log).filter(is_raw_key(F.col("object_key")))


def rows_from_log(log: DataFrame) -> DataFrame:
    """Typed rows (with lineage) of the current RAW objects of a landing log.

    Documents are parsed where the log is read, so bodies are never shuffled."""
    return current_results(log, lambda writes: observations_with_lineage(only_raw(writes)))


def curate(objects: DataFrame | None = None, rows: DataFrame | None = None):
    """RAW objects or their typed rows -> (fact, dimension, metrics), gated.

    Raises :class:`QualityGateError` carrying the metrics when any row is
    invalid; nothing has been written at that point."""
    if rows is None:
        rows = observations_with_lineage(objects)
    if not rows.is_cached:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    metrics = quality_metrics(rows).first().asDict()
    metrics["output_row_count"] = metrics["row_count"] - metrics["duplicate_count"]
    enforce(metrics)
    fact = latest_per_key(rows)
    return fact, location_dimension(fact), metrics


def rebuild_lake(
    spark: SparkSession,
    objects: DataFrame | None,
    curated_path: str,
    quality_path: str,
    checked_at: str | None = None,
    rows: DataFrame | None = None,
) -> dict:
    """Publish fact, dimension and report from RAW ``objects`` (or their
    typed ``rows``).

    Returns the report (the four counts and ``checked_at``).  On invalid
    rows raises :class:`QualityGateError` and writes nothing."""
    if rows is None:
        rows = observations_with_lineage(objects)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fact, _, metrics = curate(rows=rows)
        # The fact feeds both the fact table and the dimension: keep it once.
        fact = fact.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_fact(fact, fact_path(curated_path))
            write_dimension(location_dimension(fact), dimension_path(curated_path))
            return write_report(spark, metrics, quality_path, checked_at)
        finally:
            fact.unpersist()
    finally:
        rows.unpersist()


def rebuild_report(spark: SparkSession, objects: DataFrame | None, curated_path: str,
                   quality_path: str, checked_at: str | None = None,
                   rows: DataFrame | None = None) -> DataFrame:
    """Run :func:`rebuild_lake` and return its outcome as one row.

    ``published`` is true when the tables were written; when the gate
    stopped the run the row carries the counts that stopped it."""
    try:
        report = rebuild_lake(spark, objects, curated_path, quality_path, checked_at, rows)
        published = True
    except QualityGateError as exc:
        report, published = exc.metrics, False
    row = (
        report["row_count"],
        report["invalid_count"],
        report["duplicate_count"],
        report["output_row_count"],
        published,
    )
    return spark.createDataFrame([row], REPORT_SCHEMA)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("--raw-path", required=True)
    parser.add_argument("--curated-path", required=True)
    parser.add_argument("--quality-path", required=True)
    parser.add_argument(
        "--raw-log", action="store_true",
        help="RAW path is a Parquet landing log (landing_id, object_key, landed_at, body)",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("obslake-rebuild").getOrCreate()
    ensure_utc(spark)
    if args.raw_log:
        rows = rows_from_log(spark.read.parquet(args.raw_path))
        report = rebuild_lake(spark, None, args.curated_path, args.quality_path, rows=rows)
    else:
        objects = read_raw_files(spark, args.raw_path)
        report = rebuild_lake(spark, objects, args.curated_path, args.quality_path)
    print(report)


if __name__ == "__main__":
    main()

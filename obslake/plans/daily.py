"""Daily load for one day D: land, curate D incrementally, publish, register.

1. Fetch and land every station for the period (D, D); a failed station does
   not stop the load and simply stays missing.
2. Read the bucket after landing: the existing landing log plus the objects
   just landed under ``<root>/raw``; the newest write of each key wins.
3. Unpack the RAW objects that cover D and keep their typed rows of day D.
   An index of the days that each object covers (:mod:`obslake.plans.document_days`)
   names them and tells when they landed, so only bodies of that span and of new
   writes are read; a cheap JVM read of the ``time`` array then selects the
   candidates to judge and parse in full.  The quality gate applies
   to all typed rows of the objects that cover D, before any fact write.
4. Replace only D's fact partition (dynamic partition overwrite), merge the
   dimension so that other stations and days keep their rows, register the
   partition in the catalog and count it through partition pruning.

Running it twice gives the same lake and the same row.
"""

from __future__ import annotations

import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.operators.quality import enforce, quality_metrics
from obslake.operators.series import latest_per_key, observations_with_lineage
from obslake.operators.summaries import location_dimension
from obslake.plans.document_days import DOCUMENT_DAYS_DIR, covering_documents, landed_within, update_index
from obslake.plans.ingest import ingest_period
from obslake.plans.maintenance import add_partition, create_tables
from obslake.plans.publish import clear_day, dimension_path, fact_path, merge_dimension, write_fact
from obslake.session import ensure_utc, hadoop_exists
from obslake.sources.landing import LOG_COLUMNS, only_raw, scan_landing_root

RESULT_SCHEMA = (
    "day date, requests bigint, landed bigint, failed bigint, fact_rows bigint, "
    "partition_present boolean"
)


def may_cover_day(day: str):
    """Column: the body has an hourly ``time`` element dated ``day``.

    A lenient JVM read of the ``time`` array only; it keeps every document
    the strict reading could unpack into a row of that day (and possibly a
    few more), so only these go on to the JSON verdict and the full parse."""
    hours = F.from_json("body", "hourly struct<time array<string>>")["hourly"]["time"]
    return F.coalesce(F.exists(hours, lambda t: t.startswith(day)), F.lit(False))


def writes_after_landing(spark: SparkSession, log: DataFrame, root: str) -> DataFrame:
    """The landing log together with the files under root/raw."""
    writes = log.select(*LOG_COLUMNS)
    raw_root = f"{root.rstrip('/')}/raw"
    if hadoop_exists(spark, raw_root):
        landed = scan_landing_root(spark, raw_root, key_prefix="raw/")
        writes = writes.unionByName(landed.select(*LOG_COLUMNS))
    return writes


def rows_of_day(writes: DataFrame, root: str, day: str) -> DataFrame:
    """Typed rows (with lineage) of the current RAW objects that carry ``day``."""
    index = f"{root.rstrip('/')}/{DOCUMENT_DAYS_DIR}"
    update_index(writes, index)
    covering = covering_documents(writes.sparkSession, index, day)
    candidates = only_raw(writes).where(landed_within(covering)).where(may_cover_day(day))
    return observations_with_lineage(candidates).join(covering, ["landing_id", "landed_at"], "left_semi")


def load_day(
    spark: SparkSession,
    locations: DataFrame,
    responses: DataFrame,
    log: DataFrame,
    root: str,
    day: str,
    database: str = "weather_lake",
) -> DataFrame:
    """Run the daily load for ``day`` (yyyy-MM-dd) into the lake at ``root``.

    Returns one row: day, requests, landed, failed, fact_rows,
    partition_present.  Raises :class:`QualityGateError` before any fact
    write when a covering object carries an invalid row."""
    ensure_utc(spark)
    base = root.rstrip("/")
    outcomes = ingest_period(spark, locations, responses, day, day, base, strict=False)
    counts = outcomes.agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("landed")).alias("landed"),
    ).first()

    rows = rows_of_day(writes_after_landing(spark, log, base), base, day).persist(StorageLevel.MEMORY_AND_DISK)
    on_day = F.to_date("observed_at") == F.to_date(F.lit(day))
    covering = rows.filter(on_day).select("landing_id").distinct()
    gated = rows.join(covering, "landing_id", "left_semi")
    enforce(quality_metrics(gated).first().asDict())

    fact = latest_per_key(rows.filter(on_day))
    write_fact(fact, fact_path(base))
    year, month, dom = (int(p) for p in day.split("-"))
    if fact.isEmpty():
        clear_day(fact, fact_path(base), year, month, dom)
    merge_dimension(spark, location_dimension(fact), dimension_path(base))
    rows.unpersist()

    create_tables(spark, base, database)
    add_partition(spark, database, year, month, dom)
    fact_rows = (
        spark.read.parquet(fact_path(base))
        .filter((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == dom))
        .count()
    )
    result = (
        datetime.date(year, month, dom),
        counts.requests,
        counts.landed,
        counts.requests - counts.landed,
        fact_rows,
        fact_rows > 0,
    )
    return spark.createDataFrame([result], RESULT_SCHEMA)


def main(argv=None) -> None:
    """``python -m obslake.plans.daily --tables DIR --root LAKE --day yyyy-MM-dd``

    ``--tables`` holds ``locations``, ``source_responses`` and the landing
    log ``raw_landings``; ``--root`` is the lake (RAW objects land under
    ``raw/``, the fact and dimension beside them)."""
    import argparse

    from obslake.sources import tables

    parser = argparse.ArgumentParser(description="Daily load of one day into the lake.")
    parser.add_argument("--tables", required=True)
    parser.add_argument("--root", required=True)
    parser.add_argument("--day", required=True)
    parser.add_argument("--database", default="weather_lake")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("obslake-daily").getOrCreate()
    result = load_day(
        spark,
        tables.locations(spark, args.tables),
        tables.source_responses(spark, args.tables),
        tables.raw_landings(spark, args.tables),
        args.root,
        args.day,
        args.database,
    )
    result.show(truncate=False)


if __name__ == "__main__":
    main()

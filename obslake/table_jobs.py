"""Writing jobs run directly over a folder of the lake's tables.

Each function takes a SparkSession and the tables folder, runs one job of
:mod:`obslake.plans` or :mod:`obslake.streaming` with its outputs under a
fresh folder of the cluster's shared checkpoint area (``spark.checkpoint.dir``),
and returns the job's result as a DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from obslake.lake import Lake
from obslake.session import scratch_dir


def _database_for(root: str) -> str:
    return "weather_lake_" + hashlib.sha1(root.encode("utf-8")).hexdigest()[:10]


def rebuild_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full rebuild from the landing log; one report row."""
    from obslake.plans.rebuild import rebuild_report

    lake = Lake(spark, tables_dir)
    root = scratch_dir(spark, "rebuild")
    return rebuild_report(
        spark, None, f"{root}/curated", f"{root}/quality/latest", rows=lake.rows_lineage
    )


def rebuild_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every valid row of the landing log; the quarantine."""
    from obslake.plans.quarantine import rebuild_with_quarantine

    root = scratch_dir(spark, "quarantine")
    return rebuild_with_quarantine(
        spark, Lake(spark, tables_dir).log, f"{root}/curated", f"{root}/quarantine", f"{root}/quality"
    )


def refresh_lake(
    spark: SparkSession, tables_dir: str, since: str = "2024-12-01T00:00:00Z"
) -> DataFrame:
    """Publish the lake as of ``since``, then refresh it; the replaced days."""
    from pyspark.sql import functions as F

    from obslake.plans.quarantine import rebuild_with_quarantine
    from obslake.plans.quarantine import refresh_lake as run

    log = Lake(spark, tables_dir).log
    root = scratch_dir(spark, "refresh")
    paths = f"{root}/curated", f"{root}/quarantine"
    before = log.filter(F.col("landed_at") <= F.to_timestamp(F.lit(since)))
    rebuild_with_quarantine(spark, before, *paths, f"{root}/quality")
    return run(spark, log, *paths, since, _database_for(root))


def published_reports(
    spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 1, day: int = 15
) -> DataFrame:
    """The standing reports over a freshly published lake, through the catalog."""
    from obslake.plans.maintenance import register_tables
    from obslake.plans.quarantine import rebuild_with_quarantine
    from obslake.published import PublishedLake, standing_reports

    root = scratch_dir(spark, "reports")
    rebuild_with_quarantine(
        spark, Lake(spark, tables_dir).log, f"{root}/curated", f"{root}/quarantine", f"{root}/quality"
    )
    database = _database_for(root)
    register_tables(spark, f"{root}/curated", database)
    return standing_reports(PublishedLake(spark, database), f"{root}/evidence", year, month, day)


def document_day_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of the landing zone: which current document covers which day."""
    from obslake.plans.document_days import document_days, update_index

    path = scratch_dir(spark, "document-days")
    update_index(Lake(spark, tables_dir).log, path)
    return document_days(spark, path)


def publish_release(
    spark: SparkSession, tables_dir: str, since: str = "2024-12-01T00:00:00Z"
) -> DataFrame:
    """Release the lake as of ``since``, then as it is now; the rows of both releases' tables."""
    from pyspark.sql import functions as F

    from obslake.plans import release

    log, root = Lake(spark, tables_dir).log, scratch_dir(spark, "releases")
    for writes in (log.filter(F.col("landed_at") <= F.to_timestamp(F.lit(since))), log):
        release.publish_release(spark, writes, root, allow_bad_data=True)
    history = release.release_history(spark, root)
    rows = [
        (number, table, release.read_release(spark, root, table, name).count(), name == history[-1])
        for number, name in enumerate(history, 1) for table in release.TABLES
    ]
    return spark.createDataFrame(rows, "release int, table_name string, row_count bigint, is_current boolean")


def restated_months(
    spark: SparkSession, tables_dir: str, since: str = "2024-12-01T00:00:00Z"
) -> DataFrame:
    """Station months that writes after ``since`` have changed, before and after."""
    from obslake.plans.daily_figures import restate

    return restate(Lake(spark, tables_dir).log, scratch_dir(spark, "daily-figures"), since)


def dated_location_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact joined to the stored dated dimension, one row per station hour."""
    from obslake.operators.dated_dimension import dated_dimension, join_dated
    from obslake.plans.maintenance import FACT_DDL
    from obslake.plans.publish import fact_path, write_fact

    lake, root = Lake(spark, tables_dir), scratch_dir(spark, "dated")
    write_fact(lake.fact, fact_path(root))
    dated_dimension(lake.rows).write.parquet(f"{root}/dim_location_dated")
    return join_dated(spark.read.schema(FACT_DDL).parquet(fact_path(root)), spark.read.parquet(f"{root}/dim_location_dated"))


def ingest_period(
    spark: SparkSession, tables_dir: str, start: str = "2024-12-18", end: str = "2024-12-18"
) -> DataFrame:
    """Fetch and land one period for every station; one outcome row each."""
    from obslake.plans.ingest import ingest_period as run

    lake = Lake(spark, tables_dir)
    root = scratch_dir(spark, "landing")
    return run(spark, lake.locations, lake.responses, start, end, root, strict=False)


def load_day(spark: SparkSession, tables_dir: str, day: str = "2024-12-18") -> DataFrame:
    """Daily load of one queued day into a fresh lake root; one result row."""
    from obslake.plans.daily import load_day as run

    lake = Lake(spark, tables_dir)
    root = scratch_dir(spark, "lake")
    return run(spark, lake.locations, lake.responses, lake.log, root, day, _database_for(root))


def catch_up_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work off every queued run, with the source's recorded replies; one row per period."""
    from obslake.plans.catch_up import catch_up
    from obslake.plans.fetch import RecordedReplies, no_wait
    from obslake.sources.tables import table_path

    lake, root = Lake(spark, tables_dir), scratch_dir(spark, "catch-up")
    replies = RecordedReplies(table_path(tables_dir, "source_responses"))
    return catch_up(spark, lake.locations, lake.runs, lake.log, replies, root, _database_for(root), wait=no_wait)


def stream_source(tables_dir: str, name: str) -> str:
    """A file-stream path for one table of the folder.

    The file stream source needs a folder or a glob; this pattern matches the
    table whether it is stored as one Parquet file or as a folder of parts."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def raw_audit_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing validator applied to the notification stream; all verdicts."""
    from obslake.operators.notifications import bucket_verdicts
    from obslake.streaming.jobs import audit_notifications

    lake = Lake(spark, tables_dir)
    root = scratch_dir(spark, "audit-stream")
    return audit_notifications(
        spark, stream_source(tables_dir, "object_events"), lake.events.schema,
        lake.current(bucket_verdicts), f"{root}/verdicts", f"{root}/checkpoint",
    )


def notification_rate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per hour of event time and event name, from the stream."""
    from obslake.streaming.jobs import notification_rate

    lake = Lake(spark, tables_dir)
    root = scratch_dir(spark, "rate-stream")
    return notification_rate(
        spark, stream_source(tables_dir, "object_events"), lake.events.schema,
        f"{root}/rates", f"{root}/checkpoint",
    )


def live_objects_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects that exist in the bucket, from the notification stream."""
    from obslake.streaming.jobs import live_objects

    root = scratch_dir(spark, "live-objects")
    return live_objects(
        spark, stream_source(tables_dir, "object_events"), Lake(spark, tables_dir).events.schema,
        f"{root}/last_records", f"{root}/checkpoint",
    )


def event_driven_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact of all documents that notifications say exist, kept from the stream."""
    from obslake.streaming.fact import follow_bucket

    lake, root = Lake(spark, tables_dir), scratch_dir(spark, "event-fact")
    return follow_bucket(
        spark, stream_source(tables_dir, "object_events"), lake.events.schema, lake.log, root, f"{root}/checkpoint",
    )


def broken_document_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When documents became unreadable and when a good write repaired them, from the stream."""
    from obslake.streaming.incidents import watch_documents

    root = scratch_dir(spark, "incidents")
    return watch_documents(
        spark, stream_source(tables_dir, "raw_landings"), Lake(spark, tables_dir).log.schema,
        root, f"{root}/checkpoint",
    )


def stream_upsert_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest row per station hour, upserted from every landed write."""
    from obslake.streaming.jobs import upsert_fact

    lake = Lake(spark, tables_dir)
    root = scratch_dir(spark, "upsert-stream")
    return upsert_fact(
        spark, stream_source(tables_dir, "raw_landings"), lake.log.schema,
        f"{root}/fact", f"{root}/checkpoint",
    )

"""The published fact, kept in step with the bucket by its notifications.

New documents add their hours, replaced ones revise them and removed ones withdraw them, so
that another document's reading of the same hour takes its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.operators.notifications import (
    LAST_RECORDS,
    existing_objects,
    last_records,
    newest_records,
    records,
)
from obslake.operators.quality import invalid_condition
from obslake.operators.series import READINGS, latest_per_key, observations_with_lineage
from obslake.plans.document_days import (
    DOCUMENT_DAYS_DIR,
    current_documents,
    document_days_ever,
    landed_within,
    update_index,
)
from obslake.plans.maintenance import FACT_DDL
from obslake.plans.publish import clear_day, fact_path, write_fact
from obslake.session import ensure_utc, hadoop_exists
from obslake.sources.landing import only_raw
from obslake.streaming.versioned import VersionedTable


def replace_days_of(keys: DataFrame, live: DataFrame, log: DataFrame, root: str) -> None:
    """Write anew each day that a document of ``keys`` covers or has covered.

    ``live`` holds the keys whose documents count.  The index of document days names the
    days and the documents to read for them; all other days stay as they are."""
    spark, index = log.sparkSession, f"{root}/{DOCUMENT_DAYS_DIR}"
    update_index(log, index)
    days = document_days_ever(spark, index).join(keys, "object_key", "left_semi").select("day").distinct().checkpoint()
    covering = (
        current_documents(spark, index).join(live, "object_key", "left_semi")
        .select("landing_id", "landed_at", F.inline("days")).join(days, "day", "left_semi")
        .select("landing_id", "landed_at").distinct().checkpoint()
    )
    rows = observations_with_lineage(only_raw(log).where(landed_within(covering))).filter(~invalid_condition())
    wanted = rows.join(covering, ["landing_id", "landed_at"], "left_semi").withColumn(
        "on", F.to_date("observed_at")).join(days.withColumnRenamed("day", "on"), "on", "left_semi")
    fact = latest_per_key(wanted.drop("on")).persist()
    try:
        write_fact(fact, fact_path(root))
        filled = fact.select(F.to_date("observed_at").alias("day")).distinct()
        for row in days.join(filled, "day", "left_anti").collect():  # calendar days without any row left
            clear_day(fact, fact_path(root), row.day.year, row.day.month, row.day.day)
    finally:
        fact.unpersist()


def follow_bucket(
    spark: SparkSession, events_source: str, events_schema, log: DataFrame, root: str, checkpoint: str,
    trigger=None, max_files: int | None = None,
) -> DataFrame:
    """Keep the fact under ``root`` equal to what the announced, existing documents hold.

    ``log`` is the landing log that the bodies are read from.  A late creation never revives
    a removed document, as the inventory keeps the last record of every object.  A batch that
    runs again after a stop replaces the same days with the same rows.  Returns the fact:
    ``location_id, observed_at``, the readings and ``ingested_at``."""
    ensure_utc(spark)
    root = root.rstrip("/")
    inventory = VersionedTable(f"{root}/objects", LAST_RECORDS)
    reader = spark.readStream.schema(events_schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        told = last_records(records(batch)).persist()
        try:
            inventory.replace(newest_records(inventory.read(session, batch_id).unionByName(told)), batch_id)
            live = existing_objects(inventory.read(session)).select("object_key").distinct()
            replace_days_of(told.select("object_key").distinct(), live, log, root)
        finally:
            told.unpersist()

    query = (
        reader.parquet(events_source).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(update).trigger(**(trigger or {"availableNow": True})).start()
    )
    query.awaitTermination()
    stored = spark.read.schema(FACT_DDL)
    path = fact_path(root)
    fact = stored.parquet(path) if hadoop_exists(spark, path) else spark.createDataFrame([], FACT_DDL)
    return fact.select("location_id", "observed_at", *READINGS, "ingested_at")

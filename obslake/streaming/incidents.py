"""Streaming watch over the landing zone: documents that became unreadable.

An incident is a run of writes to one key whose bodies are no sound JSON.  It starts with
the first of them and ends with the next good write.  Writes may arrive late and out of
order, so a late good write can split an incident and a late broken one can start it earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obslake.functions.json_rules import inspect_json
from obslake.session import ensure_utc
from obslake.sources.landing import key_contract
from obslake.streaming.versioned import VersionedTable

INCIDENTS = ("object_key string, first_landing_id bigint, broken_at timestamp, broken_writes bigint, "
             "repaired_at timestamp")
_VERDICTS = "object_key string, landed_at timestamp, landing_id bigint, broken boolean"


def _runs(writes: DataFrame, *keys: str) -> DataFrame:
    """Join consecutive rows of one kind: ``at`` of the first, their ``writes``, and ``end``,
    the next row of the other kind.  Rows of one run are those that share that next row."""
    later = Window.partitionBy(*keys).orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0)
    next_good = F.last(F.when(~F.col("broken"), F.col("at")), ignorenulls=True).over(later)
    next_broken = F.last(F.when(F.col("broken"), F.col("at")), ignorenulls=True).over(later)
    ends = writes.withColumn("end", F.when(F.col("broken"), next_good).otherwise(next_broken))
    return ends.groupBy(*keys, "broken", "end").agg(F.min("at").alias("at"), F.sum("writes").alias("writes"))


def incidents(verdicts: DataFrame) -> DataFrame:
    """Incidents of a log of verdicts (``object_key, landed_at, landing_id, broken``).

    Writes are joined per key and day first, so a key that is written all the time is
    spread over its days, and only its runs meet in one task."""
    writes = verdicts.select(
        "object_key", F.to_date("landed_at").alias("day"), F.struct("landed_at", "landing_id").alias("at"),
        "broken", F.lit(1).cast("long").alias("writes"))
    runs = _runs(_runs(writes, "object_key", "day"), "object_key")
    return runs.filter("broken").select(
        "object_key", F.col("at.landing_id").alias("first_landing_id"), F.col("at.landed_at").alias("broken_at"),
        F.col("writes").alias("broken_writes"), F.col("end.landed_at").alias("repaired_at"))


def watch_documents(
    spark: SparkSession, log_source: str, log_schema, root: str, checkpoint: str,
    trigger=None, max_files: int | None = None,
) -> DataFrame:
    """Keep the table of incidents under ``root`` up to date with the landing log.

    Each micro-batch judges its own bodies once and stores the narrow verdicts.  Only
    keys of the batch that ever had a broken write are worked out anew, from their
    writes since the first broken one; all other incidents are carried over."""
    ensure_utc(spark)
    table = VersionedTable(f"{root.rstrip('/')}/incidents", INCIDENTS)
    history = f"{root.rstrip('/')}/verdicts"
    reader = spark.readStream.schema(log_schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        mine = f"{history}/batch={batch_id}"
        batch.filter(key_contract(F.col("object_key"))).select(
            "object_key", "landed_at", "landing_id", (~inspect_json("body")["valid"]).alias("broken")
        ).write.mode("overwrite").parquet(mine)
        verdicts = session.read.schema(_VERDICTS).parquet(f"{history}/batch=*")
        written = session.read.schema(_VERDICTS).parquet(mine).select("object_key").distinct()
        touched = verdicts.filter("broken").join(written, "object_key", "left_semi").groupBy("object_key").agg(
            F.min("landed_at").alias("since")).persist()
        try:
            # The earliest of these times lets the scan skip older verdicts.
            since = touched.agg(F.min("since")).first()[0]
            recent = verdicts.filter(F.col("landed_at") >= F.lit(since)).join(touched, "object_key")
            anew = incidents(recent.filter(F.col("landed_at") >= F.col("since")))
            others = table.read(session, batch_id).join(touched, "object_key", "left_anti")
            table.replace(others.unionByName(anew), batch_id)
        finally:
            touched.unpersist()

    query = (
        reader.parquet(log_source).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(update).trigger(**(trigger or {"availableNow": True})).start()
    )
    query.awaitTermination()
    return table.read(spark)

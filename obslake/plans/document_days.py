"""Which RAW documents cover which day: an index kept as a table beside the lake.

The table has a row per document that was ever current at an update: its write,
its size and the days of its typed rows.  An update finds the current writes that
the table lacks from narrow columns alone, and reads only bodies that landed in
their span.  A row holds all that is known of a write, so an update that is stopped
or repeated leaves no half-indexed document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.operators.quality import invalid_condition
from obslake.operators.series import observations_with_lineage
from obslake.session import hadoop_exists, shared_dir
from obslake.sources.landing import LOG_COLUMNS, only_raw, winning_writes

DOCUMENT_DAYS_DIR = "document_days"
_SCHEMA = (
    "landing_id long, landed_at timestamp, object_key string, size_bytes long, "
    "days array<struct<day date, rows long, valid_rows long>>"
)
# Landed files get their id from their path, so a replaced file differs only in its time.
_WRITE = ("landing_id", "landed_at")


def landed_within(writes: DataFrame) -> Column:
    """Condition: landed in the span of ``writes``; false for all rows if there are none."""
    first, last = writes.agg(F.min(F.unix_micros("landed_at")), F.max(F.unix_micros("landed_at"))).first()
    if first is None:
        return F.lit(False)
    return F.col("landed_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))


def update_index(log: DataFrame, path: str) -> int:
    """Index the current RAW documents of ``log`` that the table at ``path`` lacks; returns their number."""
    spark = log.sparkSession
    shared_dir(spark)
    raw = only_raw(log.select(*LOG_COLUMNS))
    new = winning_writes(raw)
    if hadoop_exists(spark, path):
        new = new.join(spark.read.schema(_SCHEMA).parquet(path).select(*_WRITE), list(_WRITE), "left_anti")
    new = new.checkpoint()
    landed = raw.where(landed_within(new))
    sizes = landed.select(*_WRITE, F.coalesce(F.octet_length("body"), F.lit(0)).cast("long").alias("size_bytes"))
    dated = observations_with_lineage(landed).where(F.col("observed_at").isNotNull())
    per_day = dated.groupBy(*_WRITE, F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~invalid_condition()).alias("valid_rows"))
    days = per_day.groupBy(*_WRITE).agg(F.collect_list(F.struct("day", "rows", "valid_rows")).alias("days"))
    (new.join(sizes, list(_WRITE)).join(days, list(_WRITE), "left")
     .select(*_WRITE, "object_key", "size_bytes", "days").write.mode("append").parquet(path))
    return new.count()


def current_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per RAW document, as its newest indexed write left it:
    ``object_key, landing_id, landed_at, size_bytes, days``.

    It can stand in for the bucket state wherever keys and sizes are enough, as in
    the coverage reports, and no body is read."""
    newest = F.max_by(F.struct("landing_id", "landed_at", "size_bytes", "days"), F.struct("landed_at", "landing_id"))
    return spark.read.schema(_SCHEMA).parquet(path).groupBy("object_key").agg(newest.alias("d")).select("object_key", "d.*")


def document_days(spark: SparkSession, path: str) -> DataFrame:
    """One row per RAW document and day of its typed rows, with their number and how many are valid.

    A document without any dated row has one row with a NULL day and zeros."""
    return current_documents(spark, path).select(
        "object_key", "landing_id", "landed_at", "size_bytes", F.inline_outer("days")
    ).select("object_key", "day", "landing_id", "landed_at", "size_bytes",
             F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("valid_rows", F.lit(0)).alias("valid_rows"))


def document_days_ever(spark: SparkSession, path: str) -> DataFrame:
    """``object_key, day`` of every indexed write, replaced ones included."""
    return spark.read.schema(_SCHEMA).parquet(path).select("object_key", F.inline("days")).select("object_key", "day")


def covering_documents(spark: SparkSession, path: str, day: str) -> DataFrame:
    """``landing_id, landed_at`` of the documents with typed rows on ``day``."""
    covers = F.exists("days", lambda d: d["day"] == F.to_date(F.lit(day)))
    return current_documents(spark, path).where(covers).select(*_WRITE)

"""The landing bucket, seen through its log of writes.

A *landing log* is a DataFrame with one row per write to the bucket:
``landing_id bigint, object_key string, landed_at timestamp, body string``.
A write to an existing key replaces the object, so the bucket holds, per key,
the write with the greatest ``landed_at`` (ties: greatest ``landing_id``).

Scale notes.  Bodies are the bulk of the data, so the winner of each key is
decided on the narrow columns only: a grouped aggregate with map-side partial
aggregation, which also keeps a hot key (one key holding a large share of
all writes) from landing in one task.  What a report needs of a body is taken
where the log is read, and joined to the winners on the unique ``landing_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.session import ensure_utc

LOG_COLUMNS = ("landing_id", "object_key", "landed_at", "body")

# Key layout of RAW documents written by the ingest job.
RAW_PREFIX = "raw/"
RAW_SOURCE = "wx_archive"


def raw_key(location_id, start_date, end_date):
    """Column: the deterministic RAW key of one station and period.

    ``raw/wx_archive/period=<start>_<end>/location_id=<id>/wx_archive.json``,
    dates as yyyy-MM-dd.  Arguments are Columns (dates or date text).
    """
    return F.concat(
        F.lit(f"{RAW_PREFIX}{RAW_SOURCE}/period="),
        F.date_format(start_date, "yyyy-MM-dd"),
        F.lit("_"),
        F.date_format(end_date, "yyyy-MM-dd"),
        F.lit("/location_id="),
        location_id,
        F.lit(f"/{RAW_SOURCE}.json"),
    )


def bucket_state(log: DataFrame) -> DataFrame:
    """Current objects: one row per distinct key.

    Columns: ``object_key``; ``landing_id`` and ``landed_at`` of the winning
    write; ``writes``, the number of writes to the key; ``size_bytes``, the
    UTF-8 byte length of the winning body.
    """
    narrow = log.select(
        "object_key",
        F.struct(
            F.col("landed_at"),
            F.col("landing_id"),
            F.coalesce(F.octet_length("body"), F.lit(0)).cast("long").alias("size_bytes"),
        ).alias("w"),
    )
    return narrow.groupBy("object_key").agg(
        F.max("w").alias("w"), F.count(F.lit(1)).alias("writes")
    ).select(
        "object_key",
        F.col("w.landing_id").alias("landing_id"),
        F.col("w.landed_at").alias("landed_at"),
        "writes",
        F.col("w.size_bytes").alias("size_bytes"),
    )


def winning_writes(log: DataFrame) -> DataFrame:
    """``object_key, landing_id, landed_at`` of the winning write per key,
    decided on narrow columns only (no body is read)."""
    return (
        log.select("object_key", F.struct("landed_at", "landing_id").alias("w"))
        .groupBy("object_key")
        .agg(F.max("w").alias("w"))
        .select("object_key", F.col("w.landing_id").alias("landing_id"),
                F.col("w.landed_at").alias("landed_at"))
    )


def current_results(log: DataFrame, per_write) -> DataFrame:
    """``per_write`` applied to the writes, kept for the winner of every key.

    ``per_write`` maps a landing-log frame to a frame that keeps
    ``landing_id``.  It runs where the log is read, and only its narrow result
    meets the winning ids, so bodies, the bulk of the data, never go through a
    shuffle."""
    ids = winning_writes(log).select("landing_id")
    return per_write(log.select(*LOG_COLUMNS)).join(ids, "landing_id", "left_semi")


def current_bodies(log: DataFrame) -> DataFrame:
    """The winning write of every key with its body.

    Columns: ``landing_id, object_key, landed_at, body``.  Prefer
    :func:`current_results` with a narrowing step where the bodies are not
    needed themselves."""
    return current_results(log, lambda writes: writes)


def is_raw_key(key) -> F.Column:
    """Keys of RAW objects: under ``raw/`` and not a hidden or marker file
    (last segment starting with ``_`` or ``.``)."""
    last = F.substring_index(key, "/", -1)
    return key.startswith(RAW_PREFIX) & ~last.startswith("_") & ~last.startswith(".")


def key_contract(key) -> F.Column:
    """The landing validator's key rule: ``raw/...json``, case-sensitive."""
    return key.startswith(RAW_PREFIX) & key.endswith(".json")


def only_raw(writes: DataFrame) -> DataFrame:
    return writes.filter(is_raw_key(F.col("object_key")))


def scan_landing_root(spark: SparkSession, root: str, key_prefix: str = "") -> DataFrame:
    """A landing log read from files under ``root`` (any Hadoop file system).

    Each file is one object; its key is ``key_prefix`` followed by the path
    relative to ``root``, its landing time the file's modification time.
    Spark's file sources skip hidden files and zero-byte files, so those do
    not appear here.
    """
    ensure_utc(spark)
    base = root.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(base)
    )
    qualified = F.regexp_replace(F.col("path"), r"^file:(//)?", "")
    prefix = F.regexp_replace(F.lit(base), r"^file:(//)?", "")
    return (
        files.select(
            qualified.alias("__q"),
            prefix.alias("__p"),
            F.col("modificationTime").alias("landed_at"),
            F.col("content").cast("string").alias("body"),
        )
        .select(
            F.xxhash64("__q").alias("landing_id"),
            F.concat(
                F.lit(key_prefix),
                F.substring(F.col("__q"), F.length(F.col("__p")) + 2, F.length(F.col("__q"))),
            ).alias("object_key"),
            "landed_at",
            "body",
        )
    )

"""Document-level checks of RAW objects.

These look at each document as a whole.  Wherever possible they work on the
parsed arrays with higher-order functions, so a document is judged inside the
task that parsed it, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.functions.json_rules import HOURLY_FIELDS, MISSING, value_types
from obslake.functions.values import as_date, as_hour
from obslake.operators.series import inspected, observations_with_lineage, parse_documents


def schema_contract(objects: DataFrame) -> DataFrame:
    """One row per RAW object with a problem: unparseable, not an object,
    missing members or ragged arrays.  Keeps ``landing_id``."""
    return (
        inspected(objects)
        .filter(F.col("chk.problem").isNotNull())
        .select(
            "landing_id",
            "object_key",
            F.col("chk.problem").alias("problem"),
            F.when(F.col("chk.problem") == MISSING, F.col("chk.missing"))
            .otherwise(F.array().cast("array<string>"))
            .alias("missing"),
        )
    )


def document_completeness(objects: DataFrame) -> DataFrame:
    """Objects whose hour positions do not match their envelope period.

    ``expected_hours`` is 24 per day of the period, ``rows`` the typed rows
    (the longest array), ``valid_hours`` the distinct parsed hours inside the
    period.  Only the ``time`` array is unnested (``explode_outer`` keeps
    documents whose time array is empty); the per-document counts are then
    one grouped aggregate over narrow rows, keyed by the write
    (``landing_id``, which it keeps) so that replaced writes of a key are
    never counted together with the current one.
    """
    docs = parse_documents(objects)
    start = as_date(F.col("doc._ingestion.start_date"))
    end = as_date(F.col("doc._ingestion.end_date"))
    rows = F.greatest(*[F.size(F.col(f"doc.hourly.{n}")) for n in HOURLY_FIELDS])
    hours = docs.select(
        "landing_id",
        "object_key",
        start.alias("start"),
        end.alias("end"),
        rows.cast("long").alias("rows"),
        F.explode_outer("doc.hourly.time").alias("time"),
    ).withColumn("hour", as_hour(F.col("time")))
    h = F.col("hour")
    inside = (h >= F.to_timestamp("start")) & (h < F.to_timestamp(F.date_add("end", 1)))
    expected = F.when(
        F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("end") >= F.col("start")),
        (F.datediff("end", "start") + 1) * 24,
    )
    judged = (
        hours.groupBy("landing_id", "object_key", "start", "end", "rows")
        .agg(F.count_distinct(F.when(inside, h)).alias("valid_hours"))
        .select(
            "landing_id",
            "object_key",
            expected.cast("long").alias("expected_hours"),
            "rows",
            F.col("valid_hours").cast("long").alias("valid_hours"),
        )
    )
    return judged.filter(
        (F.col("rows") > 0)
        & (
            F.col("expected_hours").isNull()
            | (F.col("expected_hours") != F.col("rows"))
            | (F.col("expected_hours") != F.col("valid_hours"))
        )
    )


def affected_days(objects: DataFrame, since: str) -> DataFrame:
    """UTC days of observations carried by the given objects whose write
    landed after ``since``, with ``landing_id`` (one row per write and day)."""
    recent = objects.filter(F.col("landed_at") > F.to_timestamp(F.lit(since)))
    return (
        observations_with_lineage(recent)
        .filter(F.col("observed_at").isNotNull())
        .select("landing_id", F.to_date("observed_at").alias("day"))
        .distinct()
    )


def schema_drift(objects: DataFrame) -> DataFrame:
    """Every path and value type that occurs in the objects' bodies.

    ``writes`` counts the writes that hold such a value, ``first_landed_at`` and
    ``last_landed_at`` are the earliest and latest of them.  A body is reduced to its few
    distinct paths where it is read, and those are counted before they are shuffled."""
    return (
        objects.select("landed_at", F.inline(value_types("body")))
        .groupBy("path", "type")
        .agg(F.count(F.lit(1)).alias("writes"), F.min("landed_at").alias("first_landed_at"),
             F.max("landed_at").alias("last_landed_at"))
    )

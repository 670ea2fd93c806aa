"""Quality rules, counts and the publication gate.

A row is invalid when a required value is NULL or a measure is out of range.
NaN passes every rule, temperature has no range, and ``ingested_at``, the
city, state and coordinates are not checked.  Duplicates are surplus rows of
a (location_id, observed_at) key, NULL counting as a value.

All counts come from one two-level aggregation: rows are first grouped by
key (map-side partial aggregation keeps a repeated key cheap), then the
per-key counts are summed, so ``row_count``, ``invalid_count`` and
``duplicate_count`` need a single pass and a single action.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.operators.series import KEY

REQUIRED = (
    "location_id",
    "observed_at",
    "temperature_c",
    "humidity_pct",
    "precipitation_mm",
    "weather_code",
    "wind_speed_kmh",
)


class QualityGateError(ValueError):
    """Raised when invalid rows block publication; carries the counts."""

    def __init__(self, metrics: dict):
        super().__init__(f"quality gate failed: {metrics}")
        self.metrics = metrics


def invalid_condition() -> Column:
    """True for a row that breaks any rule (each row counts once)."""
    missing = F.lit(False)
    for name in REQUIRED:
        missing = missing | F.col(name).isNull()
    out_of_range = (
        ~F.col("humidity_pct").between(0, 100)
        | ~F.col("weather_code").between(0, 99)
        | (F.col("precipitation_mm") < 0)
        | (F.col("wind_speed_kmh") < 0)
    )
    return missing | F.coalesce(out_of_range, F.lit(False))


def broken_rules() -> Column:
    """Names of the columns that break a rule, sorted; empty for a valid row."""
    in_range = {
        "humidity_pct": F.col("humidity_pct").between(0, 100),
        "weather_code": F.col("weather_code").between(0, 99),
        "precipitation_mm": F.col("precipitation_mm") >= 0,
        "wind_speed_kmh": F.col("wind_speed_kmh") >= 0,
    }
    names = [
        F.when(~F.coalesce(in_range.get(name, F.col(name).isNotNull()), F.lit(False)), F.lit(name))
        for name in sorted(REQUIRED)
    ]
    return F.array_compact(F.array(*names))


def invalid_rows(rows: DataFrame) -> DataFrame:
    """Every row that breaks a rule, once per occurrence."""
    return rows.filter(invalid_condition())


def _per_key(rows: DataFrame, extra=()) -> DataFrame:
    return rows.groupBy(*KEY, *extra).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(invalid_condition()).alias("bad"),
    )


def quality_metrics(rows: DataFrame) -> DataFrame:
    """One row: ``row_count``, ``invalid_count``, ``duplicate_count``."""
    return _per_key(rows).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("long").alias("invalid_count"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_count"),
    )


def quality_by_day(rows: DataFrame) -> DataFrame:
    """Quality counts per UTC day of ``observed_at`` (NULL day for NULL)."""
    return (
        _per_key(rows)
        .withColumn("day", F.to_date("observed_at"))
        .groupBy("day")
        .agg(
            F.sum("n").cast("long").alias("row_count"),
            F.sum("bad").cast("long").alias("invalid_count"),
            F.sum(F.col("n") - 1).cast("long").alias("duplicate_count"),
        )
    )


def duplicate_keys(rows: DataFrame) -> DataFrame:
    """Keys that occur more than once, with their ``occurrences``."""
    return (
        rows.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def enforce(metrics: dict) -> None:
    """The gate: any invalid row stops publication."""
    if metrics.get("invalid_count", 0):
        raise QualityGateError(metrics)


def quality_by_station(rows: DataFrame) -> DataFrame:
    """Quality counts per station before deduplication.

    ``row_count``, ``invalid_count`` and ``duplicate_count`` (rows minus
    distinct hours) per ``location_id`` (NULL is one station), and
    ``invalid_share``, so the feeds that block publication stand out.  Each
    column sums to the matching whole-table count."""
    return (
        _per_key(rows)
        .groupBy("location_id")
        .agg(
            F.sum("n").cast("long").alias("row_count"),
            F.sum("bad").cast("long").alias("invalid_count"),
            F.sum(F.col("n") - 1).cast("long").alias("duplicate_count"),
        )
        .withColumn("invalid_share", F.col("invalid_count") / F.col("row_count"))
    )

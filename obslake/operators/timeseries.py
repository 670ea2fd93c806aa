"""Per-station time-series views of the fact.

Windows are partitioned by station and ordered by the hour as microseconds,
so range frames express "the 24 hours ending here" and "exactly one hour
earlier" directly.  A station's series is bounded by the hours it has (the
fact holds one row per station hour), not by how often it was fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def _series(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("location_id").isNotNull() & F.col("observed_at").isNotNull())


def _by_station():
    return Window.partitionBy("location_id").orderBy(F.unix_micros("observed_at"))


def rolling_precipitation_24h(fact: DataFrame) -> DataFrame:
    """Precipitation over the 24 hours ending at each hour (start exclusive)."""
    frame = _by_station().rangeBetween(-DAY_US + 1, 0)
    return _series(fact).select(
        "location_id",
        "observed_at",
        F.sum("precipitation_mm").over(frame).alias("precipitation_24h"),
        F.count(F.lit(1)).over(frame).alias("rows_in_window"),
    )


def hourly_temperature_change(fact: DataFrame) -> DataFrame:
    """Temperature minus that of the same station exactly one hour earlier."""
    previous = _by_station().rangeBetween(-HOUR_US, -HOUR_US)
    return _series(fact).select(
        "location_id",
        "observed_at",
        "temperature_c",
        (F.col("temperature_c") - F.first("temperature_c").over(previous)).alias(
            "temperature_change"
        ),
    )


def hourly_gaps(fact: DataFrame) -> DataFrame:
    """Maximal runs of absent whole hours inside each station's series."""
    whole = _series(fact).filter(F.col("observed_at") == F.date_trunc("hour", "observed_at"))
    step = F.unix_micros("observed_at") - F.lag(F.unix_micros("observed_at")).over(_by_station())
    with_prev = whole.select(
        "location_id",
        "observed_at",
        F.lag("observed_at").over(_by_station()).alias("prev"),
        step.alias("step"),
    )
    return with_prev.filter(F.col("step") > HOUR_US).select(
        "location_id",
        (F.col("prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col("observed_at") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
        (F.col("step") / HOUR_US - 1).cast("long").alias("hours"),
    )


def rain_events(fact: DataFrame, gap_hours: int = 6) -> DataFrame:
    """Wet hours of a station joined into storms.

    A wet hour at most ``gap_hours`` after the one before it belongs to the same
    event; hours that the fact lacks count as dry."""
    p = F.col("precipitation_mm")
    wet = _series(fact).filter((p > 0) & ~F.isnan(p))
    step = F.unix_micros("observed_at") - F.lag(F.unix_micros("observed_at")).over(_by_station())
    started = wet.select("location_id", "observed_at", "precipitation_mm",
                         F.when(step <= gap_hours * HOUR_US, 0).otherwise(1).alias("starts"))
    return (
        started.withColumn("event", F.sum("starts").over(_by_station()))
        .groupBy("location_id", "event")
        .agg(
            F.min("observed_at").alias("event_start"),
            F.max("observed_at").alias("event_end"),
            F.count(F.lit(1)).alias("wet_hours"),
            F.sum("precipitation_mm").alias("precipitation_mm"),
            F.max("precipitation_mm").alias("peak_mm"),
        )
        .drop("event")
    )


def temperature_anomalies(fact: DataFrame, z: float = 3.0) -> DataFrame:
    """Hours further than ``z`` population standard deviations from their
    station's monthly mean.  Groups with zero deviation give no row."""
    t = F.col("temperature_c")
    group = Window.partitionBy("location_id", "year", "month")
    scored = (
        _series(fact)
        .filter(t.isNotNull() & ~F.isnan(t))
        .select(
            "location_id",
            "observed_at",
            "temperature_c",
            F.avg(t).over(group).alias("group_mean"),
            F.stddev_pop(t).over(group).alias("sd"),
        )
    )
    deviation = t - F.col("group_mean")
    return scored.filter((F.col("sd") > 0) & (F.abs(deviation) > F.lit(z) * F.col("sd"))).select(
        "location_id",
        "observed_at",
        "temperature_c",
        "group_mean",
        (deviation / F.col("sd")).alias("z_score"),
    )


def revised_hours(rows: DataFrame) -> DataFrame:
    """Station hours with at least two distinct measured versions.

    ``first_temperature_c`` comes from the earliest fetch and
    ``last_temperature_c`` from the latest; among rows of the same fetch
    time the smallest (first) or greatest (last) temperature is taken, NULL
    lowest and NaN highest, which is exactly struct ordering.  Rows are first
    reduced per (station hour, version), map-side, so repeated copies of the
    same version collapse before the per-hour count."""
    version = F.struct(
        "temperature_c", "humidity_pct", "precipitation_mm", "weather_code", "wind_speed_kmh"
    )
    per_version = (
        rows.filter(
            F.col("location_id").isNotNull()
            & F.col("observed_at").isNotNull()
            & F.col("ingested_at").isNotNull()
        )
        .groupBy("location_id", "observed_at", version.alias("version"))
        .agg(
            F.min(F.struct("ingested_at", "temperature_c")).alias("first"),
            F.max(F.struct("ingested_at", "temperature_c")).alias("last"),
        )
    )
    return (
        per_version.groupBy("location_id", "observed_at")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .filter(F.col("versions") >= 2)
        .select(
            "location_id",
            "observed_at",
            "versions",
            F.col("first.temperature_c").alias("first_temperature_c"),
            F.col("last.temperature_c").alias("last_temperature_c"),
        )
    )


def station_completeness(fact: DataFrame) -> DataFrame:
    """Per station: span of its whole-hour series and how much of it is there.

    ``first_hour`` and ``last_hour``, ``expected_hours`` (every hour between
    them, inclusive), ``present_hours``, ``missing_hours`` and
    ``completeness``; ``missing_hours`` equals the sum of the station's gap
    lengths in :func:`hourly_gaps`.  One grouped aggregate, no window."""
    whole = _series(fact).filter(F.col("observed_at") == F.date_trunc("hour", "observed_at"))
    span = (F.unix_micros(F.max("observed_at")) - F.unix_micros(F.min("observed_at"))) / HOUR_US
    return (
        whole.groupBy("location_id")
        .agg(
            F.min("observed_at").alias("first_hour"),
            F.max("observed_at").alias("last_hour"),
            (span + 1).cast("long").alias("expected_hours"),
            F.count(F.lit(1)).alias("present_hours"),
        )
        .withColumn("missing_hours", F.col("expected_hours") - F.col("present_hours"))
        .withColumn("completeness", F.col("present_hours") / F.col("expected_hours"))
    )

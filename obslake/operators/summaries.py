"""Summaries of the fact table and its location dimension.

Inputs are FACT frames (deduplicated observations with calendar parts) and
dimension frames.  Grouped statistics use built-in aggregates, so Spark
aggregates partially on the map side before the shuffle.  Statistics
described as "neither NULL nor NaN" wrap the measure in ``when(~isnan(x))``;
plain ``avg``/``sum`` propagate NaN as SQL does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obslake.operators.series import DESCRIPTIVE, DIMENSION_COLUMNS, PUBLISHED_FACT_COLUMNS


def finite(col: str) -> Column:
    """The value, or NULL when it is NaN."""
    c = F.col(col)
    return F.when(~F.isnan(c), c)


def round_half_away(col: Column, places: int) -> Column:
    """Round half away from zero (Spark's ``round`` on doubles)."""
    return F.round(col, places)


def location_dimension(fact: DataFrame) -> DataFrame:
    """Distinct (location_id, city, state, latitude, longitude) of FACT."""
    return fact.select(*DIMENSION_COLUMNS).distinct()


def location_dimension_latest(fact: DataFrame) -> DataFrame:
    """One row per station: attributes of its most recently ingested row
    (ties: greatest ``observed_at``; NULL lowest in both)."""
    best = F.max(
        F.struct(
            F.col("ingested_at"),
            F.col("observed_at"),
            *[F.col(c) for c in DESCRIPTIVE],
        )
    ).alias("b")
    return fact.groupBy("location_id").agg(best).select(
        "location_id", *[F.col(f"b.{c}").alias(c) for c in DESCRIPTIVE]
    )


def summary(fact: DataFrame, count_name: str) -> DataFrame:
    """One row: row count and mean temperature rounded to 2 places."""
    return fact.agg(
        F.count(F.lit(1)).alias(count_name),
        round_half_away(F.avg("temperature_c"), 2).alias("avg_temperature_c"),
    )


def day_filter(year: int, month: int, day: int | None = None) -> Column:
    cond = (F.col("year") == year) & (F.col("month") == month)
    if day is not None:
        cond = cond & (F.col("day") == day)
    return cond


def city_month_summary(fact: DataFrame, year: int, month: int) -> DataFrame:
    """Per city of the dimension rows joined to one month of FACT.

    The dimension is the distinct (location_id, city, state, latitude,
    longitude) of all FACT rows, so one grouped pass over FACT yields both
    sides of the join: per station, the month's sums and counts and the set
    of its dimension tuples.  Each tuple then stands for one dimension row;
    a station with k tuples contributes its month k times, exactly as the
    row-level join would.  The sets are bounded by attribute variants and
    are built map-side, and no join or second pass over FACT is needed.
    """
    in_month = day_filter(year, month)
    t, p = F.col("temperature_c"), F.col("precipitation_mm")
    per_station = (
        fact.filter(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(
            F.count_if(in_month).alias("n"),
            F.sum(F.when(in_month, t)).alias("t_sum"),
            F.count(F.when(in_month, t)).alias("t_n"),
            F.sum(F.when(in_month, p)).alias("p_sum"),
            F.count(F.when(in_month, p)).alias("p_n"),
            F.collect_set(F.struct(*DESCRIPTIVE)).alias("dims"),
        )
        .filter(F.col("n") > 0)
    )
    joined = per_station.select("t_sum", "t_n", "p_sum", "p_n", F.explode("dims").alias("d"))
    return (
        joined.groupBy(F.col("d.city").alias("city"))
        .agg(
            (F.sum("t_sum") / F.when(F.sum("t_n") > 0, F.sum("t_n"))).alias("t"),
            F.when(F.sum("p_n") > 0, F.sum("p_sum")).alias("p"),
        )
        .select(
            "city",
            round_half_away(F.col("t"), 1).alias("avg_temperature_c"),
            round_half_away(F.col("p"), 1).alias("precipitation_mm"),
        )
        .orderBy(F.col("avg_temperature_c").desc_nulls_last(), F.col("city").asc_nulls_last())
    )


def fact_dimension_join(fact: DataFrame) -> DataFrame:
    """FACT joined to its location dimension on ``location_id``.

    Published fact columns followed by the dimension row's attributes; a
    station with k dimension rows yields k rows per fact row.  The dimension
    is derived from FACT itself, so instead of building FACT twice the
    station's distinct attribute tuples are gathered with a window over the
    station (FACT holds one row per station hour, so a station's partition
    is bounded by its hours, not by how often it was fetched) and unnested.
    """
    station = Window.partitionBy("location_id")
    tuples = F.collect_set(F.struct(*DESCRIPTIVE)).over(station)
    return (
        fact.filter(F.col("location_id").isNotNull())
        .select(*PUBLISHED_FACT_COLUMNS, tuples.alias("dims"))
        .select(*PUBLISHED_FACT_COLUMNS, F.explode("dims").alias("d"))
        .select(*PUBLISHED_FACT_COLUMNS, *[F.col(f"d.{c}").alias(c) for c in DESCRIPTIVE])
    )


def group_counts(fact: DataFrame, key: str = "location_id") -> DataFrame:
    return fact.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def band_distribution(fact: DataFrame) -> DataFrame:
    return fact.groupBy("year", "month", "temperature_band").agg(F.count(F.lit(1)).alias("rows"))


def _temperature_stats() -> list[Column]:
    t = finite("temperature_c")
    return [
        F.min(t).alias("min_temperature_c"),
        F.max(t).alias("max_temperature_c"),
        F.avg(t).alias("avg_temperature_c"),
    ]


def station_day_summary(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("observed_at").isNotNull())
        .groupBy("location_id", F.to_date("observed_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("hours"),
            *_temperature_stats(),
            F.sum("precipitation_mm").alias("precipitation_mm"),
        )
    )


def _per_station_then(fact: DataFrame, group: list[str]) -> DataFrame:
    """Two-level aggregation for "distinct stations" next to plain sums.

    Rows are first reduced per (group, station), map-side, then per group,
    so counting distinct stations needs no row-duplicating distinct plan.
    ``stations`` counts non-NULL station ids; the NULL station's rows still
    count as hours."""
    t = finite("temperature_c")
    per_station = (
        fact.filter(F.col("observed_at").isNotNull())
        .groupBy(*group, "location_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(t).alias("t_sum"),
            F.count(t).alias("t_n"),
            F.sum("precipitation_mm").alias("p_sum"),
        )
    )
    return per_station.groupBy(*group).agg(
        F.count("location_id").alias("stations"),
        F.sum("n").alias("hours"),
        (F.sum("t_sum") / F.when(F.sum("t_n") > 0, F.sum("t_n"))).alias("avg_temperature_c"),
        F.sum("p_sum").alias("precipitation_mm"),
    )


def daily_city_summary(fact: DataFrame) -> DataFrame:
    dated = fact.withColumn("day", F.to_date("observed_at"))
    return _per_station_then(dated, ["city", "day"])


def monthly_location_summary(fact: DataFrame) -> DataFrame:
    p = F.col("precipitation_mm")
    return (
        fact.filter(F.col("observed_at").isNotNull())
        .groupBy("location_id", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            *_temperature_stats(),
            F.sum(p).alias("precipitation_mm"),
            F.count_if((p > 0) & ~F.isnan(p)).alias("wet_hours"),
        )
    )


def state_month_summary(fact: DataFrame) -> DataFrame:
    return _per_station_then(fact, ["state", "year", "month"])


def weather_code_mix(fact: DataFrame) -> DataFrame:
    """Rows per (year, month, weather_code) with the share of the month.

    The month totals are a window over the already-aggregated rows, which
    number at most (months x codes)."""
    counts = fact.groupBy("year", "month", "weather_code").agg(F.count(F.lit(1)).alias("rows"))
    month = Window.partitionBy("year", "month")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(month))


def wet_hours(fact: DataFrame) -> DataFrame:
    """Hours with measurable precipitation and their six-hour bucket."""
    p = F.col("precipitation_mm")
    return fact.filter((p > 0) & ~F.isnan(p)).select(
        "location_id",
        "observed_at",
        "precipitation_mm",
        "weather_code",
        F.floor(F.hour("observed_at") / 6).cast("int").alias("bucket"),
    )


def dimension_conflicts(dim: DataFrame) -> DataFrame:
    """Stations with more than one dimension row."""
    return (
        dim.groupBy("location_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.count_distinct("city").alias("cities"),
            F.count_distinct(F.struct("latitude", "longitude")).alias("coordinates"),
        )
        .filter(F.col("variants") > 1)
    )


def shared_city_names(dim: DataFrame) -> DataFrame:
    """City names carried by more than one station."""
    return (
        dim.filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            F.count_distinct("location_id").alias("stations"),
            F.count_distinct("state").alias("states"),
        )
        .filter(F.col("stations") > 1)
    )


def master_mismatch(dim: DataFrame, master: DataFrame) -> DataFrame:
    """Dimension rows unknown to the station master or differing from it.

    NULL differs from every value, NULL included."""
    m = master.select(
        "location_id",
        *[F.col(c).alias(f"m_{c}") for c in DESCRIPTIVE],
        F.lit(True).alias("m_known"),
    )
    joined = dim.join(m, "location_id", "left")
    same = F.lit(True)
    for c in DESCRIPTIVE:
        same = same & F.coalesce(F.col(c) == F.col(f"m_{c}"), F.lit(False))
    issue = F.when(F.col("m_known").isNull(), F.lit("unknown")).when(~same, F.lit("differs"))
    return (
        joined.withColumn("issue", issue)
        .filter(F.col("issue").isNotNull())
        .select(*DIMENSION_COLUMNS, "issue")
    )


def latest_conditions(fact: DataFrame) -> DataFrame:
    """Each station's most recent observed hour."""
    cols = (
        "temperature_c",
        "humidity_pct",
        "precipitation_mm",
        "weather_code",
        "wind_speed_kmh",
        "temperature_band",
    )
    best = F.max(F.struct(F.col("observed_at"), *[F.col(c) for c in cols])).alias("b")
    return (
        fact.filter(F.col("location_id").isNotNull() & F.col("observed_at").isNotNull())
        .groupBy("location_id")
        .agg(best)
        .select("location_id", *[F.col(f"b.{c}").alias(c) for c in ("observed_at",) + cols])
    )


def hottest_hours(fact: DataFrame, k: int = 10) -> DataFrame:
    """Top-k hottest station hours with a gap-free rank."""
    order = [
        F.col("temperature_c").desc(),
        F.col("location_id").asc_nulls_last(),
        F.col("observed_at").asc_nulls_last(),
    ]
    t = F.col("temperature_c")
    top = (
        fact.filter(t.isNotNull() & ~F.isnan(t))
        .select("location_id", "observed_at", "temperature_c")
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "location_id",
        "observed_at",
        "temperature_c",
    )


def peak_wind_by_state(fact: DataFrame) -> DataFrame:
    """Each state's windiest hour (ties: smallest station, then hour)."""
    w = F.col("wind_speed_kmh")
    order = Window.partitionBy("state").orderBy(
        w.desc(), F.col("location_id").asc_nulls_last(), F.col("observed_at").asc_nulls_last()
    )
    return (
        fact.filter(w.isNotNull() & ~F.isnan(w))
        .select("state", "location_id", "observed_at", "wind_speed_kmh")
        .withColumn("__rn", F.row_number().over(order))
        .filter(F.col("__rn") == 1)
        .drop("__rn")
    )


def temperature_quantiles_monthly(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of temperature per month (rank error 1/accuracy)."""
    t = F.col("temperature_c")
    q = F.percentile_approx(t, [0.25, 0.5, 0.75], accuracy)
    return (
        fact.filter(t.isNotNull() & ~F.isnan(t) & F.col("observed_at").isNotNull())
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "year",
            "month",
            "n",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
        )
    )


def distinct_station_hours_approx(rows: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Rows and an estimate of distinct station hours per month.

    A DataSketches HLL sketch per month (``2**lg_config_k`` buckets, relative
    error about 0.4% at the default, exact for small months) is built map-side
    and merged, so only one small binary sketch per month and task is
    shuffled.  Keys are hashed to 64 bits first; a NULL station is a value."""
    key = F.xxhash64(F.coalesce(F.col("location_id"), F.lit("\u0000")), F.col("observed_at"))
    return (
        rows.filter(F.col("observed_at").isNotNull())
        .groupBy(F.year("observed_at").alias("year"), F.month("observed_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_config_k)).cast("double").alias(
                "station_hours_estimate"
            ),
        )
    )


def partition_profile(fact: DataFrame) -> DataFrame:
    """Rows per (year, month, day) with each one's share of all rows."""
    counts = fact.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(everything))


def partition_coverage(fact: DataFrame, first: str, last: str) -> DataFrame:
    """Days from ``first`` to ``last`` (inclusive) without FACT rows."""
    spark = fact.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).alias("day")
    )
    present = (
        fact.filter(F.col("year").isNotNull())
        .select("year", "month", "day")
        .distinct()
        .select(F.make_date("year", "month", "day").alias("day"))
    )
    return days.join(present, "day", "left_anti")


def coordinate_history(rows: DataFrame) -> DataFrame:
    """Per station and envelope coordinates: when they were seen.

    ``first_ingested_at`` and ``last_ingested_at`` (fetch times, NULL
    ignored), ``rows`` and ``hours`` (distinct observed hours) for every
    distinct (location_id, latitude, longitude) of the typed rows, so a
    station that moved shows its old position ending where the new begins.
    NULLs form their own groups."""
    return rows.groupBy("location_id", "latitude", "longitude").agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("observed_at").alias("hours"),
    )

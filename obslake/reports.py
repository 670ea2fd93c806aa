"""Read-only reports over the lake's tables.

Each function takes a SparkSession and the directory holding the lake's
tables (``locations``, ``load_runs``, ``raw_landings``, ``object_events``,
``source_responses``; see :mod:`obslake.sources.tables`) plus the report's
parameters, and returns a lazy DataFrame.  FACT and the location dimension
are derived from the landing log on the fly (see :class:`obslake.lake.Lake`),
so every report reflects the bucket as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.lake import Lake
from obslake.operators import (
    bucket,
    documents,
    gaps,
    neighbours,
    notifications,
    quality,
    refetch,
    runs,
    summaries,
    timeseries,
    versions,
)
from obslake.operators.series import PUBLISHED_FACT_COLUMNS
from obslake.sources.landing import bucket_state, only_raw

# ---------------------------------------------------------------- RAW layer


def typed_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every RAW document unpacked into typed hourly rows with its envelope."""
    return Lake(spark, tables_dir).rows


def series_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every array position of every current RAW document, elements as text."""
    from obslake.operators.series import series_positions as positions

    return Lake(spark, tables_dir).current_raw(positions).drop("landing_id")


def schema_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RAW documents that would be dropped or padded by unpacking."""
    return Lake(spark, tables_dir).current_raw(documents.schema_contract).drop("landing_id")


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every path and value type in any RAW write, with its first and last sighting."""
    return documents.schema_drift(only_raw(Lake(spark, tables_dir).log))


def invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows that break a quality rule (they block publication)."""
    return quality.invalid_rows(Lake(spark, tables_dir).rows)


def quality_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, invalid and duplicate counts before deduplication."""
    return quality.quality_metrics(Lake(spark, tables_dir).rows)


def quality_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts per observation day."""
    return quality.quality_by_day(Lake(spark, tables_dir).rows)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station hours present more than once before deduplication."""
    return quality.duplicate_keys(Lake(spark, tables_dir).rows)


def quality_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts per station before deduplication."""
    return quality.quality_by_station(Lake(spark, tables_dir).rows)


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FACT: the newest row per station hour."""
    return Lake(spark, tables_dir).fact


def location_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct station tuples of FACT."""
    return Lake(spark, tables_dir).dimension


def location_dimension_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dimension row per station, from its most recently ingested row."""
    return summaries.location_dimension_latest(Lake(spark, tables_dir).fact)


def affected_days(
    spark: SparkSession, tables_dir: str, since: str = "2024-12-01T00:00:00Z"
) -> DataFrame:
    """Observation days an incremental load must rewrite after ``since``."""
    found = Lake(spark, tables_dir).current_raw(lambda w: documents.affected_days(w, since))
    return found.select("day").distinct()


def document_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RAW documents whose hours do not match their period one for one."""
    lake = Lake(spark, tables_dir)
    return lake.current_raw(documents.document_completeness).drop("landing_id")


def coordinate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and envelope coordinates: first and last fetch, rows, hours."""
    return summaries.coordinate_history(Lake(spark, tables_dir).rows)


def revised_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station hours whose values changed between fetches."""
    return timeseries.revised_hours(Lake(spark, tables_dir).rows)


def distinct_station_hours_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct station hours per month."""
    return summaries.distinct_station_hours_approx(Lake(spark, tables_dir).rows)


# --------------------------------------------------------------- fact layer


def summary_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and mean temperature over all of FACT."""
    return summaries.summary(Lake(spark, tables_dir).fact, "rows_all_periods")


def summary_day(
    spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 1, day: int = 15
) -> DataFrame:
    """Row count and mean temperature of one day partition."""
    fact = Lake(spark, tables_dir).fact.filter(summaries.day_filter(year, month, day))
    return summaries.summary(fact, "rows_one_day")


def partition_row_count(
    spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 1, day: int = 15
) -> DataFrame:
    """FACT rows of one day partition: one row (year, month, day, rows)."""
    fact = Lake(spark, tables_dir).fact.filter(summaries.day_filter(year, month, day))
    return fact.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(year).alias("year"), F.lit(month).alias("month"), F.lit(day).alias("day"), "rows"
    )


def city_month_summary(
    spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 1
) -> DataFrame:
    """Mean temperature and total precipitation per city for one month."""
    return summaries.city_month_summary(Lake(spark, tables_dir).fact, year, month)


def group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FACT rows per station."""
    return summaries.group_counts(Lake(spark, tables_dir).fact)


def fact_dimension_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FACT joined to the location dimension on the station id."""
    return summaries.fact_dimension_join(Lake(spark, tables_dir).fact)


def master_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FACT with the station master's current attributes."""
    lake = Lake(spark, tables_dir)
    master = lake.locations.select("location_id", "city", "state", "latitude", "longitude")
    facts = lake.fact.select("location_id", "observed_at", "temperature_c", "precipitation_mm")
    return facts.join(master, "location_id")


def band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FACT rows per month and temperature band."""
    return summaries.band_distribution(Lake(spark, tables_dir).fact)


def station_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day: hours, temperature range and mean, precipitation."""
    return summaries.station_day_summary(Lake(spark, tables_dir).fact)


def daily_city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and day: stations, hours, mean temperature, precipitation."""
    return summaries.daily_city_summary(Lake(spark, tables_dir).fact)


def monthly_location_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and month: hours, temperature, precipitation, wet hours."""
    return summaries.monthly_location_summary(Lake(spark, tables_dir).fact)


def state_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and month: stations, hours, mean temperature, precipitation."""
    return summaries.state_month_summary(Lake(spark, tables_dir).fact)


def weather_code_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FACT rows per month and weather code, with the month's share."""
    return summaries.weather_code_mix(Lake(spark, tables_dir).fact)


def wet_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with measurable precipitation and their six-hour bucket."""
    return summaries.wet_hours(Lake(spark, tables_dir).fact)


def partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share per day partition of FACT."""
    return summaries.partition_profile(Lake(spark, tables_dir).fact)


def partition_coverage(
    spark: SparkSession, tables_dir: str, first: str = "2024-01-01", last: str = "2024-12-31"
) -> DataFrame:
    """Days in [first, last] without FACT rows."""
    return summaries.partition_coverage(Lake(spark, tables_dir).fact, first, last)


def dimension_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with several dimension rows."""
    return summaries.dimension_conflicts(Lake(spark, tables_dir).dimension)


def shared_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City names carried by several stations."""
    return summaries.shared_city_names(Lake(spark, tables_dir).dimension)


def master_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension rows that disagree with the station master."""
    lake = Lake(spark, tables_dir)
    return summaries.master_mismatch(lake.dimension, lake.locations)


def latest_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's most recent observed hour."""
    return summaries.latest_conditions(Lake(spark, tables_dir).fact)


def hottest_hours(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k hottest station hours."""
    return summaries.hottest_hours(Lake(spark, tables_dir).fact, k)


def peak_wind_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's windiest hour."""
    return summaries.peak_wind_by_state(Lake(spark, tables_dir).fact)


def temperature_quantiles_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate temperature quartiles per month."""
    return summaries.temperature_quantiles_monthly(Lake(spark, tables_dir).fact)


def rain_events(spark: SparkSession, tables_dir: str, gap_hours: int = 6) -> DataFrame:
    """Storms per station: duration, total and peak precipitation."""
    return timeseries.rain_events(Lake(spark, tables_dir).fact, gap_hours)


def neighbour_comparison(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Monthly mean temperature of each station beside those of its ``k`` nearest stations."""
    lake = Lake(spark, tables_dir)
    return neighbours.neighbour_comparison(lake.locations, lake.fact, k)


def fill_missing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated temperature of every hour missing inside a station's series."""
    return gaps.fill_missing_hours(Lake(spark, tables_dir).fact)


def fact_change_feed(
    spark: SparkSession, tables_dir: str, since: str = "2024-12-01T00:00:00Z"
) -> DataFrame:
    """Station hours of the publishable fact that changed after ``since``."""
    return versions.fact_change_feed(Lake(spark, tables_dir).log, since)


def temperature_anomalies(spark: SparkSession, tables_dir: str, z: float = 3.0) -> DataFrame:
    """Hours far from their station's monthly mean temperature."""
    return timeseries.temperature_anomalies(Lake(spark, tables_dir).fact, z)


def hourly_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing hours inside each station's series."""
    return timeseries.hourly_gaps(Lake(spark, tables_dir).fact)


def rolling_precipitation_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precipitation over the 24 hours ending at each fact hour."""
    return timeseries.rolling_precipitation_24h(Lake(spark, tables_dir).fact)


def hourly_temperature_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature change from exactly one hour earlier."""
    return timeseries.hourly_temperature_change(Lake(spark, tables_dir).fact)


def station_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: expected, present and missing hours of its series."""
    return timeseries.station_completeness(Lake(spark, tables_dir).fact)


def result_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A header row and the first FACT rows in key order, as text."""
    from obslake.operators.preview import text_preview

    return text_preview(Lake(spark, tables_dir).fact, PUBLISHED_FACT_COLUMNS, n)


# ------------------------------------------------------------- bucket layer


def current_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest write per object key."""
    return bucket_state(Lake(spark, tables_dir).log)


def raw_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-contract and strict-JSON verdict for every bucket object."""
    return Lake(spark, tables_dir).current(bucket.raw_audit).drop("landing_id")


def hot_keys(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Stations with the most writes and their share of all writes."""
    return bucket.hot_keys(Lake(spark, tables_dir).log, k)


def object_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects, bytes and writes per prefix and suffix."""
    return bucket.object_inventory(Lake(spark, tables_dir).state)


def landing_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes, keys, bytes and rewrites per landing day."""
    return bucket.landing_volume_daily(Lake(spark, tables_dir).log)


def late_landings(spark: SparkSession, tables_dir: str, hours: float = 24) -> DataFrame:
    """Writes that landed long after their fetch."""
    return bucket.late_landings(Lake(spark, tables_dir).log, hours)


def older_write_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys where replace-on-write lost a newer fetch."""
    return bucket.older_write_wins(Lake(spark, tables_dir).log)


def fetch_order_inversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delayed uploads and the hours each would wrongly revert."""
    return bucket.fetch_order_inversions(Lake(spark, tables_dir).log)


def superseded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RAW documents that can be archived without changing the fact."""
    lake = Lake(spark, tables_dir)
    return bucket.superseded_documents(lake.rows_lineage, lake.state)


# ----------------------------------------------------- runs and requests


def request_plan(
    spark: SparkSession, tables_dir: str, base: str = runs.DEFAULT_BASE_URL
) -> DataFrame:
    """One archive request URL per station and run period."""
    lake = Lake(spark, tables_dir)
    return runs.request_plan(lake.locations, lake.runs, base)


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every request of the queued runs."""
    lake = Lake(spark, tables_dir)
    return runs.fetch_outcomes(lake.locations, lake.runs, lake.responses)


def source_latency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and requested day: replies, errors, timeouts, latency."""
    return runs.source_latency_profile(Lake(spark, tables_dir).responses)


def pending_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run periods whose latest run has not succeeded."""
    return runs.pending_runs(Lake(spark, tables_dir).runs)


def raw_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected RAW documents that have not landed."""
    lake = Lake(spark, tables_dir)
    return runs.raw_coverage(lake.locations, lake.runs, lake.state)


def run_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per successful run: stations expected, landed and missing."""
    lake = Lake(spark, tables_dir)
    return runs.run_completeness(lake.locations, lake.runs, lake.state)


def run_landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and station: hours from queueing to the first landing."""
    lake = Lake(spark, tables_dir)
    return runs.run_landing_lag(lake.locations, lake.runs, lake.log)


def refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date ranges to request again per station, so that the fact has every expected hour."""
    lake = Lake(spark, tables_dir)
    return refetch.refetch_plan(lake.locations, lake.runs, lake.valid_fact)


# ---------------------------------------------------------- notifications


def duplicate_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once."""
    return notifications.duplicate_notifications(Lake(spark, tables_dir).events)


def late_notifications(spark: SparkSession, tables_dir: str, minutes: float = 60) -> DataFrame:
    """Records sent long after the write they announce."""
    return notifications.late_notifications(Lake(spark, tables_dir).events, minutes)


def orphan_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records for keys never written to the bucket."""
    lake = Lake(spark, tables_dir)
    return notifications.orphan_notifications(lake.events, lake.log)


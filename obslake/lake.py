"""The standard frames of the weather lake, derived lazily from its tables.

``Lake(spark, tables_dir)`` exposes each layer as a DataFrame built on the one
below it, so a report that needs several layers shares one lineage:

``log``        every write to the landing bucket (``raw_landings``)
``state``      current objects: the winning write per key, writes, size
``current(f)`` ``f`` applied to the winning write of every key only (see
               :func:`obslake.sources.landing.current_results`);
               ``current_raw(f)`` the same for RAW keys only
``bodies``     current objects with their bodies
``rows_lineage`` typed observations of the current RAW objects, with the
               write they came from
``rows``       typed observations (13 columns), before deduplication
``fact``       FACT: the newest row per station hour, with year/month/day
``valid_fact`` the same from valid rows only, as a rebuild with quarantine publishes it
``dimension``  distinct location tuples of FACT
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from obslake.operators.quality import invalid_condition
from obslake.operators.series import (
    OBSERVATION_COLUMNS,
    latest_per_key,
    observations_with_lineage,
)
from obslake.operators.summaries import location_dimension
from obslake.session import ensure_utc
from obslake.sources import tables
from obslake.sources.landing import (
    bucket_state,
    current_results,
    only_raw,
)


class Lake:
    def __init__(self, spark: SparkSession, tables_dir: str):
        ensure_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.tables_dir, name)

    @cached_property
    def log(self) -> DataFrame:
        return self.table("raw_landings")

    @cached_property
    def state(self) -> DataFrame:
        return bucket_state(self.log)

    def current(self, per_write) -> DataFrame:
        """``per_write`` applied to the current object of every key."""
        return current_results(self.log, per_write)

    def current_raw(self, per_write) -> DataFrame:
        """``per_write`` applied to the current RAW objects only."""
        return self.current(lambda writes: per_write(only_raw(writes)))

    @cached_property
    def bodies(self) -> DataFrame:
        return self.current(lambda writes: writes)

    @cached_property
    def rows_lineage(self) -> DataFrame:
        return self.current_raw(observations_with_lineage)

    @cached_property
    def rows(self) -> DataFrame:
        return self.rows_lineage.select(*OBSERVATION_COLUMNS)

    @cached_property
    def fact(self) -> DataFrame:
        return latest_per_key(self.rows_lineage)

    @cached_property
    def valid_fact(self) -> DataFrame:
        return latest_per_key(self.rows_lineage.filter(~invalid_condition()))

    @cached_property
    def dimension(self) -> DataFrame:
        return location_dimension(self.fact)

    @cached_property
    def locations(self) -> DataFrame:
        return self.table("locations")

    @cached_property
    def runs(self) -> DataFrame:
        return self.table("load_runs")

    @cached_property
    def events(self) -> DataFrame:
        return self.table("object_events")

    @cached_property
    def responses(self) -> DataFrame:
        return self.table("source_responses")

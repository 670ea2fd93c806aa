"""Reports over the published lake agree with the same reports derived from
the landing log, and read only the partitions they filter on."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from obslake import published, reports
from obslake.lake import Lake
from obslake.plans import maintenance
from obslake.plans.publish import dimension_path, fact_path, write_dimension, write_fact
from obslake.session import scratch_dir


@pytest.fixture(scope="module")
def lake_root(spark, small_dir):
    lake = Lake(spark, small_dir)
    root = scratch_dir(spark, "published-test")
    # The test tables hold invalid rows, so the fact is published ungated here.
    write_fact(lake.fact, fact_path(root))
    write_dimension(lake.dimension, dimension_path(root))
    return root


def _same(a, b):
    def norm(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(norm, a.collect()), key=str) == sorted(map(norm, b.collect()), key=str)


def test_folder_and_catalog_reports_match_the_log_derived_ones(spark, small_dir, lake_root):
    maintenance.register_tables(spark, lake_root, "test_published_lake")
    for lake in (published.PublishedLake(spark, curated_path=lake_root),
                 published.PublishedLake(spark, database="test_published_lake")):
        _same(published.summary_all(lake), reports.summary_all(spark, small_dir))
        _same(published.summary_day(lake, 2024, 1, 15), reports.summary_day(spark, small_dir))
        _same(published.city_month_summary(lake, 2024, 1),
              reports.city_month_summary(spark, small_dir))
        assert published.duplicate_keys(lake).count() == 0
        _same(published.partition_row_count(lake, 2024, 1, 15),
              reports.partition_row_count(spark, small_dir))


def test_one_day_reads_one_directory(spark, lake_root):
    lake = published.PublishedLake(spark, curated_path=lake_root)
    y, m, d = (lake.fact.filter(F.col("year").isNotNull()).select("year", "month", "day")
               .orderBy("year", "month", "day").first())
    files = lake.fact.filter((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d))
    names = files.select(F.input_file_name()).distinct().collect()
    assert names and all(f"year={y}/month={m}/day={d}/" in f[0] for f in names)


def test_exactly_one_source_is_required(spark):
    with pytest.raises(ValueError):
        published.PublishedLake(spark)

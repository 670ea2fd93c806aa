"""Physical plans have the shape the lake relies on at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import lakedata as L
from obslake import reports
from obslake.plans import publish, rebuild


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_latest_per_key_limits_each_key_before_the_shuffle(spark, small_dir):
    plan = _plan(reports.latest_per_key(spark, small_dir))
    partial = plan.find("WindowGroupLimit")
    assert partial >= 0 and "Partial" in plan and "Final" in plan
    # The partial limit sits below (after, in the tree text) the key exchange.
    assert plan.find("Exchange hashpartitioning(location_id") < plan.rfind("Partial")


def test_winners_are_chosen_without_reading_bodies(spark, small_dir):
    text = _formatted(reports.latest_per_key(spark, small_dir))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert any("body" not in s for s in schemas), schemas
    assert any("body" in s for s in schemas)


def test_bodies_are_parsed_before_any_shuffle(spark, small_dir):
    plan = _plan(reports.typed_observations(spark, small_dir))
    # Tree text lists parents first: the Python evaluation is below the join with the winners.
    assert plan.find("LeftSemi") < plan.find("ArrowEvalPython")
    assert "Exchange" not in plan[plan.find("ArrowEvalPython"):plan.find("FileScan")]


def test_raw_prefix_filter_reaches_the_scan(spark, small_dir):
    text = _formatted(reports.typed_observations(spark, small_dir))
    assert "StringStartsWith(object_key,raw/)" in text


def test_day_filter_prunes_published_partitions(spark, scratch):
    docs = [(L.key(f"s{d}", f"2025-01-0{d}", f"2025-01-0{d}"),
             L.document(location_id=f"s{d}", hours=L.day_hours(f"2025-01-0{d}")))
            for d in range(1, 6)]
    fact, _, _ = rebuild.curate(rebuild.raw_objects_from_log(L.log(spark, docs)))
    path = publish.fact_path(scratch)
    publish.write_fact(fact, path)
    day = spark.read.parquet(path).filter((F.col("year") == 2025) & (F.col("month") == 1)
                                          & (F.col("day") == 3))
    text = _formatted(day.select("temperature_c"))
    assert "PartitionFilters: [isnotnull(year" in text
    assert "ReadSchema: struct<temperature_c:double>" in text
    files = day.select(F.input_file_name()).distinct().collect()
    assert len(files) == 1 and "day=3" in files[0][0]


@pytest.mark.parametrize("name", ["master_lookup"])
def test_small_lookup_is_broadcast(spark, small_dir, name):
    plan = _plan(getattr(reports, name)(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan

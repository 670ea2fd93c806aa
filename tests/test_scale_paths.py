"""Parsing every write and keeping the winners' rows gives what parsing only
the current objects gives."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from obslake.lake import Lake
from obslake.operators import bucket, documents
from obslake.operators.series import observations_with_lineage
from obslake.sources.landing import only_raw


def _rows(df):
    return sorted(tuple((v is None, str(v)) for v in r) for r in df.collect())


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def lake(request, spark):
    return Lake(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture(scope="module")
def current(lake):
    newest = Window.partitionBy("object_key").orderBy(F.desc("landed_at"), F.desc("landing_id"))
    return lake.log.withColumn("n", F.row_number().over(newest)).filter("n = 1").drop("n")


@pytest.mark.parametrize("per_write", [
    observations_with_lineage, documents.schema_contract, documents.document_completeness,
    lambda w: documents.affected_days(w, "2024-12-01T00:00:00Z"),
])
def test_raw_steps_agree(lake, current, per_write):
    got, wanted = lake.current_raw(per_write), per_write(only_raw(current))
    assert _rows(got.select(*wanted.columns)) == _rows(wanted)


def test_audit_agrees(lake, current):
    wanted = bucket.raw_audit(current)
    assert _rows(lake.current(bucket.raw_audit).select(*wanted.columns)) == _rows(wanted)

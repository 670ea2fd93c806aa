"""The unpacking, typing, deduplication and quality counts agree with an
independent brute-force version on the dirty test tables."""

from __future__ import annotations

import math

import pytest

import brute
from obslake import reports


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tzinfo"):
        return brute.utc(v)
    return v


def _key(row, cols):
    return tuple((x is None, "" if x is None else str(_norm(x))) for x in (row[c] for c in cols))


def _multiset(rows, cols):
    return sorted(_key(r, cols) for r in rows)


COLS = (
    "location_id", "city", "state", "latitude", "longitude", "observed_at", "temperature_c",
    "humidity_pct", "precipitation_mm", "weather_code", "wind_speed_kmh", "ingested_at",
    "temperature_band",
)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, spark):
    import os

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    log = brute.load(tables_dir, "raw_landings")
    rows = brute.typed_rows(log)
    return tables_dir, log, rows


def test_typed_observations_match_brute_force(spark, case):
    tables_dir, _, rows = case
    got = [r.asDict() for r in reports.typed_observations(spark, tables_dir).collect()]
    assert _multiset(got, COLS) == _multiset(rows, COLS)


def test_fact_matches_brute_force(spark, case):
    tables_dir, _, rows = case
    cols = COLS + ("year", "month", "day")
    got = [r.asDict() for r in reports.latest_per_key(spark, tables_dir).collect()]
    assert _multiset(got, cols) == _multiset(brute.fact(rows), cols)


def test_quality_metrics_match_brute_force(spark, case):
    tables_dir, _, rows = case
    got = reports.quality_metrics(spark, tables_dir).first().asDict()
    assert got == brute.quality_metrics(rows)


def test_invalid_rows_match_brute_force(spark, case):
    tables_dir, _, rows = case
    got = [r.asDict() for r in reports.invalid_rows(spark, tables_dir).collect()]
    assert _multiset(got, COLS) == _multiset([r for r in rows if brute.invalid(r)], COLS)


def test_current_objects_match_brute_force(spark, case):
    tables_dir, log, _ = case
    want = brute.current_objects(log)
    got = {r.object_key: r for r in reports.current_objects(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for k, r in got.items():
        w = want[k]
        assert (r.landing_id, r.writes, r.size_bytes) == (w["landing_id"], w["writes"],
                                                          w["size_bytes"])
    assert sum(r.writes for r in got.values()) == len(log)


def test_raw_audit_matches_brute_force(spark, case):
    tables_dir, log, _ = case
    objects = brute.current_objects(log)
    got = {r.object_key: (r.accepted, r.reason) for r in reports.raw_audit(spark, tables_dir).collect()}
    for k, obj in objects.items():
        if not (k.startswith("raw/") and k.endswith(".json")):
            want = (False, "key")
        elif not brute.json_ok(obj["body"]):
            want = (False, "json")
        else:
            want = (True, None)
        assert got[k] == want, k


def test_laws_of_deduplication(spark, case):
    tables_dir, _, rows = case
    metrics = reports.quality_metrics(spark, tables_dir).first()
    dups = reports.duplicate_keys(spark, tables_dir).collect()
    assert sum(r.occurrences - 1 for r in dups) == metrics.duplicate_count
    fact_n = reports.latest_per_key(spark, tables_dir).count()
    assert fact_n == metrics.row_count - metrics.duplicate_count

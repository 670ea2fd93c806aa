"""Repair plan, schema drift and neighbour comparison against plain Python versions.

All documents, stations and readings here are made up for the tests."""

from __future__ import annotations

import json
import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

import lakedata as L
from obslake import reports
from obslake.lake import Lake
from obslake.operators.documents import schema_drift
from obslake.operators.neighbours import nearest_stations, neighbour_comparison
from obslake.operators.refetch import refetch_plan

RUNS = "run_id long, start_date date, end_date date, state string"


def _fact(spark, hours):
    rows = [(s, at, 1.0) for s, at in hours]
    return spark.createDataFrame(rows, "location_id string, observed_at timestamp, temperature_c double")


def _day(day, hours=range(24)):
    return [datetime(2025, 1, day, h, tzinfo=timezone.utc) for h in hours]


def test_incomplete_days_join_into_requests(spark):
    stations = spark.createDataFrame([("a", 1.5, 2.0), ("b", 0.0, -3.25)],
                                     "location_id string, latitude double, longitude double")
    runs = spark.createDataFrame([
        (1, date(2025, 1, 1), date(2025, 1, 4), "success"), (2, date(2025, 1, 4), date(2025, 1, 4), "failed"),
        (3, date(2025, 1, 6), date(2025, 1, 6), "success"), (4, date(2025, 1, 5), date(2025, 1, 5), "queued"),
        (5, date(2025, 1, 9), date(2025, 1, 8), "success"), (6, date(2025, 1, 9), None, "success")], RUNS)
    half_past = datetime(2025, 1, 3, 5, 30, tzinfo=timezone.utc)
    hours = [("a", t) for t in _day(2) + _day(3, range(1, 24)) + [half_past] + _day(4)] + [("A", t) for t in _day(1)]
    plan = refetch_plan(stations, runs, _fact(spark, hours)).sort("location_id", "start_date").collect()
    assert [(r.location_id, r.start_date.day, r.end_date.day, r.missing_hours) for r in plan] == [
        ("a", 1, 1, 24), ("a", 3, 3, 1), ("a", 6, 6, 24), ("b", 1, 4, 96), ("b", 6, 6, 24)]
    assert "latitude=0&longitude=-3.25&start_date=2025-01-01&end_date=2025-01-04&" in plan[3].request_url.replace("0.0&", "0&")
    whole = [(s, t) for s in "ab" for d in (1, 2, 3, 4, 6) for t in _day(d)]
    assert refetch_plan(stations, runs, _fact(spark, whole)).isEmpty()


def _walk(value, path="$"):
    if isinstance(value, dict):
        yield path, "object"
        for name, held in value.items():
            yield from _walk(held, f"{path}.{name}")
    elif isinstance(value, list):
        yield path, "array"
        for held in value:
            yield from _walk(held, f"{path}[]")
    else:
        names = {str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}
        yield path, names[type(value)]


def test_paths_and_types_of_odd_bodies(spark):
    log = L.log(spark, [
        ("raw/a", '{"a": 1, "a": [1.0, {"b": null}], "": -0}'), ("raw/b", '{"a": 2e3, "A": NaN}'), ("raw/c", "[] x"),
        ("raw/d", "[[], [true]]"), ("raw/e", ""), ("raw/f", '{"\\ud800": "x", "a": 7}'), ("raw/g", "[" * 100_000)])
    got = {(r.path, r.type): (r.writes, r.first_landed_at.minute, r.last_landed_at.minute)
           for r in schema_drift(log).collect()}
    assert got == {
        ("$", "object"): (3, 0, 5), ("$.a", "integer"): (2, 0, 5), ("$.a", "array"): (1, 0, 0),
        ("$.a[]", "decimal"): (1, 0, 0), ("$.a[]", "object"): (1, 0, 0), ("$.a[].b", "null"): (1, 0, 0),
        ("$.", "integer"): (1, 0, 0), ("$.a", "decimal"): (1, 1, 1), ("$.A", "decimal"): (1, 1, 1),
        ("$", "array"): (1, 3, 3), ("$[]", "array"): (1, 3, 3), ("$[][]", "boolean"): (1, 3, 3),
        ("$.�", "string"): (1, 5, 5)}


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_schema_drift_equals_a_plain_walk(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = defaultdict(int)
    for row in Lake(spark, tables).log.select("object_key", "body").collect():
        last = row.object_key.rsplit("/", 1)[-1]
        if not row.object_key.startswith("raw/") or last[:1] in ("_", "."):
            continue
        try:
            found = set(_walk(json.loads(row.body)))
        except ValueError:
            continue
        for pair in found:
            want[pair] += 1
    got = {(r.path, r.type): r.writes for r in reports.schema_drift(spark, tables).collect()}
    assert got == want


def _distance(a, b):
    (la, oa), (lb, ob) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_stations_equal_all_pairs(spark):
    rng = random.Random(5)
    places = {f"far{i:03}": (rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)}
    places |= {f"town{i:03}": (48 + rng.random() / 50, 179.99 + rng.random() / 100) for i in range(60)}
    places |= {f"same{i:03}": (10.0, 20.0) for i in range(12)} | {"north": (90.0, 0.0), "west": (48.01, -179.999)}
    odd = [("null", None, 1.0), ("nan", float("nan"), 1.0), ("off", 91.0, 1.0)]
    stations = spark.createDataFrame([(n, *p) for n, p in places.items()] + odd,
                                     "location_id string, latitude double, longitude double")
    got = defaultdict(list)
    for r in nearest_stations(stations, 5).sort("location_id", "distance_km", "neighbour_id").collect():
        got[r.location_id].append((r.neighbour_id, pytest.approx(r.distance_km, rel=1e-7, abs=1e-6)))
    for name, place in places.items():
        nearest = sorted((_distance(place, p), n) for n, p in places.items() if n != name)[:5]
        assert [(n, d) for d, n in nearest] == got.pop(name)
    assert not got
    few = nearest_stations(stations.filter("location_id IN ('north', 'west', 'same001')"), 5)
    assert few.count() == 6 and nearest_stations(stations.limit(0)).isEmpty()


def test_months_are_compared_over_common_hours(spark):
    stations = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.0, 1.0)],
                                     "location_id string, latitude double, longitude double")
    start = datetime(2025, 1, 31, 22, tzinfo=timezone.utc)
    readings = [("a", start + timedelta(hours=h), float(h)) for h in range(4)]
    readings += [("b", start + timedelta(hours=h), t) for h, t in ((1, 5.0), (2, float("nan")), (3, 7.0), (9, 1.0))]
    fact = spark.createDataFrame(readings, "location_id string, observed_at timestamp, temperature_c double")
    got = neighbour_comparison(stations, fact).filter(F.col("location_id") == "a").sort("month").collect()
    assert [(r.neighbour_id, r.year, r.month, r.common_hours, r.avg_temperature_c, r.neighbour_avg_temperature_c)
            for r in got] == [("b", 2025, 1, 1, 1.0, 5.0), ("b", 2025, 2, 1, 3.0, 7.0)]
    assert got[0].distance_km == pytest.approx(111.1949, abs=1e-3)

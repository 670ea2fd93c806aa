"""Edge cases of unpacking, typing, quality and deduplication.

Every document here is made up for the test.
"""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

import lakedata as L
from obslake.functions.json_rules import strict_json_ok
from obslake.operators import documents, quality, summaries
from obslake.operators.bucket import raw_audit
from obslake.operators.series import latest_per_key, observations_with_lineage
from obslake.plans import rebuild
from obslake.sources.landing import current_bodies

KEEP = ("landed_at", "landing_id", "pos")


def _rows(spark, writes):
    return observations_with_lineage(current_bodies(L.log(spark, writes)))


def _doc(hours=None, **kw):
    return L.document(hours=hours, **kw)


def test_short_array_pads_with_null_and_fails_the_gate(spark):
    doc = _doc(hours=L.day_hours()[:3], hourly={"wind_speed_10m": [5.0, 5.0]})
    rows = sorted(_rows(spark, [(L.key(), doc)]).collect(), key=lambda r: r.pos)
    assert [r.pos for r in rows] == [0, 1, 2]
    assert [r.wind_speed_kmh is None for r in rows] == [False, False, True]
    metrics = quality.quality_metrics(_rows(spark, [(L.key(), doc)])).first()
    assert metrics.invalid_count == 1
    problems = documents.schema_contract(current_bodies(L.log(spark, [(L.key(), doc)])))
    assert [(r.problem, r.missing) for r in problems.collect()] == [("ragged", [])]


def test_missing_array_yields_nothing_and_is_reported(spark):
    good = _doc(hours=L.day_hours())
    broken = json.loads(_doc(location_id="b", hours=L.day_hours()))
    del broken["hourly"]["precipitation"]
    writes = [(L.key(), good), (L.key("b"), json.dumps(broken))]
    rows = _rows(spark, writes)
    assert rows.filter("location_id = 'b'").count() == 0 and rows.count() == 24
    problems = documents.schema_contract(current_bodies(L.log(spark, writes))).collect()
    assert [(r.problem, r.missing) for r in problems] == [("missing", ["hourly.precipitation"])]


def test_all_arrays_empty_gives_no_rows_and_zero_counts(spark):
    rows = _rows(spark, [(L.key(), _doc(hours=[]))])
    assert rows.count() == 0
    m = quality.quality_metrics(rows).first().asDict()
    assert m == {"row_count": 0, "invalid_count": 0, "duplicate_count": 0}


def test_fractional_humidity_truncates_and_junk_time_is_invalid(spark):
    doc = _doc(hours=[("2025-01-01T00:00", 20.0, 70.9, 0.0, 1, 3.0),
                      ("junk", 20.0, 70, 0.0, 1, 3.0),
                      ("2025-01-01T02:00", "21,5", 70, 0.0, 1, 3.0)])
    rows = sorted(_rows(spark, [(L.key(), doc)]).collect(), key=lambda r: r.pos)
    assert rows[0].humidity_pct == 70
    assert rows[1].observed_at is None
    assert rows[2].temperature_c is None
    bad = quality.invalid_rows(_rows(spark, [(L.key(), doc)])).count()
    assert bad == 2


def test_nan_is_kept_and_passes_every_rule(spark):
    body = _doc(hours=[("2025-01-01T00:00", 20.0, 70, 0.0, 1, 3.0)]).replace(
        '"temperature_2m": [20.0]', '"temperature_2m": [NaN]')
    assert strict_json_ok(body)
    row = _rows(spark, [(L.key(), body)]).first()
    assert math.isnan(row.temperature_c) and row.temperature_band == "hot"
    assert quality.invalid_rows(_rows(spark, [(L.key(), body)])).count() == 0


def test_temperature_bands_at_the_bounds(spark):
    temps = [14.99, 15.0, 24.99, 25.0, None]
    hours = [(f"2025-01-01T0{i}:00", t, 50, 0.0, 1, 1.0) for i, t in enumerate(temps)]
    rows = sorted(_rows(spark, [(L.key(), _doc(hours=hours))]).collect(), key=lambda r: r.pos)
    assert [r.temperature_band for r in rows] == ["cold", "mild", "mild", "hot", "hot"]


def test_range_rules_at_the_bounds(spark):
    cases = [(0, 0, True), (100, 99, True), (-1, 0, False), (101, 0, False), (50, 100, False)]
    hours = [(f"2025-01-01T0{i}:00", 20.0, h, 0.0, c, 1.0) for i, (h, c, _) in enumerate(cases)]
    rows = _rows(spark, [(L.key(), _doc(hours=hours))])
    flagged = rows.select("pos", quality.invalid_condition().alias("bad")).collect()
    assert {r.pos: not r.bad for r in flagged} == {i: ok for i, (_, _, ok) in enumerate(cases)}


def test_one_key_three_times(spark):
    writes = [(f"raw/manual uploads/{i}.json",
               _doc(fetched_at=f"2025-02-0{i + 1}T00:00:00+00:00")) for i in range(3)]
    rows = _rows(spark, writes)
    assert quality.quality_metrics(rows).first().duplicate_count == 2
    dups = quality.duplicate_keys(rows).collect()
    assert [(r.location_id, r.occurrences) for r in dups] == [("north_pier", 3)]
    fact = latest_per_key(rows)
    assert quality.duplicate_keys(fact).count() == 0


def test_equal_fetch_times_pick_the_same_winner_in_any_order(spark):
    a = _doc(hours=[("2025-01-01T00:00", 20.0, 50, 0.0, 1, 1.0)])
    b = _doc(hours=[("2025-01-01T00:00", 30.0, 50, 0.0, 1, 1.0)])
    forward = latest_per_key(_rows(spark, [("raw/a.json", a), ("raw/b.json", b)]))
    rows = _rows(spark, [("raw/a.json", a), ("raw/b.json", b)])
    shuffled = latest_per_key(rows.repartition(5, F.rand(7)))
    assert forward.first().temperature_c == shuffled.first().temperature_c == 30.0


def test_latest_per_key_is_idempotent(spark, odd_dir):
    from obslake.lake import Lake

    rows = Lake(spark, odd_dir).rows_lineage
    once = latest_per_key(rows, keep=KEEP)
    twice = latest_per_key(once, keep=KEEP)

    def norm(df):
        return sorted(tuple(str(v) for v in r) for r in df.collect())

    assert norm(once) == norm(twice)
    assert norm(latest_per_key(rows.repartition(3, F.rand(1)), keep=KEEP)) == norm(once)


def test_station_with_two_coordinates(spark):
    old = _doc(lat=54.25, fetched_at="2025-02-01T00:00:00+00:00",
               hours=[("2025-01-01T00:00", 20.0, 50, 0.0, 1, 1.0)])
    new = _doc(lat=54.5, fetched_at="2025-02-02T00:00:00+00:00",
               hours=[("2025-01-01T01:00", 20.0, 50, 0.0, 1, 1.0)])
    fact = latest_per_key(_rows(spark, [(L.key(), old), (L.key("x"), new)]))
    assert summaries.location_dimension(fact).count() == 2
    latest = summaries.location_dimension_latest(fact).collect()
    assert [(r.location_id, r.latitude) for r in latest] == [("north_pier", 54.5)]
    conflicts = summaries.dimension_conflicts(summaries.location_dimension(fact)).first()
    assert (conflicts.variants, conflicts.cities, conflicts.coordinates) == (2, 1, 2)


@pytest.mark.parametrize("body, ok", [
    ('{"a": 1}', True),
    ('{"a": 1', False),
    ('{"a": 1} trailing', False),
    ('﻿{"a": 1}', False),
    ('', False),
    (' \t\r\n[1, 2] \n', True),
    ('{"a": 1, "a": 2}', True),
    ('{"a": NaN, "b": -Infinity}', True),
    ("{'a': 1}", False),
    ('"text"', True),
    ('01', False),
])
def test_strict_json_rule(body, ok):
    assert strict_json_ok(body) is ok


def test_a_day_without_data(spark):
    docs = [(L.key("a", "2025-01-01", "2025-01-01"), _doc(location_id="a", hours=L.day_hours()))]
    fact, _, _ = rebuild.curate(rebuild.raw_objects_from_log(L.log(spark, docs)))
    empty_day = summaries.summary(fact.filter(summaries.day_filter(2025, 1, 2)), "n").first()
    assert (empty_day.n, empty_day.avg_temperature_c) == (0, None)
    gaps = summaries.partition_coverage(fact, "2025-01-01", "2025-01-03").collect()
    assert [str(r.day) for r in gaps] == ["2025-01-02", "2025-01-03"]

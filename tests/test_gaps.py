"""Estimates of missing hours: which rows they have, and how near they come."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

from obslake.operators import gaps

SCHEMA = "location_id string, observed_at timestamp, temperature_c double"
START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def _hours(station, temperatures):
    return [(station, START + timedelta(hours=h), t) for h, t in temperatures.items()]


def test_every_missing_hour_gets_one_finite_estimate(spark):
    rows = _hours("a", {0: 1.0, 1: math.nan, 2: None, 4: 3.0}) + _hours("single", {7: 2.0}) + _hours(None, {0: 1.0, 5: 2.0})
    rows += _hours("huge", {0: 1.7e308, 2: 1.7e308}) + [("a", START + timedelta(hours=3, minutes=30), 9.0)]
    out = gaps.fill_missing_hours(spark.createDataFrame(rows, SCHEMA)).collect()
    hour = {(r.location_id, int((r.observed_at.astimezone(timezone.utc) - START).total_seconds() // 3600)) for r in out}
    assert hour == {("a", 1), ("a", 2), ("a", 3), ("huge", 1)} and len(out) == 4
    assert all(math.isfinite(r.estimated_temperature_c) for r in out)
    assert gaps.fill_missing_hours(spark.createDataFrame([], SCHEMA)).count() == 0


def test_withheld_days_come_nearer_than_the_mean(spark, small_dir):
    from obslake.reports import Lake

    fact = Lake(spark, small_dir).fact.select(*[c.split()[0] for c in SCHEMA.split(", ")]).checkpoint()
    errors = [gaps.withheld_error(fact, fold).first() for fold in range(4)]
    hours = sum(e.hours for e in errors)
    ours, mean = (math.sqrt(sum(e.hours * e[name] ** 2 for e in errors if e.hours) / hours) for name in ("rmse", "mean_rmse"))
    assert hours > 100 and ours <= mean / 2

"""Index of document days, releases, dated dimension, restated months and catching up.

All stations, readings and replies are made up for the tests."""

from __future__ import annotations

import datetime
import json
import sys
from collections import Counter, defaultdict

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import lakedata as L
from obslake.lake import Lake
from obslake.operators import dated_dimension
from obslake.operators.quality import QualityGateError, invalid_condition
from obslake.operators.series import latest_per_key
from obslake.operators.versions import fact_change_feed
from obslake.plans import catch_up, daily_figures, document_days, fetch, release
from obslake.plans.quarantine import BrokenDocumentsError
from obslake.plans.rebuild import rows_from_log
from obslake.session import hadoop_names
from obslake.sources.landing import bucket_state, is_raw_key

SINCE = "2024-12-01T00:00:00Z"


def test_index_lists_every_document_and_day(spark, odd_dir, scratch):
    lake = Lake(spark, odd_dir)
    early = lake.log.where(F.col("landed_at") <= F.to_timestamp(F.lit(SINCE)))
    first = document_days.update_index(early, scratch)
    second = document_days.update_index(lake.log, scratch)
    assert first > second > 0 and document_days.update_index(lake.log, scratch) == 0
    expected = Counter()
    for r in lake.rows_lineage.where("observed_at is not null").select(
            "object_key", F.to_date("observed_at").alias("day"), invalid_condition().alias("bad")).collect():
        expected[r.object_key, r.day] += 1
        expected[r.object_key, r.day, "valid"] += not r.bad
    dated = {key[0] for key in expected}
    found = document_days.document_days(spark, scratch).collect()
    state = {r.object_key: r for r in bucket_state(lake.log).where(is_raw_key(F.col("object_key"))).collect()}
    assert {r.object_key for r in found} == set(state)
    assert {(r.object_key, r.day) for r in found} == {k for k in expected if len(k) == 2} | {(k, None) for k in set(state) - dated}
    for r in found:
        assert (r.landing_id, r.size_bytes) == (state[r.object_key].landing_id, state[r.object_key].size_bytes)
        assert (r.rows, r.valid_rows) == (expected[r.object_key, r.day], expected[r.object_key, r.day, "valid"])


def test_replaced_document_leaves_the_days_that_only_it_covered(spark, scratch):
    writes = [(L.key(), L.document(hours=L.day_hours("2025-01-01"))), (L.key(), L.document(hours=L.day_hours("2025-01-02"))), (L.key(), "{")]
    seen = []
    for n in range(1, 4):
        document_days.update_index(L.log(spark, writes[:n]), scratch)
        seen += [(str(r.day), r.rows) for r in document_days.document_days(spark, scratch).collect()]
    assert seen == [("2025-01-01", 24), ("2025-01-02", 24), ("None", 0)]


def test_release_switches_whole_and_back(spark, scratch, monkeypatch):
    one = L.log(spark, [(L.key(), L.document(hours=L.day_hours()))])
    two = L.log(spark, [(L.key(), L.document(hours=L.day_hours())), (L.key("pier"), "{"), (L.key("east"), L.document("east"))])
    first = release.publish_release(spark, one, scratch)
    with pytest.raises(BrokenDocumentsError):
        release.publish_release(spark, two, scratch)
    with pytest.raises(QualityGateError):
        release.publish_release(spark, L.log(spark, [(L.key(), L.document(hours=[("2025-01-01T00:00", 1.0, 150, 0.0, 1, 1.0)]))]), scratch)
    assert hadoop_names(spark, f"{scratch}/releases") == [first]
    with monkeypatch.context() as stop:
        stop.setattr(release, "switch_to", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            release.publish_release(spark, two, scratch, allow_bad_data=True)
    assert release.read_release(spark, scratch, "fact_weather_hourly").count() == 24
    second = release.publish_release(spark, two, scratch, allow_bad_data=True)
    counts = {table: release.read_release(spark, scratch, table).count() for table in release.TABLES}
    assert counts == {"fact_weather_hourly": 25, "dim_location": 2, "quarantine": 1}
    assert release.read_release(spark, scratch, "quarantine", first).count() == 0
    release.switch_to(spark, scratch, first)
    assert release.release_history(spark, scratch) == [first, second, first]
    assert release.read_release(spark, scratch, "fact_weather_hourly").count() == 24
    with pytest.raises(ValueError):
        release.switch_to(spark, scratch, "no such release")


def test_dated_join_gives_each_hour_the_attributes_valid_at_it(spark, odd_dir):
    lake = Lake(spark, odd_dir)
    names = ("city", "state", "latitude", "longitude")
    history = defaultdict(dict)
    for r in lake.rows.where("location_id is not null and ingested_at is not null").select("location_id", "ingested_at", *names).distinct().collect():
        order = tuple((v is not None, v != v, v.encode() if isinstance(v, str) else v) for v in r[2:])
        known = history[r.location_id].get(r.ingested_at)
        if known is None or order < known[0]:
            history[r.location_id][r.ingested_at] = order, tuple(r[2:])
    expected = Counter()
    for r in lake.fact.where("location_id is not null and observed_at is not null").select("location_id", "observed_at").collect():
        fetches = history.get(r.location_id, {})
        at = max((t for t in fetches if t <= r.observed_at), default=min(fetches, default=None))
        expected[(*r, *(fetches[at][1] if at else (None,) * 4))] += 1
    joined = dated_dimension.join_dated(lake.fact, dated_dimension.dated_dimension(lake.rows))
    assert Counter(tuple(r) for r in joined.select("location_id", "observed_at", *names).collect()) == expected


def test_station_that_moves_back_has_three_periods(spark):
    rows = spark.createDataFrame([("s", "A", None, 1.0, 2.0, 10), ("s", "B", None, 1.0, 2.0, 20), ("s", "B", None, 1.0, 2.0, 25),
                                  ("s", "A", None, 1.0, 2.0, 30), (None, "A", None, 1.0, 2.0, 5), ("s", "Z", None, 1.0, 2.0, None)],
                                 "location_id string, city string, state string, latitude double, longitude double, at int")
    found = dated_dimension.dated_dimension(rows.withColumn("ingested_at", F.timestamp_seconds("at"))).select(
        F.unix_seconds("valid_from"), F.unix_seconds("valid_to"), "city").collect()
    assert {tuple(r) for r in found} == {(None, 20, "A"), (20, 30, "B"), (30, None, "A")}


def test_restated_months_equal_both_facts(spark, odd_dir, scratch):
    log = Lake(spark, odd_dir).log
    feed = Counter((r.location_id, r.observed_at.year, r.observed_at.month, r.change) for r in fact_change_feed(log, SINCE).collect())
    found = {tuple(r[:3]): r for r in daily_figures.restate(log, scratch, SINCE).collect()}
    assert set(found) == {k[:3] for k in feed}
    for month, r in found.items():
        assert r.hours_after - r.hours_before == feed[*month, "insert"] - feed[*month, "delete"]
    again = {tuple(r[:3]): r for r in daily_figures.restate(log, scratch, SINCE).collect()}
    assert {k: (r.hours_before, r.hours_after) for k, r in again.items()} == {k: (r.hours_before, r.hours_after) for k, r in found.items()}

    def months(writes):
        fact = latest_per_key(rows_from_log(writes).where(~invalid_condition()))
        return {tuple(r[:3]): r[3:] for r in fact.groupBy("location_id", "year", "month").agg(
            F.count("*"), F.avg(F.when(~F.isnan("temperature_c"), F.col("temperature_c"))),
            F.sum(F.when(~F.isnan("precipitation_mm"), F.col("precipitation_mm")))).collect()}

    old, new = months(log.where(F.col("landed_at") <= F.to_timestamp(F.lit(SINCE)))), months(log)
    for month, r in found.items():
        for facts, values in ((old, r[3::2]), (new, r[4::2])):
            assert tuple(values) == pytest.approx(facts.get(month, (0, None, None)))


def test_restated_day_that_lost_all_hours(spark, scratch):
    writes = [(L.key(), L.document(hours=L.day_hours("2025-01-01"))), (L.key(), L.document(hours=L.day_hours("2025-02-01")))]
    found = daily_figures.restate(L.log(spark, writes), scratch, "2025-02-01T00:00:30Z").collect()
    assert {(r.month, r.hours_before, r.hours_after) for r in found} == {(1, 24, 0), (2, 0, 24)}


class CountingSource:
    """A transport that notes each request in a file and answers by station and attempt."""

    def __init__(self, notes):
        self.notes = notes

    def __call__(self, request, timeout):
        with open(f"{self.notes}/{request.location_id}", "a") as file:
            file.write(f"{request.attempt} {timeout}\n")
        if request.location_id == "down":
            raise ConnectionError("no route")
        if request.location_id == "slow" and request.attempt < 3:
            raise TimeoutError
        day = str(request.start_date)
        hours = {name: [h[i] for h in L.day_hours(day)] for i, name in enumerate(L.HOURLY)}
        return fetch.Reply(200, json.dumps({"hourly": hours}), datetime.datetime(2025, 3, 1, tzinfo=datetime.timezone.utc))


def test_catch_up_repeats_no_request_that_has_succeeded(spark, scratch, tmp_path):
    cloudpickle.register_pickle_by_value(L)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    stations = spark.createDataFrame([(s, "Port Alder", "QX", 1.0, 2.0) for s in ("ok", "slow", "down")],
                                     "location_id string, city string, state string, latitude double, longitude double")
    queued = spark.sql("""SELECT 1L run_id, 'queued' state, DATE'2025-01-01' start_date, DATE'2025-01-01' end_date
                          UNION ALL SELECT 2L, 'queued', DATE'2025-01-02', NULL UNION ALL SELECT 3L, 'success', DATE'2025-01-03', DATE'2025-01-03'""")
    log = L.log(spark, [(L.key("ok"), L.document("ok", hours=L.day_hours(temp=1.0)[:3])), (L.key("east"), "{")])
    source = CountingSource(str(tmp_path))
    expected = (datetime.date(2025, 1, 1), datetime.date(2025, 1, 1), 3, 2, 1, "failed", 48)
    for _ in range(2):
        found = catch_up.catch_up(spark, stations, queued, log, source, scratch, "test_catch_up", wait=fetch.no_wait).collect()
        assert [tuple(r) for r in found] == [expected]
    sent = {s: (tmp_path / s).read_text().split("\n")[:-1] for s in ("ok", "slow", "down")}
    assert sent["ok"] == ["1 30.0"] and sent["slow"] == ["1 30.0", "2 30.0", "3 30.0"] and len(sent["down"]) == 6
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/run_states").select("run_id", "state").collect()] == [(1, "failed")]
    assert spark.table("test_catch_up.fact_weather_hourly").count() == 48


def test_waits_grow_between_attempts():
    waits = []
    request = fetch.Request("u", "s", datetime.date(2025, 1, 1), datetime.date(2025, 1, 1), 1)
    bad = fetch.Reply(503, "busy", datetime.datetime(2025, 3, 1))
    assert fetch.fetch_one(request, lambda *_: bad, waits.append) == (3, None, 503) and waits == [1.0, 2.0]

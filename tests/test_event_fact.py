"""The fact that follows the bucket's notifications, against a rebuild from the live documents.

All documents and notifications here are made up for the tests."""

from __future__ import annotations

import lakedata as L
from obslake import table_jobs
from obslake.lake import Lake
from obslake.operators.quality import invalid_condition
from obslake.operators.series import latest_per_key
from obslake.plans.rebuild import rows_from_log
from obslake.streaming.fact import follow_bucket

EVENTS = ("message_id long, sent_at timestamp, records array<struct<eventTime:string,eventName:string,"
          "s3:struct<bucket:struct<name:string>,object:struct<key:string,size:bigint,sequencer:string>>>>")


def _temperatures(fact):
    return {(r.observed_at.day, r.observed_at.hour): r.temperature_c for r in fact.collect()}


def test_removed_documents_withdraw_their_hours(spark, tmp_path):
    def hours(day, *readings):
        return [(f"2025-01-0{day}T{h:02d}:00", t, 50, 0.0, 1, 1.0) for h, t in readings]

    log = L.log(spark, [
        ("raw/old.json", L.document(hours=hours(1, (0, 1.0), (1, 2.0)), fetched_at="2025-02-01T00:00:00Z")),
        ("raw/new.json", L.document(hours=hours(1, (1, 7.0), (2, 8.0)), fetched_at="2025-02-02T00:00:00Z")),
        ("raw/alone.json", L.document(hours=hours(2, (0, 5.0)), fetched_at="2025-02-01T00:00:00Z")),
        ("raw/silent.json", L.document(hours=hours(3, (0, 5.0)), fetched_at="2025-02-01T00:00:00Z"))])
    source, root = str(tmp_path / "in"), str(tmp_path / "lake")
    made, gone = "ObjectCreated:Put", "ObjectRemoved:Delete"
    old, new = {(1, 0): 1.0, (1, 1): 2.0}, {(1, 1): 7.0, (1, 2): 8.0}
    steps = [  # notifications (event, key, sequencer) of one run, and the fact after it
        ([(made, "old", "01"), (made, "new", "02"), (made, "alone", "03"), (made, "lost", "04")],
         old | new | {(2, 0): 5.0}),
        ([(gone, "new", "12"), (gone, "alone", "13")], old),
        ([(made, "new", "11"), (made, "alone", "21")], old | {(2, 0): 5.0})]
    number = 0
    for told, want in steps:
        rows = []
        for event, name, order in told:
            number += 1
            rows.append((number, L.T0, [("2025-02-01T00:00:00.000Z", event, (("b",), (f"raw/{name}.json", 1, order)))]))
        spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(source)
        fact = follow_bucket(spark, source, EVENTS, log, root, f"{root}/checkpoint")
        assert _temperatures(fact) == want


def test_fact_equals_a_rebuild_from_live_documents(spark, odd_dir):
    live = table_jobs.live_objects_stream(spark, odd_dir).select("object_key").distinct()
    log = Lake(spark, odd_dir).log.join(live, "object_key", "left_semi")
    got = table_jobs.event_driven_fact(spark, odd_dir)
    want = latest_per_key(rows_from_log(log).filter(~invalid_condition())).select(*got.columns)
    assert got.count() > 0
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()

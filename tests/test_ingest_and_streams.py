"""Ingest, daily load and streaming jobs on small hand-built inputs.

Stations, replies and notifications here are made up for the tests.
"""

from __future__ import annotations

import glob
import json
import os
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
import lakedata as L
from obslake.functions.json_rules import strict_json_ok
from obslake.plans import daily, ingest
from obslake.plans.document_days import DOCUMENT_DAYS_DIR, covering_documents, document_days
from obslake.session import scratch_dir

LOC_SCHEMA = "location_id string, city string, state string, latitude double, longitude double"
RESP_SCHEMA = ("response_id long, location_id string, start_date date, end_date date, "
               "attempt int, status_code int, body string, received_at timestamp, elapsed_ms int")
DAY = date(2025, 1, 5)
T = datetime(2025, 1, 6, 0, 10, tzinfo=timezone.utc)


def reply(day="2025-01-05", hours=None):
    doc = json.loads(L.document(hours=hours or L.day_hours(day)))
    doc.pop("_ingestion")
    return json.dumps(doc)


@pytest.fixture
def source(spark):
    locations = spark.createDataFrame([
        ("ok", "Ok City", "AA", -5.0, -40.25),
        ("retry", "São Retry", "BB", -19.9167, -43.9345),
        ("down", "Down", "CC", 1.0, 2.0),
        ("never", "Never", "DD", 3.0, 4.0),
    ], LOC_SCHEMA)
    rows = [
        (1, "ok", DAY, DAY, 1, 200, reply(), T, 100),
        (2, "retry", DAY, DAY, 1, None, None, T, 30000),
        (3, "retry", DAY, DAY, 2, 503, "<html>busy</html>", T, 50),
        (4, "retry", DAY, DAY, 3, 200, reply(), T + timedelta(seconds=5), 90),
        (5, "down", DAY, DAY, 1, 429, '{"error": true}', T, 10),
        (6, "down", DAY, DAY, 2, 200, reply()[: len(reply()) // 2], T, 10),
        (7, "down", DAY, DAY, 3, 200, '{"latitude": 1.0}', T, 10),
        (8, "down", DAY, DAY, 4, 200, reply(), T, 10),
    ]
    return locations, spark.createDataFrame(rows, RESP_SCHEMA)


def test_ingest_retries_lands_and_reruns_idempotently(spark, source, tmp_path):
    locations, responses = source
    root = str(tmp_path / "bucket")
    out = {r.location_id: r for r in ingest.ingest_period(
        spark, locations, responses, "2025-01-05", "2025-01-05", root, strict=False).collect()}
    assert (out["ok"].attempts, out["ok"].landed, out["ok"].status_code) == (1, True, 200)
    assert (out["retry"].attempts, out["retry"].landed) == (3, True)
    # Attempt 4 is never consulted; attempt 3 lacked 'hourly'.
    assert (out["down"].attempts, out["down"].landed, out["down"].status_code) == (3, False, 200)
    assert (out["never"].attempts, out["never"].landed, out["never"].status_code) == (3, False, None)
    files = sorted(glob.glob(f"{root}/raw/**/*.json", recursive=True))
    assert [os.path.relpath(f, root) for f in files] == [
        L.key("ok", "2025-01-05", "2025-01-05"), L.key("retry", "2025-01-05", "2025-01-05")]
    doc = json.loads(open(files[1], encoding="utf-8").read())
    assert doc["_ingestion"]["city"] == "São Retry"
    assert doc["_ingestion"]["latitude"] == -19.9167
    assert doc["_ingestion"]["source"] == "wx_archive_hourly"
    assert doc["_ingestion"]["fetched_at"] == "2025-01-06T00:10:05.000000+00:00"
    assert list(doc)[0] == "_ingestion" and "hourly" in doc
    ingest.ingest_period(spark, locations, responses, "2025-01-05", "2025-01-05", root,
                         strict=False)
    assert sorted(glob.glob(f"{root}/raw/**/*.json", recursive=True)) == files
    assert not glob.glob(f"{root}/raw/**/.*", recursive=True)


def test_strict_ingest_fails_after_landing(spark, source, tmp_path):
    locations, responses = source
    root = str(tmp_path / "bucket")
    with pytest.raises(ingest.IngestError) as err:
        ingest.ingest_period(spark, locations, responses, "2025-01-05", "2025-01-05", root)
    assert err.value.failed == 2
    assert len(glob.glob(f"{root}/raw/**/*.json", recursive=True)) == 2


def test_envelope_keeps_every_reply_member(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([('  {"a": 1, "hourly": {"time": []}}',), ("{}",)], "reply string")
    docs = [r.d for r in df.select(ingest.envelope_document(
        F.col("reply"), F.lit("x"), F.lit("X"), F.lit("XX"), F.lit(1.5), F.lit(-2.0),
        F.to_date(F.lit("2025-01-01")), F.to_date(F.lit("2025-01-01")),
        F.lit("2025-01-02T00:00:00+00:00")).alias("d")).collect()]
    assert all(strict_json_ok(d) for d in docs)
    first = json.loads(docs[0])
    assert first["a"] == 1 and first["_ingestion"]["longitude"] == -2.0
    assert list(json.loads(docs[1])) == ["_ingestion"]


def test_load_day_lands_curates_and_reruns_the_same(spark, source):
    locations, responses = source
    other_day = L.document(location_id="ok", city="Ok City", state="AA", lat=-5.0, lon=-40.25,
                           hours=L.day_hours("2025-01-04"))
    log = L.log(spark, [(L.key("ok", "2025-01-04", "2025-01-04"), other_day)])
    root = scratch_dir(spark, "lake")
    first = daily.load_day(spark, locations, responses, log, root, "2025-01-05",
                           "test_daily_lake").first()
    assert (first.requests, first.landed, first.failed) == (4, 2, 2)
    assert (first.fact_rows, first.partition_present) == (48, True)
    dim = spark.read.parquet(f"{root}/dim_location")
    assert dim.count() == 2
    second = daily.load_day(spark, locations, responses, log, root, "2025-01-05",
                            "test_daily_lake").first()
    assert second == first
    assert spark.table("test_daily_lake.fact_weather_hourly").count() == 48


def test_load_day_leaves_no_rows_when_a_rerun_yields_none(spark, source):
    locations, responses = source
    log = L.log(spark, [(L.key("other", "2025-01-04", "2025-01-04"), "{}")])
    root = scratch_dir(spark, "lake")
    first = daily.load_day(spark, locations, responses, log, root, "2025-01-05", "test_emptied_lake").first()
    assert first.fact_rows == 48
    # Made up for the test: replies that hold no hours replace the first ones.
    emptied = responses.withColumn("body", F.when(F.col("status_code") == 200, F.lit('{"hourly": {}}')))
    second = daily.load_day(spark, locations, emptied, log, root, "2025-01-05", "test_emptied_lake").first()
    assert (second.landed > 0, second.fact_rows, second.partition_present) == (True, 0, False)


def _split_parquet(table: pa.Table, folder: str, parts: int) -> None:
    os.makedirs(folder, exist_ok=True)
    step = max(1, (table.num_rows + parts - 1) // parts)
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if chunk.num_rows:
            pq.write_table(chunk, f"{folder}/part-{i:03d}.parquet")


def _decode(raw_key):
    from urllib.parse import unquote_to_bytes

    try:
        return unquote_to_bytes(raw_key.replace("+", " ")).decode("utf-8")
    except UnicodeDecodeError:
        return raw_key


@pytest.mark.parametrize("day", ["2024-01-06", "2024-05-03", "2024-07-12", "2024-12-01"])
def test_day_candidates_keep_every_row_of_the_day(spark, odd_dir, tmp_path, day):
    from pyspark.sql import functions as F

    from obslake.lake import Lake
    from obslake.operators.series import observations_with_lineage
    from obslake.sources.landing import current_results, only_raw

    log = Lake(spark, odd_dir).log
    root = str(tmp_path / "empty-lake")
    os.makedirs(f"{root}/raw")
    on_day = F.to_date("observed_at") == F.to_date(F.lit(day))
    cols = ["landing_id", "pos", "location_id", "observed_at", "temperature_c", "humidity_pct"]

    def rows(df):
        return sorted(tuple(str(v) for v in r) for r in df.filter(on_day).select(*cols).collect())

    writes = daily.writes_after_landing(spark, log, root)
    everything = current_results(writes, lambda w: observations_with_lineage(only_raw(w)))
    assert rows(daily.rows_of_day(writes, root, day)) == rows(everything)
    # A second load finds the index and reads the same rows.
    assert rows(daily.rows_of_day(writes, root, day)) == rows(everything)


def test_daily_load_reads_only_bodies_that_landed_with_the_day(spark, tmp_path):
    days = ["2025-01-02", "2025-01-03", "2025-01-04"]
    pairs = [(L.key("ok", d, d), L.document(location_id="ok", hours=L.day_hours(d))) for d in days]
    log, root = str(tmp_path / "log"), str(tmp_path / "lake")
    L.log(spark, pairs[:2]).write.parquet(log)
    assert daily.rows_of_day(spark.read.parquet(log), root, days[0]).count() == 24
    index = f"{root}/{DOCUMENT_DAYS_DIR}"
    assert sorted((r.landing_id, str(r.day)) for r in document_days(spark, index).collect()) == [(1, days[0]), (2, days[1])]
    L.log(spark, pairs).where("landing_id = 3").write.mode("append").parquet(log)
    rows = daily.rows_of_day(spark.read.parquet(log), root, days[2])
    assert {r.landing_id for r in rows.collect()} == {3}
    added = document_days(spark, index).collect()
    assert sorted((r.landing_id, str(r.day)) for r in added) == list(zip([1, 2, 3], days, strict=True))
    assert [r.landing_id for r in covering_documents(spark, index, days[1]).collect()] == [2]


def test_load_day_with_no_reply_at_all(spark, source):
    locations, responses = source
    log = L.log(spark, [(L.key("ok", "2025-01-04", "2025-01-04"),
                         L.document(location_id="ok", hours=L.day_hours("2025-01-04")))])
    root = scratch_dir(spark, "lake")
    out = daily.load_day(spark, locations, responses.limit(0), log, root, "2025-01-04",
                         "test_daily_empty").first()
    # Nothing lands, yet the day's rows already in the bucket are curated.
    assert (out.requests, out.landed, out.failed, out.fact_rows) == (4, 0, 4, 24)

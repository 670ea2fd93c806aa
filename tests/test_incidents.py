"""Incidents of unreadable documents against a plain walk through each key's writes.

All writes here are made up for the tests."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import groupby

import lakedata as L
from obslake import table_jobs
from obslake.functions.json_rules import strict_json_ok
from obslake.lake import Lake
from obslake.streaming.incidents import watch_documents


def _expected(writes):
    """Incidents of (landing_id, key, landed_at, body) rows."""
    kept = sorted((w for w in writes if w[1].startswith("raw/") and w[1].endswith(".json")),
                  key=lambda w: (w[1], w[2], w[0]))
    found = set()
    for key, of_key in groupby(kept, key=lambda w: w[1]):
        runs = [(good, list(run)) for good, run in groupby(of_key, key=lambda w: strict_json_ok(w[3]))]
        for i, (good, run) in enumerate(runs):
            if not good:
                repaired = runs[i + 1][1][0][2] if i + 1 < len(runs) else None
                found.add((key, run[0][0], run[0][2], len(run), repaired))
    return found


def _tuples(frame):
    rows = [tuple(r) for r in frame.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_incidents_do_not_depend_on_arrival(spark, tmp_path):
    rng = random.Random(3)
    writes = [
        (i, rng.choice(["raw/a.json", "raw/b.json", "raw/c.json", "raw/c.txt", "other/d.json"]),
         (L.T0 + timedelta(hours=rng.randrange(90))).replace(tzinfo=None), rng.choice(["{}", "{", "", "[1]", "[] x"]))
        for i in range(80)]
    writes += [(100, "raw/fine.json", writes[0][2], "{}"), (101, "raw/open.json", writes[0][2], "{")]
    rng.shuffle(writes)
    source, root = str(tmp_path / "in"), str(tmp_path / "state")
    for start in (0, 30, 60):  # stops and restarts, some with several batches
        for part in (writes[start:start + 15], writes[start + 15:start + 30 if start < 60 else None]):
            spark.createDataFrame(part, L.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        found = watch_documents(spark, source, L.LOG_SCHEMA, root, f"{root}/checkpoint", max_files=1)
        assert _tuples(found) == _expected(writes[:start + 30] if start < 60 else writes)


def test_incidents_of_the_tables(spark, odd_dir):
    log = Lake(spark, odd_dir).log.select("landing_id", "object_key", "landed_at", "body").collect()
    assert _tuples(table_jobs.broken_document_incidents(spark, odd_dir)) == _expected(map(tuple, log))

"""Steps that run in Python workers hold one document as text, however many a batch has."""

from __future__ import annotations

import os
import tracemalloc

import pyarrow as pa
import pytest

import lakedata as L
from obslake.functions import json_rules
from obslake.plans import ingest

DOCUMENTS = 200


@pytest.fixture(scope="module")
def documents():
    """Month documents as a backfill lands them, made up for the test."""
    hours = [hour for day in range(1, 31) for hour in L.day_hours(f"2025-01-{day:02d}")]
    return pa.array([L.document(location_id=f"s{i}", hours=hours) for i in range(DOCUMENTS)])


def _peak(run) -> tuple[int, object]:
    tracemalloc.start()
    try:
        result = run()
        return tracemalloc.get_traced_memory()[1], result
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("verdict", ["_inspect_batch", "_value_types_batch"])
def test_bodies_are_judged_one_at_a_time(documents, verdict):
    judge = getattr(json_rules, verdict).func
    peak, found = _peak(lambda: judge(documents))
    assert len(found) == DOCUMENTS and found.null_count == 0
    assert peak < documents.nbytes / 2


def test_documents_are_landed_one_at_a_time(documents, tmp_path):
    keys = pa.array([L.key(f"s{i}") for i in range(DOCUMENTS)])
    batch = pa.RecordBatch.from_arrays([keys, documents], ["object_key", "document"])
    peak, (written,) = _peak(lambda: list(ingest._land_partition(str(tmp_path))([batch])))
    assert written.column("bytes").to_pylist() == [os.path.getsize(tmp_path / k) for k in keys.to_pylist()]
    assert (tmp_path / L.key("s7")).read_text(encoding="utf-8") == documents[7].as_py()
    assert peak < documents.nbytes / 2

"""Fetching from the archive source through a transport that the caller hands in.

A transport is any picklable callable ``transport(request, timeout)`` that returns a
:class:`Reply` or raises an error, ``TimeoutError`` among them.  Requests run on the
executors, one at a time in each task, so the number of tasks limits how many
run at once.  A request gets three attempts with growing waits between them.

Each success is kept at once as a file of its own.  After a stop, or when a lost
executor's task runs again, requests with such a file are answered from it and not
sent again.
"""

from __future__ import annotations

import datetime
import hashlib
import json
import sys
import time
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from obslake.functions.json_rules import is_archive_reply
from obslake.operators.runs import MAX_ATTEMPTS
from obslake.plans.ingest import _file_system

# Ship this module's code with the tasks so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_SECONDS = 30.0
WAITS_SECONDS = (1.0, 2.0)
_SCHEMA = (
    "location_id string, start_date date, end_date date, attempts int, landed boolean, "
    "status_code int, reply string, received_at timestamp"
)


class Request(NamedTuple):
    url: str
    location_id: str
    start_date: datetime.date
    end_date: datetime.date
    attempt: int


class Reply(NamedTuple):
    status: int | None
    body: str | None
    received_at: datetime.datetime


Transport = Callable[[Request, float], Reply]


def fetch_one(request: Request, transport: Transport, wait: Callable[[float], None] = time.sleep) -> tuple[int, Reply | None, int | None]:
    """Send one request until it succeeds, three times at most: attempts, the good reply, last status."""
    status = None
    for attempt in range(1, MAX_ATTEMPTS + 1):
        if attempt > 1:
            wait(WAITS_SECONDS[attempt - 2])
        try:
            reply = transport(request._replace(attempt=attempt), TIMEOUT_SECONDS)
        except Exception:  # whatever a transport raises, this attempt has failed and others go on
            status = None
            continue
        status = reply.status
        if status == 200 and is_archive_reply(reply.body):
            return attempt, reply, status
    return MAX_ATTEMPTS, None, status


class _Kept:
    """Successful replies by request, each a file that appears under its name when it is whole."""

    def __init__(self, folder: str):
        self.fs, self.base = _file_system(folder)

    def path(self, request: Request) -> str:
        name = hashlib.sha256(request.url.encode() + b"\n" + request.location_id.encode()).hexdigest()
        return f"{self.base.rstrip('/')}/{request.start_date}_{request.end_date}/{name}.json"

    def find(self, request: Request) -> tuple[int, Reply, int] | None:
        if not self.fs.get_file_info(self.path(request)).is_file:
            return None
        with self.fs.open_input_stream(self.path(request)) as file:
            kept = json.loads(file.read())
        return kept["attempts"], Reply(200, kept["body"], datetime.datetime.fromisoformat(kept["received_at"])), 200

    def keep(self, request: Request, attempts: int, reply: Reply) -> None:
        path = self.path(request)
        folder, name = path.rsplit("/", 1)
        self.fs.create_dir(folder, recursive=True)
        temporary = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
        with self.fs.open_output_stream(temporary) as file:
            file.write(json.dumps({"attempts": attempts, "body": reply.body, "received_at": reply.received_at.isoformat()}).encode())
        self.fs.move(temporary, path)


def fetch(
    requests: DataFrame, transport: Transport, kept: str, at_once: int = 8, wait: Callable[[float], None] = time.sleep
) -> DataFrame:
    """Send ``requests`` (location_id, start_date, end_date, request_url), ``at_once`` at most at a time.

    Returns one row per request: ``attempts``, ``landed`` (whether one succeeded),
    the last ``status_code``, and the ``reply`` with its time.  ``kept`` is the
    folder of successful replies.  Evaluate the result once, by writing it: each
    evaluation sends the failed requests again."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store = _Kept(kept)
        for batch in batches:
            rows = []
            for url, location_id, start, end in zip(batch["request_url"], batch["location_id"], batch["start_date"], batch["end_date"]):
                request = Request(url, location_id, start, end, 1)
                found = store.find(request)
                if found is None:
                    found = fetch_one(request, transport, wait)
                    if found[1] is not None:
                        store.keep(request, found[0], found[1])
                attempts, reply, status = found
                rows.append((location_id, start, end, attempts, reply is not None, status, reply and reply.body, reply and reply.received_at))
            frame = pd.DataFrame(rows, columns=[part.split()[0] for part in _SCHEMA.split(", ")])
            frame["status_code"] = frame["status_code"].astype("Int32")
            frame["received_at"] = pd.to_datetime(frame["received_at"], utc=True)
            yield frame

    spread = requests.select("location_id", "start_date", "end_date", "request_url").repartition(at_once, "location_id")
    return spread.sortWithinPartitions("start_date", "end_date").mapInPandas(run, _SCHEMA)


@lru_cache(maxsize=1)
def _recorded(path: str, start: datetime.date, end: datetime.date) -> dict[tuple[str, int], Reply]:
    import pyarrow.dataset as ds

    fs, inner = _file_system(path)
    asked = (ds.field("start_date") == start) & (ds.field("end_date") == end)
    columns = ["response_id", "location_id", "attempt", "status_code", "body", "received_at"]
    found = {}
    for row in ds.dataset(inner, filesystem=fs, format="parquet").to_table(columns, filter=asked).sort_by("response_id").to_pylist():
        at = row["received_at"]
        at = at if at.tzinfo else at.replace(tzinfo=datetime.timezone.utc)
        found.setdefault((row["location_id"], row["attempt"]), Reply(row["status_code"], row["body"], at))
    return found


class RecordedReplies:
    """A transport that answers from a Parquet table of the source's recorded replies.

    Columns: ``response_id, location_id, start_date, end_date, attempt, status_code,
    body, received_at``.  It serves to replay an outage or to rehearse a catch-up; it
    holds one period's replies at a time.  An attempt without a reply has timed out."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, request: Request, timeout: float) -> Reply:
        reply = _recorded(self.path, request.start_date, request.end_date).get((request.location_id, request.attempt))
        if reply is None or reply.status is None:
            raise TimeoutError(request.url)
        return reply


def no_wait(seconds: float) -> None:
    """For recorded replies, which need no pause between attempts."""

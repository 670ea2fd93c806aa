"""Fetch one period for every station, wrap each reply in an envelope and
land it at its RAW key.

The archive source's replies are a table (one row per attempt).  A request
tries attempts 1 to 3 in order and stops at the first success: status 200
and a body that is a JSON object with a member ``hourly``.  Each success is
wrapped as one JSON object, ``{"_ingestion": {...}, <every member of the
reply>}``, and written as UTF-8 at
``raw/wx_archive/period=<start>_<end>/location_id=<id>/wx_archive.json``
under the destination root.  A rerun replaces the same objects; it never adds
copies.

Writing happens on the executors (``mapInArrow`` over the documents, with
an Arrow file system for the root), one document at a time, each file first
written under a hidden temporary name and then moved into place, so readers
never see a partial object and a retried task simply rewrites it.

Command line::

    python -m obslake.plans.ingest --tables DIR --start-date S --end-date E \
        (--local-dir PATH | --root URI)
"""

from __future__ import annotations

import argparse
import sys
import uuid

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.values import utc_iso
from obslake.operators.runs import request_outcomes
from obslake.session import ensure_utc
from obslake.sources.landing import raw_key

# Ship this module's code with the writer so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCE_NAME = "wx_archive_hourly"
OUTCOME_COLUMNS = ("location_id", "object_key", "attempts", "landed", "status_code")


class IngestError(RuntimeError):
    """Raised after landing when some stations could not be fetched."""

    def __init__(self, failed: int, examples: list):
        super().__init__(f"{failed} station(s) failed, for example {examples}")
        self.failed = failed
        self.examples = examples


def envelope_document(reply, location_id, city, state, latitude, longitude,
                      start_date, end_date, fetched_at):
    """Column: the landed document, the envelope followed by the reply's members.

    The reply is a JSON object; its opening brace is replaced by the
    envelope member, so every member of the reply is kept byte for byte."""
    env = F.to_json(
        F.struct(
            location_id.alias("location_id"),
            city.alias("city"),
            state.alias("state"),
            latitude.alias("latitude"),
            longitude.alias("longitude"),
            F.lit(SOURCE_NAME).alias("source"),
            F.date_format(start_date, "yyyy-MM-dd").alias("start_date"),
            F.date_format(end_date, "yyyy-MM-dd").alias("end_date"),
            fetched_at.alias("fetched_at"),
        )
    )
    members = F.regexp_replace(reply, r"^[ \t\r\n]*\{", "")
    empty = F.ltrim(F.regexp_replace(members, r"^[ \t\r\n]+", "")).startswith("}")
    return F.concat(
        F.lit('{"_ingestion": '), env, F.when(empty, F.lit("")).otherwise(F.lit(", ")), members
    )


def _file_system(root: str):
    import pyarrow.fs as pafs

    if "://" in root and not root.startswith("file://"):
        return pafs.FileSystem.from_uri(root)
    local = root[len("file://"):] if root.startswith("file://") else root
    return pafs.LocalFileSystem(), local


def _land_partition(root: str):
    def land(batches):
        fs, base = _file_system(root)
        base = base.rstrip("/")
        for batch in batches:
            keys, documents = batch.columns
            sizes = []
            for key, doc in zip(keys.to_pylist(), documents):
                data = doc.as_py().encode("utf-8")
                path = f"{base}/{key}"
                folder, name = path.rsplit("/", 1)
                fs.create_dir(folder, recursive=True)
                temporary = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
                with fs.open_output_stream(temporary) as out:
                    out.write(data)
                fs.move(temporary, path)
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays([keys, pa.array(sizes, pa.int64())], ["object_key", "bytes"])

    return land


def land_documents(documents: DataFrame, root: str) -> int:
    """Write ``object_key, document`` rows as files under ``root``; returns
    the number of objects written."""
    written = documents.select("object_key", "document").mapInArrow(
        _land_partition(root), "object_key string, bytes long"
    )
    return written.count()


def fetch_period(locations: DataFrame, responses: DataFrame, start: str, end: str) -> DataFrame:
    """Outcome per station for the period, with the landed document.

    Columns: ``location_id, object_key, attempts, landed, status_code,
    document`` (NULL unless landed)."""
    requests = locations.select(
        "location_id",
        F.to_date(F.lit(start)).alias("start_date"),
        F.to_date(F.lit(end)).alias("end_date"),
    )
    # Only this period's replies are judged and read.
    responses = responses.where(
        (F.col("start_date") == F.to_date(F.lit(start))) & (F.col("end_date") == F.to_date(F.lit(end)))
    )
    outcomes = request_outcomes(requests, responses)
    replies = responses.select(
        F.col("response_id").alias("success_response_id"),
        F.col("body").alias("reply"),
        F.col("received_at"),
    )
    return with_documents(outcomes.join(replies, "success_response_id", "left"), locations)


def with_documents(replies: DataFrame, locations: DataFrame) -> DataFrame:
    """Replies (the request, ``attempts, landed, status_code, reply, received_at``)
    with the key and the document to land, NULL unless ``landed``."""
    master = locations.select(
        "location_id",
        F.col("city").alias("m_city"),
        F.col("state").alias("m_state"),
        F.col("latitude").alias("m_latitude"),
        F.col("longitude").alias("m_longitude"),
    )
    joined = replies.join(master, "location_id")
    document = envelope_document(
        F.col("reply"), F.col("location_id"), F.col("m_city"), F.col("m_state"),
        F.col("m_latitude"), F.col("m_longitude"), F.col("start_date"), F.col("end_date"),
        utc_iso(F.col("received_at")),
    )
    return joined.select(
        "location_id",
        "start_date",
        "end_date",
        raw_key(F.col("location_id"), F.col("start_date"), F.col("end_date")).alias("object_key"),
        "attempts",
        "landed",
        "status_code",
        F.when(F.col("landed"), document).alias("document"),
    )


def ingest_period(spark: SparkSession, locations: DataFrame, responses: DataFrame,
                  start: str, end: str, root: str, strict: bool = True) -> DataFrame:
    """Land every successful reply for the period under ``root``.

    Returns one outcome row per station.  With ``strict`` (the job's
    behaviour) an :class:`IngestError` is raised after every success has
    landed when any station failed."""
    ensure_utc(spark)
    from obslake.session import shared_dir

    shared_dir(spark)
    fetched = fetch_period(locations, responses, start, end).checkpoint(eager=True)
    land_documents(fetched.filter(F.col("landed")), root)
    outcomes = fetched.select(*OUTCOME_COLUMNS)
    if strict:
        failures = outcomes.filter(~F.col("landed"))
        failed = failures.count()
        if failed:
            raise IngestError(failed, [r.location_id for r in failures.take(20)])
    return outcomes


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Fetch and land one period for every station.")
    parser.add_argument("--tables", required=True, help="folder with locations and source_responses")
    parser.add_argument("--start-date", required=True)
    parser.add_argument("--end-date", required=True)
    dest = parser.add_mutually_exclusive_group(required=True)
    dest.add_argument("--local-dir")
    dest.add_argument("--root")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("obslake-ingest").getOrCreate()
    from obslake.sources import tables

    outcomes = ingest_period(
        spark,
        tables.locations(spark, args.tables),
        tables.source_responses(spark, args.tables),
        args.start_date,
        args.end_date,
        args.local_dir or args.root,
    )
    outcomes.show(truncate=False)


if __name__ == "__main__":
    main()

"""Releases: fact, dimension, quarantine and quality report, published as one.

Every release is written whole into a folder of its own.  Readers follow the switch
log, a folder of empty files named ``<number>=<release>``; the last one names the
current release.  Creating such a file is a single step of the file system, so all tables
switch at once, and a stop before it leaves the old release current and untouched.
Going back is one more entry.

    <root>/releases/<release>/{fact_weather_hourly,dim_location,quarantine,quality}
    <root>/switches/0000000002=<release>

Command line::

    python -m obslake.plans.release --root ROOT (--raw-path LOG [--allow-bad-data] | --back-to RELEASE)
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from obslake.plans.maintenance import DIMENSION_DDL, FACT_DDL
from obslake.plans.publish import DIMENSION_DIR, FACT_DIR
from obslake.plans.quarantine import rebuild_with_quarantine
from obslake.session import ensure_utc, hadoop_exists, hadoop_mark, hadoop_names

QUARANTINE_DIR = "quarantine"
QUALITY_DIR = "quality"
TABLES = {
    FACT_DIR: FACT_DDL,
    DIMENSION_DIR: DIMENSION_DDL,
    QUARANTINE_DIR: "object_key string, position int, reasons array<string>",
}


def release_path(root: str, release: str) -> str:
    return f"{root.rstrip('/')}/releases/{release}"


def _switches(root: str) -> str:
    return f"{root.rstrip('/')}/switches"


def release_history(spark: SparkSession, root: str) -> list[str]:
    """Releases in the order in which they became current; the last one is."""
    entries = [name for name in hadoop_names(spark, _switches(root)) if "=" in name and not name.startswith(".")]
    return [name.partition("=")[2] for name in entries]


def switch_to(spark: SparkSession, root: str, release: str) -> None:
    """Make a complete release current, for all of its tables at once."""
    if not hadoop_exists(spark, f"{release_path(root, release)}/{QUALITY_DIR}/_SUCCESS"):
        raise ValueError(f"release {release!r} is missing or incomplete")
    number = len(release_history(spark, root)) + 1
    hadoop_mark(spark, f"{_switches(root)}/{number:010d}={release}")


def publish_release(spark: SparkSession, log: DataFrame, root: str, allow_bad_data: bool = False) -> str:
    """Publish the landing log as a new release and switch to it; returns its name.

    A broken document or an invalid row stops the run before anything is written,
    unless ``allow_bad_data`` sets them aside in the quarantine."""
    ensure_utc(spark)
    release = uuid.uuid4().hex
    path = release_path(root, release)
    rebuild_with_quarantine(spark, log, path, f"{path}/{QUARANTINE_DIR}", f"{path}/{QUALITY_DIR}",
                            strict=not allow_bad_data, gated=not allow_bad_data)
    switch_to(spark, root, release)
    return release


def read_release(spark: SparkSession, root: str, table: str, release: str | None = None) -> DataFrame:
    """A table of a release, by default the current one.

    Read all tables of a report with one ``release`` name, so that a switch in between
    cannot mix two releases."""
    if release is None:
        history = release_history(spark, root)
        if not history:
            raise ValueError(f"nothing has been released under {root}")
        release = history[-1]
    return spark.read.schema(TABLES[table]).parquet(f"{release_path(root, release)}/{table}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("--root", required=True)
    parser.add_argument("--raw-path", help="Parquet landing log to publish")
    parser.add_argument("--allow-bad-data", action="store_true")
    parser.add_argument("--back-to", help="name of an earlier release to make current")
    args = parser.parse_args(argv)
    if bool(args.raw_path) == bool(args.back_to):
        parser.error("give either --raw-path or --back-to")
    spark = SparkSession.builder.appName("obslake-release").getOrCreate()
    if args.back_to:
        switch_to(spark, args.root, args.back_to)
    else:
        publish_release(spark, spark.read.parquet(args.raw_path), args.root, args.allow_bad_data)
    print("\n".join(release_history(spark, args.root)))


if __name__ == "__main__":
    main()

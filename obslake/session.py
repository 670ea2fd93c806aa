"""Session settings the lake relies on, and where jobs may write scratch data.

Every time in the lake is UTC: observation hours arrive without an offset and
are defined as UTC, and day partitions are UTC days.  The session time zone is
therefore pinned to UTC before any query is planned.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir``, else the context's
    checkpoint directory).  When neither is set, a cluster raises an error; in
    local runs and tests a private folder is made and registered as the context's
    checkpoint directory, so that ``DataFrame.checkpoint()`` and scratch
    tables agree."""
    jsc = spark.sparkContext._jsc.sc()
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured and jsc.getCheckpointDir().isDefined():
        configured = jsc.getCheckpointDir().get()
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="obslake-checkpoint-")
    if jsc.getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-before-used folder under the shared checkpoint folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def hadoop_exists(spark: SparkSession, uri: str) -> bool:
    """Whether a path exists, through the Hadoop file system of its URI."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def hadoop_remove(spark: SparkSession, uri: str) -> None:
    """Remove a folder that the caller has made itself in this run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def hadoop_names(spark: SparkSession, uri: str) -> list[str]:
    """Names of the entries of a folder, sorted; none if there is no such folder."""
    if not hadoop_exists(spark, uri):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(entry.getPath().getName() for entry in fs.listStatus(path))


def hadoop_mark(spark: SparkSession, uri: str) -> None:
    """Create an empty file; fails if it exists."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False).close()

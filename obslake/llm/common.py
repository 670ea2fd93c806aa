"""Helpers shared by the corpus operators: written intermediate tables, shared files, words."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from obslake.session import scratch_dir


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage, so a lost executor costs a reread and not a rerun."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: bytes) -> list[bytes]:
    """Lower-case A-Z and split at space and the controls 0x09 to 0x0D."""
    return text.lower().split()


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every (start, length), one range after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder URI (or absolute path) and the path inside it."""
    store, path = fs.FileSystem.from_uri(uri)
    return store, path.rstrip("/")


class NewFile:
    """A file in the shared folder that is complete once it has its final name.

    Every attempt of a task writes under a name of its own, and callers list
    only the names that successful tasks return, so repeated and speculative
    attempts do no harm."""

    def __init__(self, folder: str, suffix: str):
        self.store, inner = open_store(folder)
        self.store.create_dir(inner, recursive=True)
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self.path = posixpath.join(inner, self.name)
        self.stream = self.store.open_output_stream(self.path)


def read_exactly(file, start: int, size: int) -> bytes:
    """``size`` bytes of an open random-access file from ``start``."""
    data = file.read_at(size, start)
    if len(data) != size:
        raise EOFError(f"{size} bytes wanted at {start}, {len(data)} found")
    return data


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def empty_like(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def nonempty(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b for b in batches if b.num_rows)

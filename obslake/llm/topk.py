"""Exact top-k inner products over an impact-ordered index, one score level at a time.

The index holds blocks of integer vectors.  In every dimension a block lists its
vectors by falling value, so the postings that add most to a query's score lie
at one end of the list.  A query takes posting segments by falling impact over
all dimensions and keeps, for each vector, what it has gathered.  What the rest
can still add is bounded by the largest impacts not yet taken; once only few
vectors can reach the k-th best sure score, these are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obslake.llm.common import column, materialise, nonempty

SCALE = 1024
BLOCK = 16_384
QUERY_BLOCK = 16_384
_NARROW = 1 << 24
_LIMIT = 1 << 62
_STEPS = (0.5, 0.3, 0.18, 0.1, 0.05, 0.0)
_INDEX = "ids binary, matrix binary, postings binary, dims int"
_HITS = "query_id long, vec_id long, score long"


def _integers(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows floor(scale * x) as a matrix, and which input rows they are.

    Vectors that are null or hold null or non-finite components take no part, nor
    do those with a component that no 64-bit integer holds.  Shorter vectors count
    as zero in the dimensions they lack."""
    rows = [None if v is None or None in v else np.array(v, np.float64) for v in vectors.to_pylist()]
    ok = [i for i, v in enumerate(rows) if v is not None and np.isfinite(v).all()
          and np.abs(v).max(initial=0) < _LIMIT / scale]
    out = np.zeros((len(ok), max((len(rows[i]) for i in ok), default=0)), np.int64)
    for at, i in enumerate(ok):
        out[at, :len(rows[i])] = np.floor(scale * rows[i])
    return out, np.array(ok, np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """Vectors to index blocks: ids, values, and each dimension's vectors by falling value."""
    for batch in nonempty(batches):
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            every, rows = _integers(column(part, "vector"), scale)
            all_ids = column(part, "id").to_numpy(zero_copy_only=False)[rows].astype(np.int64)
            narrow = np.abs(every).max(axis=1, initial=0) < _NARROW
            for own in (narrow, ~narrow):  # large numbers have blocks of their own
                if not own.any():
                    continue
                matrix, ids = every[own], all_ids[own]
                order = np.argsort(-matrix, axis=0, kind="stable").T.astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.tobytes()], pa.binary()), pa.array([matrix.tobytes()], pa.binary()),
                     pa.array([np.ascontiguousarray(order).tobytes()], pa.binary()),
                     pa.array([matrix.shape[1]], pa.int32())], names=["ids", "matrix", "postings", "dims"])


def _search(query: np.ndarray, skip: np.ndarray, matrix: np.ndarray, order: np.ndarray, ordered: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and exact scores of all vectors that can be among the k best of this block.

    ``order`` and ``ordered`` hold, by dimension, positions and values by falling value."""
    n = len(matrix)
    up = query >= 0
    floor = np.where(up, ordered[:, -1], ordered[:, 0]) * query
    reach = np.where(up, ordered[:, 0], ordered[:, -1]) * query - floor
    gathered = np.full(n, floor.sum())
    gathered[skip] = np.iinfo(np.int64).min // 2
    taken = np.zeros(len(query), np.int64)
    possible = np.arange(n)
    for step in _STEPS:
        level = int(reach.max(initial=0) * step)
        for d in np.flatnonzero((reach > level) & (query != 0)):
            # Impacts above the level are one segment at the high or the low end of the list.
            limit = level + floor[d]
            values = ordered[d]
            if up[d]:
                upto = int(np.searchsorted(-values, -(limit // query[d]), side="left"))
                part = slice(taken[d], upto)
            else:
                upto = n - int(np.searchsorted(-values, -(-(limit // -query[d])), side="right"))
                part = slice(n - upto, n - taken[d])
            if upto > taken[d]:
                gathered[order[d, part]] += values[part] * query[d] - floor[d]
                taken[d] = upto
        rest = int(np.minimum(reach, level).sum())
        if n > k:
            sure = np.partition(gathered, n - k)[n - k]
            possible = np.flatnonzero(gathered + rest >= sure)
        if len(possible) <= max(4 * k, n // 50):
            break
    possible = possible[~np.isin(possible, skip)]
    return possible, matrix[possible] @ query


def _wide_search(query: np.ndarray, skip: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All vectors but ``skip`` with their exact scores, for numbers whose products may exceed 64 bits.

    A score beyond what a 64-bit integer holds becomes the largest or smallest one."""
    possible = np.setdiff1d(np.arange(len(matrix)), skip)
    limits = np.iinfo(np.int64)
    scores = matrix[possible].astype(object) @ query.astype(object) if matrix.shape[1] else np.zeros(len(possible), np.int64)
    return possible, np.array([min(max(int(s), limits.min + 1), limits.max) for s in scores], np.int64)


def _hits(batches: Iterator[pa.RecordBatch], query_ids: np.ndarray, queries: np.ndarray,
          k: int) -> Iterator[pa.RecordBatch]:
    for batch in nonempty(batches):
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], np.int64)
            matrix = np.frombuffer(row["matrix"], np.int64).reshape(len(ids), row["dims"])
            order = np.frombuffer(row["postings"], np.int32).reshape(row["dims"], len(ids))
            ordered = np.take_along_axis(matrix.T, order, axis=1)
            shared = min(queries.shape[1], row["dims"])
            largest = int(np.abs(matrix).max(initial=0)) * max(shared, 1)
            out = []
            for query_id, query in zip(query_ids, queries, strict=True):
                own = np.flatnonzero(ids == query_id)
                if largest * int(np.abs(query).max(initial=0)) < 1 << 60:
                    at, scores = _search(query[:shared], own, matrix[:, :shared], order[:shared], ordered[:shared], k)
                else:
                    at, scores = _wide_search(query[:shared], own, matrix[:, :shared])
                best = np.lexsort((ids[at], -scores))[:k]
                out.append((np.full(len(best), query_id), ids[at][best], scores[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)],
                                             names=["query_id", "vec_id", "score"])


def build_index(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vectors`` (id long, vector array) to written index blocks of bounded size; every row is indexed."""
    rows = vectors.select(F.col("id").cast("long"), "vector").where("id is not null")
    return materialise(rows.mapInArrow(lambda b: _blocks(b, scale), _INDEX), "impact-index")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = SCALE) -> DataFrame:
    """The k best partners of each query: (query_id, rank from 1, vec_id, score).

    Both inputs are (id, vector); a query's own id is no partner.  Scores are
    inner products of floor(scale * x); ties go to the smaller id.  Queries pass
    over the index in blocks of bounded size.  Rows without an id, and vectors
    that are null or not finite throughout, take no part; an empty vector scores 0."""
    index = build_index(vectors, scale)
    wanted = build_index(queries, scale)
    found = None
    ids, rows = [], []

    def search(ids: list[np.ndarray], rows: list[np.ndarray]) -> DataFrame:
        all_ids, width = np.concatenate(ids), max(r.shape[1] for r in rows)
        matrix = np.concatenate([np.pad(r, ((0, 0), (0, width - r.shape[1]))) for r in rows])
        return materialise(index.mapInArrow(lambda b: _hits(b, all_ids, matrix, k), _HITS), "hits")

    for row in wanted.select("ids", "matrix", "dims").toLocalIterator():
        ids.append(np.frombuffer(row["ids"], np.int64))
        rows.append(np.frombuffer(row["matrix"], np.int64).reshape(len(ids[-1]), row["dims"]))
        if sum(map(len, ids)) >= QUERY_BLOCK:
            part = search(ids, rows)
            found, ids, rows = (part if found is None else found.union(part)), [], []
    if ids:
        part = search(ids, rows)
        found = part if found is None else found.union(part)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], _HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

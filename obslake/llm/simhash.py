"""Near-duplicate detection by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits and is cut into two segments of 32.  If two
fingerprints differ in at most ``d`` bits, then the first segments differ in at
most ``d // 2`` or the second ones in at most ``d - 1 - d // 2``.  Every
fingerprint therefore looks up a small Hamming ball around each of its
segments; fingerprints that meet at a key are compared over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.llm.common import column, materialise, nonempty, words
from obslake.llm.components import connected_components

_SEED = 42
_SLICE = 1 << 16


def fingerprint_of(text: bytes | None, shingle: int = 4) -> int:
    """64-bit SimHash of one text: bit i is set if it is set in over half the shingle hashes.

    Repeated shingles count each time.  A text with fewer words than
    ``shingle`` is one shingle; one without words, or null, gives 0."""
    found = words(text or b"")
    if not found:
        return 0
    joined = b" ".join(found)
    sizes = np.fromiter(map(len, found), np.int64, len(found)) + 1
    ends = np.cumsum(sizes)
    first, last = (ends - sizes), ends - 1
    n = max(1, len(found) - shingle + 1)
    spans = zip(first[:n].tolist(), last[-n:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _SLICE):
        part = hashes[at:at + _SLICE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(texts: Column, shingle: int = 4) -> Column:
    """Column of SimHash fingerprints (long, the 64 bits as they are) of a text column."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = [fingerprint_of(t.as_py(), shingle) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return simhash(texts.cast("binary"))


def _ball(radius: int) -> list[int]:
    return [sum(1 << i for i in bits) for r in range(radius + 1) for bits in combinations(range(32), r)]


def _lookups(fingerprint: Column, max_distance: int) -> Column:
    """Keys under which a fingerprint meets all that are near it in one segment.

    Two values at distance r meet if both look up radius r / 2.  For odd r,
    values with an even number of ones take the larger half and the others
    the smaller one."""

    def keys(tag: int, radius: int) -> Column:
        segment = F.shiftrightunsigned(fingerprint, 32 * tag).bitwiseAND(F.lit(0xFFFFFFFF))
        small, large = (F.array(*(F.lit(m).cast("long") for m in _ball(r)))
                        for r in (radius // 2, (radius + 1) // 2))
        masks = small if radius % 2 == 0 else F.when(F.bit_count(segment) % 2 == 0, large).otherwise(small)
        return F.transform(masks, lambda mask: segment.bitwiseXOR(mask) + F.lit(tag << 32))

    first = max_distance // 2
    second = max_distance - 1 - first
    return F.concat(keys(0, first), keys(1, second)) if second >= 0 else keys(0, first)


def _links_in(run: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Edges that connect what is connected within one run, a spanning forest and no more."""
    links, rest = [], run
    while len(rest) > 1:
        reached, rest = rest[:1], rest[1:]
        while len(reached) and len(rest):
            at, reached = reached[0], reached[1:]
            near = np.bitwise_count(rest ^ at) <= max_distance
            if near.any():
                new, rest = rest[near], rest[~near]
                links.append((np.full(len(new), at), new))
                reached = np.concatenate([reached, new])
    return links


def _compare(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Rows (key, fingerprint) sorted by key to verified links (a, b)."""
    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
        sizes = np.diff(np.append(starts, len(keys)))
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_distance]
        found = [(prints[pairs], prints[pairs + 1])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            found += _links_in(prints[start:start + size], max_distance)
        ends = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(e) for e in ends], names=["a", "b"])

    for batch in nonempty(batches):
        keys = np.concatenate([keys, column(batch, "key").to_numpy()])
        prints = np.concatenate([prints, column(batch, "fp").to_numpy().view(np.uint64)])
        cut = int(np.searchsorted(keys, keys[-1]))
        yield links(keys[:cut], prints[:cut])
        keys, prints = keys[cut:], prints[cut:]
    yield links(keys, prints)


def near_links(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints ``fp`` at ``max_distance`` bits or fewer.

    Within one lookup key the links form a spanning forest, so a dense group
    of near copies gives as many links as members and not all its pairs."""
    looked_up = prints.select(F.explode(_lookups(F.col("fp"), max_distance)).alias("key"), "fp")
    dealt = looked_up.repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(lambda b: _compare(b, max_distance), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` (doc_id, text) to (doc_id, fp, component_id), one row per input row.

    Documents link if their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest doc_id reachable over links.  Null
    and empty texts share fingerprint 0.  A null doc_id is kept and names no
    group unless the whole group has none.  Other columns are not read."""
    rows = materialise(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fp")), "fingerprints")
    least = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(least.select("fp"), max_distance))
    placed = least.join(roots, least["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    placed = materialise(placed, "placed")
    groups = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(groups, "root").select("fp", "component_id")
    return rows.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_first(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest doc_id, with all its columns.

    Rows that repeat a doc_id count as one document.  Rows without a doc_id
    cannot be named by a group and stay."""
    found = near_duplicates(docs.where("doc_id is not null"), shingle, max_distance)
    stay = found.where("doc_id = component_id").select("doc_id")
    return docs.join(stay, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns).union(
        docs.where("doc_id is null"))

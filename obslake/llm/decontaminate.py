"""Benchmark decontamination by greedy string tiling.

Runs of words that a document shares with a benchmark item point to pairs worth
comparing.  Within a pair, the longest match of words not yet marked is marked in
both texts, again and again, so passages count wherever they stand.  A document
is contaminated if enough of an item's words are marked.

Matches are found by Karp-Rabin hashes of word windows and then compared word by
word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.llm.common import ranges

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_WORDS = 2_000_000
_TO_SPACE = bytes(32 if chr(i) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else i for i in range(256))
_LEAKS = "array<struct<item_id:long,coverage:double>>"


def plain_words(text: bytes) -> list[bytes]:
    """Words without ASCII punctuation, A-Z in lower case."""
    return text.lower().translate(_TO_SPACE).split()


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]), dtype=np.uint64)


def window_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of every window of ``size`` word ids."""
    if len(ids) < size:
        return np.zeros(0, np.uint64)
    powers = _powers(len(ids))
    mixed = ids.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((mixed ^ (mixed >> np.uint64(32))) * powers[:-1], dtype=np.uint64)])
    return (sums[size:] - sums[:-size]) * powers[::-1][:len(ids) - size + 1]


def _aligned_hashes(doc: np.ndarray, item: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Window hashes of two texts on one scale, from one run over both."""
    both = window_hashes(np.concatenate([doc, item]), size)
    return both[:max(0, len(doc) - size + 1)], both[len(doc):]


def _free(marked: np.ndarray, size: int) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(marked)])
    return sums[size:] == sums[:-size]


def tiled(doc: np.ndarray, item: np.ndarray, least: int) -> int:
    """How many words of ``item`` greedy string tiling marks, with matches of ``least`` words or more.

    Ids below 0 match nothing."""
    doc_marked, item_marked = doc < 0, item < 0
    known = int(item_marked.sum())

    def common(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        in_doc, in_item = _aligned_hashes(doc, item, size)
        places = np.flatnonzero(_free(item_marked, size))
        hits = np.flatnonzero(_free(doc_marked, size) & np.isin(in_doc, in_item[places]))
        return hits, in_doc, in_item

    longest = min(len(doc), len(item))
    while longest >= least:
        low, high = least - 1, longest
        while low < high:  # the longest common free window
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common(middle)[0]) else (low, middle - 1)
        if low < least:
            break
        hits, in_doc, in_item = common(low)
        places: dict[int, list[int]] = {}
        for at in np.flatnonzero(_free(item_marked, low))[::-1].tolist():
            places.setdefault(int(in_item[at]), []).append(at)
        fresh = False
        for at in hits.tolist():
            if doc_marked[at:at + low].any():
                continue
            waiting = places.get(int(in_doc[at]), [])
            while waiting:
                to = waiting.pop()
                if not item_marked[to:to + low].any() and (doc[at:at + low] == item[to:to + low]).all():
                    doc_marked[at:at + low] = item_marked[to:to + low] = fresh = True
                    break
        longest = low if fresh else low - 1
    return int(item_marked.sum()) - known


@dataclass
class Benchmark:
    """A block of items of bounded size: word ids, and the seeds that lead to them."""

    least: int
    coverage: float
    ids: dict[bytes, int] = field(default_factory=dict)
    item_ids: list[int] = field(default_factory=list)
    items: list[np.ndarray] = field(default_factory=list)

    def add(self, item_id: int, item: list[bytes]) -> None:
        self.item_ids.append(item_id)
        self.items.append(np.array([self.ids.setdefault(w, len(self.ids)) for w in item], np.int64))

    def index(self) -> None:
        """Sort all seeds, each with the item and the place it comes from."""
        powers = _powers(self.least)[:self.least]
        self.mixer = powers
        seeds = [self._seeds(item) for item in self.items]
        owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        place = np.concatenate([np.arange(len(s)) for s in seeds])
        order = np.argsort(joined := np.concatenate(seeds), kind="stable")
        self.seeds, self.owner, self.place = joined[order], owner[order], place[order]

    def _seeds(self, ids: np.ndarray) -> np.ndarray:
        if len(ids) < self.least:
            return np.zeros(0, np.uint64)
        mixed = ids.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        n = len(ids) - self.least + 1
        return sum((mixed[i:i + n] * p for i, p in enumerate(self.mixer)), np.zeros(n, np.uint64))

    def leaks(self, text: bytes | None) -> list[dict]:
        """Items of which the text holds ``coverage`` or more."""
        found = plain_words(text or b"")
        doc = np.fromiter((self.ids.get(w, -1) for w in found), np.int64, len(found))
        windows = _free(doc < 0, self.least) if len(doc) >= self.least else np.zeros(0, bool)
        if not windows.any():
            return []
        seeds = self._seeds(doc)
        at = np.searchsorted(self.seeds, seeds)
        hits = np.flatnonzero(windows & (self.seeds[np.minimum(at, len(self.seeds) - 1)] == seeds))
        if not len(hits):
            return []
        # Only words in shared runs can be marked; a gap keeps runs apart that do not touch.
        shared = np.zeros(len(doc) + 1, bool)
        shared[(hits[:, None] + np.arange(self.least)).ravel()] = True
        stay = shared.copy()
        stay[1:] |= shared[:-1]
        doc = np.where(shared[:-1], doc, -1)[stay[:-1]]
        unique = np.unique(seeds[hits])
        first, last = np.searchsorted(self.seeds, unique), np.searchsorted(self.seeds, unique, side="right")
        rows = ranges(first, last - first)
        out = []
        for owner in np.unique(self.owner[rows]).tolist():
            item = self.items[owner]
            reach = np.zeros(len(item), bool)
            reach[(self.place[rows][self.owner[rows] == owner][:, None] + np.arange(self.least)).ravel()] = True
            if reach.sum() >= self.coverage * len(item):
                part = tiled(doc, item, self.least) / len(item)
                if part >= self.coverage:
                    out.append({"item_id": self.item_ids[owner], "coverage": part})
        return out


def blocks(benchmark: DataFrame, least: int = 5, coverage: float = 0.5) -> Iterator[Benchmark]:
    """``benchmark`` (item_id, text) in blocks of bounded size.

    Items with fewer than ``least`` words, or null in a column, match nothing."""
    block, held = Benchmark(least, coverage), 0
    for row in benchmark.select("item_id", F.col("text").cast("binary")).where(
            "item_id is not null and text is not null").toLocalIterator():
        item = plain_words(bytes(row["text"]))
        if len(item) >= least:
            block.add(row["item_id"], item)
            held += len(item)
        if held >= _BLOCK_WORDS:
            yield block
            block, held = Benchmark(least, coverage), 0
    if held:
        yield block


def leaks(text: Column, benchmark: DataFrame, least: int = 5, coverage: float = 0.5) -> Column:
    """Array column of the benchmark items that a text holds, each with the share of its words found.

    Each block of items costs one pass over the text; none is collected whole.
    Null and empty texts, and an empty benchmark, give an empty array."""

    def search(block: Benchmark) -> Column:
        block.index()
        shared = benchmark.sparkSession.sparkContext.broadcast(block)

        @F.arrow_udf(_LEAKS)
        def find(texts: pa.Array) -> pa.Array:
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64())]))
            return pa.array([shared.value.leaks(t.as_py()) for t in texts], kind)

        return find(text.cast("binary"))

    found = [search(block) for block in blocks(benchmark, least, coverage)]
    return F.concat(*found) if found else F.array().cast(_LEAKS)


def decontaminate(docs: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    return docs.where(F.size(leaks(docs["text"], benchmark, least, coverage)) == 0)

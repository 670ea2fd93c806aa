"""Groups the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Then their letter counts differ by a squared distance of one or two, which a
product of two count matrices gives for whole blocks of words at once.  Only pairs
at that distance have their letters compared.

Words are blocked by how many letters of each class they have; the classes'
numbers add up to the length.  One edit changes at most two of the numbers, each by
one, so a block meets only itself, some blocks of equal length and some one letter
longer.  Large blocks are cut into parts, and every pair of parts is a row of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.llm.common import column, materialise

LETTERS = "A-Za-z\u00C0-\u00FF"
_RUN = re.compile(f"[{LETTERS}]+")
_HELD_WORDS = 400_000
_PART_WORDS = 300  # a batch of 10,000 pairs of parts stays below 100 MB
_TASK_BLOCKS = 500
# Letters by class, so that common ones fall into different classes.
_CLASSES = ("ekvà", "aomx", "inpy", "rcgz", "tubé", "sdfq")  # all other letters form one more


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in column(batch, "text"):
            counts.update(_RUN.findall((text.as_py() or b"").lower().decode(errors="replace")))  # lower-cases A-Z only
            if len(counts) > _HELD_WORDS:
                yield rows()
                counts.clear()
    if counts:
        yield rows()


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words (maximal runs of A-Z, a-z and U+00C0 to U+00FF, A-Z in lower case) of ``docs`` (text): (word, n).

    Words shorter than ``min_length`` or rarer than ``min_count`` are left out.
    Null texts have no words."""
    found = docs.select(F.col("text").cast("binary")).mapInArrow(_count, "word string, n long")
    return found.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _block() -> Column:
    """How many letters of each class ``word`` has, and how many others."""
    counts = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in _CLASSES]
    return F.array(*counts, F.length("word") - sum(counts[1:], counts[0]))


def _partners(block: Column) -> Column:
    """Blocks that may hold near words of a block's words, each pair of blocks from one side only."""
    size = len(_CLASSES) + 1
    changes = [{}, *({i: 1} for i in range(size)), *({i: 1, j: -1} for i, j in combinations(range(size), 2))]
    return F.array(*[F.array(*[block[i] + change.get(i, 0) for i in range(size)]) for change in changes])


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, a row for each."""
    return np.array(words).view("<u4").reshape(len(words), -1)


def _letter_counts(codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(codes), len(letters)), np.float32)
    np.add.at(counts, (np.arange(len(codes))[:, None], np.searchsorted(letters, codes)), 1)
    return counts


def near_pairs(first: list[str], second: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the near pairs of two lists: ``first`` of one length, ``second`` of the same or one more."""
    a, b = _codes(first), _codes(second)
    letters = np.unique(np.concatenate([a.ravel(), b.ravel()]))
    in_a, in_b = _letter_counts(a, letters), _letter_counts(b, letters)
    squared = (in_a * in_a).sum(1)[:, None] + (in_b * in_b).sum(1) - 2 * (in_a @ in_b.T)
    longer = b.shape[1] - a.shape[1]
    i, j = np.nonzero(squared == (1 if longer else 2))
    a, b = a[i], b[j]
    if longer:
        ahead = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
        behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
        near = ahead + behind >= a.shape[1]
    else:
        near = (a != b).sum(1) == 1
    return i[near], j[near]


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, first_n, second, second_n, same in zip(*batch.columns, strict=True):
            first, second = first.as_py(), second.as_py()
            i, j = near_pairs(first, second)
            if same.as_py():  # every pair is there twice
                i, j = i[i < j], j[i < j]
            if len(i):
                ends = np.array(first)[i], np.array(second)[j]
                counts = first_n.values.to_numpy()[i], second_n.values.to_numpy()[j]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ends)), pa.array(np.concatenate(ends[::-1])), pa.array(np.concatenate(counts[::-1]))],
                    ["word", "near", "near_n"])


def near_words(counted: DataFrame) -> DataFrame:
    """Each word of ``counted`` (word, n; words are unique) with every near one: (word, near, near_n)."""
    blocked = counted.withColumn("block", _block())
    parts = F.ceil(F.count("*") / _PART_WORDS)
    sizes = blocked.groupBy("block").agg(parts.alias("parts"))
    blocks = (blocked.join(sizes, "block").groupBy("block", F.pmod(F.xxhash64("word"), "parts").alias("part"))
              .agg(F.collect_list(F.struct("word", "n")).alias("words")))
    blocks = materialise(blocks.select("block", "part", F.col("words.word").alias("words"), F.col("words.n").alias("n")), "word-blocks")
    spread = blocks.repartition(blocks.count() // _TASK_BLOCKS + 1)
    left = spread.select(F.col("block").alias("own"), F.col("part").alias("own_part"), F.col("words").alias("first"), F.col("n").alias("first_n"),
                         F.explode(_partners(F.col("block"))).alias("block"))
    once = (F.col("own") != F.col("block")) | (F.col("own_part") <= F.col("part"))
    pairs = left.join(blocks.withColumnsRenamed({"words": "second", "n": "second_n"}), "block").where(once)
    same = (F.col("own") == F.col("block")) & (F.col("own_part") == F.col("part"))
    return pairs.select("first", "first_n", "second", "second_n", same.alias("same")).mapInArrow(
        _near, "word string, near string, near_n long")


def variants(counted: DataFrame) -> DataFrame:
    """The spelling group of every word of ``counted`` (word, n; words are unique).

    A word's ``form`` is its most frequent near word (ties: the smallest), if that is at
    least twice as frequent as the word itself, else null; ``form_n`` is how often it
    occurs and ``n_near`` how many near words there are.  ``root`` is where the forms
    lead to in the end.  No words give no rows."""
    counted = materialise(counted, "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    nearest = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = counted.join(nearest, "word", "left")
    leads = -F.col("best.n") >= 2 * F.col("n")
    found = materialise(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.near")).alias("form"),
        F.when(leads, -F.col("best.n")).alias("form_n")), "variants")
    return found.join(_roots(found), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(found: DataFrame) -> DataFrame:
    """Last form of every word that has one: (word, root).

    Each step doubles how far a word looks ahead.  Counts double along the forms, so
    there are no circles and a few steps are enough."""
    now = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = materialise(now.select("word", "root").join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if now.where("moved").isEmpty():
            return now.drop("moved")

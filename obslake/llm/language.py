"""Language identification that labels spans of mixed-language text.

Each word gets a score per language from its character n-grams; the scripts a
word is written in narrow the languages it may belong to.  A Viterbi search over
the words then picks the best labels, paying a penalty for every switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.llm.common import column, nonempty, words

UNKNOWN = "und"
_BUCKETS = 1 << 16
_NONE = _BUCKETS  # bucket of n-grams that span two words; it scores nothing
_ORDERS = 3
_STRANGE = 20.0  # added cost of a word in a script that the language does not use
_RESULT = "lang string, score double, spans array<struct<lang:string,first:int,words:int>>"

# Code point ranges of scripts; a language is written in those that hold a hundredth of its letters.
_SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F)], "greek": [(0x370, 0x3FF)], "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x531, 0x58F)], "hebrew": [(0x591, 0x5F4)], "arabic": [(0x620, 0x77F)],
    "devanagari": [(0x900, 0x97F)], "bengali": [(0x980, 0x9FF)], "tamil": [(0xB80, 0xBFF)], "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)], "kana": [(0x3040, 0x30FF)], "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7A3)],
}


def _script_table() -> np.ndarray:
    """Bit of the script by the first two bytes of a character, 0 for all else."""
    table = np.zeros(1 << 16, np.uint16)
    for bit, spans in enumerate(_SCRIPTS.values()):
        for first, last in spans:
            for point in range(first, last + 1):
                data = chr(point).encode()
                if len(data) == 1:
                    table[data[0] << 8:(data[0] + 1) << 8] = 1 << bit
                else:
                    table[data[0] << 8 | data[1]] = 1 << bit
    return table


_SCRIPT_OF = _script_table()


def _features(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start, the n-gram buckets (orders x positions), and each position's script bit."""
    joined = b" " + b" ".join(words(text))
    data = np.frombuffer(joined + b"   ", np.uint8).astype(np.uint32)
    n = len(joined)
    space = data == 32
    pairs = data[:n] << 8 | data[1:n + 1]
    triples = pairs << 8 | data[2:n + 2]
    codes = np.stack([pairs, triples, triples << 8 | data[3:n + 3]])
    buckets = (codes * np.array([[2654435761], [2246822519], [3266489917]], np.uint32)) >> 16
    buckets[1][space[1:n + 1]] = _NONE
    buckets[2][space[1:n + 1] | space[2:n + 2]] = _NONE
    return np.flatnonzero(space[:n]), buckets, _SCRIPT_OF[pairs]


def _has_letter(text: bytes | None) -> bool:
    return bool(text) and any(map(str.isalpha, text.decode(errors="ignore")))


@dataclass
class Model:
    """What was learned: ``table`` has a row per n-gram bucket and a column per language."""

    languages: list[str]
    table: np.ndarray
    scripts: np.ndarray
    switch: float = 12.0

    def word_scores(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Per word and language, the mean log-probability over n-gram orders; and which words hold letters."""
        starts, buckets, script = _features(text)
        pair, triple, quad = self.table.take(buckets, axis=0, mode="clip")
        scores = np.add.reduceat(pair + triple + quad, starts, axis=0) / _ORDERS
        used = np.bitwise_or.reduceat(script, starts)
        strange = (used[:, None] & ~self.scripts) != 0
        strange[strange.all(axis=1)] = False
        scores[strange] -= _STRANGE
        scores[used == 0] = 0
        return scores, used != 0

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """Labels of the words with the highest sum of scores less switching penalties."""
        top = int(scores.sum(axis=0).argmax())
        if len(self.languages) == 1:
            return np.zeros(len(scores), int)
        # One language throughout is best if no run of words gains more elsewhere than its switches cost.
        gain = np.concatenate([[0], np.cumsum(np.delete(scores, top, axis=1).max(axis=1) - scores[:, top])])
        inner = (gain - np.minimum.accumulate(gain)).max()
        if inner <= 2 * self.switch and max(gain.max(), gain[-1] - gain.min()) <= self.switch:
            return np.full(len(scores), top)
        before, moves, now = [], [], [0.0] * len(self.languages)
        for word in scores.tolist():
            high = max(now)
            moved = high - self.switch
            before.append(now)
            moves.append((moved, now.index(high)))
            now = [(v if v >= moved else moved) + w for v, w in zip(now, word, strict=True)]
        path, label = np.empty(len(scores), int), now.index(max(now))
        for at in range(len(scores) - 1, -1, -1):
            path[at] = label
            if before[at][label] < moves[at][0]:
                label = moves[at][1]
        return path

    def label(self, text: bytes | None) -> dict:
        """Main language, its share of the words with letters, and the spans in order."""
        if not self.languages or not _has_letter(text):
            return {"lang": UNKNOWN, "score": 0.0, "spans": []}
        scores, letters = self.word_scores(text)
        path = self.best_path(scores)
        counts = np.bincount(path[letters] if letters.any() else path, minlength=len(self.languages))
        edges = np.flatnonzero(np.concatenate([[True], path[1:] != path[:-1]]))
        spans = [{"lang": self.languages[path[a]], "first": int(a), "words": int(b - a)}
                 for a, b in zip(edges, np.append(edges[1:], len(path)), strict=True)]
        best = int(counts.argmax())
        return {"lang": self.languages[best], "score": float(counts[best] / counts.sum()), "spans": spans}


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    size = _BUCKETS + 1 + len(_SCRIPTS)
    for batch in nonempty(batches):
        for lang, text in zip(column(batch, "lang").to_pylist(), column(batch, "text"), strict=True):
            _, buckets, script = _features(text.as_py())
            total = totals.setdefault(lang, np.zeros(size, np.int64))
            total[:_BUCKETS + 1] += np.bincount(buckets.ravel(), minlength=_BUCKETS + 1)
            total[_BUCKETS + 1:] += [np.count_nonzero(script == 1 << bit) for bit in range(len(_SCRIPTS))]
    for lang, total in totals.items():
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found)), pa.array(found), pa.array(total[found])], names=["lang", "bucket", "n"])


def train(labelled: DataFrame, per_language: int = 2000, switch: float = 12.0) -> Model:
    """Learn from ``labelled`` (doc_id, text, lang) on a sample of about ``per_language`` documents each.

    Documents are drawn by a hash of doc_id, each with its whole text.  Rows
    with null lang or text are not used; without any others the model knows no
    language and answers ``und``."""
    usable = labelled.select("doc_id", F.col("text").cast("binary"), "lang").where(
        "lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return Model([], np.zeros((_BUCKETS + 1, 0), np.float32), np.zeros(0, np.uint16), switch)
    drawn = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = usable.where(place < drawn[F.col("lang")])
    rows = sample.select("lang", "text").mapInArrow(_counts, "lang string, bucket long, n long")
    totals = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    found = totals["lang"].to_pylist()
    languages = sorted(set(found))
    counts = np.zeros((_BUCKETS + 1 + len(_SCRIPTS), len(languages)))
    counts[totals["bucket"].to_numpy(), [languages.index(x) for x in found]] = totals["n"].to_numpy()
    grams, letters = counts[:_BUCKETS], counts[_BUCKETS + 1:]
    table = np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * _BUCKETS))
    used = (letters >= 0.01 * letters.sum(axis=0)) & (letters > 0)
    scripts = (used * (1 << np.arange(len(_SCRIPTS)))[:, None]).sum(axis=0).astype(np.uint16)
    return Model(languages, np.vstack([table, np.zeros(len(languages))]).astype(np.float32), scripts, switch)


def languages(text: Column, model: Model) -> Column:
    """Struct column (lang, score, spans) of a text column.

    ``lang`` is ``und`` with score 0 if the text is null or holds no letter;
    ``spans`` count words from 0."""

    @F.arrow_udf(_RESULT)
    def identify(texts: pa.Array) -> pa.Array:
        span = pa.struct([("lang", pa.string()), ("first", pa.int32()), ("words", pa.int32())])
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))])
        return pa.array([model.label(t.as_py()) for t in texts], kind)

    return identify(text.cast("binary"))


def has_letters(text: Column) -> Column:
    """Whether a text column holds a letter, false for null."""

    @F.arrow_udf("boolean")
    def check(texts: pa.Array) -> pa.Array:
        return pa.array([_has_letter(t.as_py()) for t in texts], pa.bool_())

    return check(text.cast("binary"))

"""Language-model scores from a hashed maximum-entropy model.

The next word is predicted in two steps, its class and then the word within the
class, each by a softmax over hashed features of the words before it: the last
one, the last two together, and those two and three back on their own.  The most
frequent words fill classes of equal size.  All others belong to a class by their
shape, within which they follow their counts in the corpus.

All of it is learned from every word and every end of the training texts.  Weights
start at what each feature says on its own, by how often it comes before a class or
word.  Gradient steps then fit them to each other; they run on every partition at
once and are averaged.  The more distinct words a corpus has, the more rows the
features are hashed to, up to what every task can hold.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.llm.common import column, materialise, nonempty, ranges

END = b""  # no word is empty, so this stands for the end of a text
_SIDE = 32  # word classes, words in each, and shape classes
_CLASSES = 2 * _SIDE
_MOST_ROWS = 1 << 15
_WORDS_A_ROW = 8
_PRIOR = 30.0
_SHARE = 0.45
_TABLE_WORDS = 1 << 18
_TABLE_LENGTH = 64
_CHUNK = 2048
_BATCH = 8192
_ALONE = 64
_HELD = 8 * _BATCH
_TEXT_BYTES = 1 << 25
_PIECES = 16
_WORDS_A_TASK = 1 << 22
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
_ENDINGS = [*".,;:!?*#$%&|)'\""]
_DIGITS = [*"0123456789"]


def tokens(texts: pa.Array) -> pa.ListArray:
    """The words of each text, with A-Z lower-cased, and an empty one for its end.

    The space put behind a text makes the split end on the empty word."""
    lower = pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    spaced = pc.binary_join_element_wise(lower, "", " ", null_handling="replace")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(spaced))


def shapes(found: pa.Array) -> np.ndarray:
    """Classes of words by their last character and whether they are plain ASCII, 0 to 31."""
    found = found.cast(pa.binary())
    last = pc.index_in(pc.binary_slice(found, -1), value_set=pa.array(_ENDINGS + _DIGITS, pa.binary()))
    last = pc.fill_null(last, -1).to_numpy() + 1
    return np.where(last > len(_ENDINGS), 3, last) + 16 * pc.invert(pc.string_is_ascii(found.view(pa.string()))).to_numpy(False)


@dataclass
class Vocabulary:
    """Counts of the training text, and the most frequent words with their ids by falling count.

    ``inside`` holds, per word and then per shape for all others, the base-10
    logarithm of what a count is divided by within its class."""

    ids: dict[bytes, int]
    counts: np.ndarray
    shapes: np.ndarray
    total: int
    distinct: int
    shape_total: np.ndarray
    shape_distinct: np.ndarray

    @cached_property
    def table(self) -> pa.Array:
        return pa.array(self.ids, pa.binary()).view(pa.string())

    def encode(self, found: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words and which of them are outside the table; those get ids behind it, by shape."""
        ids = pc.index_in(found, value_set=self.table)
        rare = ids.is_null()
        ids, others = pc.fill_null(ids, 0).to_numpy().astype(np.int64), shapes(found.filter(rare))
        rare = rare.to_numpy(False)
        ids[rare] = len(self.ids) + others
        return ids, rare

    def classes(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each word, and its place in the class or -1 where counts decide."""
        frequent = ids < _SIDE * _SIDE
        frequent &= ids < len(self.ids)
        return np.where(frequent, ids % _SIDE, _SIDE + self.shapes[ids]), np.where(frequent, ids // _SIDE, -1)


def table_rows(distinct: int) -> int:
    """Rows of the feature table for a corpus of ``distinct`` words, a power of two."""
    return min(max(1 << (distinct // _WORDS_A_ROW).bit_length(), 1 << 10), _MOST_ROWS)


def features(ids: np.ndarray, size: int, starts: np.ndarray | int = 0) -> np.ndarray:
    """Features of the words before each position, four columns, hashed to ``size`` rows.

    Texts begin at ``starts``; each knows only its own words."""
    before = np.full((3, len(ids) + 3), 0xFFFFFF, np.uint32)
    for back, words_ in enumerate(before, 1):
        words_[back:len(ids)] = ids[:-back]
        for at in range(back):
            words_[starts + at] = 0xFFFFFF
    one, two, three = before[:, :len(ids)]
    codes = np.stack([one, two, three, one * np.uint32(0x01000193) ^ two], axis=1)
    return ((codes + np.arange(1, 5, dtype=np.uint32)) * _MIX >> np.uint32(33 - size.bit_length())).astype(np.int64)


def _inner(rows: np.ndarray, classes: np.ndarray, size: int) -> np.ndarray:
    return (rows * 31 + classes[:, None] * 257) % size


def _highest(scores: np.ndarray) -> np.ndarray:
    """Highest score of each row, by halves; the number of columns is a power of two."""
    while scores.shape[1] > 1:
        half = scores.shape[1] // 2
        scores = np.maximum(scores[:, :half], scores[:, half:])
    return scores


def _sums(values: np.ndarray) -> np.ndarray:
    return (values @ np.ones(values.shape[1], values.dtype))[:, None]


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores -= _highest(scores)
    scores -= np.log(_sums(np.exp(scores)))
    return scores


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores -= _highest(scores)
    np.exp(scores, out=scores)
    scores /= _sums(scores)
    return scores


def _gathered(weights: np.ndarray, rows: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Sum of the weights of each example's features, and the bias."""
    scores = weights.take(rows[:, 0], axis=0, mode="clip")
    for r in rows.T[1:]:
        scores += weights.take(r, axis=0, mode="clip")
    scores += bias
    return scores


def _lift(counts: np.ndarray) -> np.ndarray:
    """How much likelier each column is in a row than in all rows, as a damped logarithm."""
    usual = counts.sum(axis=0, dtype=np.float64) + 1e-3
    usual = (usual / usual.sum()).astype(np.float32)
    lift = counts + np.float32(_PRIOR) * usual
    lift /= (counts.sum(axis=1, keepdims=True) + np.float32(_PRIOR)) * usual
    np.log(lift, out=lift)
    lift *= np.float32(_SHARE)
    return lift


@dataclass
class Weights:
    outer: np.ndarray
    inner: np.ndarray
    outer_bias: np.ndarray
    inner_bias: np.ndarray

    @classmethod
    def start(cls, words_: Vocabulary, outer: np.ndarray, inner: np.ndarray) -> Weights:
        """Weights by how often each feature row comes before a class, and before a place in it.

        The biases give the words their frequencies; a row's weights are what it adds to them."""
        n = min(_SIDE * _SIDE, len(words_.ids))
        counts = np.zeros(_SIDE * _SIDE)
        counts[:n] = words_.counts[:n]
        grid = counts.reshape(_SIDE, _SIDE).T
        by_class = np.concatenate([grid.sum(axis=1), words_.shape_total + 0.1 * (words_.shape_distinct + 1)])
        with np.errstate(divide="ignore"):
            outer_bias, inner_bias = (np.maximum(np.log(x), -60).astype(np.float32) for x in (by_class, grid))
        return cls(_lift(outer), _lift(inner), outer_bias, inner_bias)

    def of_class(self, rows: np.ndarray) -> np.ndarray:
        """Scores of all classes, before the softmax."""
        return _gathered(self.outer, rows, self.outer_bias)

    def within(self, rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Scores of the words in each example's class, before the softmax."""
        return _gathered(self.inner, _inner(rows, classes, len(self.inner)), self.inner_bias[classes])

    def score(self, rows: np.ndarray, classes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Per word, the natural logarithm of the probability of its class and, where the softmax decides, its place."""
        found = np.empty(len(rows))
        for at in range(0, len(rows), _CHUNK):
            part = slice(at, at + _CHUNK)
            picked = _log_softmax(self.of_class(rows[part]))[np.arange(len(classes[part])), classes[part]].astype(np.float64)
            known = np.flatnonzero(places[part] >= 0)
            if len(known):
                inside = _log_softmax(self.within(rows[part][known], classes[part][known]))
                picked[known] += inside[np.arange(len(known)), places[part][known]]
            found[part] = picked
        return found


def _row_sums(rows: np.ndarray, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows that the examples use, how often, and the sum of the slopes of each one's examples."""
    flat = rows.ravel()
    order = np.argsort(flat.astype(np.uint16), kind="stable")
    ordered = flat[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    times = np.diff(starts, append=len(flat))
    by_use = np.argsort(-times, kind="stable")
    starts, times, example = starts[by_use], times[by_use], order // rows.shape[1]
    sums = slope.take(example[starts], axis=0)
    for k in range(1, min(_ALONE, int(times[0]))):  # most rows are used a few times: add those one by one
        several = np.searchsorted(-times, -k)
        sums[:several] += slope.take(example[starts[:several] + k], axis=0)
    often = np.searchsorted(-times, -_ALONE)
    if often:
        rest = times[:often] - _ALONE
        member = np.bincount(np.repeat(np.arange(often) * len(slope), rest) + example[ranges(starts[:often] + _ALONE, rest)],
                             minlength=often * len(slope))
        sums[:often] += member.reshape(often, -1).astype(np.float32) @ slope
    return ordered[starts], times, sums


def _step(weights: np.ndarray, seen: np.ndarray, uses: np.ndarray, rows: np.ndarray, slope: np.ndarray,
          rate: float) -> None:
    """One gradient step, shorter for rows that have moved much; ``seen`` gathers their squared slopes."""
    touched, times, sums = _row_sums(rows, slope)
    uses[touched] += times
    seen[touched] += np.einsum("ij,ij->i", sums, sums)
    sums *= (rate / np.sqrt(1 + seen[touched]))[:, None]
    _put(weights, touched, np.subtract(weights.take(touched, axis=0), sums, out=sums))


def _put(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Replace whole rows, each copied as one item."""
    item = np.dtype((np.void, table.itemsize * table.shape[1]))
    table.view(item)[rows, 0] = values.view(item)[:, 0]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches that are not empty, in parts of about ``_TEXT_BYTES`` where they hold more text."""
    for batch in nonempty(batches):
        sizes = np.cumsum(pc.fill_null(pc.binary_length(column(batch, "text")), 0).to_numpy(), dtype=np.int64)
        cuts = np.searchsorted(sizes, np.linspace(0, sizes[-1], max(round(sizes[-1] / _TEXT_BYTES), 1) + 1)[1:-1])
        for start, end in pairwise(np.unique([0, *cuts, batch.num_rows]).tolist()):
            yield batch.slice(start, end - start)


def _passages(offsets: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Whole texts of about ``_HELD`` words together: where their words are, and where in there each text starts."""
    firsts = np.searchsorted(offsets, np.arange(0, offsets[-1], _HELD))
    for first, end in pairwise(np.unique([*firsts, len(offsets) - 1]).tolist()):
        yield slice(offsets[first], offsets[end]), offsets[first:end] - offsets[first]


def examples(batches: Iterator[pa.RecordBatch], known: Vocabulary, size: int) -> Iterator[np.ndarray]:
    """Four features, class and place of every word and text end, in steps of up to ``_BATCH`` rows."""
    held = np.zeros((0, 6), np.int64)
    for batch in _slices(batches):
        found = tokens(column(batch, "text"))
        ids, _ = known.encode(found.flatten())
        for part, starts in _passages(found.offsets.to_numpy()):
            held = np.concatenate([held, np.column_stack([features(ids[part], size, starts), *known.classes(ids[part])])])
            full = len(held) - len(held) % _BATCH
            yield from (held[at:at + _BATCH] for at in range(0, full, _BATCH))
            held = held[full:].copy()
    if len(held):
        yield held


def _tally_here(batches: Iterator[pa.RecordBatch], known: Vocabulary, size: int) -> Iterator[pa.RecordBatch]:
    """How often each feature row comes before each class, and each row within a class before each place."""
    outer, inner = np.zeros(size * _CLASSES, np.int64), np.zeros(size * _SIDE, np.int64)
    parts = examples(batches, known, size)
    while held := list(islice(parts, _HELD // _BATCH)):
        part = np.concatenate(held)
        inside = part[part[:, 5] >= 0]
        outer += np.bincount((part[:, :4] * _CLASSES + part[:, 4:5]).ravel(), minlength=len(outer))
        inner += np.bincount((_inner(inside[:, :4], inside[:, 4], size) * _SIDE + inside[:, 5:]).ravel(), minlength=len(inner))
    yield from _pieces(np.concatenate([outer, inner]))


def _train_here(batches: Iterator[pa.RecordBatch], known: Vocabulary, start: Weights,
                rate: float) -> Iterator[pa.RecordBatch]:
    """Gradient steps over one partition; gives its change of the weights, times how often each row was used."""
    now = Weights(start.outer.copy(), start.inner.copy(), start.outer_bias, start.inner_bias)
    size = len(now.outer)
    seen, uses = np.zeros((2, size), np.float32), np.zeros((2, size), np.float32)
    for part in examples(batches, known, size):
        rows, classes = part[:, :4], part[:, 4]
        slope = _softmax(now.of_class(rows))
        slope[np.arange(len(part)), classes] -= 1
        _step(now.outer, seen[0], uses[0], rows, slope, rate)
        inside = part[part[:, 5] >= 0]
        if len(inside):
            slope = _softmax(now.within(inside[:, :4], inside[:, 4]))
            slope[np.arange(len(inside)), inside[:, 5]] -= 1
            _step(now.inner, seen[1], uses[1], _inner(inside[:, :4], inside[:, 4], size), slope, rate)
    parts = [(now.outer - start.outer) * uses[0][:, None], (now.inner - start.inner) * uses[1][:, None], *uses]
    yield from _pieces(np.concatenate([p.ravel() for p in parts]))


def _pieces(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Cut a partition's vector, so that each piece can be summed over all partitions by a task of its own."""
    for i, piece in enumerate(np.array_split(values, _PIECES)):
        yield _piece(i, piece)


def _piece(number: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([values.astype(np.float32).tobytes()], pa.binary())],
                                      names=["piece", "vector"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in nonempty(batches):
        for number, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            values = np.frombuffer(data.as_py(), np.float32)
            totals[number] = totals[number] + values if number in totals else values.astype(np.float64)
    for number, total in totals.items():
        yield _piece(number, total)


def count_words(texts: DataFrame) -> DataFrame:
    """Count all words and text ends of ``texts`` (text binary): (word, shape, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            words, n = pc.value_counts(tokens(column(batch, "text")).flatten()).flatten()
            yield pa.RecordBatch.from_arrays([words.cast(pa.binary()), n], names=["word", "n"])

    @F.arrow_udf("int")
    def shape(found: pa.Array) -> pa.Array:
        return pa.array(shapes(found), pa.int32())

    counted = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return materialise(counted.select("word", shape("word").alias("shape"), "n", F.xxhash64("word").alias("key")), "word-counts")


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The most frequent words, as many as fit a table of fixed size, and totals over all words."""
    short = F.octet_length("word") <= _TABLE_LENGTH
    sizes = counts.where(short).groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n"))
    held, least = 0, None
    for row in sizes.toLocalIterator():
        held += row["words"]
        if held > _TABLE_WORDS:
            break
        least = row["n"]
    table = counts.where(short & (F.col("n") >= least)).select("word", "shape", "n").toArrow() if least else None
    found = sorted(zip(table["n"].to_pylist(), table["word"].to_pylist(), table["shape"].to_pylist(), strict=True),
                   key=lambda r: (-r[0], r[1])) if table else []
    total = distinct = 0
    shape_total, shape_distinct = np.zeros(_SIDE), np.zeros(_SIDE)
    for row in counts.groupBy("shape").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        total, distinct = total + row["n"], distinct + row["words"]
        shape_total[row["shape"]], shape_distinct[row["shape"]] = row["n"], row["words"]
    for n, _, kind in found[:_SIDE * _SIDE]:
        shape_total[kind] -= n
        shape_distinct[kind] -= 1
    return Vocabulary({w: i for i, (_, w, _) in enumerate(found)}, np.array([n for n, _, _ in found], np.int64),
                      np.array([k for _, _, k in found] + list(range(_SIDE)), np.int64), total, distinct,
                      shape_total, shape_distinct)


def _summed(texts: DataFrame, learn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> np.ndarray | None:
    """Sum of the vectors that ``learn`` gives for each partition; only the sum reaches the driver."""
    kind = "piece int, vector binary"
    pieces = texts.mapInArrow(learn, kind).repartition(_PIECES, "piece").mapInArrow(_add_up, kind).collect()
    return np.concatenate([np.frombuffer(p["vector"], np.float32) for p in sorted(pieces)]) if pieces else None


def train(texts: DataFrame, known: Vocabulary, rounds: int = 1, rate: float = 0.3) -> Weights:
    """Fit the weights to ``texts`` (text binary).

    They start from counts; then, ``rounds`` times, every partition trains on all of its
    words and the results are averaged.  Small partitions are joined first, as each task
    sends weights as large as the table."""
    spark = texts.sparkSession
    texts = texts.coalesce(max(2 * spark.sparkContext.defaultParallelism, known.total // _WORDS_A_TASK))
    shared = spark.sparkContext.broadcast(known)
    size = table_rows(known.distinct)
    counts = _summed(texts, lambda b: _tally_here(b, shared.value, size))
    if counts is None:
        counts = np.zeros(size * (_CLASSES + _SIDE), np.float32)
    now = Weights.start(known, counts[:size * _CLASSES].reshape(size, -1), counts[size * _CLASSES:].reshape(size, -1))
    for _ in range(rounds):
        start = spark.sparkContext.broadcast(now)
        total = _summed(texts, lambda b, start=start: _train_here(b, shared.value, start.value, rate))
        if total is None:
            break
        *changes, outer_uses, inner_uses = np.split(total, np.cumsum([now.outer.size, now.inner.size, size]))
        for weights, change, uses in zip((now.outer, now.inner), changes, (outer_uses, inner_uses), strict=True):
            weights += change.reshape(weights.shape) / np.maximum(uses, 1)[:, None]
        start.destroy()
    return now


_SCORED = ("row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, "
           "rare array<binary>")


def score_documents(docs: DataFrame, held_out: Column, rounds: int = 1) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text) that are not ``held_out`` and score all of them.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score), a row per input row.  Tokens are words and one end per text, so a
    null or empty text has one.  Scores are base-10 logarithms of a text's
    probability: ``base_score`` from word counts alone, ``score`` from the
    model.  Both give words never seen a share of their own.  Words outside the
    table that every task holds are looked up by a join."""
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    texts = rows.where("not held_out").select("text")
    counts = count_words(texts)
    known = vocabulary(counts)
    weights = train(texts, known, rounds)
    shared = spark.sparkContext.broadcast((known, weights))
    base = np.log10(known.total + 0.1 * (known.distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, model = shared.value
        logs = np.log10(np.concatenate([table.counts + 0.1, np.ones(_SIDE)]))  # of rare words the join adds its part
        divisor = np.log10(table.shape_total + 0.1 * (table.shape_distinct + 1))
        row = secrets.randbits(62)
        for batch in _slices(batches):
            found = tokens(column(batch, "text"))
            offsets, words = found.offsets.to_numpy(), found.flatten()
            ids, rare = table.encode(words)
            by_counts, by_model = [], []
            for part, starts in _passages(offsets):
                classes, places = table.classes(ids[part])
                sum_logs = logs[ids[part]]
                scores = model.score(features(ids[part], len(model.outer), starts), classes, places) / np.log(10)
                by_count = places < 0
                scores[by_count] += sum_logs[by_count] - divisor[classes[by_count] - _SIDE]
                by_counts.append(np.add.reduceat(sum_logs, starts))
                by_model.append(np.add.reduceat(scores, starts))
            n_tokens, rare_before = np.diff(offsets), np.concatenate([[0], np.cumsum(rare)])[offsets]
            others = pa.ListArray.from_arrays(pa.array(rare_before, pa.int32()), words.filter(pa.array(rare)).cast(pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(batch.num_rows)), column(batch, "doc_id").cast(pa.int64()), column(batch, "held_out"),
                 pa.array(n_tokens, pa.int64()), pa.array(n_tokens - np.diff(rare_before), pa.int64()),
                 pa.array(np.concatenate(by_counts) - base * n_tokens), pa.array(np.concatenate(by_model)), others],
                names=[c.split()[0] for c in _SCORED.split(", ")])
            row += batch.num_rows

    scored = materialise(rows.mapInArrow(score, _SCORED).withColumn("rare", F.transform("rare", lambda word: F.xxhash64(word))), "scored")
    looked_up = scored.select("row", F.explode("rare").alias("key")).join(counts.select("key", "n"), "key", "left")
    tails = looked_up.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1))).alias("logs"), F.count("n").alias("found"))
    return scored.join(tails, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("logs", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("logs", F.lit(0.0))).alias("score"))

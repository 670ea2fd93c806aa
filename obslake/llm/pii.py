"""Finds personal data in texts: mail addresses, network addresses, card and phone numbers.

Strict patterns find what is written as it should be.  A character-level
bidirectional LSTM with CRF transitions finds more: numbers with a mistyped digit,
phone numbers without a country code, addresses with odd separators.  It is trained in
numpy on texts of the corpus, labelled by looser patterns, with invented examples
and look-alikes (dates, versions, prices, hashes) put between their words.

Texts are cut into overlapping windows, which are decoded together.  Where two
windows overlap, each character takes the label of the window in whose inside it lies
further, so that a span is never cut at a window's edge.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.llm.common import column, nonempty

KINDS = ("email", "ip", "card", "phone")
SCHEMA = "spans array<struct<kind string, start int, end int, strict boolean>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_HIDDEN = 8
_WINDOW, _OVERLAP = 384, 64
_ROUND_WINDOWS = 2048
# Characters by number: printable ASCII as itself with all digits alike, then other letters, then the rest.
_CLASSES = np.array([0 if c <= 32 or c == 127 else ord("0") - 32 if 48 <= c < 58 else c - 32 if c < 127 else
                     95 if chr(c).isalpha() else 96 for c in range(0x250)] + [96], np.intp)
_N_CLASSES = 97


def _digits(text: str) -> str:
    return "".join(re.findall("[0-9]", text))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def strict_spans(text: str, checked: bool = True) -> list[tuple[int, int, str]]:
    """What the patterns find, by start and then kind; unless ``checked``, cards may fail their check digit."""
    found, behind = [], 0
    for match in _DOMAIN.finditer(text):
        before = text[behind:match.start()]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local:
            found.append((match.start() - local, match.end(), "email"))
            behind = match.end()
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-4:]) < 256 for part in match.group().split(".")):
            found.append((*match.span(), "ip"))
    for match in _CARD.finditer(text):
        digits = _digits(match.group()) if match.end() - match.start() < 40 else ""
        if 12 <= len(digits) <= 19 and (not checked or _luhn(digits)):
            found.append((*match.span(), "card"))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match.group())) <= 15:
            found.append((*match.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


class Model(NamedTuple):
    """Weights: characters and states to gates for both directions, states to labels, label to label."""

    inputs: np.ndarray  # 2, classes, 4 x hidden
    states: np.ndarray  # 2, hidden, 4 x hidden
    labels: np.ndarray  # 2 x hidden + 1, labels
    moves: np.ndarray  # labels before, labels behind


def _codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return _CLASSES[np.minimum(points, len(_CLASSES) - 1)]


def _run(codes: np.ndarray, inputs: np.ndarray, states: np.ndarray, keep: list | None = None) -> np.ndarray:
    """One direction over ``codes`` (steps, windows): hidden states (steps, windows, hidden)."""
    steps, windows = codes.shape
    size = states.shape[0]
    hidden, cell = np.zeros((windows, size), np.float32), np.zeros((windows, size), np.float32)
    out = np.empty((steps, windows, size), np.float32)
    for t in range(steps):
        gates = inputs[codes[t]]
        gates += hidden @ states
        np.tanh(gates, out=gates)
        gates[:, size:] *= 0.5  # a logistic gate is half a hyperbolic tangent of half its input
        gates[:, size:] += 0.5
        new, take, hold, show = (gates[:, i * size:(i + 1) * size] for i in range(4))
        before, cell = cell, hold * cell + take * new
        shown = np.tanh(cell)
        if keep is not None:
            keep.append((gates, before, hidden, shown))
        hidden = np.multiply(show, shown, out=out[t])
    return out


def _scores(codes: np.ndarray, model: Model, keep: tuple[list, list] = (None, None)) -> tuple[np.ndarray, np.ndarray]:
    """Label scores (steps, windows, labels) and the states behind them."""
    ahead = _run(codes, model.inputs[0], model.states[0], keep[0])
    back = _run(codes[::-1], model.inputs[1], model.states[1], keep[1])[::-1]
    both = np.concatenate([ahead, back, np.ones((*codes.shape, 1), np.float32)], axis=2)
    return both @ model.labels, both


def decode(codes: np.ndarray, model: Model) -> np.ndarray:
    """Best labels (steps, windows) of all windows by Viterbi."""
    scores = np.ascontiguousarray(_scores(codes, model)[0].transpose(0, 2, 1))
    steps, labels, windows = scores.shape
    came = np.zeros((steps, labels, windows), np.int8)
    best = scores[0]
    for t in range(1, steps):
        top = best[0] + model.moves[0][:, None]
        for label in range(1, labels):
            other = best[label] + model.moves[label][:, None]
            came[t][other > top] = label
            np.maximum(top, other, out=top)
        best = top + scores[t]
    found = np.empty((steps, windows), np.int8)
    found[-1] = best.argmax(axis=0)
    every = np.arange(windows)
    for t in range(steps - 1, 0, -1):
        found[t - 1] = came[t][found[t], every]
    return found


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _crf_gradients(scores: np.ndarray, truth: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the log-probability of the true labels by scores and moves."""
    steps, windows, labels = scores.shape
    ahead, back = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = _sum_exp(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
    for t in range(steps - 2, -1, -1):
        back[t] = _sum_exp(moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
    total = _sum_exp(ahead[-1], 1)
    one = np.eye(labels, dtype=np.float32)
    by_score = one[truth] - np.exp(ahead + back - total[:, None])
    pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + back[1:])[:, :, None, :] - total[:, None, None])
    seen = np.zeros_like(moves)
    np.add.at(seen, (truth[:-1], truth[1:]), 1)
    return by_score, seen - pairs.sum(axis=(0, 1))


def _direction_gradients(codes: np.ndarray, by_hidden: np.ndarray, kept: list, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = states.shape[0]
    by_gates = np.empty((*codes.shape, 4 * size), np.float32)
    by_states, later, by_cell = np.zeros_like(states), 0, 0
    for t in range(len(codes) - 1, -1, -1):
        gates, before, hidden, shown = kept[t]
        new, take, hold, show = (gates[:, i * size:(i + 1) * size] for i in range(4))
        by = by_hidden[t] + later
        by_cell = by_cell + by * show * (1 - shown * shown)
        # A logistic gate's input counts twice here, as the weights hold half of it.
        by_gates[t] = np.concatenate([by_cell * take * (1 - new * new), 2 * by_cell * new * take * (1 - take),
                                      2 * by_cell * before * hold * (1 - hold), 2 * by * shown * show * (1 - show)], axis=1)
        by_states += hidden.T @ by_gates[t]
        later, by_cell = by_gates[t] @ states.T, by_cell * hold
    one = np.eye(_N_CLASSES, dtype=np.float32)[codes.ravel()]
    return one.T @ by_gates.reshape(-1, 4 * size), by_states


def gradients(codes: np.ndarray, truth: np.ndarray, model: Model) -> Model:
    """Gradients of the log-probability of ``truth`` (steps, windows) by every weight."""
    keep = ([], [])
    scores, both = _scores(codes, model, keep)
    by_score, by_moves = _crf_gradients(scores, truth, model.moves)
    by_labels = np.tensordot(both, by_score, ([0, 1], [0, 1]))
    by_both = by_score @ model.labels.T
    size = model.states.shape[1]
    ahead = _direction_gradients(codes, by_both[:, :, :size], keep[0], model.states[0])
    back = _direction_gradients(codes[::-1], by_both[::-1, :, size:2 * size], keep[1], model.states[1])
    return Model(np.stack([ahead[0], back[0]]), np.stack([ahead[1], back[1]]), by_labels, by_moves)


def fit(codes: np.ndarray, truth: np.ndarray, steps: int = 250, batch: int = 96, rate: float = 0.04, seed: int = 1) -> Model:
    """Train on labelled windows (windows, characters) by Adam; the same input gives the same model."""
    rng = np.random.default_rng(seed)
    shapes = (2, _N_CLASSES, 4 * _HIDDEN), (2, _HIDDEN, 4 * _HIDDEN), (2 * _HIDDEN + 1, len(KINDS) + 1), (len(KINDS) + 1,) * 2
    model = Model(*[rng.normal(0, 0.2, shape).astype(np.float32) for shape in shapes])
    first, second = [np.zeros_like(w) for w in model], [np.zeros_like(w) for w in model]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(codes), batch)
        found = gradients(codes[chosen].T, truth[chosen].T, model)
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for weight, gradient, mean, square in zip(model, found, first, second, strict=True):
            gradient = gradient / batch
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            weight += now * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return model


def _fill(rng: random.Random, shape: str) -> str:
    """``shape`` with a random digit for each 9, hex digit for each h and letter for each a."""
    pools = {"9": "0123456789", "h": "0123456789abcdef", "a": "abcdefghijklmnopqrstuvwxyz"}
    return "".join(rng.choice(pools[c]) if c in pools else c for c in shape)


# Invented examples by kind, and under "" texts that only look like one.
_SHAPES = {
    "email": ["aaaa.aaaaa@aaaaa.aaa", "aaaaa99@aaaa9.aaaaaaa.aaa", "aaa_aaa@aaa-aaaa.aa", "aaaaaa @ aaaaa.aaa", "a.aaaaaa+aaa@aaaaaa.aa.aa"],
    "ip": ["99.9.99.9", "199.99.199.99", "9.99.199.9", "199.199.99.199", "19.199.9.99"],
    "card": ["9999999999999999", "9999 9999 9999 9999", "9999-9999-9999-9999", "999999999999999", "9999 999999 99999"],
    "phone": ["+9 (999) 999-9999", "+99 999 9999999", "(999) 999-9999", "999-999-9999", "+99 99 99 99 99 99", "0999 999 9999", "999.999.9999"],
    "": ["2099-99-99", "19.99.2099", "9.9.9", "v9.99.9", "99:99", "$9,999.99", "hhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh", "hhhhhhhh", "2099", "99%",
         "hhhhhhhh-hhhh-hhhh-hhhh-hhhhhhhhhhhh", "#99999", "99,999,999", "@aaaaaa", "9999-99", "aaaaa.aaa", "99 x 99 x 99", "9.9999999", "A99-999/9", "99999999"],
}


def labelled_windows(texts: list[str], length: int = 80, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``texts`` and their labels, two with an invented example or look-alike for each as it stands."""
    rng = random.Random(seed)
    codes, truth = np.zeros((3 * len(texts), length), np.intp), np.zeros((3 * len(texts), length), np.intp)
    for row in range(len(codes)):
        text, kind = texts[row // 3], ""
        known = strict_spans(text, checked=False)
        at = rng.choice(known)[0] - rng.randrange(length // 2) if known and row % 3 == 0 else rng.randrange(len(text) + 1)
        text = text[max(at, 0):max(at, 0) + length]
        if row % 3:
            kind = rng.choice(KINDS) if row % 3 == 1 else ""
            example = _fill(rng, rng.choice(_SHAPES[kind]))
            words = text.split(" ")
            cut = len(" ".join(words[:rng.randrange(len(words) + 1)]))
            text = f"{text[:cut]} {example}{rng.choice(['', '', '.', ',', '!!', ')'])} {text[cut:].lstrip()}"
        for start, end, name in strict_spans(text, checked=False):
            truth[row, start:end] = KINDS.index(name) + 1
        if row % 3:
            truth[row, cut + 1:cut + 1 + len(example)] = KINDS.index(kind) + 1 if kind else 0
        codes[row, :len(text)] = _codes(text)[:length]
    return codes, truth


def train(docs: DataFrame, sample: int = 3000) -> Model:
    """Train on ``sample`` documents of ``docs`` (doc_id, text) at most, picked by a hash of their ids.

    Of each, a piece of up to 2,000 characters is used.  Without any text, the
    invented examples stand alone.  One task trains, so a lost executor only
    repeats it, and numpy keeps to the task's cores."""
    piece = F.substring("text", F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - 2000, F.lit(1))).cast("int") + 1, F.lit(2000))
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 32)
    few = place < int(min(1.0, 4 * sample / max(docs.count(), 1)) * (1 << 32))  # so that the sort is small at any size
    picked = docs.where(few & (F.length("text") > 0)).select(F.xxhash64("doc_id").alias("by"), piece.alias("text"))
    texts = picked.orderBy("by", "text").limit(sample).agg(F.sort_array(F.collect_list("text")).alias("texts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in nonempty(batches):
            model = fit(*labelled_windows(batch.column(0)[0].as_py() or [" "] * 100))
            yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in model]), pa.array([list(w.shape) for w in model])], ["w", "shape"])

    return Model(*[np.frombuffer(row.w, np.float32).reshape(row.shape) for row in texts.mapInArrow(run, "w binary, shape array<long>").collect()])


def _plausible(text: str, kind: str) -> bool:
    digits = len(_digits(text))
    return {"email": "@" in text, "ip": 4 <= digits <= 12 and len(re.findall("[0-9]+", text)) == 4,
            "card": 12 <= digits <= 19, "phone": 9 <= digits <= 15}[kind]


def _labelled(texts: list[str], model: Model) -> Iterator[np.ndarray]:
    """Label of every character of each text, from overlapping windows."""
    stride = _WINDOW - _OVERLAP
    counts = [max(1, -(-(len(text) - _OVERLAP) // stride)) for text in texts]
    codes = np.zeros((sum(counts), _WINDOW), np.intp)
    row = 0
    for text, count in zip(texts, counts, strict=True):
        padded = np.zeros(count * stride + _OVERLAP, np.intp)
        padded[:len(text)] = _codes(text)
        codes[row:row + count] = np.lib.stride_tricks.sliding_window_view(padded, _WINDOW)[::stride]
        row += count
    found = np.concatenate([decode(codes[i:i + _ROUND_WINDOWS].T, model).T for i in range(0, len(codes), _ROUND_WINDOWS)])
    half, row = _OVERLAP // 2, 0
    for text, count in zip(texts, counts, strict=True):
        own = found[row:row + count]
        yield np.concatenate([own[0, :half], own[:, half:half + stride].ravel(), own[-1, half + stride:]])[:len(text)]
        row += count


def _added(text: str, labels: np.ndarray, known: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """Runs of one label that can be what they are labelled as and overlap no known span."""
    edges = np.flatnonzero(np.diff(labels, prepend=0, append=0))
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if labels[start]:
            kind, part = KINDS[labels[start] - 1], text[start:end]
            start, end = start + len(part) - len(part.lstrip()), end - len(part) + len(part.rstrip())
            if _plausible(part, kind) and all(end <= s or e <= start for s, e, _ in known):
                yield start, end, kind


def _rows(doc_ids: list, texts: list[str], model: Model) -> pa.RecordBatch:
    spans = []
    for text, labels in zip(texts, _labelled(texts, model), strict=True):
        strict = strict_spans(text)
        found = [(*s, True) for s in strict] + [(*s, False) for s in _added(text, labels, strict)]
        spans.append([{"kind": kind, "start": start, "end": end, "strict": sure} for start, end, kind, sure in sorted(
            found, key=lambda s: (s[0], KINDS.index(s[2])))])
    kind = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "strict": pa.bool_()})
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(spans, pa.list_(kind))], ["doc_id", "spans"])


def personal_data(docs: DataFrame, model: Model) -> DataFrame:
    """Personal data in every text of ``docs`` (doc_id long, text): (doc_id, spans).

    Spans count code points, ``end`` is exclusive; ``strict`` marks what the patterns
    find, the others are the model's and overlap none of these.  Null and empty texts
    have no spans; every row gives one row, and other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        for batch in nonempty(batches):
            doc_ids, texts, held = [], [], 0
            for doc_id, text in zip(column(batch, "doc_id").to_pylist(), column(batch, "text"), strict=True):
                doc_ids.append(doc_id)
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held > _ROUND_WINDOWS * _WINDOW:
                    yield _rows(doc_ids, texts, model)
                    doc_ids, texts, held = [], [], 0
            if doc_ids:
                yield _rows(doc_ids, texts, model)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {SCHEMA}")

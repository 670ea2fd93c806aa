"""Personal data: patterns against plain regular expressions, gradients against differences, held-out spans.

All addresses and numbers are made up for these tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from obslake.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WORDS = "the harbour master wrote down every ship that came in before noon and sent the list to town".split()


def plain(text):
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match.group() if c in "0123456789"]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.group().split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((*match.span(), kind))
    return sorted(found, key=lambda s: (s[0], list(PLAIN).index(s[2])))


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(2)
    texts = ["".join(rng.choice("09a@.+- (1") for _ in range(rng.randint(0, 60))) for _ in range(20000)]
    texts += ["4111 1111 1111 1111 and 4111-1111-1111-1112", "000255.1.1.1 256.1.1.1 0001.2.3.4.5.6.7.8", "@a.b@c.d.e x@@y.z",
              "+1 (017) 555-7713 +49 30 1234567-", "a@b a@b. a@b.c-", "٣٣٣.1.1.1 ä.b@c.de", "0" * 30 + " 0000000000000"]
    assert sum(bool(plain(text)) for text in texts) > 500
    for text in texts:
        assert pii.strict_spans(text) == plain(text), text


def test_patterns_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "+1" * 150_000, "1." * 150_000, "a@" * 150_000):
        pii.strict_spans(text)


def test_gradients_equal_differences():
    rng = np.random.default_rng(4)
    model = pii.Model(*[rng.normal(0, 0.3, shape) for shape in [(2, 97, 32), (2, 8, 32), (17, 5), (5, 5)]])
    codes, truth = rng.integers(0, 97, (4, 1)), rng.integers(0, 5, (4, 1))

    def log_probability(model):
        scores = pii._scores(codes, model)[0][:, 0]
        paths = np.stack(np.meshgrid(*[range(5)] * 4, indexing="ij"), -1).reshape(-1, 4)
        every = scores[range(4), paths].sum(1) + model.moves[paths[:, :-1], paths[:, 1:]].sum(1)
        own = truth[:, 0]
        assert every.argmax() == (pii.decode(codes, model)[:, 0] * [125, 25, 5, 1]).sum()
        return scores[range(4), own].sum() + model.moves[own[:-1], own[1:]].sum() - np.log(np.exp(every).sum())

    found = pii.gradients(codes, truth, model)
    for weight, gradient in zip(model, found, strict=True):
        for at in [tuple(rng.integers(0, n) for n in weight.shape) for _ in range(5)] + [np.unravel_index(np.abs(gradient).argmax(), weight.shape)]:
            kept = weight[at]
            weight[at] = kept + 1e-3
            above = log_probability(model)
            weight[at] = kept - 1e-3
            below = log_probability(model)
            weight[at] = kept
            assert (above - below) / 2e-3 == pytest.approx(gradient[at], abs=1e-3)


@pytest.fixture(scope="module")
def found(spark):
    rng = random.Random(6)

    def prose(n):
        return " ".join(rng.choice(WORDS) for _ in range(n))

    rows, hidden = [], {}
    for i in range(200):
        number = "".join(rng.choice("0123456789") for _ in range(16))
        before = prose(rng.randint(0, 400))
        rows.append((i, f"{before} {number} {prose(20)}" if i % 2 else f"{before} in 1907, 3.5 miles"))
        if i % 2:
            hidden[i] = len(before) + 1
    rows += [(500, None), (501, ""), (502, "write to anna.berg@post.example or +49 30 1234567"), (None, "10.0.0.1"), (502, "x"),
             (503, f"{prose(30_000)} 10.20.30.40")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = pii.train(docs)
    return rows, hidden, pii.personal_data(docs, model).collect()


def test_model_finds_mistyped_cards_and_leaves_prose_alone(found):
    _, hidden, spans = found
    cards = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == "card"] for r in spans if r.doc_id is not None and r.doc_id < 200}
    assert sum((at, at + 16) in cards[i] for i, at in hidden.items()) >= 90
    assert sum(bool(cards[i]) for i in cards if i not in hidden) <= 2


def test_odd_rows_and_strict_spans(found):
    rows, _, spans = found
    assert len(spans) == len(rows)
    for (doc_id, text), row in zip(rows, sorted(spans, key=lambda r: [x[0] for x in rows].index(r.doc_id)), strict=False):
        if doc_id == row.doc_id and doc_id != 502:
            assert [(s.start, s.end, s.kind) for s in row.spans if s.strict] == plain(text or "")


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pii.personal_data(none, pii.train(none)).collect() == []

"""Spelling groups against an edit test of all pairs.

All words are made up for these tests."""

from __future__ import annotations

import random

from obslake.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, n, len(near[word]), form[word], counts.get(form[word]), root))
    return rows


def rows(frame):
    return [(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in frame.collect()]


def test_groups_equal_an_edit_test_of_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))): rng.choice([3, 3, 6, 12, 25, 50]) for _ in range(300)}
    counts |= {"harbour" + "s" * i: 2 ** i * 3 for i in range(9)}  # a long chain of forms
    counts |= {"Évora": 4, "évora": 9, "x" * 500: 3, "x" * 501: 7}
    counted = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = rows(spelling.variants(counted))
    assert len(found) == len(counts) and set(found) == expected(counts)
    monkeypatch.setattr(spelling, "_PART_WORDS", 3)
    found = rows(spelling.variants(counted))
    assert len(found) == len(counts) and set(found) == expected(counts)


def test_words_of_texts(spark):
    texts = ["Straße STRASSE straße, Straße", "ÉCOLE École ÉCOLE école-ÉCOLE", None, "", "abc abc abc x2y", "harbour " * 5000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = {r.word: r.n for r in spelling.count_words(docs, min_length=4, min_count=2).collect()}
    assert found == {"straße": 3, "École": 4, "harbour": 5000}  # É stays as it is


def test_no_words(spark):
    assert spelling.variants(spelling.count_words(spark.createDataFrame([], "text string"))).collect() == []

"""Aligned token ids against a byte-by-byte reading of both tokenizers' own output.

All texts are made up for these tests."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from obslake.llm import align

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [
    "The lighthouse keeper's ledger (1907) isn't lost, he'll say.", "a  b \n\n  c\t d ", " leading", "  ", "x", "\n",
    "<|endoftext|> <s> </s> are plain text here", "日本語 テキスト", "x　y  z", "naïve café – “quoted”…", "▁ is spelled as a space",
    "internationalisation " * 300, "\x1c \x00 b", "unbroken" * 40, "", None, "x", "emoji 🙂🙂 ok",
]


def brute(text):
    """(ids, ids, groups, links) by walking over the bytes."""
    tokenizer, pieces = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True
    a, b = tokenizer.encode(f" {text}", add_special_tokens=False), pieces.encode(text)
    spelled = [pieces.id_to_piece(i) for i in b]
    lengths_b = [1 if re.fullmatch("<0x..>", p) else len(p.replace("▁", " ").encode()) for p in spelled]
    ends_a, ends_b = list(accumulate(map(len, a.tokens))), list(accumulate(lengths_b))  # one character a byte
    assert ByteLevel().decode(a.tokens) == f" {text}"
    owner = [(sum(e <= at for e in ends_a), sum(e <= at for e in ends_b)) for at in range(ends_a[-1])]
    links = Counter((a.ids[i], b[j]) for i, j in dict.fromkeys(owner))
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append(",".join(map(str, a.ids[i:k])) + "|" + ",".join(map(str, b[j:m])))
        i, j = k, m
    return len(a.ids), len(b), ";".join(groups), links


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(None, "x", None), (3, "x", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_a string")


def test_alignment_equals_a_walk_over_the_bytes(docs):
    found = align.align(docs, BYTE_LEVEL, PIECES).collect()
    assert len(found) == len(TEXTS) + 2
    for row, text in zip(sorted(found[:len(TEXTS)], key=lambda r: r.doc_id), TEXTS, strict=True):
        if not text or "▁" in text:
            assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups, row.links) == (0, 0, 0, 0, "", [])
            continue
        n_a, n_b, groups, links = brute(text)
        assert (row.n_a, row.n_b, row.groups, row.n_groups) == (n_a, n_b, groups, groups.count(";") + 1), text
        assert {(link.a, link.b): link.n for link in row.links} == links and row.n_links == links.total()


def test_links_are_weighed_by_the_whole_corpus(docs):
    found = align.with_link_counts(align.align(docs, BYTE_LEVEL, PIECES)).collect()
    links = {i: brute(text)[3] for i, text in enumerate(TEXTS) if text and "▁" not in text}
    repeated = brute("x")[3]
    total = sum(links.values(), Counter()) + repeated + repeated
    best = {b: max(n for (_, other), n in total.items() if other == b) for _, b in total}
    expected = Counter()
    for part in [links.get(i, Counter()) for i in range(len(TEXTS))] + [repeated, repeated]:
        expected[sum(n for link, n in part.items() if total[link] == best[link[1]]),
                 sum(n * total[link] for link, n in part.items())] += 1
    assert Counter((row.n_best, row.count_sum) for row in found) == expected


def test_no_documents(docs):
    assert align.with_link_counts(align.align(docs.limit(0), BYTE_LEVEL, PIECES)).collect() == []

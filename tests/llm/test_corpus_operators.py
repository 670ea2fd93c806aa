"""The corpus operators against brute force, round trips and held-out rows.

All texts are made up for these tests."""

from __future__ import annotations

import math
import os
import random
import struct
import sys
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from obslake.llm import chat, decontaminate, html, language, maxent, mixing, simhash, tokens, topk, warc
from obslake.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, size string"


def sentence(rng: random.Random, letters: str, n: int) -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Two invented languages, with null, empty, repeated and very long texts and a clashing column ``size``."""
    rng = random.Random(5)
    rows = []
    for i in range(120):
        lang = "aa" if i % 2 else "bb"
        text = sentence(rng, "abcdefg" if i % 2 else "nopqrst", rng.randint(5, 60))
        rows.append((i, text, lang, f"s{i % 3}", "x"))
    rows += [(200, None, None, None, None), (201, "", "aa", "s0", ""), (202, rows[3][1], "aa", None, "x"),
             (203, rows[3][1], None, "s1", "x"), (204, "12 34 !!", "bb", "s2", "x"),
             (205, sentence(rng, "abcdefg", 30_000), "aa", "s2", "x"), (206, rows[5][1] + " abc", "aa", "s1", "x")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}}


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 5])
def test_links_connect_what_all_pairs_connect(spark, distance):
    rng = random.Random(distance)
    prints = {0, (1 << 64) - 1}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(5):
            prints.add(value)
            for _ in range(rng.randint(1, 5)):
                value ^= 1 << rng.randrange(64)
    signed = {p: struct.unpack("q", struct.pack("Q", p))[0] for p in prints}
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= distance:
                root[top(a)] = top(b)
    want = Counter(frozenset(signed[q] for q in prints if top(q) == top(p)) for p in prints)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed.values()], "fp long"), distance)
    groups = connected_components(links).collect()
    got = {}
    for r in groups:
        got.setdefault(r.root, set()).add(r.node)
    assert {frozenset(g) for g in got.values()} == {g for g in want if len(g) > 1}


def test_near_duplicates_keep_one_of_each_group(spark, docs, none):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert (found[3], found[202], found[203], found[201]) == (3, 3, 3, 200)
    kept = simhash.keep_first(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(found.values()))
    assert simhash.keep_first(none).count() == 0


def test_mix_reaches_its_targets(docs, none):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count() and {r.copies for r in rows} <= {0, 1, 2}
    size = {r.doc_id: len((r.text or "").split()) for r in docs.collect()}
    assert all(r["size"] == size[r.doc_id] for r in rows)
    by_target = {}
    for r in rows:
        by_target.setdefault((r.target, r.source_size), []).append(r)
    assert len(by_target) == 4
    for (target, _), found in by_target.items():
        assert abs(target - sum(r.copies * r["size"] + r.part for r in found)) <= 1
        assert all(r.copies * r["size"] + r.part <= 2 * r["size"] for r in found) and sum(r.part > 0 for r in found) <= 1
    taken = Counter(r.doc_id for r in mixing.take(docs).collect())
    assert taken == Counter({r.doc_id: r.copies for r in rows if r.copies})
    assert mixing.mix(none).count() == mixing.take(none).count() == 0


def test_large_document_is_taken_in_part(spark):
    rows = [(i, "word " * (1000 if i == 0 else 10), "s") for i in range(11)] + [(20, "word " * 700, None), (20, "word " * 700, None)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=Fraction(5, 4)).collect()
    for size in (1100, 1400):
        source = [r for r in found if r.source_size == size]
        assert abs(source[0].target - sum(r.copies * r["size"] + r.part for r in source)) <= 2


def test_budgets_share_out_what_full_sources_leave():
    found = mixing.budgets({"a": 10, "b": 1000, None: 500})
    assert float(found["a"]) == 20 and math.isclose(float(sum(found.values())), 1.5 * 1510)


def test_token_files_round_trip(docs, none):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = tokens.read_tokens(*tokens.write_tokens(docs, file, 1)).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(file), 0
    for row, doc in zip(got, docs.orderBy("doc_id").collect(), strict=True):
        want = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.ids) == (doc.doc_id, start, want)
        start += len(want)
    assert tokens.read_tokens(*tokens.write_tokens(none, file, 1)).count() == 0


def test_words_are_encoded_as_in_their_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = tokens.WordEncoder(file.read())
    texts = ["He said “hello”. Then", "«oui», non", "the dogs'. Cats'!", "(and so on …) end", "a\\. b\\\\!?", "x <|ENDOFTEXT|> Y",
             "x <|endoftext|>Y. Z", "A<|b|>C D", "it's. IT'S! 12. é. É!) ...", "don't'. '.' .' \"Well,\" she", "日本。). ²."]
    # Invented words: all short mixes of letters, digits and punctuation.
    rng = random.Random(2)
    texts += ["".join(rng.choice("aS1é'\"”…».,)\\<|>_ ") for _ in range(12)) for _ in range(3000)]
    for text in texts:
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == want, text


def test_packed_ranks_of_every_length():
    ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], "<u4")
    for n in range(len(ranks) + 1):
        assert (tokens.unpack(*tokens.pack(ranks[:n]), n) == ranks[:n]).all()


def test_languages_of_held_out_and_mixed_texts(docs, none):
    model = language.train(docs.where("doc_id % 3 != 1"))
    rows = docs.where("doc_id % 3 = 1 and doc_id < 200").select("lang", language.languages(F.col("text"), model)["lang"].alias("got"))
    assert all(r.lang == r.got for r in rows.collect())
    assert [s["lang"] for s in model.label(b"abc def gab fed cab bad " * 5 + b"nop qrs ton son rot top " * 4)["spans"]] == ["aa", "bb"]
    assert model.label(None)["lang"] == model.label(b"12 !")["lang"] == "und"
    assert language.train(none).label(b"abc")["lang"] == "und"


def test_scores_follow_counts_and_beat_them(docs, none):
    held = F.col("doc_id") % 10 == 0
    rows = {r.doc_id: r for r in maxent.score_documents(docs, held).collect()}
    words = {r.doc_id: [*(r.text or "").split(), ""] for r in docs.collect()}
    counts = Counter(w for i, found in words.items() if i % 10 for w in found)
    total, distinct = sum(counts.values()), len(counts)
    for i, found in words.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in found)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-6)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(found), sum(w in counts for w in found))
    out = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in out) > sum(r.base_score for r in out)
    assert maxent.score_documents(none, held).count() == 0


def test_documents_without_labels_stay_in_the_corpus(spark, docs):
    for found in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        kept = corpus_pipeline.keep_known_languages(spark, found, "")
        assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()} == {200, 201, 204}


def test_short_texts_and_text_ends_are_learned(spark):
    texts = ["one two three", "two one", "three two one one"] * 30
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in maxent.score_documents(table, F.lit(False)).collect()}
    assert all(r.score > r.base_score + 0.2 for r in rows.values())
    binary = table.select(F.col("text").cast("binary"))
    known = maxent.vocabulary(maxent.count_words(binary))
    batch = binary.toArrow().to_batches()
    classes = np.concatenate([part[:, 4:] for part in maxent.examples(iter(batch), known, 1024)])
    ends = np.column_stack(known.classes(np.array([known.ids[maxent.END]])))
    assert len(classes) == sum(len(t.split()) + 1 for t in texts)
    assert (classes == ends).all(axis=1).sum() == len(texts)


def test_model_texts_are_encoded_together():
    texts = [None, "", " \t", "One two\x0bTHREE", "\u00c9t\u00e9\x1cx 12. ", "two", "unseen\u00a0word, two one"] * 300
    found = maxent.tokens(pa.array(texts))
    want = [[*(t or "").encode().lower().split(), maxent.END] for t in texts]
    assert [[w.encode() for w in ws] for ws in found.to_pylist()] == want
    ids = {maxent.END: 0, b"two": 1, b"one": 2}
    known = maxent.Vocabulary(ids, np.ones(3), np.zeros(35, np.int64), 3, 3, np.zeros(32), np.zeros(32))
    batch = pa.RecordBatch.from_arrays([pa.array(texts).cast(pa.binary())], names=["text"])
    calls = []
    sys.setprofile(lambda frame, event, _: calls.append(event))
    try:
        together = np.concatenate([*maxent.examples(iter([batch]), known, 1024)])
    finally:
        sys.setprofile(None)
    assert len(calls) < len(texts)  # the work per text and word is left to numpy and Arrow
    alone = [part for i in range(7) for part in maxent.examples(iter([batch.slice(i, 1)]), known, 1024)]
    assert (together == np.concatenate(alone * 300)).all()


def test_model_scores_are_log_softmax_of_summed_weights():
    rng = np.random.default_rng(3)
    size, n = 1 << 10, 5000
    outer, inner = rng.normal(size=(size, 64)).astype(np.float32), rng.normal(size=(size, 32)).astype(np.float32)
    model = maxent.Weights(outer, inner, rng.normal(size=64).astype(np.float32), rng.normal(size=(64, 32)).astype(np.float32))
    rows, classes = maxent.features(rng.integers(0, 900, n), size), rng.integers(0, 64, n)
    places = np.where(classes < 32, rng.integers(0, 32, n), -1)
    got = model.score(rows, classes, places)
    for i in [*range(20), 2047, 2048, n - 1]:
        by_class = outer[rows[i]].sum(axis=0, dtype=float) + model.outer_bias
        want = by_class[classes[i]] - np.log(np.exp(by_class).sum())
        if places[i] >= 0:
            own = (rows[i] * 31 + classes[i] * 257) % size
            within = inner[own].sum(axis=0, dtype=float) + model.inner_bias[classes[i]]
            want += within[places[i]] - np.log(np.exp(within).sum())
        assert math.isclose(got[i], want, abs_tol=1e-4)


def test_slopes_are_summed_per_feature_row():
    rng = np.random.default_rng(4)
    for high in (3, 50, 1000):
        rows, slope = rng.integers(0, high, (700, 4)), rng.normal(size=(700, 8)).astype(np.float32)
        want = np.zeros((high, 8))
        np.add.at(want, rows.ravel(), np.repeat(slope, 4, axis=0))
        found, times, sums = maxent._row_sums(rows, slope)
        assert sorted(found) == sorted(set(rows.ravel().tolist()))
        assert (times == np.bincount(rows.ravel(), minlength=high)[found]).all()
        assert np.allclose(sums, want[found], atol=1e-3)


def test_reordered_benchmark_passages_are_found(spark, docs):
    item = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (None, item)], "item_id long, text string")
    rows = [(1, f"x y {item}. z"), (2, "seven eight nine ten eleven twelve - One, two three four FIVE six"),
            (3, "one two three four five and no more"), (4, None), (5, "")]
    found = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.l for r in found.select("doc_id", decontaminate.leaks(F.col("text"), items).alias("l")).collect()}
    assert [[(x.item_id, x.coverage) for x in got[i]] for i in range(1, 6)] == [[(1, 1.0)], [(1, 1.0)], [], [], []]
    assert decontaminate.decontaminate(docs, items.limit(0)).count() == docs.count()


def test_main_text_leaves_other_parts_out():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href=x>Home</a></nav>
      <div class="sidebar"><p>Read this too, it is long enough.</p></div><article><h1>Head &amp; line</h1>
      <p>First   text, with <b>bold</b> words.<p>Short.</article><div id=comments><p>I like it, really.</p></div>
      <footer>&copy; us</footer></body>"""
    assert html.main_text(page) == "Head & line\nFirst text, with bold words.\nShort."
    assert html.main_text(None) == html.main_text("") == html.main_text("<p") == ""


def test_main_text_survives_names_on_its_wrapper():
    text = "<p>First words, of some length.</p><p>Second words, also long.</p>"
    want = "First words, of some length.\nSecond words, also long."
    for start, end in (('<div class="content has-sidebar">', "</div>"), ('<div id="search-results">', "</div>"),
                       ('<form action="/">', "</form>"), ('<form><div class="page sidebar">', "</div></form>")):
        for inner in (text, f"<article>{text}</article>"):
            page = f'<body>{start}{inner}<div class="ad-slot">Buy, now.</div>{end}<div id=comments>I like it.</div></body>'
            assert html.main_text(page) == want
    talk = "<article>Long talk, much longer than the text. And on, and on, and on it goes.</article>"
    assert html.main_text(f'<article>{text}</article><div class="comments">{talk}</div>') == want


def test_main_text_keeps_an_articles_lists_of_links():
    names = [f"Source {i} with a rather long name" for i in range(20)]
    links = "<ul>" + "".join(f"<li><a href=x>{n}</a></li>" for n in names) + "</ul>"
    page = f"<body><div>{links.replace('Source', 'Menu')}</div><article><p>Some words, with a point.</p>{links}</article></body>"
    assert html.main_text(page) == "\n".join(["Some words, with a point.", *names])


def test_main_text_drops_nothing_inside_the_text():
    words = "Words of some length, as prose has them, and a point."
    for start, end in (("<article>", "</article>"), ("<div class=text>", "</div>")):
        for part, kept in (("<div>Short</div>", ["Short"]), ("<div class=caption>A boat</div>", ["A boat"]),
                           (f"<section id=search><p>{words}</p></section>", [words]),
                           ("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p>", ["So x=2 holds."]),
                           ("<div class=search>Find</div>", []), ("<div class=ad>Buy this, now.</div>", [])):
            page = f"<body><div>Top</div>{start}<p>{words}</p>{part}<p>{words}</p>{end}<div>Rights kept</div></body>"
            assert html.main_text(page) == "\n".join([words, *kept, words])


def test_main_text_of_pages_made_of_div_elements_alone():
    words = "Words of some length, as prose has them, and a point."
    page = f"""<div class=a><div class=b><div>Home</div><div>News</div><div>About us</div></div><div class=c><div>{words}</div>
      <div>Short one.</div><div>{words}</div></div><div class=d><div>More to read</div><div>All rights kept</div></div></div>"""
    assert html.main_text(page) == f"{words}\nShort one.\n{words}"


def test_archives_round_trip(spark):
    long = "é" * 700
    rows = [(1, "u1", long), (2, None, long), (3, "u3", "short"), (4, "u4", "short"), (5, "u5", None), (None, "u6", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(*warc.write_archives(pages), payloads=True).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if i} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    assert got[2].payload.decode() == long and got[1].payload_bytes == 1400 and got[1].payload is None
    assert warc.read_archives(*warc.write_archives(pages.limit(0))).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=8).tolist() for i in range(400)}
    vectors[7] = vectors[8] = vectors[0]  # ties
    rows = [*vectors.items(), (900, None), (901, [None] * 8), (902, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    got = {}
    for r in topk.top_k(table, table.where("id % 100 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors.items()}
    for q in (0, 100, 200, 300):
        want = sorted(((i, int(whole[q] @ v)) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))
        assert got.pop(q) == want[:5]
    assert not got and topk.top_k(table.limit(0), table).count() == 0


def test_large_and_empty_vectors_take_part(spark):
    vectors = {0: [1.0, -2.0], 1: [3e8, 1.0], 2: [-4e12, 0.5], 3: [], 4: [1e300, 0.0], 5: [2e6, 2e6], 100: [5e7, 1e3]}
    table = spark.createDataFrame(list(vectors.items()), "id long, vector array<double>")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items() if i != 4}
    got = {}
    for r in topk.top_k(table, table.where("id in (0, 3, 100)"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    most = 2 ** 63 - 1
    for q in (0, 3, 100):
        scores = {i: sum(a * b for a, b in zip(whole[q], v, strict=False)) for i, v in whole.items() if i != q}
        assert got[q] == sorted(((i, min(max(s, -most), most)) for i, s in scores.items()), key=lambda x: (-x[1], x[0]))


def test_transcripts_are_cut_into_turns(spark):
    parts = [("user", "User: how are you?"), ("assistant", "Assistant: well\nthank you")] * 3
    table = spark.createDataFrame([(parts,)] * 4, "parts array<struct<role:string,text:string>>")
    model = chat.train(table)
    found = model.turns("Human: is it so?\nBot: yes, it is\nand more\n\nHuman: fine")
    assert found == [{"role": "user", "text": "is it so?"}, {"role": "assistant", "text": "yes, it is\nand more"},
                     {"role": "user", "text": "fine"}]
    assert model.turns(None) == model.turns(" \n") == [] and chat.train(table.limit(0)).turns("x")

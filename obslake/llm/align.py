"""Two tokenizers' ids of the same texts, aligned where tokens of both end.

The first tokenizer spells bytes (byte-level pairs), the second pieces with byte
fallback.  Both encode a space and the text.  The byte offsets at which tokens
end are the keys of one dictionary per tokenizer; the sorted keys that both have
cut the id lists into groups.  Inside a group, tokens whose bytes overlap are
linked.

No token of either kind goes on from a word into the space behind it, so texts
are aligned word by word and each worker remembers the words it has met.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from obslake.llm.common import column, materialise, nonempty

SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a int, b int, n int>>"
_LINK = np.dtype([("a", "<u4"), ("b", "<u4")])
# How byte-level tokenizers split a text before they merge bytes.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BEYOND_LATIN = "\u0370"  # below, all Unicode versions have the same letters and digits
_WORD_STARTS = re.compile(r"(?<=\S)(?= \s*\S)")
_WIDE_GAP = re.compile(r"\s | \Z")  # elsewhere, every space starts a word
_CACHED_WORDS = 500_000
_CACHED_LENGTH = 64
_BATCH_LINKS = 2_000_000
_NOTHING = (0, 0, 0, b"", b"")


def _byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """Bytes of every id.  Tokens spell printable Latin-1 bytes as themselves and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    spelled = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    return [bytes(spelled[c] for c in tokenizer.id_to_token(i)) if tokenizer.id_to_token(i)[0] in spelled else b""
            for i in range(tokenizer.get_vocab_size())]


def _piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """Bytes of every id: a piece's text with U+2581 as a space, or the one byte it stands for."""
    return [bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]


def cut(ends_a: list[int], ends_b: list[int]) -> Iterator[tuple[int, int]]:
    """Positions in both id lists, behind the tokens that end at the same byte offset."""
    index_a = {end: i for i, end in enumerate(ends_a, 1)}
    index_b = {end: i for i, end in enumerate(ends_b, 1)}
    return ((index_a[end], index_b[end]) for end in sorted(index_a.keys() & index_b.keys()))


class WordAligner(dict):
    """Alignments of words with the space before them, remembered.

    Each is (ids of the first tokenizer, of the second, groups, the groups as
    text, links), or None where a tokenizer's tokens don't spell the word."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        super().__init__()
        self.a = Tokenizer.from_str(byte_level_json)
        self.a.encode_special_tokens = True  # their names in a text are plain text
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a, self.bytes_b = _byte_level_tokens(self.a), _piece_tokens(self.b)
        ranks = {token: i for i, token in enumerate(self.bytes_a) if token}
        self.latin = tiktoken.Encoding("latin", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def align(self, text: str) -> tuple | None:
        """Align ``text`` with a space before it."""
        spaced = f" {text}"
        a = self.latin.encode_ordinary(spaced) if max(spaced) < _BEYOND_LATIN else self.a.encode(
            spaced, add_special_tokens=False).ids
        b = self.b.encode(text)  # it adds the space itself
        parts_a, parts_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        if not b"".join(parts_a) == b"".join(parts_b) == spaced.encode():
            return None
        ends_a, ends_b = list(accumulate(map(len, parts_a))), list(accumulate(map(len, parts_b)))
        groups, links, i, j = [], [], 0, 0
        for next_i, next_j in cut(ends_a, ends_b):
            groups.append(f"{','.join(map(str, a[i:next_i]))}|{','.join(map(str, b[j:next_j]))}")
            while i < next_i and j < next_j:  # the two tokens overlap; go on behind the one that ends first
                links += a[i], b[j]
                first, second = ends_a[i], ends_b[j]
                i, j = i + (first <= second), j + (second <= first)
        return len(a), len(b), len(groups), ";".join(groups).encode(), array("I", links).tobytes()

    def __missing__(self, word: str) -> tuple | None:
        found = self.align(word)
        if len(word) <= _CACHED_LENGTH:
            self[word] = found
        return found

    def document(self, text: str) -> tuple:
        """The alignment of a whole text, all zero or empty if there is none."""
        if not text:
            return _NOTHING
        if len(self) > _CACHED_WORDS:
            self.clear()
        spaced = f" {text}"
        words = [word[1:] for word in _WORD_STARTS.split(spaced)] if _WIDE_GAP.search(spaced) else text.split(" ")
        found = [self[word] for word in words]
        if None in found:
            return self.align(text) or _NOTHING
        n_a, n_b, n_groups, groups, links = zip(*found, strict=True)
        return sum(n_a), sum(n_b), sum(n_groups), b";".join(groups), b"".join(links)


@lru_cache(maxsize=1)
def _aligner(byte_level_json: str, piece_model: bytes) -> WordAligner:
    """The worker's aligner, which keeps its words from task to task."""
    return WordAligner(byte_level_json, piece_model)


def _decoded(text: pa.Scalar) -> str:
    try:
        return (text.as_py() or b"").decode()
    except UnicodeDecodeError:
        return ""


def _rows(doc_ids: list, found: list[tuple]) -> pa.RecordBatch:
    n_a, n_b, n_groups, groups, links = zip(*found, strict=True)
    distinct = [np.unique(np.frombuffer(part, "<u8"), return_counts=True) for part in links]
    pairs = np.concatenate([pair for pair, _ in distinct]).view(_LINK)
    times = np.concatenate([n for _, n in distinct])
    values = pa.StructArray.from_arrays(
        [pa.array(pairs["a"].astype("i4")), pa.array(pairs["b"].astype("i4")), pa.array(times.astype("i4"))], ["a", "b", "n"])
    offsets = np.cumsum([0] + [len(pair) for pair, _ in distinct]).astype("i4")
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(n_groups, pa.int64()),
         pa.array([len(part) // _LINK.itemsize for part in links], pa.int64()), pa.array(map(bytes.decode, groups), pa.string()),
         pa.ListArray.from_arrays(offsets, values)],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])


def align(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align both tokenizers' ids of every text of ``docs`` (doc_id long, text).

    ``groups`` writes the groups as ``a1,a2|b1;a3|b2``, decimal ids in order;
    ``links`` lists the linked id pairs and how often each occurs.  Special
    tokens' names are plain text.  Null and empty texts, texts that are not UTF-8,
    and texts that one tokenizer's tokens don't spell have zeros, an empty ``groups``
    and no links.  Every row gives one row, repeated ones too; other columns are ignored."""
    context = docs.sparkSession.sparkContext
    with open(byte_level_file, encoding="utf-8") as file:
        byte_level = context.broadcast(file.read())
    with open(piece_file, "rb") as file:
        pieces = context.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level.value, pieces.value)
        for batch in nonempty(batches):
            doc_ids, found, held = [], [], 0
            for doc_id, text in zip(column(batch, "doc_id").to_pylist(), column(batch, "text"), strict=True):
                doc_ids.append(doc_id)
                found.append(aligner.document(_decoded(text)))
                held += found[-1][0] + found[-1][1]
                if held > _BATCH_LINKS:
                    yield _rows(doc_ids, found)
                    doc_ids, found, held = [], [], 0
            if doc_ids:
                yield _rows(doc_ids, found)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id long, {SCHEMA}")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by two sums over them that weigh each link by the whole corpus.

    A link's count is how many links of all texts join the same two ids.
    ``n_best`` is the number of links whose count no other partner of their second
    id exceeds, ``count_sum`` the sum of all links' counts.  Id pairs are counted
    in the tasks first; their table has at most one row per pair of ids and is joined,
    so it may outgrow a broadcast."""
    kept = materialise(aligned.withColumn("row", F.monotonically_increasing_id()), "alignments")
    links = kept.select("row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    best = F.col("count") == F.max("count").over(Window.partitionBy("b"))
    counts = materialise(counts.withColumn("best", best), "link-counts")
    sums = links.join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return kept.drop("links").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).drop("row")

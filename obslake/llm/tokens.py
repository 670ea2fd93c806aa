"""Token ids in binary files: frequency-ranked, byte-aligned, with separate control bytes.

Ids are replaced by their rank among the ids of their block, so frequent ones take
one byte, and no pass over the corpus is needed to count them first.  A block stores, for every four ids, one control byte (two bits per id, its length
less one) and then the ids' bytes without padding.  Numpy decodes a block by
looking the control bytes up in a table.

A file is a row of blocks.  Each starts with five little-endian 64-bit numbers:
documents, ids, control bytes, data bytes, and the size of the rank table.  The
doc_ids, each document's number of ids, the rank table (32-bit ids, the most
frequent first), the control bytes and the data follow.  Files hold documents in
ascending doc_id order, and so does the list of files by ``first_id``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from obslake.llm.common import NewFile, column, materialise, nonempty, open_store, read_exactly, words
from obslake.session import scratch_dir

NO_ID = np.iinfo(np.int64).min
_FILES = "name string, first_id long, tokens long"
_BLOCK_TOKENS = 4 << 20
_CACHED_WORDS = 700_000
_CACHED_LENGTH = 64
_SPECIAL = b"<|"  # special tokens start with it
_PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"
# Per control byte: the lengths of its four ids, and which of their sixteen bytes are stored.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1
_STORED = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Ranks (unsigned 32-bit) to control bytes and data bytes."""
    padded = np.zeros(-len(ranks) % 4 + len(ranks), "<u4")
    padded[:len(ranks)] = ranks
    sizes = ((padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)).reshape(-1, 4)
    control = (sizes << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 16)[_STORED[control]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks that ``pack`` stored."""
    codes = np.frombuffer(control, np.uint8)
    out = np.zeros((len(codes), 16), np.uint8)
    out[_STORED[codes]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()[:count]


class WordEncoder(dict):
    """Ids of single words, remembered: little-endian 32-bit numbers by word.

    Whole texts are encoded word by word.  That is exact for tokenizers that
    ignore case, drop spaces, and split between a letter or digit and the
    punctuation behind it.  Words have A-Z in lower case, except those that may
    hold a special token, whose case counts."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_PUNCTUATION)
        if _SPECIAL in word:
            ids = self.tokenizer.encode(word.decode(errors="replace"), add_special_tokens=False).ids
        elif len(stem) < len(word) and stem[-1:].isalnum():  # a run of punctuation stays whole
            return self._keep(word, self[stem] + self[word[len(stem):]])
        elif word.isalpha():
            ids = [token.id for token in self.model.tokenize(word.decode())]
        else:
            text = self.tokenizer.normalizer.normalize_str(word.decode(errors="replace"))
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ids = [token.id for piece, _ in pieces for token in self.model.tokenize(piece)]
        return self._keep(word, np.array(ids, "<u4").tobytes())

    def _keep(self, word: bytes, ids: bytes) -> bytes:
        if len(word) <= _CACHED_LENGTH:
            self[word] = ids
        return ids

    def encode(self, text: bytes, end: bytes = b"") -> bytes:
        """A whole text's ids, with ``end`` behind them."""
        if len(self) > _CACHED_WORDS:
            self.clear()
        found = words(text)
        if _SPECIAL in text:
            found = [word if _SPECIAL in word else word.lower() for word in text.split()]
        return b"".join(map(self.__getitem__, found)) + end


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder, which keeps its words from task to task."""
    return WordEncoder(tokenizer_json)


def _ranked(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids, the most frequent first, and the rank of each given id."""
    counts = np.bincount(ids)
    table = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), "<u4")
    ranks[table] = np.arange(len(table))
    return table.astype("<u4"), ranks[ids]


def _block(doc_ids: list[int], encoded: list[bytes]) -> Iterator[bytes]:
    table, ranks = _ranked(np.frombuffer(b"".join(encoded), "<u4"))
    control, data = pack(ranks)
    yield np.array([len(doc_ids), len(ranks), len(control), len(data), 4 * len(table)], "<i8").tobytes()
    yield np.array(doc_ids, "<i8").tobytes()
    yield (np.fromiter(map(len, encoded), "<i8", len(encoded)) // 4).tobytes()
    yield from (table.tobytes(), control, data)


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_json: str, end: bytes) -> Iterator[pa.RecordBatch]:
    encoder, file, first, tokens = _encoder(tokenizer_json), None, None, 0
    doc_ids, encoded, held = [], [], 0
    for batch in nonempty(batches):
        if file is None:
            file = NewFile(folder, ".ids")
        for doc_id, text in zip(column(batch, "doc_id").to_pylist(), column(batch, "text"), strict=True):
            doc_ids.append(NO_ID if doc_id is None else doc_id)
            first = doc_ids[0] if first is None else first
            encoded.append(encoder.encode(text.as_py() or b"", end))
            held += len(encoded[-1]) // 4
            if held >= _BLOCK_TOKENS:
                file.stream.writelines(_block(doc_ids, encoded))
                tokens, doc_ids, encoded, held = tokens + held, [], [], 0
    if file is not None:
        if doc_ids:
            file.stream.writelines(_block(doc_ids, encoded))
        file.stream.close()
        yield pa.RecordBatch.from_pylist([{"name": file.name, "first_id": first, "tokens": tokens + held}])


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None) -> tuple[str, DataFrame]:
    """Encode ``docs`` (doc_id long, text) into files; returns their folder and the list of files.

    The list (name, first_id, tokens, start) counts in ``start`` the ids of all
    files before it.  Every document ends with ``end_id``; null text counts as
    empty.  Rows that repeat a doc_id stand side by side, null doc_ids come
    first.  No documents give no files."""
    spark = docs.sparkSession
    folder = folder or scratch_dir(spark, "tokens")
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    ordered = docs.select("doc_id", F.col("text").cast("binary")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = materialise(ordered.mapInArrow(lambda b: _write(b, folder, shared.value, end), _FILES), "token-files")
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return folder, files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def blocks(folder: str, name: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Read one file block by block: doc_ids, ids per document, and all their ids."""
    store, inner = open_store(folder)
    with store.open_input_file(posixpath.join(inner, name)) as file:
        at = 0
        while at < file.size():
            docs, count, control, data, table = np.frombuffer(read_exactly(file, at, 40), "<i8").tolist()
            parts, at = [], at + 40
            for size in (8 * docs, 8 * docs, table, control, data):
                parts.append(read_exactly(file, at, size))
                at += size
            by_rank = np.frombuffer(parts[2], "<u4")
            yield (np.frombuffer(parts[0], "<i8"), np.frombuffer(parts[1], "<i8"),
                   by_rank[unpack(parts[3], parts[4], count)])


def _whole(doc_ids: np.ndarray, starts: np.ndarray, documents: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(starts), pa.array(documents, pa.list_(pa.int64()))],
        names=["doc_id", "start", "ids"])


def read_tokens(folder: str, files: DataFrame, result: Callable[..., pa.RecordBatch] = _whole,
                schema: str = "doc_id long, start long, ids array<long>") -> DataFrame:
    """Read files back, a task for each: by default (doc_id, start, ids) per document.

    ``result`` makes the rows of a block inside the task, from the doc_ids
    (``NO_ID`` for null), the number of ids before each document, and each
    document's ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in nonempty(batches):
            for row in batch.to_pylist():
                start = row["start"]
                for doc_ids, sizes, ids in blocks(folder, row["name"]):
                    ends = np.cumsum(sizes)
                    yield result(doc_ids, start + ends - sizes, np.split(ids, ends[:-1]))
                    start += len(ids)

    return files.repartition(max(1, files.count())).mapInArrow(read, schema)

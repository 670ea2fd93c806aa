"""The corpus operators applied to a folder of tables: (spark, tables_dir) to a DataFrame."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.llm import align, decontaminate, html, language, maxent, mixing, pii, simhash, tokens, topk, warc
from obslake.sources.tables import read_table


def token_digests(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Write ``docs`` as token ids and read them back: place, number and checksum of each document's ids."""

    def digest(doc_ids: np.ndarray, starts: np.ndarray, documents: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, mask=doc_ids == tokens.NO_ID), pa.array(starts),
             pa.array([len(d) for d in documents], pa.int64()),
             pa.array([zlib.crc32(d.tobytes()) for d in documents], pa.int64())],
            names=["doc_id", "start", "n_tokens", "ids_crc32"])

    folder, files = tokens.write_tokens(docs, os.path.join(tokenizer_dir, "word_bpe_49k.json"), end_id=1)
    return tokens.read_tokens(folder, files, digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents, through files."""
    return token_digests(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])


def _remainder(name: str, by: int) -> Column:
    """A fold of rows that stays the same in every run: checksum of the id's text modulo ``by``."""
    return F.crc32(F.col(name).cast("string").cast("binary")) % by


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _remainder("doc_id", 3) == 1
    found = language.languages(F.col("text"), language.train(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, learned from nine tenths of them."""
    return maxent.score_documents(read_table(spark, tables_dir, "documents"), _remainder("doc_id", 10) == 0)


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items: (doc_id, item_id, coverage)."""
    found = decontaminate.leaks(F.col("text"), read_table(spark, tables_dir, "benchmark"))
    return read_table(spark, tables_dir, "documents").select("doc_id", F.explode(found).alias("leak")).select(
        "doc_id", "leak.*")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return read_table(spark, tables_dir, "pages").select(
        "page_id", "url", html.main_texts(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("part")).alias("taken"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as web records and list the records read back."""
    return warc.read_archives(*warc.write_archives(read_table(spark, tables_dir, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best partners, by integer inner product, of every hundredth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return topk.top_k(vectors, vectors.where("id % 100 = 0"), k=10)


def align_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' ids of every document line up, and how well their links agree with the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align.align(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                          os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return align.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of what the patterns find, and all spans."""
    docs = read_table(spark, tables_dir, "documents")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = pii.personal_data(docs, pii.train(docs)).withColumn("strict", F.filter("spans", lambda s: s["strict"]))
    return found.select("doc_id", *map(number, pii.KINDS), F.sha2(listed(F.col("strict")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

"""A corpus pipeline: documents in, token files for training out.

``STAGES`` lists its steps in order.  Each takes (spark, docs, tables_dir) and
returns a DataFrame, which ``run`` writes to the shared folder and reads again as
the next step's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from obslake.llm import decontaminate, language, mixing, simhash
from obslake.llm.common import materialise
from obslake.llm.queries import token_digests
from obslake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without any letter, and null texts.

    A corpus without labels teaches no language, but is judged by the same rule."""
    model = language.train(docs)
    if not model.languages:
        return docs.where(language.has_letters(docs["text"]))
    return docs.where(language.languages(docs["text"], model)["lang"] != language.UNKNOWN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold half of a benchmark item or more."""
    return decontaminate.decontaminate(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents so that sources reach their targets; one taken twice appears twice."""
    return mixing.take(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write all documents as token ids and list where each one lies."""
    return token_digests(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send the documents of ``tables_dir`` through all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), "stage")
    return docs

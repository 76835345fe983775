"""Prepare a folder's documents for training: from raw texts to token ids.

Each stage takes what the one before it kept.  All but the last return documents with
the columns they came with.  Stages number the rows and decide on each by its number, so
documents without an id, or with one that others have too, are treated like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.llm import bpe, decontaminate, exact_dedup, language_id, simhash
from dailypulse.llm.queries import TOKENIZER, documents
from dailypulse.llm.staging import all_but_first, by_row, numbered, without, written
from dailypulse.llm.tokenizing import tokenizer_path
from dailypulse.sources.tables import read_table


def drop_texts_without_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told, which takes at least one letter."""
    docs = numbered(docs)
    found = language_id.identify(by_row(docs), language_id.learn(docs.select("document.*"), F.lit(True)))
    return without(docs, found.filter(F.col("lang_pred") == language_id.UNKNOWN).select(F.col("doc_id").alias("row")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with the same text, that with the largest id."""
    docs = numbered(docs)
    copies = exact_dedup.find_copies(by_row(docs)).filter(~F.col("kept")).select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group"))
    return without(docs, all_but_first(docs, copies, F.col("doc_id").isNull(), -F.col("doc_id").cast("decimal(20,0)")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component, that with the smallest id."""
    docs = numbered(docs)
    copies = simhash.near_duplicates(by_row(docs)).filter("doc_id != component_id").select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    return without(docs, all_but_first(docs, copies, F.col("doc_id").isNull(), F.col("doc_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no passage of a benchmark item."""
    docs = numbered(docs)
    leaks = decontaminate.find_leaks(by_row(docs), read_table(spark, sf_dir, "benchmark"))
    return without(docs, leaks.select(F.col("doc_id").alias("row")))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text as they decode."""
    return bpe.encode(docs, tokenizer_path(TOKENIZER), decode=True)


STAGES = [
    ("language", drop_texts_without_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents of ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs

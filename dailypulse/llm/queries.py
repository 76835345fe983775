"""Each corpus operator applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.llm import (
    bpe,
    decontaminate,
    exact_dedup,
    line_dedup,
    simhash,
    surrogates,
    token_counts,
    token_files,
    url_filters,
)
from dailypulse.llm.tokenizing import tokenizer_path
from dailypulse.sources.tables import read_table
from dailypulse.workspace import new_dir

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def packed_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as packed token ids and describe each as read back from the
    files: its place, its length with the end id, and a checksum of its ids."""
    path = new_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, sf_dir), path, tokenizer_path(TOKENIZER))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def cached_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of each document, and whether it exceeds a context of 512 tokens.
    The cache starts empty, so every distinct text is counted."""
    counts = token_counts.count_tokens(
        documents(spark, sf_dir), tokenizer_path(TOKENIZER), new_dir(spark, "token-cache")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, with digests of its ids and of the decoded text."""
    return digests(bpe.encode(documents(spark, sf_dir), tokenizer_path(TOKENIZER), decode=True))


def digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    found = simhash.near_duplicates(documents(spark, sf_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The document that stays for each one, of those with the same text."""
    return exact_dedup.find_copies(documents(spark, sf_dir))


def personal_data_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document with surrogates in place of personal data.  A new key is drawn for each
    run, so that surrogates can't be traced back through those of another."""
    return surrogates.replace_personal_data(documents(spark, sf_dir), secrets.token_hex(16))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return decontaminate.find_leaks(documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark"))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


# Parts of the web to keep out or let in: host and start of path, with the verdict.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to keep each web page, by the rules or else by the links of its host."""
    rules = spark.range(1).select(
        F.explode(F.create_map(*(F.lit(x) for pair in URL_RULES.items() for x in pair))).alias("rule", "verdict")
    )
    return url_filters.judge_pages(read_table(spark, sf_dir, "pages"), rules)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's lines, those dropped because others repeat them, and a digest of the rest."""
    found = line_dedup.drop_repeated_lines(documents(spark, sf_dir))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

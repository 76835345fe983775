"""Token counts of texts, kept in a cache so that no text is encoded twice.

The cache is a folder of Parquet files with a content digest, a tokenizer digest
and a count.  A run looks its texts up by both digests, encodes one text for each
digest that is missing, and appends the new counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.llm.staging import written
from dailypulse.llm.tokenizing import ID_TYPE, library_encoder, read_tokenizer, text_batches
from dailypulse.llm.workers import map_batches

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens bigint"


@lru_cache(maxsize=2)
def counter(content: bytes, kind: str) -> Callable[[list[str]], Iterator[int]]:
    """Counts tokens with the library a tokenizer file is made for: sentencepiece for
    ``.model``, tokenizers for ``.json``."""
    if kind == ".model":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: (len(model.encode(t, num_threads=1)) for t in texts)
    encoder = library_encoder(content)
    return lambda texts: (len(ids) // ID_TYPE.itemsize for ids in encoder.encode(texts))


def read_cache(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """The counts stored for one tokenizer digest, one row for each content digest.  Runs
    at the same time may both have stored a text; their counts are equal."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    return stored.filter(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """Tokens of every whole text, without begin, end or added special tokens.

    Takes ``doc_id`` and ``text``; other columns are left out.  ``tokenizer`` is the path of
    a tokenizer file and ``cache`` a folder that all executors can reach, made if missing.
    Returns one row for each row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8) and
    ``n_tokens``.  A null text counts as empty, the one change that keeps every count.
    """
    spark = docs.sparkSession
    content = read_tokenizer(tokenizer)
    kind = os.path.splitext(tokenizer)[1]
    version = hashlib.sha256(content).hexdigest()

    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    rows = written(
        docs.select("doc_id", digest.alias("content"), F.octet_length(text).cast("bigint").alias("n_bytes")),
        "content-digests",
    )
    misses = (
        rows.groupBy("content").agg(F.min("doc_id").alias("holder"))
        .join(read_cache(spark, cache, version), "content", "left_anti")
        .withColumnRenamed("content", "missing")
    )
    # One row holds each missing text.  Its id is part of the join key, so that thousands
    # of copies don't meet in one task.
    texts = docs.select("doc_id", text.alias("text"), digest.alias("content")).join(
        misses.hint("shuffle_hash"),
        F.col("doc_id").eqNullSafe(F.col("holder")) & (F.col("content") == F.col("missing")),
        "left_semi",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(content, kind)
        for batch in text_batches(batches):
            counts = pa.array(count(batch.column("text").to_pylist()), pa.int64())
            same = pa.array([version] * batch.num_rows, pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("content"), same, counts], ["content", "tokenizer", "n_tokens"])

    counts = map_batches(texts.select("content", "text"), run, CACHE_SCHEMA)
    counts.write.mode("append").parquet(cache)
    return rows.join(read_cache(spark, cache, version), "content", "left").select("doc_id", "n_bytes", "n_tokens")

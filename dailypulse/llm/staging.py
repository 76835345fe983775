"""Tables that a job writes to the shared folder between its steps.

A written step survives the loss of executors, and later steps read it from
there instead of computing it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.operators.joins import join_small
from dailypulse.workspace import new_dir


def written(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """``df`` after writing it to a new folder of the shared work folder."""
    spark: SparkSession = df.sparkSession
    path = new_dir(spark, label)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, each whole as ``document`` beside a unique ``row``, whatever its columns are called.
    They are written, so that each keeps its number, and packed tightly, as they hold whole texts."""
    rows = docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"))
    return written(rows, "numbered-documents", "zstd")


def by_row(docs: DataFrame) -> DataFrame:
    """Texts of numbered ``docs`` with ``row`` as doc_id, for operators that tell rows apart by it."""
    return docs.select(F.col("row").alias("doc_id"), "document.text")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered ``docs`` as they came, less those whose ``row`` is in ``dropped``."""
    dropped = written(dropped.select("row").distinct(), "dropped-documents")
    return join_small(docs, dropped, "row", "left_anti").select("document.*")


def all_but_first(docs: DataFrame, copies: DataFrame, *order: Column) -> DataFrame:
    """The rows to drop so that each group of numbered ``docs`` keeps the first in ``order``.

    ``copies`` has the ``row`` of each member and as ``group`` that of one member, which itself
    may be missing.  ``order`` may use ``doc_id``; ties go to the smallest ``row``.
    """
    copies = written(copies.select("row", "group"), "copies")
    members = copies.union(copies.select("group", "group")).distinct()
    named = written(join_small(docs.select("row", "document.doc_id"), members, "row"), "copies-with-ids")
    first = named.groupBy("group").agg(F.min_by("row", F.struct(*order, "row")).alias("row"))
    return named.join(first.select("row"), "row", "left_anti")

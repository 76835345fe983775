"""Lines that many documents repeat, dropped everywhere but in one document.

Each long line becomes a hash with its document and place; the text itself stays where it
is.  The hashes are range-partitioned and sorted by document and place, so that one pass
over a range meets a line's documents one after another.  The result is a keep bitmap for
each document that loses lines, compressed into runs of lines that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailypulse.llm.staging import written
from dailypulse.llm.text import ascii_lower
from dailypulse.operators.joins import join_small

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Parts into which the documents of one line are dealt, so that a line found everywhere
# is not the work of one task.
SHARES = 64
LINE = ["hash", "check"]
# Bitmaps that may be broadcast to the texts; a bitmap has as many runs as a document has gaps.
BROADCAST_BITMAPS = 200_000


def text_of(text: str | Column = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Two independent 64-bit hashes, document, text version and place of each long line."""
    lines = docs.select(
        "doc_id", F.xxhash64(text_of()).alias("version"), lines_of(ascii_lower(text_of())).alias("lines")
    ).select("doc_id", "version", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("line", "content"))
    keys = lines.withColumn("content", F.btrim("content", F.lit(WHITE_SPACE))).filter(F.length("content") >= min_chars)
    return keys.select(
        F.xxhash64("content").alias("hash"), F.xxhash64(F.lit("check"), "content").alias("check"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("tinyint").alias("share"),
        "doc_id", "version", "n_lines", "line",
    )


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """The lines that stay in each document that loses some.

    Lines are equal if they are so without white space at their ends and with A-Z in lower
    case.  Those of at least ``min_chars`` characters, found in at least ``min_docs``
    documents, stay only in the document with the largest ``doc_id``, as often as it has them.

    Takes ``doc_id`` and ``text``; other columns are left out and a null text counts as
    empty.  Rows with one doc_id, or with none, are one document, and each of their texts gets
    a bitmap of its own; a document without an id comes before all others.  Returns
    ``doc_id``, ``version`` (the text's ``xxhash64``), ``n_lines``, ``n_dropped`` and
    ``keep``, the runs of lines that stay as their first line, from 0, and their number.
    """
    lines = written(hashed_lines(docs, min_chars), "line-hashes")
    ranges = lines.repartitionByRange("hash", "share")
    in_order = Window.partitionBy(*LINE, "share").orderBy(F.desc_nulls_last("doc_id"), "version", "line")
    again = (F.row_number().over(in_order) > 1) & F.lag("doc_id").over(in_order).eqNullSafe(F.col("doc_id"))
    shares = (
        ranges.select(*LINE, "share", "doc_id", (~again).cast("int").alias("first"))
        .groupBy(*LINE, "share")
        .agg(F.sum("first").alias("docs"), F.max("doc_id").alias("holder"))
    )
    whole = Window.partitionBy(*LINE)
    repeated = (
        shares.withColumn("docs", F.sum("docs").over(whole))
        .withColumn("holder", F.max("holder").over(whole))
        .filter(F.col("docs") >= min_docs)
        .select(*LINE, "share", "holder")
    )
    dropped = lines.join(repeated, [*LINE, "share"]).filter(~F.col("doc_id").eqNullSafe(F.col("holder")))
    places = dropped.groupBy("doc_id", "version", "n_lines").agg(F.sort_array(F.collect_set("line")).alias("gaps"))
    return places.select("doc_id", "version", "n_lines", F.size("gaps").alias("n_dropped"), runs_between("gaps").alias("keep"))


def runs_between(gaps: str) -> Column:
    """The runs of lines before, between and after the sorted ``gaps``."""
    before = F.concat(F.array(F.lit(-1)), F.col(gaps))
    after = F.concat(F.col(gaps), F.array(F.col("n_lines")))
    runs = F.zip_with(before, after, lambda a, b: F.struct((a + 1).alias("first"), (b - a - 1).alias("lines")))
    return F.filter(runs, lambda run: run["lines"] > 0)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` without the lines that ``keep_bitmaps`` drops.

    Returns every row with its ``doc_id``, ``text``, ``n_lines`` (before) and ``n_dropped``.
    """
    bitmaps = written(keep_bitmaps(docs, min_chars, min_docs), "keep-bitmaps").select(
        F.col("doc_id").alias("of"), F.col("version").alias("of_version"), "n_dropped", "keep"
    )
    texts = docs.select("doc_id", text_of().alias("text"))
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("of_version"))
    found = join_small(texts, bitmaps, same, "left", BROADCAST_BITMAPS)
    lines = lines_of(F.col("text"))
    kept = F.flatten(F.transform("keep", lambda run: F.slice(lines, run["first"] + 1, run["lines"])))
    return found.select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size(lines).cast("bigint").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"),
    )

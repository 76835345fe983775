"""Copies of texts, found through an extendible-hash index on shared files.

A text's hash says where it belongs: a bucket of the index owns a range of hashes.
Starting from one bucket for all, a bucket that holds too much is split in two by the
next bit of the hash, and the directory of buckets doubles when its deepest bucket is
split.  One task owns each bucket.  It compares the texts that reach it byte by byte,
chains the different ones of equal hash, and settles which document stays of each.

Only texts whose hash occurs again move at all, and copies are combined on the way to
their bucket, so that no owner gets all copies of a frequent text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailypulse.llm.bitmaps import bitmap_of, may_match
from dailypulse.llm.staging import written
from dailypulse.llm.text import ascii_lower
from dailypulse.operators.joins import join_small
from dailypulse.workspace import new_dir

HASH_BITS = 64
# Different hashes that a bucket may hold, and texts that reach its owner for each of them at most.
CAPACITY = 20_000
PARTS = 8
# Most entries of an index to broadcast.
BROADCAST_ENTRIES = 500_000
INDEX_SCHEMA = "bucket string, hash bigint, slot int, digest binary, keep_id bigint, group_size bigint"


def hash_prefix(value: Column, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit hash."""
    return F.lit(0).cast("bigint") if not bits else F.shiftrightunsigned(value, HASH_BITS - bits)


def directory(entries: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Which bucket each hash prefix belongs to, and how long those prefixes are.

    A bucket is the shortest prefix with at most ``capacity`` entries, which is where
    splitting overfull buckets ends.  Entries are first counted by prefixes eight times
    finer than even buckets would need; a bucket that is still overfull there, as when
    many texts share a hash, stays as it is.
    """
    depth = min(40, math.ceil(math.log2(max(1, entries.count() / capacity))) + 3)
    cells = entries.groupBy(hash_prefix(F.col("hash"), depth).alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    nested = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits")).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(cell, {depth} - bits)")
    )
    fitting = (
        nested.groupBy("bits", "prefix").agg(F.sum("n").alias("held"))
        .filter((F.col("held") <= capacity) | (F.col("bits") == depth))
    )
    buckets = nested.join(fitting, ["bits", "prefix"]).groupBy("cell").agg(F.min_by("prefix", "bits").alias("prefix"), F.min("bits").alias("bits"))
    name = F.when(F.col("bits") == 0, F.lit("all")).otherwise(F.expr("lpad(bin(prefix), bits, '0')"))
    return buckets.select("cell", name.alias("bucket")), depth


def build_index(docs: DataFrame, hashes: DataFrame, path: str, capacity: int = CAPACITY, hash_bits: int = HASH_BITS) -> DataFrame:
    """Write an index of the texts of ``docs`` that may have copies below ``path`` and return it.

    ``hashes`` has the ``hash`` of each text of ``docs``.  An entry has its ``bucket``, ``hash``,
    ``slot`` in the chain of texts with that hash, the SHA-256 ``digest`` of the text, the
    largest doc_id that has the text and their number.
    """
    repeated = written(hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash"), "repeated-hashes")
    buckets, depth = directory(repeated, capacity)
    text = ascii_lower(F.coalesce("text", F.lit("")))
    texts = docs.select("doc_id", text.alias("normal"), text_hash(text, hash_bits).alias("hash"))
    parts = (
        may_match(texts, written(bitmap_of(repeated, "hash"), "hash-bitmap"), "hash")
        .groupBy("hash", "normal", (F.spark_partition_id() % PARTS).alias("part"))
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    )
    owned = join_small(parts.withColumn("cell", hash_prefix(F.col("hash"), depth)), buckets, "cell").repartition("bucket")
    entries = (
        owned.groupBy("bucket", "hash", "normal").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
        .select("bucket", "hash", F.unhex(F.sha2("normal", 256)).alias("digest"), "keep_id", "group_size")
        .withColumn("slot", F.row_number().over(Window.partitionBy("bucket", "hash").orderBy("digest")))
    )
    entries.select(*(field.split()[0] for field in INDEX_SCHEMA.split(", "))).write.partitionBy("bucket").parquet(path)
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(path)


def text_hash(text: Column, bits: int) -> Column:
    value = F.xxhash64(text)
    return value if bits == HASH_BITS else F.shiftleft(value, HASH_BITS - bits)


def find_copies(docs: DataFrame, capacity: int = CAPACITY, hash_bits: int = HASH_BITS) -> DataFrame:
    """For each row, the row that stays of those with the same text.

    Texts are equal if they are so after A-Z are put in lower case; a null text counts as
    empty.  Takes ``doc_id`` and ``text``; other columns are left out.  Returns ``doc_id``,
    ``keep_id`` (largest doc_id with the text), ``group_size``, ``kept`` and ``text_sha256``,
    in lower-case hex, for every row.  Rows without a doc_id are kept only if no copy has one,
    and all rows that repeat the kept id count as kept.
    """
    text = ascii_lower(F.coalesce("text", F.lit("")))
    rows = written(
        docs.select("doc_id", text_hash(text, hash_bits).alias("hash"), F.unhex(F.sha2(text, 256)).alias("digest")), "text-hashes"
    )
    index = build_index(docs, rows, new_dir(docs.sparkSession, "text-index"), capacity, hash_bits)
    # A text that the index lacks has no copy.
    found = join_small(rows, index, ["hash", "digest"], "left", BROADCAST_ENTRIES)
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )

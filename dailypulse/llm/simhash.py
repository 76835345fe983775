"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit in
one of their halves.  Each half is therefore indexed as it stands, and once for each of
its bits with that bit left out.  Fingerprints that share an entry are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.llm.components import connected_components
from dailypulse.llm.staging import written
from dailypulse.llm.tokenizing import slices, small_batches
from dailypulse.llm.workers import map_batches
from dailypulse.operators.joins import join_small

HASH_SEED = 42
MAX_BITS = 3
HALF = 32
HALF_MASK = 2**HALF - 1


def fingerprint(text: str, width: int) -> int:
    """Each bit is set if more than half of the word shingles' hashes have it."""
    from xxhash import xxh64_intdigest

    counts, total, carried = np.zeros(64, np.int64), 0, []
    for part in slices(text):
        words = carried + part.encode().lower().split()
        carried = words[len(words) - width + 1 :] if len(words) >= width else words
        if len(words) >= width:
            joined = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words])
            begins = [0, *ends[: len(words) - width].tolist()]
            hashes = [xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(begins, (ends[width - 1 :] - 1).tolist())]
            counts += bit_counts(hashes)
            total += len(hashes)
    if not total and carried:
        counts, total = bit_counts([xxh64_intdigest(b" ".join(carried), HASH_SEED)]), 1
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def bit_counts(hashes: list[int]) -> np.ndarray:
    """How many of the hashes have each bit, lowest first."""
    octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint``, as a signed 64-bit integer, of every whole text.

    A-Z are put in lower case; words are what white space of ASCII separates; shingles are
    ``width`` words, repeats included.  A shorter text is one shingle, and one without words,
    or null, has the fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [fingerprint(t, width) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(rows, run, "doc_id bigint, fingerprint bigint")


# Each fingerprint becomes 66 index entries, so few of them already make a full task.
PRINTS_PER_TASK = 20_000


def half(value: Column, high: bool) -> Column:
    return F.shiftrightunsigned(value, HALF) if high else value.bitwiseAND(F.lit(HALF_MASK))


def variants(prints: DataFrame) -> DataFrame:
    """Index entries: a ``key`` for each half as it is and for each half without one bit.

    Bits 32 to 37 of the key name the bit left out (32: none), bit 38 the half.
    """
    per_half = HALF + 1
    numbered = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(2 * per_half - 1))).alias("variant"))
    own = F.expr(f"shiftrightunsigned(fingerprint, int(variant div {per_half}) * {HALF}) & {HALF_MASK}")
    named = F.expr(f"cast(variant div {per_half} as bigint) << 38 | cast(variant % {per_half} as bigint) << 32")
    without = F.expr(f"~(1L << (variant % {per_half}))")
    return numbered.select("fingerprint", named.bitwiseOR(own.bitwiseAND(without)).alias("key"))


def is_whole() -> Column:
    """Whether an entry's key has no bit left out."""
    return F.shiftright("key", 32).bitwiseAND(F.lit(63)) == HALF


def left_out() -> Column:
    """The bit of the fingerprint that the key of its entry leaves out."""
    place = "cast((key >> 32) & 31 | (key >> 38) << 5 as int)"
    return F.when(~is_whole(), F.expr(f"getbit(fingerprint, {place})"))


def flips(value: Column, bits: int) -> Column:
    """``value`` and all that differ from it in up to ``bits`` of 32 bits."""
    masks = [0, *(1 << i for i in range(HALF))]
    if bits == 2:
        masks += [1 << i | 1 << j for i in range(HALF) for j in range(i)]
    return F.transform(F.array(*map(F.lit, masks)), lambda mask: value.bitwiseXOR(mask.cast("bigint")))


def near(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MAX_BITS


def links_in_groups(entries: DataFrame) -> DataFrame:
    """Links between components within entries that a bounded number of fingerprints share."""
    left = entries.select("key", F.col("fingerprint").alias("a"), F.col("component").alias("from"))
    right = entries.select("key", F.col("fingerprint").alias("b"), F.col("component").alias("to"))
    return left.join(right, "key").filter(near("a", "b") & (F.col("from") < F.col("to"))).select("a", "b").distinct()


def links_in_crowds(entries: DataFrame) -> DataFrame:
    """Links that join what is near within entries that many fingerprints share.

    Comparing all pairs of a crowd would take the square of its size.  Instead each
    fingerprint names the values near its other half, and those that name the same value are
    tied to one of them.  Without the left-out bit, the halves may differ in two more bits,
    one from each side.  With equal halves it may be three: one from a centre, two from the
    rest.  Both tie only fingerprints within three bits of the centre, and miss none.
    """
    is_high = F.shiftright("key", 38) == 1
    other = F.when(is_high, half(F.col("fingerprint"), False)).otherwise(half(F.col("fingerprint"), True))
    near = entries.select("key", "fingerprint", F.explode(flips(other, 1)).alias("value"), F.lit(True).alias("centre"))
    far = entries.filter(is_whole()).select("key", "fingerprint", F.explode(flips(other, 2)).alias("value"), F.lit(False).alias("centre"))
    named = near.union(far)
    centres = (
        named.groupBy("key", "value")
        .agg(F.min(F.when(F.col("centre"), F.col("fingerprint"))).alias("b"), F.max("fingerprint").alias("top"), F.min("fingerprint").alias("low"))
        .filter("b is not null and top != low").select("key", "value", "b")
    )
    return named.join(centres, ["key", "value"]).select(F.col("fingerprint").alias("a"), "b").filter("a != b").distinct()


def near_components(prints: DataFrame, crowd: int = 64) -> DataFrame:
    """``node`` and ``component`` of distinct fingerprints that link to others.

    Fingerprints that share an index entry are first compared with the smallest and the
    largest there.  That settles entries with two, and joins most of larger ones.  Where
    members are still in different components, up to ``crowd`` of them are compared with each
    other, and more than that take the longer way that grows with their number alone.
    """
    tasks = -(-prints.count() // PRINTS_PER_TASK)
    entries = variants(prints.repartition(max(1, tasks), "fingerprint"))
    shared = written(
        entries.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("low"), F.max("fingerprint").alias("top"), (F.min(left_out()) == F.max(left_out())).alias("same_bit"))
        # Where all have the same bit left out, their halves are equal, and the entry of the whole half has them.
        .filter((F.col("n") > 1) & (is_whole() | ~F.col("same_bit"))),
        "shared-entries",
    )
    crowded = written(join_small(entries, shared.filter("n > 2"), "key"), "crowded-entries")
    links = (
        shared.filter(near("low", "top")).select(F.col("low").alias("a"), F.col("top").alias("b"))
        .union(crowded.filter(near("fingerprint", "low")).select("fingerprint", "low"))
        .union(crowded.filter(near("fingerprint", "top")).select("fingerprint", "top"))
    )
    joined = connected_components(links)
    placed = crowded.join(joined, crowded.fingerprint == joined.node, "left").select(
        "key", "fingerprint", F.coalesce("component", "fingerprint").alias("component")
    )
    apart = placed.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), (F.min("component") != F.max("component")).alias("is_apart")
    ).filter("is_apart").select("key", "n")
    open_entries = written(placed.join(apart, "key"), "open-entries")
    few, many = open_entries.filter(F.col("n") <= crowd), open_entries.filter(F.col("n") > crowd)
    rest = links_in_groups(few).union(links_in_crowds(many))
    return connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(rest))


def near_duplicates(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Documents link if their fingerprints differ in at most three bits; a component is all
    that links reach, named by its smallest doc_id.  Takes ``doc_id`` and ``text``; other
    columns are left out.  Repeated rows stay.  Rows without a doc_id take part, and a
    component of such rows alone has no name.
    """
    rows = written(fingerprints(docs, width), "fingerprints")
    distinct = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    reached = near_components(distinct.select("fingerprint"))
    labelled = distinct.join(reached, distinct.fingerprint == reached.node, "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    names = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = labelled.select("fingerprint", "component").join(names, "component").select("fingerprint", "component_id")
    return rows.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")

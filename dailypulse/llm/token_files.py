"""Token ids in compressed files that any span can be read from.

A shard holds the ids of consecutive documents, packed by Re-Pair: frequent pairs of
neighbouring symbols become new symbols, again and again, until that saves little.
The rules are kept with the length each symbol expands to, so a reader finds the
symbols that cover a span and expands only those.  Shards are rows of Parquet files,
which any store that Spark writes to can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailypulse.llm.tokenizing import GROUP_CHARS, ID_TYPE, Ids, library_encoder, read_tokenizer, small_batches, text_batches
from dailypulse.llm.workers import map_batches

SHARD_SCHEMA = (
    "task int, start bigint, n_ids bigint, base int, symbol_bytes int, rules binary, lengths binary, "
    "symbols binary, doc_ids array<bigint>, doc_starts array<bigint>"
)


def pack(ids: np.ndarray, min_count: int = 16, pairs_a_round: int = 2000, min_saving: float = 0.01) -> dict:
    """Re-Pair over one shard.

    Each round counts all neighbouring pairs and replaces the most frequent ones.  Of
    those, no symbol stands on the left of one pair and on the right of another, so
    that no two replacements overlap.  It ends when a round would shorten the shard by
    less than ``min_saving``.
    """
    base = int(ids.max()) + 1 if len(ids) else 0
    small = base <= 60_000  # leaves room for some thousand rules in 16 bits
    narrow, wide, bits = (np.uint16, np.uint32, 16) if small else (np.uint32, np.uint64, 32)
    room = (2**bits - base) if small else 2**20
    symbols, rules = ids.astype(narrow), np.zeros((0, 2), np.uint32)
    while len(symbols) > min_count and len(rules) < room:
        pairs = (symbols[:-1].astype(wide) << wide(bits)) | symbols[1:]
        chosen = disjoint(frequent(pairs, min_count, min(pairs_a_round, room - len(rules))), bits)
        at, which = occurrences(symbols, chosen, bits, base + len(rules))
        if len(at) < min_saving * len(symbols):
            break
        symbols[at] = base + len(rules) + which
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        rules = np.concatenate([rules, np.stack([chosen >> wide(bits), chosen & wide(2**bits - 1)], 1).astype(np.uint32)])
    lengths: list[int] = []
    for a, b in rules.tolist():
        lengths.append(sum(lengths[s - base] if s >= base else 1 for s in (a, b)))
    return {
        "n_ids": len(ids), "base": base, "symbol_bytes": symbols.itemsize, "rules": rules.astype("<u4").tobytes(),
        "lengths": np.array(lengths, "<u4").tobytes(), "symbols": symbols.astype(symbols.dtype.newbyteorder("<")).tobytes(),
    }


def frequent(pairs: np.ndarray, min_count: int, most: int) -> np.ndarray:
    """The most frequent pairs, most frequent first."""
    ordered = np.sort(pairs)
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    counts = np.diff(starts, append=len(ordered))
    often = np.flatnonzero(counts >= min_count)
    often = often[np.argsort(-counts[often], kind="stable")[:most]]
    return ordered[starts[often]]


def disjoint(pairs: np.ndarray, bits: int) -> np.ndarray:
    """The pairs, in order of their value, that stay when each symbol keeps the side it
    first has."""
    left, right, kept = set(), set(), []
    for pair in pairs.tolist():
        a, b = pair >> bits, pair & (2**bits - 1)
        if a != b and a not in right and b not in left:
            left.add(a)
            right.add(b)
            kept.append(pair)
    return np.array(sorted(kept), pairs.dtype)


def occurrences(symbols: np.ndarray, chosen: np.ndarray, bits: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the chosen pairs stand, and which of them stands there."""
    if not len(chosen):
        return np.zeros(0, int), np.zeros(0, int)
    # Numbers for the symbols of each side give every combination a place in a small table.
    lefts, left = np.unique(chosen >> chosen.dtype.type(bits), return_inverse=True)
    rights, right = np.unique(chosen & chosen.dtype.type(2**bits - 1), return_inverse=True)
    table = np.full((len(lefts) + 1) * (len(rights) + 1), -1, np.int32)
    table[(left + 1) * (len(rights) + 1) + right + 1] = np.arange(len(chosen))
    rows, columns = np.zeros(n, np.int32), np.zeros(n, np.int32)
    rows[lefts] = np.arange(1, len(lefts) + 1) * (len(rights) + 1)
    columns[rights] = np.arange(1, len(rights) + 1)
    which = table.take(rows.take(symbols[:-1]) + columns.take(symbols[1:]))
    at = np.flatnonzero(which >= 0)
    return at, which[at]


@lru_cache(maxsize=4)
def single_ids(base: int) -> list[bytes]:
    return [i.to_bytes(ID_TYPE.itemsize, "little") for i in range(base)]


class Shard:
    """Reads spans of ids from a packed shard."""

    def __init__(self, row: dict):
        expansion = single_ids(row["base"]).copy()
        for a, b in np.frombuffer(row["rules"], "<u4").reshape(-1, 2).tolist():
            expansion.append(expansion[a] + expansion[b])
        self.expansion = Ids.of(expansion)
        self.symbols = np.frombuffer(row["symbols"], f"<u{row['symbol_bytes']}")
        lengths = np.concatenate([np.ones(row["base"], "<u4"), np.frombuffer(row["lengths"], "<u4")])
        self.ends = np.cumsum(lengths[self.symbols], dtype=np.int64)

    def read(self, start: int, stop: int) -> bytes:
        """Ids ``start`` up to ``stop`` of the shard, as little-endian 32-bit integers."""
        if start >= stop:
            return b""
        first, last = np.searchsorted(self.ends, [start, stop - 1], "right").tolist()
        found = self.expansion.take(self.symbols[first : last + 1]).ids
        skip = start - (int(self.ends[first - 1]) if first else 0)
        return found[skip : skip + stop - start].tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, shard_ids: int = 1_000_000) -> None:
    """Encode every whole text and write the ids below ``path`` in ascending order of doc_id.

    Takes ``doc_id`` and ``text``; other columns are left out.  ``end_id`` follows each
    document's ids.  A shard ends with the document that brings it to ``shard_ids``.  A null
    text counts as empty and leaves the end id alone; rows without a doc_id come first, and
    rows that share one stand next to each other in any order.
    """
    content = read_tokenizer(tokenizer)
    end = end_id.to_bytes(ID_TYPE.itemsize, "little")
    names = [field.split()[0] for field in SHARD_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, task = library_encoder(content), TaskContext.get().partitionId()
        start, parts, doc_ids, ends = 0, [], [], [0]

        def shard() -> pa.RecordBatch:
            row = pack(np.frombuffer(b"".join(parts), ID_TYPE))
            row |= {"task": task, "start": start, "doc_ids": doc_ids, "doc_starts": ends[:-1]}
            return pa.RecordBatch.from_pylist([{k: row[k] for k in names}], schema=shard_schema())

        for batch in text_batches(batches, GROUP_CHARS):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                parts.append(ids + end)
                doc_ids.append(doc_id)
                ends.append(ends[-1] + len(parts[-1]) // ID_TYPE.itemsize)
                if ends[-1] >= shard_ids:
                    yield shard()
                    start, parts, doc_ids, ends = start + ends[-1], [], [], [0]
        if parts:
            yield shard()

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(ordered, run, SHARD_SCHEMA).write.parquet(path)


def shard_schema() -> pa.Schema:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    return pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in SHARD_SCHEMA.split(", ")])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document below ``path``: ``doc_id``, ``start`` (ids of all documents before it)
    and ``ids`` with its end id, as little-endian 32-bit integers."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One row for each task that wrote, so the running total is over a short table.
    totals = shards.groupBy("task").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    size = ID_TYPE.itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            row = batch.to_pylist()[0]
            shard, starts = Shard(row), [*row["doc_starts"], row["n_ids"]]
            first = row["offset"] + row["start"]
            for i in range(0, len(row["doc_ids"]), 500):
                spans = list(pairwise(starts[i : i + 501]))
                ids, skip = shard.read(starts[i], spans[-1][1]), starts[i]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"][i : i + 500], pa.int64()),
                        pa.array([first + a for a, _ in spans], pa.int64()),
                        pa.array([ids[(a - skip) * size : (b - skip) * size] for a, b in spans], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    return map_batches(shards.join(offsets, "task"), run, "doc_id bigint, start bigint, ids binary")

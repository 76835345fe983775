"""A trie of conversations: what they share from their first turn on.

A node stands for one sequence of turns.  Totals over subtrees come from time-forward
processing: nodes are sorted by reverse level order, deepest first, and each sends its totals
to its parent through a priority queue that spills to disk.  Subtrees of moderate size are
shards that run side by side.  The few nodes above them follow in one last pass, which
starts from the totals of the shards' roots.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.llm.staging import written
from dailypulse.llm.workers import map_batches
from dailypulse.operators.joins import join_small

ROOT = hashlib.blake2b(digest_size=16).digest()
WHITE_SPACE = r"[\x20\x09-\x0D]+"
BATCH_ROWS = 20_000

# Nodes with more members than this lie above the shards, or with more than makes such nodes
# as numerous as MOST_ABOVE: each of them takes up that many turns of a level.
SHARD_MEMBERS = 1000
MOST_ABOVE = 2_000_000
# Ids that are joined to one piece of text before a node's list of ids is hashed.
IDS_PER_PIECE = 65_536

PATH_SCHEMA = "conv_id bigint, depth bigint, node binary, parent binary, words bigint, ends boolean"
TOTAL_SCHEMA = "node binary, n_children bigint, n_leaves bigint, saved_tokens bigint"


def word_count(text: Column) -> Column:
    return F.size(F.filter(F.split(text, WHITE_SPACE), lambda word: word != "")).cast("bigint")


def in_batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Arrow batches of rows given as tuples."""
    types = {"bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, types[kind]) for column, (_, kind) in zip(zip(*held), fields)], [name for name, _ in fields]
        )

    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield batch()
            held = []
    if held:
        yield batch()


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def name_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node of each turn, for turns that come sorted by conversation and turn."""

    def paths() -> Iterator[tuple]:
        conversation, depth, node, last = None, 0, ROOT, None
        for conv_id, content, words in rows_of(batches):
            if last and conv_id != conversation:
                yield (*last, True)
                last = None
            if last:
                yield (*last, False)
            else:
                conversation, depth, node = conv_id, 0, ROOT
                yield conv_id, 0, ROOT, None, 0, False
            parent, depth = node, depth + 1
            node = hashlib.blake2b(parent + content, digest_size=16).digest()
            last = conv_id, depth, node, parent, words
        if last:
            yield (*last, True)

    return in_batches(paths(), PATH_SCHEMA)


class SpillingQueue:
    """A priority queue that keeps at most ``held`` items in memory and the rest in sorted files."""

    def __init__(self, held: int = 200_000):
        self.held, self.items, self.runs, self.spilled = held, [], [], 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self.items, item)
        if len(self.items) > self.held:
            self.spill()

    def spill(self) -> None:
        file = tempfile.TemporaryFile()
        for item in sorted(self.items):
            pickle.dump(item, file)
        self.items, self.spilled = [], self.spilled + 1
        file.seek(0)
        heapq.heappush(self.runs, (pickle.load(file), self.spilled, file))

    def pop_until(self, last: tuple) -> Iterator[tuple]:
        """Removes and gives the items whose first fields are at most ``last``."""
        while True:
            from_run = bool(self.runs) and (not self.items or self.runs[0][0] < self.items[0])
            first = self.runs[0][0] if from_run else self.items[0] if self.items else None
            if first is None or first[: len(last)] > last:
                return
            if from_run:
                _, number, file = self.runs[0]
                try:
                    heapq.heapreplace(self.runs, (pickle.load(file), number, file))
                except EOFError:
                    heapq.heappop(self.runs)
                    file.close()
            else:
                heapq.heappop(self.items)
            yield first


def pass_totals_up(held: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Totals of each node's subtree, for nodes that come in reverse level order.

    A node comes with what it saves itself and with the totals already known from children
    that are not among these nodes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        messages = SpillingQueue(held)

        def totals() -> Iterator[tuple]:
            for depth, node, parent, saved, children, leaves, below in rows_of(batches):
                saved += below
                for _, target, more_leaves, more_saved in messages.pop_until((-depth, node)):
                    # A shard's root also writes to its parent, which isn't here.
                    if target == node:
                        children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
                leaves = leaves or 1
                if parent is not None:
                    messages.push((1 - depth, parent, leaves, saved))
                yield node, children, leaves, saved

        yield from in_batches(totals(), TOTAL_SCHEMA)

    return run


def subtree_totals(nodes: DataFrame, held: int, *shard: str) -> DataFrame:
    """``pass_totals_up`` over ``nodes``, in one task or in one for each ``shard``."""
    dealt = nodes.repartition(*shard) if shard else nodes.repartition(1)
    ordered = dealt.sortWithinPartitions(F.desc("depth"), "node")
    columns = ["depth", "node", "parent", "saved", "children", "leaves", "below"]
    return map_batches(ordered.select(*columns), pass_totals_up(held), TOTAL_SCHEMA)


def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces of text, which come in order and are joined by commas."""

    def digests() -> Iterator[tuple]:
        current, digest = None, None
        for node, piece in rows_of(batches):
            if node != current:
                if current is not None:
                    yield current, digest.hexdigest()
                current, digest = node, hashlib.sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
        if current is not None:
            yield current, digest.hexdigest()

    return in_batches(digests(), "node binary, ends_sha256 string")


def digest_of_ends(paths: DataFrame) -> DataFrame:
    """For each node where conversations end, a digest of their ids in order."""
    pieces = (
        paths.filter("ends")
        .groupBy("node", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("place"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("piece"))
    )
    ordered = pieces.repartition("node").sortWithinPartitions("node", "place").select("node", "piece")
    return map_batches(ordered, hash_pieces, "node binary, ends_sha256 string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's nodes from the root on."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    ordered = (
        turns.filter(F.col("conv_id").isNotNull())
        .select("conv_id", "turn", content.alias("content"), word_count(text).alias("words"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "content")
    )
    paths = written(map_batches(ordered.select("conv_id", "content", "words"), name_paths, PATH_SCHEMA), "conversation-paths")
    if conversations is None:
        return paths
    silent = conversations.select("conv_id").filter(F.col("conv_id").isNotNull()).distinct().join(
        paths.filter("depth = 0"), "conv_id", "left_anti"
    )
    root = silent.selectExpr(
        "conv_id", "0L AS depth", f"X'{ROOT.hex()}' AS node", "CAST(NULL AS BINARY) AS parent", "0L AS words", "true AS ends"
    )
    return written(paths.unionByName(root), "all-conversation-paths")


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None,
    shard_members: int = SHARD_MEMBERS, held_messages: int = 200_000,
) -> DataFrame:
    """The nodes of a trie of conversations, with totals over their subtrees.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.  Turns are
    ordered by ``turn``, null first, and turns of equal number by a digest of their content.
    A null role or text counts as empty; turns without a ``conv_id`` take no part.
    ``conversations`` may name further ``conv_id``, which have no turns and end at the root.

    Returns for each node ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its subtree),
    ``saved_tokens`` (words of turns that need not be processed again, over its subtree) and
    ``ends_sha256``, the digest of the ids of conversations that end here.  Without any
    conversation there are no nodes.
    """
    paths = conversation_paths(turns, conversations)
    nodes = written(
        paths.groupBy("node").agg(
            F.max("depth").alias("depth"), F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
        ).withColumn("saved", (F.col("n_convs") - 1) * F.col("words")),
        "trie-nodes",
    )
    members = max(shard_members, paths.count() // MOST_ABOVE)
    above = nodes.filter(F.col("n_convs") > members)
    inside = nodes.filter(F.col("n_convs") <= members)

    # A shard is the subtree of the first node on a conversation's path that isn't above.
    shards = (
        join_small(paths.select("conv_id", "depth", "node"), above.select("node"), "node", "left_anti")
        .groupBy("conv_id").agg(F.min_by("node", "depth").alias("shard"))
    )
    nothing_below = {name: F.lit(0).cast("bigint") for name in ("children", "leaves", "below")}
    sharded = written(inside.join(shards, "conv_id").withColumns(nothing_below), "trie-shards")
    totals = written(subtree_totals(sharded, held_messages, "shard"), "shard-totals")
    roots = (
        totals.join(sharded.filter("node = shard AND parent IS NOT NULL").select("node", "parent"), "node")
        .groupBy(F.col("parent").alias("node"))
        .agg(F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("below"))
    )
    started = above.join(roots, "node", "left").fillna(0, ["children", "leaves", "below"])
    totals = totals.unionByName(subtree_totals(started, held_messages))

    # Only a node above the shards can have very many children.
    names = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_convs")
    top, rest = (names.filter(c).drop("n_convs") for c in (F.col("n_convs") > members, F.col("n_convs") <= members))
    links = nodes.select("node", "parent")
    parents = join_small(links, top, "parent").unionByName(join_small(links, top, "parent", "left_anti").join(rest, "parent"))
    return (
        nodes.join(totals, "node")
        .join(parents.drop("parent"), "node", "left")
        .join(digest_of_ends(paths), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )

"""The conversation trie against a plain one."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from dailypulse.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, depth int"


def plain(turns, silent=()):
    talks = defaultdict(list, {c: [] for c in silent})
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            talks[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, talk in talks.items():
        path = tuple((role, text) for _, role, text in sorted(talk))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
        ends[path].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves[path] or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        saved[path] += (len(members[path]) - 1) * words
        if path:
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    return sorted(
        (
            (min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children[path], leaves[path], saved[path],
             hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest())
            for path, ids in members.items()
        ),
        key=repr,
    )


def built(spark, turns, silent=None, **settings):
    table = spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA).repartition(4)
    ids = None if silent is None else spark.createDataFrame([(c,) for c in silent], "conv_id bigint")
    return sorted((tuple(r) for r in prefix_trie.build_trie(table, ids, **settings).collect()), key=repr)


def made_up(count: int):
    # Made-up chats that share their first turns, some of them whole copies.
    chance = random.Random(count)
    lines = ["Hello there", "hello there", "", None, " two\twords\n", "one", "été\x0bnow then"]
    turns = []
    for conv_id in range(count):
        length = chance.choice([0, 1, 2, 3, 3, 8])
        turns += [(conv_id, t, ["user", None, "assistant"][t % 3], chance.choice(lines[: 7 if t else 2])) for t in range(length)]
    chance.shuffle(turns)
    return turns


@pytest.mark.parametrize("settings", [{}, {"shard_members": 5}, {"shard_members": 40, "held_messages": 2}])
def test_equal_to_plain_trie(spark, settings):
    turns = made_up(400) + [(900, None, "user", "first"), (900, 3, "user", "last"), (None, 0, "user", "nobody")]
    turns += [(70_000 + k, 0, "user", "the same") for k in range(50)]
    turns += [(800, t, "user", f"turn {t % 7}") for t in range(3000)]
    silent = [0, 5000, 5001, 900]
    assert built(spark, turns, silent, **settings) == plain(turns, silent)


def test_empty_tables(spark):
    assert built(spark, []) == []
    assert built(spark, [], [4, 3]) == plain([], [3, 4])


def test_queue_gives_items_in_order_after_spilling():
    queue = prefix_trie.SpillingQueue(held=3)
    items = [(k * 37 % 101, b"x", k) for k in range(101)]
    for item in items[:60]:
        queue.push(item)
    given = list(queue.pop_until((50,)))
    for item in items[60:]:
        queue.push(item)
    assert given == sorted(i for i in items[:60] if i[0] <= 50)
    assert list(queue.pop_until((101,))) == sorted(set(items) - set(given))

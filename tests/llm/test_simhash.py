"""SimHash components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64_intdigest

from dailypulse.llm import simhash
from dailypulse.llm.components import connected_components


def brute_fingerprint(text: str) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints: dict[int, int]) -> dict[int, int]:
    root = {i: i for i in prints}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if j < i and (prints[i] ^ prints[j]).bit_count() <= 3:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in prints}


def test_texts_of_every_kind(spark):
    # Made-up texts: empty, null, white space, short, repeated, long and slightly changed ones.
    chance = random.Random(1)
    base = [chance.choice("alpha Beta gamma ÉTÉ delta eps".split()) + str(chance.randrange(99)) for _ in range(3000)]
    texts = ["", None, " \t\n", "One", "one two", "A b c\x0bd", " ".join(base), "\n".join(base).upper()]
    for _ in range(12):
        changed = list(base)
        changed[chance.randrange(len(base))] = "new"
        texts.append(" ".join(changed))
    texts += [" ".join(base[k : k + 9]) for k in range(30)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string").repartition(3)
    prints = {i: brute_fingerprint(t or "") for i, t, _ in rows}
    expected = brute_components(prints)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], expected[i]) for i in prints}


def test_text_longer_than_a_slice():
    text = "some words, again and again " * 60_000
    assert simhash.fingerprint(text, 3) % 2**64 == brute_fingerprint(text)


@pytest.mark.parametrize("crowd", [3, 64])
def test_crowds_and_chains_lose_no_link(spark, crowd):
    # Made-up fingerprints that share a half, in chains of close and distant steps.
    chance = random.Random(5)
    prints = {0, 2**64 - 1}
    for _ in range(8):
        value = chance.getrandbits(64)
        for _ in range(30):
            for bit in chance.sample(range(64) if chance.random() < 0.3 else range(32), chance.choice([1, 2, 3, 3, 4])):
                value ^= 1 << bit
            prints.add(value)
    signed = {v - 2**64 if v >= 2**63 else v for v in prints}
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    found = {r.node: r.component for r in simhash.near_components(rows, crowd).collect()}
    got = {v: found.get(v, v) for v in signed}
    expected = brute_components_signed(signed)
    assert got == expected


def brute_components_signed(values: set[int]) -> dict[int, int]:
    by_rank = dict(enumerate(sorted(values)))
    found = brute_components({i: v % 2**64 for i, v in by_rank.items()})
    return {by_rank[i]: by_rank[c] for i, c in found.items()}


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id bigint, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = simhash.near_duplicates(spark.createDataFrame([(None, "a b"), (None, "a b"), (4, "a b"), (None, "zz y x")], schema))
    assert sorted(rows.select("component_id").collect(), key=str) == [(4,), (4,), (4,), (None,)]


@pytest.mark.parametrize("broadcast_links", [0, 40, 100_000])
def test_components_of_chains_stars_and_rings(spark, broadcast_links):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(200, i) for i in range(180, 230)]
    ring = [(300 + i, 300 + (i + 1) % 9) for i in range(9)]
    links = spark.createDataFrame(chain + star + ring + ring + [(7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links, broadcast_links).collect()}
    expected = {i: 100 for i in range(101, 141)} | {i: 180 for i in range(181, 230)} | {i: 300 for i in range(301, 309)}
    assert found == expected
    assert connected_components(links.filter("a = b"), broadcast_links).count() == 0

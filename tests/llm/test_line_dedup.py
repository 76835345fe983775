"""Repeated lines against a plain computation."""

from __future__ import annotations

import random
from collections import defaultdict

from dailypulse.llm import line_dedup

WHITE = " \t\n\x0b\x0c\r"


def plain(rows, min_chars=40, min_docs=5):
    """Expected (doc_id, text, lines, dropped lines) of each row."""
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(WHITE))
    docs = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs[key(line)].add(-1 if doc_id is None else doc_id)
    drop = {k: max(ids) for k, ids in docs.items() if len(k) >= min_chars and len(ids) >= min_docs}
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if drop.get(key(x), doc_id) in (doc_id, -1 if doc_id is None else doc_id)]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def found(spark, rows, **settings):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id bigint, text string, keep string, line int")
    return sorted((tuple(r) for r in line_dedup.drop_repeated_lines(docs.repartition(5), **settings).collect()), key=repr)


def test_texts_of_every_kind(spark):
    # Made-up texts: shared lines with other case and white space, short lines, odd rows.
    chance = random.Random(3)
    shared = [f"This line number {k} is long enough to count Été \U0001f600" for k in range(12)]
    rows = []
    for doc_id in range(60):
        lines = []
        for _ in range(chance.randrange(9)):
            line = chance.choice(shared) if chance.random() < 0.6 else chance.choice(["", "short", f"own line {doc_id} " * 4])
            lines.append(chance.choice(["", " ", "\t\r", " "]) + (line.upper() if chance.random() < 0.3 else line) + chance.choice(["", "\x0b"]))
        rows.append((doc_id, "\n".join(lines)))
    rows += [(None, shared[0]), (None, "\n".join(shared[:3])), (100, None), (101, ""), (102, "\n\n"), (7, shared[1]), rows[5]]
    rows.append((103, "\n".join(shared * 4000)))
    assert found(spark, rows) == plain(rows)


def test_borders_of_length_and_number_of_documents(spark):
    long, short = "é" * 40, "é" * 39
    rows = [(i, long + "\n" + short) for i in range(5)] + [(9, "z" * 41), (9, "z" * 41 + "\n" + "z" * 41)]
    assert found(spark, rows) == plain(rows)
    assert found(spark, rows[1:]) == plain(rows[1:])
    assert found(spark, rows, min_chars=39, min_docs=2) == plain(rows, 39, 2)


def test_line_of_every_document_and_empty_table(spark):
    rows = [(i, "a line that every document of this table has\n" + str(i)) for i in range(3000)]
    assert found(spark, rows) == plain(rows)
    assert found(spark, []) == []

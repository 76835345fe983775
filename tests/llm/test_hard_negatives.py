"""Hard negatives against a comparison of each anchor with every row."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from dailypulse.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, slot int"


def plain(rows, every: int):
    usable = {}
    for vec_id, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = (label, [math.floor(256 * x) for x in vector])
    out = []
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, (own, other) in usable.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fitting, 1)]
    return sorted(out)


def made_up(count: int, dims: int = 8, copies: int = 0):
    # Vectors in clusters, with quarters as components so that floats hold them exactly.
    chance = random.Random(count)
    centres = [[chance.randrange(-8, 9) / 4 for _ in range(dims)] for _ in range(6)]
    rows = [(i, [x + chance.randrange(-4, 5) / 16 for x in chance.choice(centres)], chance.randrange(4)) for i in range(count)]
    return rows + [(count + i, centres[0], i % 3) for i in range(copies)]


def mined(spark, rows, every: int, **settings):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % every == 0, **settings).collect())


@pytest.mark.parametrize("settings", [{}, {"anchors_per_round": 20}, {"window_rows": 16}])
def test_equal_to_comparing_all(spark, settings):
    rows = made_up(900, copies=400)
    rows += [(5000, None, 1), (5010, [1.0] * 7 + [None], 1), (5020, [float("nan")] * 8, 1), (5030, [float("inf")] * 8, 2)]
    rows += [(5040, [1.0] * 8, None), (5050, [0.0] * 8, 1), (5060, [], 2), (5070, [2.0, 1.0], 3)]
    got = mined(spark, rows, 10, **settings)
    assert len(got) > 500
    assert got == plain(rows, 10)


def test_empty_table_and_lonely_anchor(spark):
    assert mined(spark, [], 1) == []
    assert mined(spark, [(0, [1.0], 1), (1, [0.75], 2)], 1) == []


def test_bounds_hold_for_every_row():
    import numpy as np

    numbers = np.random.default_rng(2)
    vectors = numbers.integers(-90, 90, (300, 12)).astype(float)
    directions = hard_negatives.spread_directions(vectors[:40])
    anchors = hard_negatives.Anchors(
        np.arange(50), np.zeros(50, int), vectors[:50], directions, np.zeros((50, 1), int), np.zeros((50, 1), int), 1, True
    )
    for start in range(0, 300, 5):
        rows = vectors[start : start + 5]
        turned, norms = hard_negatives.angles(rows, directions), np.linalg.norm(rows, axis=1)
        least, greatest = anchors.bounds(
            {"near": turned.min(axis=0), "far": turned.max(axis=0), "shortest": norms.min(), "longest": norms.max()}
        )
        scores = vectors[:50] @ rows.T
        assert (least <= scores.min(axis=1)).all() and (greatest >= scores.max(axis=1)).all()

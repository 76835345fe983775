"""Positions in a total order, split over many ranges, against a pandas sort."""

from __future__ import annotations

import pandas as pd

from dailypulse.operators.ranking import with_position


def test_positions_match_a_full_sort_across_many_ranges(spark):
    # made-up scores with heavy ties and missing values
    rows = [(f"id{i:03d}", None if i % 7 == 0 else float(i % 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "_id STRING, score DOUBLE")
    got = with_position(df, ["score", "_id"], rows_per_range=9).toPandas()
    want = pd.DataFrame(rows, columns=["_id", "score"]).sort_values(
        ["score", "_id"], na_position="last"
    ).reset_index(drop=True)
    want["pos"] = range(len(want))
    assert sorted(got["pos"]) == list(range(200))
    assert dict(zip(got["_id"], got["pos"])) == dict(zip(want["_id"], want["pos"]))


def test_empty_input_has_no_positions(spark):
    df = spark.createDataFrame([], "_id STRING, score DOUBLE")
    assert with_position(df, ["score", "_id"]).count() == 0


def test_positions_across_ranges_that_are_sampled(spark):
    # so many rows that the range bounds come from a sample
    df = spark.range(400_000).selectExpr("cast(id as string) _id", "cast(id * 7919 % 1000 as double) score", "id extra")
    got = with_position(df, ["score", "_id"], rows_per_range=20_000).toPandas()
    want = got.sort_values(["score", "_id"]).reset_index(drop=True)
    assert (want["pos"] == want.index).all()

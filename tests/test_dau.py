"""Daily-active-device reports against brute-force pandas versions.

The valid launches are parsed with Spark (checked in test_logs), pulled to
pandas once, and every report is recomputed row by row in plain Python.  Both
the regular sample tables and the odd copy (nulls, repeated rows and keys) are
used.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pandas as pd
import pytest

from dailypulse.operators import dau
from dailypulse.plans import activity


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def valid(spark, tables) -> pd.DataFrame:
    cols = ["partition", "offset", "record_time", "mid", "uid", "ar", "ch", "vc", "ts", "dt", "hr"]
    return activity.launches(spark, tables).select(*cols).toPandas()


def _rows(df, cols):
    return sorted(tuple(None if pd.isna(v) else v for v in r) for r in df[cols].itertuples(index=False))


def _shift(day: str, n: int) -> str:
    return (date.fromisoformat(day) + timedelta(days=n)).isoformat()


def test_dau_count(spark, tables, valid):
    want = valid.groupby("dt").agg(devices=("mid", "nunique"), launches=("mid", "size")).reset_index()
    got = activity.dau_count(spark, tables).toPandas()
    assert _rows(got, ["dt", "devices", "launches"]) == _rows(want, ["dt", "devices", "launches"])


def test_first_launch_per_device_and_day(spark, tables, valid):
    ordered = valid.sort_values(["ts", "partition", "offset"])
    want = ordered.drop_duplicates(["dt", "mid"], keep="first")
    got = activity.dau_first_launch(spark, tables).toPandas()
    cols = ["dt", "mid", "uid", "ar", "ch", "vc", "hr", "ts", "partition", "offset"]
    assert _rows(got, cols) == _rows(want, cols)
    assert set(got["mi"]) <= {"00"}


def test_dau_by_area_sums_to_dau(spark, tables):
    by_area = activity.dau_by_area(spark, tables).groupBy("dt").sum("devices").toPandas()
    counts = activity.dau_count(spark, tables).toPandas()
    merged = counts.merge(by_area, on="dt")
    assert len(merged) == len(counts)
    assert (merged["devices"] == merged["sum(devices)"]).all()


def test_users_by_day(spark, tables, valid):
    want = valid.groupby("dt").agg(
        users=("uid", "nunique"), devices=("mid", "nunique"),
        anonymous_launches=("uid", lambda s: int(s.isna().sum())),
    ).reset_index()
    got = activity.users_by_day(spark, tables).toPandas()
    cols = ["dt", "users", "devices", "anonymous_launches"]
    assert _rows(got, cols) == _rows(want, cols)


def test_new_devices_by_day(spark, tables, valid):
    first_day = valid.groupby("mid")["dt"].min()
    new = first_day.value_counts()
    devices = valid.groupby("dt")["mid"].nunique()
    want = [(d, int(new[d]), int(devices[d])) for d in new.index]
    got = activity.new_devices_by_day(spark, tables).toPandas()
    assert _rows(got, ["dt", "new_devices", "devices"]) == sorted(want)


def test_rolling_seven_day_devices(spark, tables, valid):
    pairs = set(zip(valid["dt"], valid["mid"]))
    want = []
    for day in sorted({d for d, _ in pairs}):
        window = {_shift(day, -k) for k in range(7)}
        want.append((day, len({m for d, m in pairs if d == day}), len({m for d, m in pairs if d in window})))
    got = activity.rolling_active_devices(spark, tables).toPandas()
    assert _rows(got, ["dt", "devices_1d", "devices_7d"]) == want


def test_next_day_retention_and_day_over_day(spark, tables, valid):
    per_day = valid.groupby("dt")["mid"].apply(set).to_dict()
    want_ret = sorted(
        (d, len(ms), len(ms & per_day.get(_shift(d, 1), set()))) for d, ms in per_day.items()
    )
    got = activity.next_day_retention(spark, tables).toPandas()
    assert _rows(got, ["dt", "devices", "retained"]) == want_ret
    assert ((got["rate"] - got["retained"] / got["devices"]).abs() < 1e-12).all()

    dod = activity.dau_day_over_day(spark, tables).toPandas()
    for r in dod.itertuples():
        prev = per_day.get(_shift(r.dt, -1))
        assert r.devices == len(per_day[r.dt])
        if prev is None:
            assert pd.isna(r.prev_devices) and pd.isna(r.change)
        else:
            assert (r.prev_devices, r.change) == (len(prev), len(per_day[r.dt]) - len(prev))


def test_device_and_user_profiles(spark, tables, valid):
    want = valid.groupby("mid").agg(
        active_days=("dt", "nunique"), first_dt=("dt", "min"), last_dt=("dt", "max"), launches=("dt", "size")
    ).reset_index()
    got = activity.device_active_days(spark, tables).toPandas()
    cols = ["mid", "active_days", "first_dt", "last_dt", "launches"]
    assert _rows(got, cols) == _rows(want, cols)

    known = valid[valid["uid"].notna()]
    want_u = known.groupby("uid").agg(
        devices=("mid", "nunique"), active_days=("dt", "nunique"), launches=("mid", "size")
    ).reset_index()
    got_u = activity.user_devices(spark, tables).toPandas()
    cols = ["uid", "devices", "active_days", "launches"]
    assert _rows(got_u, cols) == _rows(want_u, cols)


def test_top_devices(spark, tables, valid):
    counts = valid.groupby(["dt", "mid"]).size().reset_index(name="launches")
    counts = counts.sort_values(["dt", "launches", "mid"], ascending=[True, False, True])
    counts["rank"] = counts.groupby("dt").cumcount() + 1
    want = counts[counts["rank"] <= 10]
    got = activity.top_devices(spark, tables).toPandas()
    cols = ["dt", "rank", "mid", "launches"]
    assert _rows(got, cols) == _rows(want, cols)


def test_approximate_counts_stay_near_exact(spark, tables):
    exact = activity.dau_count(spark, tables).toPandas().set_index("dt")["devices"]
    approx = activity.approx_dau_by_day(spark, tables).toPandas().set_index("dt")
    est = approx[[c for c in approx.columns if c != "dt"][0]]
    assert set(est.index) == set(exact.index)
    for day, n in exact.items():
        assert abs(est[day] - n) <= max(2, 0.05 * n)


def test_clock_ahead_launches_count_once_and_are_found_before_the_shuffle(spark, sf):
    schema = "partition int, offset bigint, mid string, ts bigint, record_time timestamp"
    at = datetime(2024, 3, 4)
    ms = int(at.timestamp()) * 1000
    rows = [(0, 1, "a", ms + 9, at), (0, 2, "b", ms, at), (1, 1, None, ms + 1, at), (None, None, "c", ms + 2, at)]
    found = dau.clock_ahead(spark.createDataFrame(rows * 2, schema)).select("partition", "offset", "mid", "ahead_ms").collect()
    assert sorted(map(tuple, found), key=str) == [(0, 1, "a", 9), (1, 1, None, 1), (None, None, "c", 2)]
    # In the text of a plan, later lines run earlier.
    plan = activity.clock_ahead_launches(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" in plan[:plan.rindex("unix_millis")]

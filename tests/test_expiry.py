"""Expiring per-day seen sets against a record-by-record simulation."""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dailypulse.operators import expiry
from dailypulse.plans import activity

T0 = datetime(2024, 3, 5, 0, 0)
COLS = "dt STRING, mid STRING, uid STRING, ar STRING, ch STRING, vc STRING, hr STRING, ts BIGINT, " \
       "partition INT, offset BIGINT, record_time TIMESTAMP"


def simulate(rows: pd.DataFrame, ttl_us: int = 24 * 3600 * 10**6) -> set[tuple]:
    """Process records in arrival order against per-day sets with a lazily set lifetime.

    Arrival times are epoch microseconds, so the lifetime is exact across
    daylight-saving changes of the session zone.
    """
    sets: dict[str, tuple[set, int | None, int]] = {}
    emitted = set()
    for r in rows.sort_values(["arrival_us", "partition", "offset"]).itertuples():
        members, expires, epoch = sets.get(r.dt, (None, None, -1))
        if members is not None and expires is not None and r.arrival_us >= expires:
            members = None
        if members is None:
            members, expires, epoch = set(), None, epoch + 1
        elif expires is None:
            expires = r.arrival_us + ttl_us
        if r.mid not in members:
            members.add(r.mid)
            emitted.add((r.dt, epoch, r.mid, r.offset))
        sets[r.dt] = (members, expires, epoch)
    return emitted


def _run(spark, pdf):
    got = expiry.expiring_first_arrivals(spark, spark.createDataFrame(pdf, COLS)).toPandas()
    return set(zip(got["dt"], got["set_epoch"], got["mid"], got["offset"]))


def _with_arrival(spark, df):
    return df.withColumn("arrival_us", F.unix_micros("record_time")).toPandas()


def test_sets_expire_a_day_after_their_second_record(spark):
    def rec(off, mid, hours, dt="2024-03-05"):
        return (dt, mid, None, None, None, None, "00", 0, 0, off, T0 + timedelta(hours=hours))

    rows = [
        rec(0, "a", 0), rec(1, "b", 10),  # second record at 10h: the set expires at 34h
        rec(2, "a", 30), rec(3, "a", 34),  # 30h is still inside, 34h starts a new set
        rec(4, "b", 40), rec(5, "a", 80),  # second record of the new set at 40h: expires at 64h
        rec(6, "a", 1, dt="2024-03-06"),  # another day keeps its own set
    ]
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in COLS.split(", ")])
    got = _run(spark, pdf)
    assert got == simulate(_with_arrival(spark, spark.createDataFrame(pdf, COLS)))
    assert got == {("2024-03-05", 0, "a", 0), ("2024-03-05", 0, "b", 1), ("2024-03-05", 1, "a", 3),
                   ("2024-03-05", 1, "b", 4), ("2024-03-05", 2, "a", 5), ("2024-03-06", 0, "a", 6)}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_matches_simulation_on_sample_tables(spark, data_root, name):
    cols = [c.split()[0] for c in COLS.split(", ")]
    valid = activity.launches(spark, f"{data_root}/{name}").select(*cols)
    assert _run(spark, valid.toPandas()) == simulate(_with_arrival(spark, valid))

"""Version shares of each day add up to all of its devices."""

from __future__ import annotations

import pytest

from dailypulse.plans import activity


def test_shares_of_a_day(spark, sf):
    rows = activity.dau_by_version_share(spark, sf).collect()
    days = {r.dt: r.devices for r in activity.dau_count(spark, sf).collect()}
    assert rows and {r.dt for r in rows} == set(days)
    assert all(r.share == pytest.approx(r.devices / days[r.dt]) for r in rows)
    for day in days:
        assert sum(r.share for r in rows if r.dt == day) == pytest.approx(1)

"""The store of parsed logs: what a second load adds, and what reports read.  All bodies are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from dailypulse import EVENT_TOPIC, LAUNCH_TOPIC, log_store
from dailypulse.plans import activity
from dailypulse.schemas import TOPIC_RECORDS

NOON = datetime(2024, 3, 5, 12)
LAUNCH = '{"common":{"mid":"%s","vc":7},"start":{},"ts":1709600000000}'


def some_records(spark, rows):
    return spark.createDataFrame([(topic, 0, offset, body, NOON) for topic, offset, body in rows], TOPIC_RECORDS)


def contents(stored):
    return sorted((r.topic, r.offset, r.route, r.mid, r.vc, r.reject) for r in stored.drop("doc").collect())


def test_a_load_adds_what_the_store_lacks(spark, tmp_path):
    root = str(tmp_path / "store")
    assert log_store.read(spark, root).count() == 0
    first = [(LAUNCH_TOPIC, 3, LAUNCH % "a"), (LAUNCH_TOPIC, 3, LAUNCH % "a"), (LAUNCH_TOPIC, 4, None)]
    later = [(LAUNCH_TOPIC, 5, LAUNCH % "b"), (EVENT_TOPIC, 0, '{"common":{"mid":"c"},"page":{}}')]
    log_store.load(some_records(spark, first), root)
    log_store.load(some_records(spark, first + later), root)
    log_store.load(some_records(spark, first + later), root)
    a = (LAUNCH_TOPIC, 3, "launch", "a", "7", None)
    assert contents(log_store.read(spark, root)) == [
        (EVENT_TOPIC, 0, "event", "c", None, "not_launch"), a, a,
        (LAUNCH_TOPIC, 4, "malformed", None, None, "malformed"), (LAUNCH_TOPIC, 5, "launch", "b", "7", None),
    ]
    assert sorted(r.mid for r in log_store.launches(log_store.read(spark, root)).collect()) == ["a", "b"]


def test_a_load_that_breaks_off_is_not_seen_and_is_repeated(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    log_store.load(some_records(spark, [(LAUNCH_TOPIC, 0, LAUNCH % "a")]), root)
    more = some_records(spark, [(LAUNCH_TOPIC, 1, LAUNCH % "b")])
    with monkeypatch.context() as broken:
        # The logs are written, and then the session fails to list them.
        broken.setattr(type(spark), "createDataFrame", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            log_store.load(more, root)
    assert log_store.read(spark, root).count() == 1
    log_store.load(more, root)
    assert sorted(r.mid for r in log_store.read(spark, root).collect()) == ["a", "b"]


def test_reports_parse_no_bodies(spark, sf):
    for report in (activity.dau_count, activity.rolling_active_devices, activity.log_route, activity.user_devices):
        plan = report(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
        assert "parse" not in plan.lower() and "variant" not in plan.lower()


def test_reports_over_launches_parse_only_the_launch_topic(spark, tmp_path):
    rows = [(LAUNCH_TOPIC, 0, LAUNCH % "a"), (EVENT_TOPIC, 0, '{"common":{"mid":"c"},"page":{}}')]
    some_records(spark, rows).write.parquet(f"{tmp_path}/topic_records.parquet")
    assert [r.devices for r in activity.dau_by_area(spark, str(tmp_path)).collect()] == [1]
    stored = activity.parsed_logs(spark, str(tmp_path), LAUNCH_TOPIC)
    assert [r.topic for r in stored.collect()] == [LAUNCH_TOPIC]
    # A report over both topics adds the other one, and keeps what is there.
    assert sorted(r.topic for r in activity.parsed_logs(spark, str(tmp_path)).collect()) == [EVENT_TOPIC, LAUNCH_TOPIC]
    assert [r.devices for r in activity.dau_by_area(spark, str(tmp_path)).collect()] == [1]

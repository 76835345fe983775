"""The continuous event job against a plain reading of the same bodies."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from dailypulse import EVENT_TOPIC
from dailypulse.operators import events as event_logs
from dailypulse.plans import activity
from dailypulse.schemas import TOPIC_RECORDS
from dailypulse.sources.tables import read_table
from dailypulse.streaming import events


def text(value):
    if value is None or isinstance(value, dict | list):
        return None
    return json.dumps(value) if not isinstance(value, str) else value


def whole(value):
    if isinstance(value, str) and re.fullmatch("[0-9]+", value):
        return int(value)
    return value if type(value) is int else None


def facts(partition, offset, body):
    """Every fact of one body, or None where it is no event."""
    try:
        log = json.loads(body or "")
    except ValueError:
        return None
    if not isinstance(log, dict) or log.get("start") is not None:
        return None
    common = log.get("common") if isinstance(log.get("common"), dict) else {}
    actions = log.get("actions") if isinstance(log.get("actions"), list) else []
    found = [("page", 0, log.get("page"), "page_id", log), ("error", 0, log.get("err"), "error_code", log)]
    found += [("action", i, action, "action_id", action) for i, action in enumerate(actions)]
    return [
        (partition, offset, kind, pos, *(text(common.get(n)) for n in ("mid", "uid", "vc")), whole(timed.get("ts")), text(fact.get(name)),
         *(text(fact.get(n)) for n in ("item", "item_type", "last_page_id")), whole(fact.get("during_time")), text(fact.get("msg")))
        for kind, pos, fact, name, timed in found if isinstance(fact, dict)
    ]


def expected(records):
    found = {(r.partition, r.offset): facts(r.partition, r.offset, r.value) for r in records}
    rejected = Counter(address for address, rows in found.items() if rows is None)
    return Counter(row for rows in found.values() for row in rows or []), rejected


# Bodies made up for the test.
BODIES = [
    '{"common":{"mid":7},"page":{"page_id":"home","during_time":"12"},"ts":5}',
    '{"start":null,"common":"x","actions":[1,{"action_id":"buy","ts":"9"},null,{}],"err":{}}',
    '{"actions":{"action_id":"x"},"page":[],"err":null}',
    '{"start":{},"page":{"page_id":"home"}}', '{"start":3}', "[]", "", None, '{"page":',
]


def test_copies_in_later_batches_and_a_restart_change_nothing(spark, tmp_path):
    source, out = str(tmp_path / "topic"), str(tmp_path / "out")
    rows = [(EVENT_TOPIC, k % 2, k // 2, BODIES[k % len(BODIES)], None) for k in range(60)]

    def publish(part):
        spark.createDataFrame(part, TOPIC_RECORDS).coalesce(1).write.mode("append").parquet(source)

    publish(rows[:20] + rows[:3])
    publish(rows[20:40] + rows[5:15])
    events.start(spark, source, out, files_per_batch=1).awaitTermination()
    # The second start finds older records first, some of them new, and copies of others.
    publish(rows[50:])
    publish(rows[40:] + rows[:60:7])
    events.start(spark, source, out, files_per_batch=1).awaitTermination()

    records = spark.createDataFrame(rows, TOPIC_RECORDS).collect()
    wanted, rejected = expected(records)
    assert Counter(map(tuple, events.read_facts(spark, out).collect())) == wanted
    rejects = events.read_table(spark, out, "rejects").collect()
    assert Counter((r.partition, r.offset) for r in rejects) == rejected
    assert {r.reject for r in rejects} == {"launch", "bad_start", "malformed"}
    assert {r.fact for r in events.read_table(spark, out, "errors").collect()} == {"error"}


def test_repeated_records_count_once_without_a_shuffle_of_the_records(spark, tmp_path, monkeypatch):
    source, out = str(tmp_path / "topic"), str(tmp_path / "out")
    rows = [(EVENT_TOPIC, k % 2, k, BODIES[k % len(BODIES)], None) for k in range(20)] + [(EVENT_TOPIC, 0, None, BODIES[0], None)]
    spark.createDataFrame(rows * 3, TOPIC_RECORDS).repartition(3).write.parquet(source)
    plans, save = {}, DataFrameWriter.parquet

    def save_and_note(writer, path, *args, **options):
        plans[path.split("/")[-2]] = writer._df._jdf.queryExecution().executedPlan().toString()
        return save(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", save_and_note)
    events.start(spark, source, out).awaitTermination()

    wanted, rejected = expected(spark.createDataFrame(rows, TOPIC_RECORDS).collect())
    assert Counter(map(tuple, events.read_facts(spark, out).collect())) == wanted
    assert Counter((r.partition, r.offset) for r in events.read_table(spark, out, "rejects").collect()) == rejected
    assert not [table for table in ("pages", "actions", "errors", "rejects") if "hashpartitioning" in plans[table]]


def test_sessions_are_the_same_in_stretches_of_any_length(spark, sf):
    logs = activity.parsed_logs(spark, sf)
    found = [Counter(map(tuple, event_logs.sessions(logs, ms).collect())) for ms in (1_000, 10**12)]
    assert found[0] == found[1] and sum(r[2] for r in found[0]) > 0

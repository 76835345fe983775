"""Parsing and validation of app-log bodies, on small made-up records."""

from __future__ import annotations

from datetime import datetime

from dailypulse import EVENT_TOPIC, LAUNCH_TOPIC
from dailypulse.operators import dau, records
from dailypulse.schemas import TOPIC_RECORDS

T0 = datetime(2024, 3, 5, 12, 0, 0)
TS = 1709640000000  # 2024-03-05 12:00:00 UTC

# Made-up launch-topic bodies, one per validation case: (offset, body, expected reject).
LAUNCH_CASES = [
    (0, '{"common":{"mid":"m1","uid":"u1","ar":"10","ch":"web","vc":"v1"},"start":{"entry":"icon"},"ts":%d}' % TS, None),
    (1, '{"common":{"mid":42,"uid":null},"start":{},"ts":"%d"}' % TS, None),
    (2, '{"common":{"mid":"m3"},"start":"{\\"entry\\":\\"push\\"}","ts":%d}' % TS, None),
    (3, "", "malformed"),
    (4, "null", "malformed"),
    (5, "[]", "malformed"),
    (6, '{"common":{"mid":"m6"},"start":{"entry":', "malformed"),
    (7, '{"common":{"mid":"m7"},"start":5,"ts":%d}' % TS, "bad_start"),
    (8, '{"common":{"mid":"m8"},"start":"icon","ts":%d}' % TS, "bad_start"),
    (9, '{"common":{"mid":"m9"},"page":{"page_id":"home"},"ts":%d}' % TS, "not_launch"),
    (10, '{"common":{"mid":"m10"},"start":null,"ts":%d}' % TS, "not_launch"),
    (11, '{"common":{"uid":"u11"},"start":{},"ts":%d}' % TS, "missing_mid"),
    (12, '{"common":"m12","start":{},"ts":%d}' % TS, "missing_mid"),
    (13, '{"common":{"mid":{"id":"m13"}},"start":{},"ts":%d}' % TS, "missing_mid"),
    (14, '{"common":{"mid":"m14"},"start":{}}', "bad_ts"),
    (15, '{"common":{"mid":"m15"},"start":{},"ts":"soon"}', "bad_ts"),
    (16, '{"common":{"mid":"m16"},"start":{},"ts":1.5e12}', "bad_ts"),
]


def _records(spark, rows):
    return spark.createDataFrame(rows, TOPIC_RECORDS)


def test_reject_reason_of_every_case(spark):
    rows = [(LAUNCH_TOPIC, 0, off, body, T0) for off, body, _ in LAUNCH_CASES]
    parsed = records.parsed_launch_records(_records(spark, rows), tz=None)
    got = {r["offset"]: r["reject"] for r in parsed.select("offset", "reject").collect()}
    assert got == {off: want for off, _, want in LAUNCH_CASES}


def test_fields_keep_text_of_numbers_and_nested_strings(spark):
    rows = [(LAUNCH_TOPIC, 0, off, body, T0) for off, body, _ in LAUNCH_CASES[:3]]
    valid = records.valid_launches(_records(spark, rows)).orderBy("offset").collect()
    assert [r["mid"] for r in valid] == ["m1", "42", "m3"]
    assert [r["uid"] for r in valid] == ["u1", None, None]
    assert {r["ts"] for r in valid} == {TS}
    assert {(r["dt"], r["hr"]) for r in valid} == {("2024-03-05", "12")}


def test_day_and_hour_follow_the_chosen_zone(spark):
    body = '{"common":{"mid":"m1"},"start":{},"ts":%d}' % (TS - 11 * 3600 * 1000)  # 01:00 UTC
    recs = _records(spark, [(LAUNCH_TOPIC, 0, 0, body, T0)])
    utc = records.valid_launches(recs, tz="UTC").first()
    la = records.valid_launches(recs, tz="America/Los_Angeles").first()
    assert (utc["dt"], utc["hr"]) == ("2024-03-05", "01")
    assert (la["dt"], la["hr"]) == ("2024-03-04", "17")


def test_copies_and_other_topics_do_not_count(spark):
    body = '{"common":{"mid":"m1"},"start":{},"ts":%d}' % TS
    rows = [
        (LAUNCH_TOPIC, 0, 7, body, T0),
        (LAUNCH_TOPIC, 0, 7, body, T0),  # a copy of the same record
        (EVENT_TOPIC, 0, 7, body, T0),  # a launch misplaced in the event topic
    ]
    counts = dau.dau_count(records.valid_launches(_records(spark, rows))).collect()
    assert [(r["dt"], r["devices"], r["launches"]) for r in counts] == [("2024-03-05", 1, 1)]


def test_route_summary_counts_each_distinct_record_once(spark):
    rows = [(LAUNCH_TOPIC, 0, off, body, T0) for off, body, _ in LAUNCH_CASES]
    rows.append(rows[0])  # a copy
    rows.append((EVENT_TOPIC, 1, 0, '{"common":{"mid":"e"},"page":{},"ts":1}', T0))
    got = {(r["topic"], r["outcome"]): r["records"] for r in records.route_summary(records.with_log_fields(_records(spark, rows))).collect()}
    assert got[(LAUNCH_TOPIC, "launch")] == 3
    assert got[(LAUNCH_TOPIC, "malformed")] == 4
    assert got[(LAUNCH_TOPIC, "event")] == 2
    assert got[(EVENT_TOPIC, "event")] == 1
    assert sum(got.values()) == len(LAUNCH_CASES) + 1


def test_first_launch_by_event_time_and_by_arrival(spark):
    early, late = TS, TS + 60_000
    rows = [
        # arrives first but happened later
        (LAUNCH_TOPIC, 1, 5, '{"common":{"mid":"m1","ar":"late"},"start":{},"ts":%d}' % late, T0),
        (LAUNCH_TOPIC, 0, 9, '{"common":{"mid":"m1","ar":"early"},"start":{},"ts":%d}' % early,
         datetime(2024, 3, 5, 12, 5, 0)),
    ]
    valid = records.valid_launches(_records(spark, rows), dedup=False)
    by_event = dau.first_launches(valid, "event").first()
    by_arrival = dau.first_launches(valid, "arrival").first()
    assert (by_event["ar"], by_event["ts"]) == ("early", early)
    assert (by_arrival["ar"], by_arrival["ts"]) == ("late", late)

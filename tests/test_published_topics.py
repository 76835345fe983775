"""Collected logs as topic records: offsets, partitions and the daily job that reads them."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from dailypulse.operators import dau, records
from dailypulse.plans import collector


def check_offsets(rows, partitions: int) -> None:
    """Gapless offsets from 0 that never fall as time rises, and even partitions."""
    by_place = defaultdict(list)
    for r in rows:
        by_place[r.topic, r.partition].append((r.offset, r.received_at))
    for place in by_place.values():
        place.sort()
        assert [o for o, _ in place] == list(range(len(place)))
        assert all(a[1] <= b[1] for a, b in zip(place, place[1:]))
    for topic, total in Counter(r.topic for r in rows).items():
        sizes = [len(p) for (t, _), p in by_place.items() if t == topic]
        assert max(sizes) <= -(-total // partitions) + 1 and len(sizes) == min(partitions, total)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_collected_logs_reach_the_daily_table(spark, data_root, folder):
    found = collector.collect_to_daily(spark, f"{data_root}/{folder}").cache()
    rows = found.collect()
    check_offsets(rows, 4)
    routed = collector.routed(collector.log_ingest(spark, f"{data_root}/{folder}")).filter("topic is not null")
    expected = Counter((r.topic, r.value, r.received_at) for r in routed.collect())
    assert Counter((r.topic, r.value, r.received_at) for r in rows) == expected
    envelope = found.withColumnRenamed("received_at", "record_time")
    first = dau.first_launches(records.valid_launches(envelope)).select("partition", "offset").collect()
    assert {(r.partition, r.offset) for r in rows if r.in_daily} == {tuple(r) for r in first}
    found.unpersist()

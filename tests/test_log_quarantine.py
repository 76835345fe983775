"""Rejected launch records go to a quarantine, each with its reason."""

from __future__ import annotations

from urllib.parse import unquote

import pytest

from dailypulse import LAUNCH_TOPIC
from dailypulse.plans import activity


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejected_records_are_quarantined_with_their_reason(spark, data_root, folder):
    parsed = activity.log_parse(spark, f"{data_root}/{folder}")
    got = {r.reject: r["count"] for r in parsed.groupBy("reject").count().collect()}
    summary = activity.route_summary(spark, f"{data_root}/{folder}").filter(f"topic = '{LAUNCH_TOPIC}'")
    names = {"launch": None, "event": "not_launch"}
    assert got == {names.get(r.outcome, r.outcome): r.records for r in summary.collect()}

    files = [unquote(f) for f in parsed.inputFiles() if "sink=quarantine" in f]
    held = spark.read.parquet(*files)
    assert held.filter("reject IS NULL").isEmpty()
    assert held.count() == sum(n for reason, n in got.items() if reason)

"""The live job over time slices of a topic, against the same decisions computed at once."""

from __future__ import annotations
from datetime import datetime, timedelta, timezone

import pytest

from dailypulse import LAUNCH_TOPIC
from dailypulse.operators import records
from dailypulse.schemas import TOPIC_RECORDS
from dailypulse.sources.tables import read_table
from dailypulse.streaming import slices
from stream_rules import HOUR_MS

DAY_MS = 24 * HOUR_MS


def test_slices_of_several_files_stay_whole_and_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(slices, "ROWS_PER_FILE", 10)
    start = datetime(2024, 3, 5, tzinfo=timezone.utc)
    rows = [(LAUNCH_TOPIC, 0, k, "x", start + timedelta(minutes=7 * k)) for k in range(200)]
    topic, files = slices.deliver(spark.createDataFrame(rows, TOPIC_RECORDS), 6)
    assert files > 1
    seen = []
    stream = spark.readStream.schema(TOPIC_RECORDS).options(maxFilesPerTrigger=files, recursiveFileLookup=True).parquet(topic)
    query = stream.writeStream.foreachBatch(
        lambda batch, number: seen.append(sorted(r["offset"] for r in batch.collect()))
    ).option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    expected = [[r[2] for r in rows if (r[4] - start) // timedelta(hours=6) == k] for k in range(4)]
    assert seen == expected

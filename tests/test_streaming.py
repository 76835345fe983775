"""Live jobs over small made-up landing and topic files, split into micro-batches.

Each file is one micro-batch (``max_files_per_trigger=1``); files get
increasing modification times so the stream reads them in order.  A second
start with the same output folder checks resumption from the checkpoint.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dailypulse import LAUNCH_TOPIC, EVENT_TOPIC
from dailypulse.plans import collector
from dailypulse.sources.tables import read_table
from dailypulse.streaming import collector as collect_job

ENVELOPE = pa.schema([
    ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
    ("value", pa.string()), ("record_time", pa.timestamp("us", tz="UTC")),
])
LANDING = pa.schema([("received_at", pa.timestamp("us", tz="UTC")), ("value", pa.string())])
BASE = datetime(2024, 3, 5, 0, 0, tzinfo=timezone.utc)


def _ms(t: datetime) -> int:
    return int(t.timestamp() * 1000)


def _launch(mid: str, t: datetime, ar: str = "1") -> str:
    return '{"common":{"mid":"%s","ar":"%s"},"start":{},"ts":%d}' % (mid, ar, _ms(t))


def _write(folder: str, index: int, rows: list[dict], schema: pa.Schema) -> None:
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/part-{index:03d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))


def _rec(offset: int, value: str, t: datetime, partition: int = 0, topic: str = LAUNCH_TOPIC) -> dict:
    return {"topic": topic, "partition": partition, "offset": offset, "value": value, "record_time": t}


def test_collect_stream_matches_batch_routing_across_restart(spark, tmp_path):
    src, out = str(tmp_path / "landing"), str(tmp_path / "out")
    t = BASE
    bodies = [
        _launch("a", t), _launch("a", t),  # a repeated body stays twice
        '{"common":{"mid":"b"},"page":{"page_id":"home"},"ts":1}',
        '{"common":{"mid":"c"},"start":7,"ts":1}',
        "[]", "", None,
        '{"common":{"mid":"d"},"start":"{\\"entry\\":\\"icon\\"}","ts":1}',
    ]
    rows = [{"received_at": t + timedelta(seconds=i), "value": v} for i, v in enumerate(bodies)]
    _write(src, 0, rows[:3], LANDING)
    _write(src, 1, rows[3:6], LANDING)
    collect_job.start(spark, src, out, max_files_per_trigger=1).awaitTermination()
    _write(src, 2, rows[6:], LANDING)
    collect_job.start(spark, src, out, max_files_per_trigger=1).awaitTermination()

    got = collect_job.read_store(spark, out).toPandas()
    batch = collector.routed(spark.createDataFrame(pd.DataFrame(rows), "received_at TIMESTAMP, value STRING"))
    want = batch.select("received_at", "value", "route", "topic").toPandas()

    def norm(df):
        return sorted(tuple(None if pd.isna(v) else v for v in r) for r in df.itertuples(index=False))

    assert norm(got) == norm(want)
    assert len(got) == len(bodies)
    assert dict(got["route"].value_counts()) == {"launch": 3, "event": 1, "bad_start": 1, "malformed": 3}
    assert set(got["topic"].dropna()) == {LAUNCH_TOPIC, EVENT_TOPIC}
    archived = collect_job.read_archive(spark, out).toPandas()
    assert sorted(archived["value"]) == sorted(v for v in bodies if v is not None)

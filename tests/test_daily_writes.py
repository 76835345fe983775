"""Writes into an existing day-partitioned table, and the counts that jobs store."""

from __future__ import annotations

from pathlib import Path
from dailypulse.plans import collector, daily


def _rows(spark, rows):
    full = [(m, u, None, None, None, d, "00", "00", 1, d) for d, m, u in rows]
    return spark.createDataFrame(full, daily.DAILY_SCHEMA)


def test_counts_are_stored(spark, sf, tmp_path):
    table = daily.dau_batch(spark, sf, str(tmp_path / "daily"))
    counts = spark.read.parquet(str(tmp_path / "daily" / "counts"))
    assert {r.day: r.rows for r in counts.collect()} == {r[0]: r[1] for r in table.groupBy("day").count().collect()}
    bodies = collector.log_ingest(spark, sf)
    routes = collector.run_collector(spark, bodies, str(tmp_path / "collector"))
    assert sum(r.rows for r in routes.collect()) == bodies.count()

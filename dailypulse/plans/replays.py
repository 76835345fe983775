"""Replays of the launch topic in broker-time micro-batches.

These jobs answer "what did (or would) the stream decide" for a recorded
topic, exactly, as distributed batch aggregates (see
``dailypulse.operators.replay``).  The live jobs are in ``dailypulse.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.operators import expiry, replay
from dailypulse.plans import activity
from dailypulse.workspace import new_dir

FIVE_SECONDS_MS = 5_000


def dau_replay_batches(spark: SparkSession, base_dir: str, slice_ms: int = FIVE_SECONDS_MS) -> DataFrame:
    """Each (dt, mid) with the start of the first five-second batch holding it."""
    first = replay.first_slice_rows(replay.with_slice(activity.launches(spark, base_dir, dedup=False), slice_ms))
    return first.select(
        replay.slice_start(slice_ms).alias("batch_start"),
        "mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts",
    )


def dau_wallclock_expiry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launches a per-day seen set with a 24-hour wall-clock lifetime would emit.

    The valid launches are written once to the work folder, so the epoch loop
    scans a small typed table instead of re-parsing the topic on every pass.
    """
    path = new_dir(spark, "wallclock_launches")
    activity.launches(spark, base_dir).select(
        "dt", "mid", "uid", "ar", "ch", "vc", "hr", "ts", "partition", "offset", "record_time"
    ).write.parquet(path)
    return expiry.expiring_first_arrivals(spark, spark.read.parquet(path))

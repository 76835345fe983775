"""First launches by micro-batch of a recorded topic, as one batch job.

A seen set without expiry emits a (dt, mid) in the first slice of broker time that holds it.
So the result is a plain aggregate over (slice, key): no slice is processed in a driver loop
and no key's history is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypulse.functions import time

_DAU_ROW = ["uid", "ar", "ch", "vc", "hr", "ts", "partition", "offset"]


def with_slice(records: DataFrame, slice_ms: int) -> DataFrame:
    """Add ``slice``, the index of the broker-time slice holding each record."""
    return records.withColumn(
        "slice", F.floor(time.millis_of(F.col("record_time")) / F.lit(slice_ms)).cast("bigint")
    )


def slice_start(slice_ms: int):
    return F.timestamp_millis(F.col("slice") * F.lit(slice_ms))


def first_slice_rows(valid: DataFrame) -> DataFrame:
    """Per (dt, mid): a launch from the first slice that holds the key.

    Within that slice the launch with the smallest (ts, partition, offset) is
    taken, which is one of the rows a live dedup may keep.
    """
    row = F.struct(*[F.col(c) for c in _DAU_ROW])
    order = F.struct("slice", "ts", "partition", "offset")
    best = valid.groupBy("dt", "mid").agg(
        F.min_by(row, order).alias("r"), F.min("slice").alias("slice")
    )
    return best.select(
        "slice", "mid", "r.uid", "r.ar", "r.ch", "r.vc", "dt", "r.hr",
        F.lit("00").alias("mi"), "r.ts", "r.partition", "r.offset",
    )

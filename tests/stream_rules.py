"""What a watermarked stream must decide about each launch, computed for all slices at once.

The watermark of a slice is the largest event time of earlier slices minus the allowed
lateness.  Launches below it are refused, and the rest are emitted in the first slice that
holds their device and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailypulse.operators.replay import first_slice_rows, slice_start

HOUR_MS = 3_600_000
LATENESS_MS = 26 * HOUR_MS


def watermarks(valid: DataFrame, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Per slice holding launches: the watermark in force when it is processed.

    It is the largest ts of all earlier slices minus ``lateness_ms`` (null for the first).
    """
    per_slice = valid.groupBy("slice").agg(F.max("ts").alias("slice_max"))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return per_slice.select(
        "slice", (F.max("slice_max").over(earlier) - F.lit(lateness_ms)).alias("watermark")
    )


def mark_late(valid: DataFrame, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Add ``watermark`` and ``late`` (ts strictly below the slice's watermark).

    """
    marks = watermarks(valid, lateness_ms)
    return valid.join(marks, "slice").withColumn(
        "late", F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False))
    )


def deduplicated(valid: DataFrame, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Keys emitted by a watermarked streaming dedup on (dt, mid)."""
    on_time = mark_late(valid, lateness_ms).filter(~F.col("late")).drop("watermark", "late")
    return first_slice_rows(on_time)


def late_launches(valid: DataFrame, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Valid launches a watermarked stream refuses, with the watermark that refused them."""
    return mark_late(valid, lateness_ms).filter(F.col("late")).select(
        "partition", "offset", "mid", "dt", "ts", "watermark"
    )


def late_counts(valid: DataFrame, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Late launches dropped per slice."""
    return mark_late(valid, lateness_ms).groupBy("slice").agg(
        F.count(F.when(F.col("late"), 1)).alias("dropped")
    )


def slice_offset_ranges(records: DataFrame, slice_ms: int) -> DataFrame:
    """Per (slice, partition): the [from, until) range and distinct records read."""
    per_offset = records.select("slice", "partition", "offset").distinct()
    return per_offset.groupBy("slice", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"),
    ).select(
        slice_start(slice_ms).alias("batch_start"), "partition",
        "from_offset", "until_offset", "records",
    )

"""Data-quality reports over raw logs, topics and the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypulse.functions import logs, time
from dailypulse.operators.joins import join_small
from dailypulse.operators.ranking import with_previous
from dailypulse.workspace import staged

ADDRESS = ["topic", "partition", "offset"]
QUICK_REPEAT_SECONDS = 60
# Lateness buckets of record time minus event time, in milliseconds.
LATENESS_BUCKETS = (("under_1m", 60_000), ("under_1h", 3_600_000))
ALLOWED_LATENESS_MS = 26 * 3_600_000


def raw_retries(app_logs: DataFrame) -> DataFrame:
    """Bodies received more than once: copies, arrival span and quick repeats.

    Copies of one body are ordered in hourly buckets, so a body repeated
    millions of times is never sorted in one task.
    """
    bodies = app_logs.filter(F.col("value").isNotNull()).select("value", "received_at")
    counts = bodies.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ).filter(F.col("copies") >= 2)
    repeated = bodies.join(counts.select("value"), "value", "left_semi")
    paired = with_previous(
        repeated, ["value"], ["received_at"],
        F.date_trunc("hour", F.col("received_at")), ["received_at"],
    )
    gap = F.unix_micros("received_at") - F.unix_micros("prev_received_at")
    quick = paired.groupBy("value").agg(
        F.count(F.when(gap <= QUICK_REPEAT_SECONDS * 1_000_000, 1)).alias("quick_repeats")
    )
    return counts.join(quick, "value").select(
        "value", "copies", "first_received", "last_received", "quick_repeats"
    )


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Payloads held by two or more distinct records of a topic, with the first address.

    Payloads are counted by their digests.  Only the first record of a repeated one is read again
    for its text.
    """
    bodies = records.filter(F.col("value").isNotNull())
    digest = F.unhex(F.sha2("value", 256)).alias("digest")
    repeated = (
        bodies.select(*ADDRESS, digest).dropDuplicates(ADDRESS).groupBy("topic", "digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("partition", "offset")).alias("first"))
        .filter(F.col("copies") >= 2)
        .select("topic", "first.partition", "first.offset", "copies")
    )
    found = join_small(bodies.select(*ADDRESS, "value"), staged(repeated, "repeated-payloads"), ADDRESS)
    return found.dropDuplicates(ADDRESS).select(
        "topic", "value", "copies", F.col("partition").alias("first_partition"), F.col("offset").alias("first_offset")
    )


def lateness_profile(records: DataFrame) -> DataFrame:
    """Records per topic and lateness bucket (record time minus payload ts)."""
    doc = logs.parse_doc(F.col("value"))
    ts = F.when(logs.is_object(F.col("value"), doc), logs.millis_field(doc))
    lag = time.millis_of(F.col("record_time")) - F.col("ts")
    bucket = F.when(F.col("ts").isNull(), "no_ts").when(lag < 0, "early")
    for name, bound in LATENESS_BUCKETS:
        bucket = bucket.when(lag < bound, name)
    bucket = bucket.when(lag <= ALLOWED_LATENESS_MS, "under_26h").otherwise("over_26h")
    return (
        records.select(*ADDRESS, "record_time", ts.alias("ts")).dropDuplicates(ADDRESS)
        .groupBy("topic", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def daily_table_audit(writes: DataFrame) -> DataFrame:
    """Per collection day: rows, devices, rewritten devices, misfiled and anonymous rows."""
    per_key = writes.groupBy("day", "mid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(~F.col("dt").eqNullSafe(F.col("day")), 1)).alias("misfiled"),
        F.count(F.when(F.col("uid").isNull(), 1)).alias("anonymous"),
    )
    return per_key.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("rewritten"),
        F.sum("misfiled").cast("bigint").alias("misfiled"),
        F.sum("anonymous").cast("bigint").alias("anonymous"),
    )

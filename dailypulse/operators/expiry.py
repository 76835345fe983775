"""First launches under per-day seen sets that expire on wall-clock time.

A consumer that keeps one seen set per day, creates it on the day's first
record without a lifetime and gives it a 24-hour lifetime when the second
record arrives, emits a device again once the set has expired.  Replayed over
broker time, each day splits into epochs: an epoch starts at the first record
at or after the previous epoch's expiry, and expires ``ttl`` after its second
record.  Within an epoch a device is emitted on its first arrival.

Epoch boundaries are found with a short loop of distributed aggregates: each
pass finds, for every day at once, the second record of the current epoch and
the first record at or after its expiry.  The loop runs once per epoch (about
one per day of arrival span, not per record), and each pass joins the
records with one row per open day, broadcast while that count is small.  Records are then
assigned to epochs with a range join against the epoch table, and the first
arrival per (dt, epoch, mid) is a partial aggregate, so no day is ever gathered
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.operators.joins import join_bounded

TTL_MS = 24 * 3_600_000
_ARRIVAL = ["record_time", "partition", "offset"]


def _key() -> F.Column:
    return F.struct(*[F.col(c) for c in _ARRIVAL])


def epoch_starts(spark: SparkSession, arrivals: DataFrame, ttl_ms: int = TTL_MS) -> DataFrame:
    """(dt, epoch, start) for every epoch of every day; ``start`` is the arrival key.

    ``arrivals`` holds one row per distinct record: dt, record_time, partition,
    offset.  Each loop pass collects one row per still-open day.
    """
    k = _key()
    frontier = [
        (r["dt"], 0, r["start"]) for r in arrivals.groupBy("dt").agg(F.min(k).alias("start")).collect()
    ]
    found = list(frontier)
    schema = arrivals.select("dt", F.lit(0).alias("epoch"), k.alias("start")).schema
    while frontier:
        open_days = spark.createDataFrame(frontier, schema)
        second = (
            join_bounded(arrivals, open_days, "dt", len(frontier))
            .filter(k > F.col("start"))
            .groupBy("dt", "epoch")
            .agg(F.min(k).alias("second"))
            .select("dt", "epoch",
                    (F.unix_micros(F.col("second.record_time")) + ttl_ms * 1000).alias("expire_us"))
        )
        following = (
            join_bounded(arrivals, second, "dt", len(frontier))
            .filter(F.unix_micros("record_time") >= F.col("expire_us"))
            .groupBy("dt", "epoch")
            .agg(F.min(k).alias("start"))
        )
        frontier = [(r["dt"], r["epoch"] + 1, r["start"]) for r in following.collect()]
        found.extend(frontier)
    return spark.createDataFrame(found, schema)


def expiring_first_arrivals(spark: SparkSession, valid: DataFrame, ttl_ms: int = TTL_MS) -> DataFrame:
    """Launches emitted by the expiring seen sets: first arrival per (dt, epoch, mid).

    ``valid`` holds distinct valid launches.  Columns: dt, set_epoch, mid, uid,
    ar, ch, vc, hr, mi, ts, partition, offset, record_time.
    """
    k = _key()
    starts = epoch_starts(spark, valid.select("dt", *_ARRIVAL), ttl_ms)
    bounds_rows = starts.count()
    bounds = starts.join(
        starts.select("dt", (F.col("epoch") - 1).alias("epoch"), F.col("start").alias("next_start")),
        ["dt", "epoch"], "left",
    )
    in_epoch = (k >= F.col("start")) & (F.col("next_start").isNull() | (k < F.col("next_start")))
    assigned = join_bounded(valid, bounds, "dt", bounds_rows).filter(in_epoch)
    row = F.struct("uid", "ar", "ch", "vc", "hr", "ts", "partition", "offset", "record_time")
    first = assigned.groupBy("dt", "epoch", "mid").agg(F.min_by(row, k).alias("r"))
    return first.select(
        "dt", F.col("epoch").alias("set_epoch"), "mid", "r.uid", "r.ar", "r.ch", "r.vc", "r.hr",
        F.lit("00").alias("mi"), "r.ts", "r.partition", "r.offset", "r.record_time",
    )

"""Daily-active-device operators: first launch per device and day, and counts.

Every aggregate here is shuffle-friendly at scale: per-key aggregates are
partial (map-side) so a hot device costs one row per task, and distinct counts
are done in two levels (distinct pairs, shuffled on both columns, then a
partial count) so that no day or user lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailypulse.schemas import DAILY_COLUMNS, DAU_COLUMNS

# Orders for "first" launch: by event time, or by arrival at the broker.
FIRST_ORDERS = {
    "event": ("ts", "partition", "offset"),
    "arrival": ("record_time", "partition", "offset"),
}
_ROW = ["uid", "ar", "ch", "vc", "hr", "ts", "partition", "offset", "record_time"]


def first_launches(valid: DataFrame, order: str = "event") -> DataFrame:
    """One row per (dt, mid): the whole valid launch that comes first in ``order``.

    ``min_by`` over a struct key plans as a partial and a final aggregate, so one
    shuffle on (dt, mid) moves at most one row per key per task.  Exact copies of
    a record tie on the whole key and carry equal rows, so they need no prior
    dedup.  Columns: dt, mid, uid, ar, ch, vc, hr, mi, ts, partition, offset.
    """
    if order not in FIRST_ORDERS:
        raise ValueError(f"order must be one of {sorted(FIRST_ORDERS)}")
    key = F.struct(*[F.col(c) for c in FIRST_ORDERS[order]])
    row = F.struct(*[F.col(c) for c in _ROW])
    first = valid.groupBy("dt", "mid").agg(F.min_by(row, key).alias("r"))
    return first.select(
        "dt", "mid", "r.uid", "r.ar", "r.ch", "r.vc", "r.hr",
        F.lit("00").alias("mi"), "r.ts", "r.partition", "r.offset", "r.record_time",
    )


def as_daily_rows(first: DataFrame) -> DataFrame:
    """Daily-active rows filed under their event day: day, mid, ..., ts."""
    return first.withColumn("mi", F.lit("00")).select(
        F.col("dt").alias("day"), *DAU_COLUMNS
    ).select(*DAILY_COLUMNS)


def distinct_count(df: DataFrame, keys: list[str], col: str, name: str) -> DataFrame:
    """Distinct non-null ``col`` per ``keys`` in two levels, skew-safe."""
    pairs = df.select(*keys, col).filter(F.col(col).isNotNull()).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def launch_frequency(valid: DataFrame) -> DataFrame:
    """Per (dt, mid): valid launch records and the first and last ts."""
    return valid.groupBy("dt", "mid").agg(
        F.count(F.lit(1)).alias("launches"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def dau_count(valid: DataFrame) -> DataFrame:
    """Per dt: distinct devices and valid launch records (``valid`` deduped)."""
    per_device = valid.groupBy("dt", "mid").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("dt").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("n").cast("bigint").alias("launches")
    )


def dau_by(first: DataFrame, dim: str) -> DataFrame:
    """First launches per (dt, dim); a null value forms its own group."""
    return first.groupBy("dt", dim).agg(F.count(F.lit(1)).alias("devices"))


def users_by_day(valid: DataFrame) -> DataFrame:
    """Per dt: distinct non-null users, distinct devices, launches without a user."""
    users = distinct_count(valid, ["dt"], "uid", "users")
    devices = distinct_count(valid, ["dt"], "mid", "devices")
    anon = valid.groupBy("dt").agg(
        F.count(F.when(F.col("uid").isNull(), 1)).alias("anonymous_launches")
    )
    return (
        devices.join(anon, "dt")
        .join(users, "dt", "left")
        .select("dt", F.coalesce("users", F.lit(0)).alias("users"), "devices", "anonymous_launches")
    )


def device_days(valid: DataFrame) -> DataFrame:
    """Distinct (dt, mid) pairs with valid launches."""
    return valid.select("dt", "mid").distinct()


def new_devices_by_day(valid: DataFrame) -> DataFrame:
    """Per dt that is some device's first day: new devices and that day's devices."""
    pairs = device_days(valid)
    first_day = pairs.groupBy("mid").agg(F.min("dt").alias("dt"))
    new = first_day.groupBy("dt").agg(F.count(F.lit(1)).alias("new_devices"))
    devices = pairs.groupBy("dt").agg(F.count(F.lit(1)).alias("devices"))
    return new.join(devices, "dt").select("dt", "new_devices", "devices")


def device_active_days(valid: DataFrame) -> DataFrame:
    """Per device: active days, first and last active day, valid launches."""
    per_day = valid.groupBy("mid", "dt").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("mid").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.sum("n").cast("bigint").alias("launches"),
    )


def _shift(day_col, days: int):
    return F.date_add(F.to_date(day_col), days).cast("string")


def rolling_active_devices(valid: DataFrame, days: int = 7) -> DataFrame:
    """Per dt with data: devices that day and over the ``days`` calendar days ending on it.

    Each (dt, mid) pair is fanned out to the days whose window holds it, then
    counted in two levels; the fan-out is a constant factor, not a self-join.
    """
    pairs = device_days(valid)
    fanned = pairs.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"), "dt", "mid"
    ).select(_shift(F.col("dt"), F.col("k")).alias("dt"), "mid")
    window = distinct_count(fanned, ["dt"], "mid", f"devices_{days}d")
    one_day = pairs.groupBy("dt").agg(F.count(F.lit(1)).alias("devices_1d"))
    return one_day.join(window, "dt").select("dt", "devices_1d", f"devices_{days}d")


def next_day_retention(valid: DataFrame) -> DataFrame:
    """Per dt: devices, those active again the next calendar day, and the rate."""
    pairs = device_days(valid)
    back = pairs.select(_shift(F.col("dt"), -1).alias("dt"), "mid", F.lit(1).alias("again"))
    joined = pairs.join(back, ["dt", "mid"], "left")
    return joined.groupBy("dt").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count("again").alias("retained"),
    ).withColumn("rate", F.col("retained") / F.col("devices"))


def retention_cohorts(valid: DataFrame) -> DataFrame:
    """Per day on which devices were first seen (``cohort``) and number of days since: how many
    of them are active on that day, and their share of the cohort.

    A device's days are gathered in one aggregate, which holds a device once per task however
    often it launches, and its cohort is the least of them.
    """
    days = valid.groupBy("mid").agg(F.collect_set(F.to_date("dt")).alias("days"))
    active = days.select(F.array_min("days").alias("cohort"), F.explode("days").alias("day"))
    counts = active.groupBy("cohort", F.datediff("day", "cohort").alias("day_number")).agg(F.count(F.lit(1)).alias("active_devices"))
    # Every device is active on its first day, and few rows are left for each cohort.
    size = F.max(F.when(F.col("day_number") == 0, F.col("active_devices"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_devices", size).select(
        F.col("cohort").cast("string"), "day_number", "cohort_devices", "active_devices",
        (F.col("active_devices") / F.col("cohort_devices")).alias("retention"),
    )


def dau_day_over_day(valid: DataFrame) -> DataFrame:
    """Per dt: devices, the previous calendar day's devices and the change."""
    daily = device_days(valid).groupBy("dt").agg(F.count(F.lit(1)).alias("devices"))
    prev = daily.select(_shift(F.col("dt"), 1).alias("dt"), F.col("devices").alias("prev_devices"))
    return daily.join(prev, "dt", "left").select(
        "dt", "devices", "prev_devices", (F.col("devices") - F.col("prev_devices")).alias("change")
    )


def top_devices(valid: DataFrame, k: int = 10) -> DataFrame:
    """Per dt, the ``k`` devices with most valid launches, ties by mid.

    A constant-k ``row_number`` filter plans a partial WindowGroupLimit before
    the exchange, so each task ships at most k rows per day.
    """
    counts = launch_frequency(valid).select("dt", "mid", "launches")
    rank = F.row_number().over(
        Window.partitionBy("dt").orderBy(F.col("launches").desc(), F.col("mid").asc())
    )
    return (
        counts.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("dt", F.col("rank").cast("int"), "mid", "launches")
    )


def user_devices(valid: DataFrame) -> DataFrame:
    """Per non-null uid: distinct devices, distinct active days, valid launches."""
    known = valid.filter(F.col("uid").isNotNull())
    per = known.groupBy("uid", "dt", "mid").agg(F.count(F.lit(1)).alias("n"))
    devices = distinct_count(per, ["uid"], "mid", "devices")
    days = distinct_count(per, ["uid"], "dt", "active_days")
    launches = per.groupBy("uid").agg(F.sum("n").cast("bigint").alias("launches"))
    return devices.join(days, "uid").join(launches, "uid").select(
        "uid", "devices", "active_days", "launches"
    )


def clock_ahead(valid: DataFrame) -> DataFrame:
    """Valid launches stamped later than their broker time, and by how much.

    ``valid`` may repeat records.  Copies are equal, so they are removed from the few launches found
    and not from all.
    """
    broker_ms = F.unix_millis("record_time")
    ahead = valid.filter(F.col("ts") > broker_ms).select(
        "partition", "offset", "mid", "ts", "record_time",
        (F.col("ts") - broker_ms).alias("ahead_ms"),
    )
    return ahead.dropDuplicates(["partition", "offset"])

"""Approximate device counts and quantiles for very large inputs.

Distinct devices use HyperLogLog sketches (``hll_sketch_agg``), which are
order-independent and mergeable: daily sketches union into any window without
rereading the launches.  lgConfigK 14 gives a relative standard error near 0.8%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypulse.operators.dau import launch_frequency

LG_CONFIG_K = 14
QUANTILE_ACCURACY = 10_000


def daily_sketches(valid: DataFrame, lg_k: int = LG_CONFIG_K) -> DataFrame:
    """One mergeable distinct-device sketch per dt."""
    return valid.groupBy("dt").agg(F.hll_sketch_agg("mid", lg_k).alias("sketch"))


def approx_devices_by_day(valid: DataFrame, lg_k: int = LG_CONFIG_K) -> DataFrame:
    return daily_sketches(valid, lg_k).select(
        "dt", F.hll_sketch_estimate("sketch").cast("double").alias("devices_est")
    )


def approx_window_devices(valid: DataFrame, days: int = 7, lg_k: int = LG_CONFIG_K) -> DataFrame:
    """Per dt with launches: estimated distinct devices over ``days`` days ending on dt.

    Each daily sketch is sent to the days whose window holds it and unioned
    there, so the work is a constant factor over the number of days.
    """
    sketches = daily_sketches(valid, lg_k)
    fanned = sketches.select(
        "dt", "sketch", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("shift")
    ).select(F.date_add(F.to_date("dt"), F.col("shift")).cast("string").alias("dt"), "sketch")
    merged = fanned.groupBy("dt").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.join(sketches.select("dt"), "dt", "left_semi").select(
        "dt", F.hll_sketch_estimate("sketch").cast("double").alias(f"devices_{days}d_est")
    )


def approx_launch_quantiles(valid: DataFrame) -> DataFrame:
    """Per dt: devices, and approximate median and 90th percentile of launches per device."""
    per_device = launch_frequency(valid)
    return per_device.groupBy("dt").agg(
        F.count(F.lit(1)).alias("devices"),
        F.percentile_approx("launches", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    ).select("dt", "devices", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


"""What was true of a device at any time: periods with unchanged user, area, channel and version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypulse.operators.events import BUCKET_MS
from dailypulse.operators.ranking import with_previous
from dailypulse.workspace import staged

ATTRIBUTES = ("uid", "ar", "ch", "vc")


def device_periods(valid: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """One row per device and period in which its launches agree on all ``ATTRIBUTES``.

    A period lasts from ``valid_from``, inclusive, to ``valid_to``, exclusive, which is null for
    a device's last one.  Of launches at the same time, the one published first counts.

    Launches are compared with the one before within stretches of ``bucket_ms``, so that a busy
    device is the work of many tasks.  Periods find the next one in the same way, with time
    running backwards.
    """
    state = F.min_by(F.struct(*ATTRIBUTES), F.struct("partition", "offset"))
    states = staged(valid.groupBy("mid", "ts").agg(state.alias("state")), "device-states")
    compared = with_previous(states, ["mid"], ["ts"], F.floor(F.col("ts") / bucket_ms), ["state"])
    changes = compared.filter(~F.col("state").eqNullSafe(F.col("prev_state"))).select(
        "mid", F.col("ts").alias("valid_from"), F.bitwise_not("ts").alias("backwards"), "state"
    )
    changes = staged(changes, "device-changes")
    ended = with_previous(changes, ["mid"], ["backwards"], F.floor(F.col("backwards") / bucket_ms), ["valid_from"])
    return ended.select("mid", "valid_from", F.col("prev_valid_from").alias("valid_to"), "state.*")

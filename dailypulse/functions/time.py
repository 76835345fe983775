"""Event-time helpers that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds that map to years 0001 to 9999; others have no calendar day.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def in_calendar(ms: Column) -> Column:
    return ms.between(_MIN_MS, _MAX_MS)


def local_wall_clock(ms: Column, tz: str = "UTC") -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) in zone ``tz`` of an epoch-ms instant."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("MICROSECOND", ms * 1000, epoch)
    local = utc_ntz if tz == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz)
    return F.when(in_calendar(ms), local)


def event_time(ms: Column) -> Column:
    """The instant of an epoch-ms value as a TIMESTAMP."""
    return F.when(in_calendar(ms), F.timestamp_millis(ms))


def day_of(ms: Column, tz: str = "UTC") -> Column:
    """Local date ``yyyy-MM-dd`` of an epoch-ms instant in ``tz``."""
    return F.to_date(local_wall_clock(ms, tz)).cast("string")


def hour_of(ms: Column, tz: str = "UTC") -> Column:
    """Local two-digit hour ``HH`` in force at an epoch-ms instant in ``tz``."""
    return F.lpad(F.hour(local_wall_clock(ms, tz)).cast("string"), 2, "0")


def millis_of(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP, microseconds truncated."""
    return F.unix_millis(ts)


def utc_day_of_timestamp(ts: Column) -> Column:
    """UTC date ``yyyy-MM-dd`` of a TIMESTAMP, whatever the session zone."""
    return day_of(millis_of(ts))

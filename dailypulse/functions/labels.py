"""Names of the stores a daily-active run uses, built by concatenation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEDUP_SET_PREFIX = "dau:"
COLLECTION_PREFIX = "spark_dau_info_"
OFFSET_KEY_PREFIX = "offset:"


def dedup_set_name(dt: Column) -> Column:
    return F.concat(F.lit(DEDUP_SET_PREFIX), dt)


def collection_name(day: Column) -> Column:
    return F.concat(F.lit(COLLECTION_PREFIX), day)


def offset_key(topic: Column, group_id: Column) -> Column:
    return F.concat(F.lit(OFFSET_KEY_PREFIX), topic, F.lit(":"), group_id)

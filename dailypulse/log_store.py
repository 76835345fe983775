"""A store of parsed logs, so that each body is parsed once and reports read typed columns.

A load parses the records of both topics that the store doesn't hold yet and writes them to a
folder of their own.  The load counts once it is listed, so a load that breaks off leaves
nothing that readers see, and the next one takes its records.  One job loads at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse import LAUNCH_TOPIC
from dailypulse.functions import logs, time
from dailypulse.operators.joins import join_small
from dailypulse.operators.records import with_log_fields

# ``doc`` is the whole body as a VARIANT, for reports that need more than the common fields.
LOGS = (
    "partition int, offset bigint, record_time timestamp, route string, "
    + "".join(f"{name} string, " for name in logs.COMMON_FIELDS)
    + "ts bigint, reject string, doc variant, load string, topic string"
)
LOADS = "load string"
RECORD = ["topic", "partition", "offset"]


def loads(spark: SparkSession, root: str) -> list[str]:
    """The loads that readers see; none if there is no store below ``root``."""
    try:
        return sorted(row.load for row in spark.read.schema(LOADS).parquet(f"{root}/loads").collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def read(spark: SparkSession, root: str) -> DataFrame:
    """All logs of the store.  Records that the topic holds twice are here twice."""
    folders = [f"{root}/logs/load={load}" for load in loads(spark, root)]
    if not folders:
        return spark.createDataFrame([], LOGS)
    return spark.read.schema(LOGS).option("basePath", f"{root}/logs").parquet(*folders)


def load(records: DataFrame, root: str) -> None:
    """Parse the ``records`` past the last stored offset of their partition, and add them."""
    spark = records.sparkSession
    if loads(spark, root):
        ends = read(spark, root).groupBy("topic", "partition").agg(F.max("offset").alias("stored"))
        records = join_small(records, ends, ["topic", "partition"], "left").filter("stored is null or offset > stored")
    name = uuid.uuid4().hex
    parsed = with_log_fields(records.select(*RECORD, "record_time", "value"), tz=None, doc="doc").drop("value")
    parsed.write.partitionBy("topic").parquet(f"{root}/logs/load={name}")
    spark.createDataFrame([(name,)], LOADS).coalesce(1).write.mode("append").parquet(f"{root}/loads")


def launches(stored: DataFrame, tz: str = "UTC", dedup: bool = True) -> DataFrame:
    """Stored launches that can yield a daily-active row, with the ``dt`` and ``hr`` of ``tz``.

    Topic and validity are filtered in the scan.  With ``dedup=False`` repeated records stay.
    """
    valid = stored.filter((F.col("topic") == LAUNCH_TOPIC) & F.col("reject").isNull()).select(
        "partition", "offset", "record_time", *logs.DAU_FIELDS, "ts",
        time.day_of(F.col("ts"), tz).alias("dt"), time.hour_of(F.col("ts"), tz).alias("hr"),
    )
    return valid.dropDuplicates(["partition", "offset"]) if dedup else valid

"""Deliver a recorded topic to a stream in slices of broker time, one micro-batch for each.

File streams take files in order of modification time and a fixed number of them at once.
So each slice is written as equally many files, and later slices get later times.
"""

from __future__ import annotations

import re
from time import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.operators.ranking import with_position
from dailypulse.workspace import new_dir, staged

HOUR_SECONDS = 3600
# A file is read by one task, so a large slice is spread over several.
ROWS_PER_FILE = 40_000


def slice_start(record_time: Column, hours: int) -> Column:
    """Start of the slice that holds ``record_time``, counted from 00:00 UTC."""
    if 24 % hours:
        raise ValueError("hours must be a divisor of 24")
    seconds = hours * HOUR_SECONDS
    return F.timestamp_seconds(F.floor(F.unix_micros(record_time) / (seconds * 1_000_000)) * seconds)


def deliver(records: DataFrame, hours: int) -> tuple[str, int]:
    """Write ``records``, which have a ``record_time``, partition and offset, in slices to a new
    folder.  Returns the folder and how many files each slice has."""
    spark: SparkSession = records.sparkSession
    rows = staged(records.withColumn("slice", F.unix_seconds(slice_start(F.col("record_time"), hours))), "timed-records")
    sizes = {r["slice"]: r["count"] for r in rows.groupBy("slice").count().collect()}
    folder = new_dir(spark, "slices")
    if not sizes:
        records.limit(0).write.parquet(folder)
        return folder, 1
    files = min(-(-max(sizes.values()) // ROWS_PER_FILE), min(sizes.values()))
    dealt = dealt_out(rows, files)
    # All rows of a file are in one task.
    dealt.repartition("slice", "file").write.partitionBy("slice", "file").parquet(folder)
    put_in_order(spark, folder)
    if not in_order(spark.read.option("basePath", folder).parquet(folder)):
        folder = new_dir(spark, "slices")
        one_by_one(dealt, sizes, files, folder)
    return folder, files


def dealt_out(rows: DataFrame, files: int) -> DataFrame:
    """Number the ``file`` of each row.  Rows are dealt out in turn in order of time, so every
    slice fills all its files."""
    if files == 1:
        return rows.withColumn("file", F.lit(0))
    # Numbered by place in time; copies of a record may take each other's place.
    placed = with_position(rows, ["record_time", "partition", "offset"], "place", pos_type="bigint")
    return placed.withColumn("file", (F.col("place") % files).cast("int")).drop("place")


def put_in_order(spark: SparkSession, folder: str) -> None:
    """Set the modification times of the slices' files a second apart, in order of the slices.
    Some stores can't change times and leave them as they are."""
    files = {path: int(re.search(r"/slice=(-?\d+)/", path)[1]) for path in spark.read.parquet(folder).inputFiles()}
    place = {start: k for k, start in enumerate(sorted(set(files.values())))}
    first = int(time()) - len(place)
    jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for name, start in files.items():
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        path.getFileSystem(conf).setTimes(path, 1000 * (first + place[start]), -1)


def in_order(slices: DataFrame) -> bool:
    """Whether each slice's files are newer than those of earlier slices."""
    written = F.col("_metadata.file_modification_time")
    times = slices.groupBy("slice").agg(F.min(written).alias("first"), F.max(written).alias("last")).orderBy("slice").collect()
    return all(a["last"] < b["first"] for a, b in zip(times, times[1:]))


def one_by_one(dealt: DataFrame, sizes: dict[int, int], files: int, folder: str) -> None:
    """Write each slice by a job of its own, for stores that keep the time of writing."""
    placed = staged(dealt, "placed-records", "slice")
    for start in sorted(sizes):
        part = placed.filter(F.col("slice") == start).drop("slice")
        part.repartitionById(files, F.col("file")).drop("file").write.mode("append").parquet(folder)

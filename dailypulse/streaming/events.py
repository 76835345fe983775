"""Continuous event job: page views, actions and errors out of the event topic.

Each micro-batch writes its rows to one folder of every table, with overwrite, so that a
batch that runs again after a failure replaces its first attempt.  A record can come again in
a later batch.  As offsets rise within a partition, only records at or below the highest
offset read so far can be such copies, and these alone are looked up in the tables.  Copies are
few, so they are found by their addresses, and the parsed records themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dailypulse.operators.events import parsed_events
from dailypulse.sources.topics import stream_topic

TABLES = {"pages": "page", "actions": "action", "errors": "error"}
FACTS = (
    "partition INT, offset BIGINT, fact STRING, pos INT, mid STRING, uid STRING, vc STRING, ts BIGINT, name STRING, "
    "item STRING, item_type STRING, last_page_id STRING, during_time BIGINT, msg STRING"
)
REJECTS = "partition INT, offset BIGINT, reject STRING, value STRING"
ENDS = "partition INT, last BIGINT"
COPIES = "partition INT, offset BIGINT, keep BIGINT"
ADDRESS = ["partition", "offset"]
FILES_PER_BATCH = 256


def read_table(spark: SparkSession, out: str, table: str, before: int | None = None) -> DataFrame:
    """One table of the run in ``out``: ``pages``, ``actions``, ``errors``, ``rejects`` or, with the highest
    offset that each batch read of each partition, ``ends``."""
    schema = {"rejects": REJECTS, "ends": ENDS}.get(table, FACTS)
    root = f"{out}/{table}"
    rows = spark.read.schema(f"{schema}, batch BIGINT").option("basePath", root).parquet(root)
    return (rows if before is None else rows.filter(F.col("batch") < before)).drop("batch")


def read_facts(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    pages, actions, errors = (read_table(spark, out, table, before) for table in TABLES)
    return pages.union(actions).union(errors)


def find_copies(records: DataFrame, out: str, number: int) -> DataFrame:
    """Addresses of batch ``number`` that it holds more than once, with the ``row`` to ``keep``, and
    those that an earlier batch has written, with no row to keep (-1)."""
    spark = records.sparkSession
    rows = records.groupBy(ADDRESS).agg(F.min("row").alias("keep"), F.count(F.lit(1)).alias("rows"))
    twice = rows.filter(F.col("rows") > 1).drop("rows")
    # One row for each partition of the topic.
    last = read_table(spark, out, "ends", number).groupBy("partition").agg(F.max("last").alias("last"))
    again = records.join(F.broadcast(last), "partition").filter(F.col("offset") <= F.col("last")).select(ADDRESS)
    if again.isEmpty():
        return twice
    stored = read_facts(spark, out, number).select(ADDRESS).union(read_table(spark, out, "rejects", number).select(ADDRESS))
    written = again.join(stored, ADDRESS, "left_semi").withColumn("keep", F.lit(-1))
    return twice.union(written).groupBy(ADDRESS).agg(F.min("keep").alias("keep"))


def sink(out: str):
    def write(batch: DataFrame, number: int) -> None:
        def save(table: str, rows: DataFrame) -> None:
            rows.write.mode("overwrite").parquet(f"{out}/{table}/batch={number}")

        batch = batch.withColumn("row", F.monotonically_increasing_id()).persist()
        # The ends come first, as they need every record.  A search that stops early would leave the cache
        # half filled, and the next job would parse some records again.
        save("ends", batch.groupBy("partition").agg(F.max("offset").alias("last")))
        save("copies", find_copies(batch, out, number))
        copies = batch.sparkSession.read.schema(COPIES).parquet(f"{out}/copies/batch={number}")
        same = F.expr("read.partition <=> copies.partition and read.offset <=> copies.offset")
        records = batch.alias("read").join(copies.alias("copies"), same, "left").filter("keep is null or row = keep").select("read.*")
        facts = records.select("partition", "offset", "mid", "uid", "vc", F.inline("facts"))
        columns = [field.split()[0] for field in FACTS.split(", ")]
        for table, kind in TABLES.items():
            save(table, facts.filter(F.col("fact") == kind).select(columns))
        save("rejects", records.filter(F.col("reject").isNotNull()).select("partition", "offset", "reject", "value"))
        batch.unpersist()

    return write


def start(
    spark: SparkSession, source: str, out: str, glob: str | None = None,
    files_per_batch: int = FILES_PER_BATCH, available_now: bool = True,
) -> StreamingQuery:
    """Start the job over the topic files below ``source``.  With the same ``out``, a new start
    goes on after the last finished micro-batch."""
    for table, schema in {**dict.fromkeys(TABLES, FACTS), "rejects": REJECTS, "ends": ENDS}.items():
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{out}/{table}/batch=-1")
    events = parsed_events(stream_topic(spark, source, glob, files_per_batch))
    writer = events.writeStream.foreachBatch(sink(out)).option("checkpointLocation", f"{out}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()

"""The log collector as a batch job: ingest, archive, route, publish, quarantine.

Bodies are archived verbatim before any parsing.  Routing parses each body
once (JVM-side) and looks only at ``start``; one write then sends launches and
events to the topic store and rejected bodies to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse import DAU_GROUP, LAUNCH_TOPIC, storage
from dailypulse.functions import logs, time
from dailypulse.operators import dau
from dailypulse.operators.records import keep_where, valid_launches, with_route
from dailypulse.plans.activity import ROUTE_SQL_EXPR
from dailypulse.sources.landing import read_landing
from dailypulse.sources import topics
from dailypulse.sources.tables import table_path
from dailypulse.streaming.dau import batch_ranges, commit
from dailypulse.workspace import new_dir, staged

QUARANTINE = "quarantine"

# Reference SQL (DuckDB, tables as views under their names): every landing row
# with its route and topic, repeated rows included; tests compare log_collect with it.
LOG_COLLECT_SQL = (
    "SELECT received_at, value, route, CASE route WHEN 'launch' THEN 'spark_start_logger' "
    "WHEN 'event' THEN 'spark_event_logger' END AS topic FROM (SELECT received_at, value, "
    + ROUTE_SQL_EXPR + " AS route FROM app_logs)"
)

TOPIC_WRITE_SQL = "SELECT topic, value FROM (" + LOG_COLLECT_SQL + ") WHERE topic IS NOT NULL"

LOG_ARCHIVE_SQL = """
SELECT strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%d') AS arrival_day, value
FROM app_logs WHERE value IS NOT NULL
"""


def log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw request bodies, unparsed, exactly as received."""
    return read_landing(spark, table_path(base_dir, "app_logs"))


def archive(bodies: DataFrame, path: str, mode: str = "append") -> None:
    """Write every non-null body verbatim, partitioned by UTC arrival day."""
    out = bodies.filter(F.col("value").isNotNull()).select(
        time.utc_day_of_timestamp(F.col("received_at")).alias("arrival_day"), "value"
    )
    out.write.mode(mode).partitionBy("arrival_day").parquet(path)


def routed(bodies: DataFrame) -> DataFrame:
    """Each body with its route (launch, event, bad_start, malformed) and topic."""
    out = with_route(bodies)
    return out.withColumn("topic", logs.topic_for(F.col("route")))


def publish(routed_bodies: DataFrame, path: str, mode: str = "append") -> None:
    """One write: launches and events to their topic folders, the rest to quarantine."""
    sink = F.coalesce(F.col("topic"), F.lit(QUARANTINE))
    routed_bodies.select(
        "received_at", "value", "route", sink.alias("sink")
    ).write.mode(mode).partitionBy("sink").parquet(path)


def log_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_dir(spark, "archive")
    archive(log_ingest(spark, base_dir), out)
    return spark.read.schema("value STRING, arrival_day STRING").parquet(out).select("arrival_day", "value")


def topic_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish routable bodies unchanged to the topic store (append only)."""
    out = new_dir(spark, "topics")
    bodies = keep_where(routed(log_ingest(spark, base_dir)), F.col("topic").isNotNull())
    bodies.select("topic", "value").write.mode("append").partitionBy("topic").parquet(out)
    return spark.read.schema("value STRING, topic STRING").parquet(out).select("topic", "value")


def run_collector(spark: SparkSession, bodies: DataFrame, out: str) -> DataFrame:
    """Archive, route and publish ``bodies`` under ``out``; store and return the rows per route."""
    archive(bodies, f"{out}/archive")
    publish(routed(bodies), f"{out}/store")
    counts = read_store(spark, f"{out}/store").groupBy("route").agg(F.count(F.lit(1)).alias("rows"))
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    return spark.read.schema("route STRING, rows BIGINT").parquet(f"{out}/counts")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The published and quarantined bodies with route and topic (null when quarantined)."""
    store = spark.read.schema("received_at TIMESTAMP, value STRING, route STRING, sink STRING").parquet(path)
    return store.select(
        "received_at", "value", "route",
        F.when(F.col("sink") != QUARANTINE, F.col("sink")).alias("topic"),
    )


def log_collect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collector job over the landing table; returns every body with its route."""
    out = new_dir(spark, "collector")
    run_collector(spark, log_ingest(spark, base_dir), out)
    return read_store(spark, f"{out}/store")


def collect_into_topics(bodies: DataFrame, out: str, number: int, partitions: int = 4) -> None:
    """Archive ``bodies`` and publish them as topic records that consumers can read.

    ``number`` counts the collector's runs from 0; running one again replaces its own output.
    Bodies without a topic go to the quarantine, with their route as the reason.
    """
    archive(bodies, f"{out}/archive/run={number}", mode="overwrite")
    found = staged(routed(bodies), "routed")
    rejected = found.filter(F.col("topic").isNull()).select("received_at", "value", F.col("route").alias("reason"))
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine/run={number}")
    routable = found.filter(F.col("topic").isNotNull()).withColumnRenamed("received_at", "record_time")
    topics.publish(routable, f"{out}/topics", number, partitions)


def collect_to_daily(spark: SparkSession, base_dir: str, partitions: int = 4) -> DataFrame:
    """From raw logs to daily rows: every published record, and whether it is the first launch
    of its device and day.

    Logs are published in two runs, the earlier half of the time span first.  The daily job
    then reads the launch topic, writes the daily table and commits the offsets it read.
    """
    out = new_dir(spark, "collect_to_daily")
    bodies = log_ingest(spark, base_dir)
    micros = F.unix_micros("received_at")
    middle = bodies.agg(F.floor((F.min(micros) + F.max(micros)) / 2)).first()[0] or 0
    for number, half in enumerate((micros <= middle, micros > middle)):
        collect_into_topics(bodies.filter(half), out, number, partitions)

    records = topics.read_published(spark, f"{out}/topics")
    first = staged(dau.first_launches(valid_launches(records, dedup=False)), "first-launches")
    storage.write_version(dau.as_daily_rows(first), f"{out}/daily", 1, 0)
    launches = records.filter(F.col("topic") == LAUNCH_TOPIC)
    commit(batch_ranges(launches, LAUNCH_TOPIC, DAU_GROUP, 0), f"{out}/commits", 0)

    kept = first.select(F.lit(LAUNCH_TOPIC).alias("topic"), "partition", "offset", F.lit(True).alias("in_daily"))
    return records.join(kept, ["topic", "partition", "offset"], "left").select(
        F.col("record_time").alias("received_at"), "value", "topic", "partition", "offset",
        F.coalesce("in_daily", F.lit(False)).alias("in_daily"),
    )

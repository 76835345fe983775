"""The log collector as a stream: archive, route, publish and quarantine.

Landing files are read as a stream with the fixed two-column schema.  Each
micro-batch archives its bodies verbatim and publishes each one to its topic
folder or to the quarantine with its route as the reason.  Both writes go to
a folder of the micro-batch id with overwrite, so a batch replayed after a
stop replaces its own earlier attempt: no body is lost or repeated.  Routing
looks at one body at a time, so the result does not depend on how rows are
split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dailypulse.plans import collector
from dailypulse.sources.landing import stream_landing


def _sink(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        collector.archive(batch, f"{out}/archive/batch={batch_id}", mode="overwrite")
        collector.publish(collector.routed(batch), f"{out}/store/batch={batch_id}", mode="overwrite")
        batch.unpersist()

    return write


def start(
    spark: SparkSession,
    source: str,
    out: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the collector over landing files under ``source``; state lives in ``out``."""
    bodies = stream_landing(spark, source, glob, max_files_per_trigger)
    writer = (
        bodies.writeStream.queryName(f"collect_stream {out}")
        .foreachBatch(_sink(out))
        .option("checkpointLocation", f"{out}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_store(spark: SparkSession, out: str) -> DataFrame:
    """Every published or quarantined body: received_at, value, route, topic."""
    return collector.read_store(spark, f"{out}/store")


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("value STRING, arrival_day STRING").parquet(f"{out}/archive").select(
        "arrival_day", "value"
    )

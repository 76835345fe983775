"""Daily-active-device stream that keeps its dedup state in the daily table.

Start offsets are restored from the offset ledger for the consumer group; only
launch records at or past them are read.  Each micro-batch takes the first
launch per (dt, mid) by (ts, partition, offset), drops keys the daily table
already holds (the existing writes and every earlier batch of this run), writes
the rest as a new version and then appends the batch's offset ranges to the
ledger.  The query itself is stateless, so no lateness limit applies: the table
is the state, and it survives restarts and lost executors.

A replayed batch excludes its own earlier attempt when it looks up existing
keys and overwrites that attempt's folders, so it changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dailypulse import DAU_GROUP, LAUNCH_TOPIC, storage
from dailypulse.operators import dau, offsets, records
from dailypulse.schemas import DAILY_COLUMNS
from dailypulse.sources.topics import stream_topic
from dailypulse.streaming.dau import batch_ranges, commit, parsed_launches, read_commits

log = logging.getLogger(__name__)


def resumed(raw: DataFrame, ledger: DataFrame, group_id: str = DAU_GROUP) -> DataFrame:
    """Parsed launch records at or past the group's restored offsets.

    The restored starts hold one row per topic partition; they join the stream
    as its static side, broadcast after a size check.
    """
    starts = offsets.restore_for(ledger, LAUNCH_TOPIC, group_id)
    return parsed_launches(offsets.read_from(records.of_topic(raw), starts))


def existing_keys(writes: DataFrame, added: DataFrame, days: list[str]) -> DataFrame:
    """(day, mid) keys already held for ``days``, from old writes and this run's versions.

    Filtering by the batch's days lets Parquet skip row groups of other days.
    """
    old = writes.filter(F.col("day").isin(days)).select("day", "mid")
    new = added.filter(F.col("day").isin(days)).select("day", "mid")
    return old.unionByName(new)


def _sink(spark: SparkSession, writes: DataFrame, table_root: str, commits_root: str,
          run_id: int, group_id: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid = batch.filter(F.col("reject").isNull())
        first = dau.as_daily_rows(dau.first_launches(valid))
        days = [r["day"] for r in first.select("day").distinct().collect()]
        added = storage.read_versions(spark, table_root).filter(
            (F.col("run_id") == run_id) & (F.col("batch_id") < batch_id)
        )
        fresh = first.join(existing_keys(writes, added, days), ["day", "mid"], "left_anti")
        written = storage.write_version(fresh.select(*DAILY_COLUMNS), table_root, run_id, batch_id)
        commit(batch_ranges(batch.select("partition", "offset"), LAUNCH_TOPIC, group_id, batch_id),
               commits_root, batch_id)
        log.info("batch %s: %s new device-days written, offsets committed", batch_id, written)
        batch.unpersist()

    return write


def start(
    spark: SparkSession,
    source: str,
    ledger: DataFrame,
    writes: DataFrame,
    out: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    group_id: str = DAU_GROUP,
) -> StreamingQuery:
    """Start the job; ``out`` holds ``table``, ``commits`` and ``checkpoint``.

    The run id is one past the newest run of ``writes``; the table root starts
    with an empty version so that batch lookups always find a readable table.
    """
    run_id = (writes.agg(F.max("run_id")).first()[0] or 0) + 1
    table_root = f"{out}/table"
    storage.write_version(spark.createDataFrame([], writes.select(*DAILY_COLUMNS).schema),
                          table_root, run_id, -1)
    raw = stream_topic(spark, source, glob, max_files_per_trigger)
    stream = resumed(raw, ledger, group_id)
    writer = (
        stream.writeStream.queryName(f"dau_ledger_stream_{run_id} {out}")
        .foreachBatch(_sink(spark, writes, table_root, f"{out}/commits", run_id, group_id))
        .option("checkpointLocation", f"{out}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def restored(spark: SparkSession, ledger: DataFrame, out: str) -> DataFrame:
    """Restored offsets of the ledger plus this job's commits."""
    return offsets.restore(ledger.unionByName(read_commits(spark, f"{out}/commits")))

"""Offset bookkeeping for topic consumers: ranges, ledger restore, lag and audits.

A topic partition is an ordered, offset-addressed log.  The ledger holds one row
per partition per commit; the offset where a reader resumes is the
``until_offset`` of the latest commit (largest ``committed_at``, then
``batch_id``, then ``until_offset``), which after a rewind is not the largest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypulse.operators.joins import join_small
from dailypulse.operators.ranking import with_previous

LEDGER_KEY = ["topic", "group_id", "partition"]
_COMMIT_ORDER = ["committed_at", "batch_id", "until_offset"]
# Offsets per bucket when ordering a partition's offsets in bounded pieces.
OFFSET_BUCKET = 1 << 20


def distinct_ledger(ledger: DataFrame) -> DataFrame:
    return ledger.dropDuplicates()


def restore(ledger: DataFrame) -> DataFrame:
    """Latest commit per (topic, group_id, partition): until_offset, committed_at, batch_id.

    A partial aggregate keeps one row per key and task, so it is cheap however
    long the ledger grows; exact copies of a commit row cannot change the result.
    """
    latest = ledger.groupBy(*LEDGER_KEY).agg(
        F.max_by(
            F.struct("until_offset", "committed_at", "batch_id"),
            F.struct(*_COMMIT_ORDER),
        ).alias("c")
    )
    return latest.select(*LEDGER_KEY, "c.until_offset", "c.committed_at", "c.batch_id")


def restore_for(ledger: DataFrame, topic: str, group_id: str) -> DataFrame:
    """(partition, until_offset) restored for one topic and consumer group."""
    scoped = ledger.filter((F.col("topic") == topic) & (F.col("group_id") == group_id))
    return restore(scoped).select("partition", F.col("until_offset").alias("start_offset"))


def ranges(records: DataFrame, keys: tuple[str, ...] = ("topic", "partition")) -> DataFrame:
    """Per key: first offset, next offset after the last, distinct offsets.

    Exact copies share an offset, so they are removed inside the count.
    """
    per_offset = records.select(*keys, "offset").distinct()
    return per_offset.groupBy(*keys).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"),
    )


def read_from(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or past their partition's start offset; partitions without a
    start are read from their first offset.  ``starts`` has one row per topic
    partition and is broadcast after a size check."""
    return (
        join_small(records, starts, "partition", "left")
        .filter(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
        .drop("start_offset")
    )


def batch_commit(
    records: DataFrame, starts: DataFrame, topic: str, group_id: str, batch_id: int, committed_at
) -> DataFrame:
    """Ledger rows for one batch that read every record past ``starts``.

    A partition with nothing past its start commits the empty range
    [start, start); a partition never committed starts at its first offset.
    """
    per_partition = records.groupBy("partition").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last")
    )
    past = read_from(records, starts).groupBy("partition").agg(F.max("offset").alias("max_past"))
    joined = join_small(per_partition, starts, "partition", "left").join(past, "partition", "left")
    start = F.coalesce("start_offset", "first")
    return joined.select(
        F.lit(topic).alias("topic"),
        F.lit(group_id).alias("group_id"),
        F.col("partition").cast("int"),
        start.alias("from_offset"),
        F.coalesce(F.col("max_past") + 1, start).alias("until_offset"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(committed_at).cast("timestamp").alias("committed_at"),
    )


def consumer_lag(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Per committed (group, topic, partition): restored offset, partition end, lag
    and the distinct records at or past the restored offset."""
    committed = restore(ledger).select(*LEDGER_KEY, F.col("until_offset").alias("committed_until"))
    offsets = records.select("topic", "partition", "offset").distinct()
    ends = offsets.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    behind = (
        join_small(offsets, committed, ["topic", "partition"])
        .filter(F.col("offset") >= F.col("committed_until"))
        .groupBy(*LEDGER_KEY)
        .agg(F.count(F.lit(1)).alias("records_behind"))
    )
    return (
        committed.join(ends, ["topic", "partition"], "left")
        .join(behind, LEDGER_KEY, "left")
        .select(
            "group_id", "topic", "partition", "committed_until", "end_offset",
            (F.col("end_offset") - F.col("committed_until")).alias("offset_lag"),
            F.coalesce("records_behind", F.lit(0)).cast("bigint").alias("records_behind"),
        )
    )


def gaps(records: DataFrame) -> DataFrame:
    """Missing offset runs between consecutive distinct offsets of each partition."""
    offsets = records.select("topic", "partition", "offset").distinct()
    paired = with_previous(
        offsets, ["topic", "partition"], ["offset"],
        F.floor(F.col("offset") / OFFSET_BUCKET), ["offset"],
    )
    return paired.filter(F.col("offset") > F.col("prev_offset") + 1).select(
        "topic", "partition",
        (F.col("prev_offset") + 1).alias("gap_from"),
        F.col("offset").alias("gap_until"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def ledger_anomalies(ledger: DataFrame) -> DataFrame:
    """Commits that invert their range, rewind or skip past the previous commit."""
    commits = distinct_ledger(ledger)
    order = ["committed_at", "batch_id", "from_offset", "until_offset"]
    paired = with_previous(
        commits, LEDGER_KEY, order, F.to_date(F.col("committed_at")), ["until_offset"]
    )
    kind = (
        F.when(F.col("until_offset") < F.col("from_offset"), "inverted")
        .when(F.col("from_offset") < F.col("prev_until_offset"), "rewind")
        .when(F.col("from_offset") > F.col("prev_until_offset"), "skip")
    )
    return paired.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        *LEDGER_KEY, "committed_at", "batch_id", "from_offset", "until_offset",
        F.col("prev_until_offset").alias("prev_until"), "kind",
    )

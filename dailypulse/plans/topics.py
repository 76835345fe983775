"""Consumer-side jobs over topic records and the offset ledger."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse import DAU_GROUP, LAUNCH_TOPIC, storage
from dailypulse.guarded_store import GuardedStore
from dailypulse.operators import audits, dau, offsets, records
from dailypulse.operators.joins import join_small
from dailypulse.plans.activity import LOG_FIELDS_SQL
from dailypulse.schemas import OFFSET_LEDGER
from dailypulse.sources.tables import read_table, table_path
from dailypulse.sources.topics import read_topic
from dailypulse.workspace import new_dir, staged


# Reference SQL (DuckDB, tables as views under their names) stating what the
# table-level consumer reports return; tests compare the jobs with them.
OFFSET_RANGES_SQL = """
SELECT topic, partition, MIN("offset") AS from_offset, MAX("offset") + 1 AS until_offset,
       COUNT(DISTINCT "offset") AS records
FROM topic_records
GROUP BY topic, partition
"""

OFFSET_RESTORE_SQL = """
SELECT topic, group_id, partition, until_offset, committed_at, batch_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, group_id, partition
                               ORDER BY committed_at DESC, batch_id DESC, until_offset DESC) AS rn
  FROM offset_ledger
)
WHERE rn = 1
"""

CONSUMER_LAG_SQL = """
WITH committed AS (""" + OFFSET_RESTORE_SQL + """),
offsets AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records),
ends AS (SELECT topic, partition, MAX("offset") + 1 AS end_offset FROM offsets GROUP BY topic, partition)
SELECT c.group_id, c.topic, c.partition, c.until_offset AS committed_until, e.end_offset,
       e.end_offset - c.until_offset AS offset_lag,
       (SELECT COUNT(*) FROM offsets o
        WHERE o.topic = c.topic AND o.partition = c.partition AND o."offset" >= c.until_offset) AS records_behind
FROM committed c LEFT JOIN ends e ON e.topic = c.topic AND e.partition = c.partition
"""

OFFSET_GAP_AUDIT_SQL = """
SELECT topic, partition, prev + 1 AS gap_from, "offset" AS gap_until, "offset" - prev - 1 AS missing
FROM (
  SELECT topic, partition, "offset",
         lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev
  FROM (SELECT DISTINCT topic, partition, "offset" FROM topic_records)
)
WHERE "offset" > prev + 1
"""

LEDGER_AUDIT_SQL = """
SELECT topic, group_id, partition, committed_at, batch_id, from_offset, until_offset, prev_until, kind
FROM (
  SELECT *,
         CASE WHEN until_offset < from_offset THEN 'inverted'
              WHEN from_offset < prev_until THEN 'rewind'
              WHEN from_offset > prev_until THEN 'skip' END AS kind
  FROM (
    SELECT *, lag(until_offset) OVER (PARTITION BY topic, group_id, partition
                                      ORDER BY committed_at, batch_id, from_offset, until_offset) AS prev_until
    FROM (SELECT DISTINCT * FROM offset_ledger)
  )
)
WHERE kind IS NOT NULL
"""

DUPLICATE_RECORDS_SQL = """
SELECT topic, value, copies, partition AS first_partition, "offset" AS first_offset
FROM (
  SELECT topic, value, partition, "offset",
         COUNT(*) OVER (PARTITION BY topic, value) AS copies,
         row_number() OVER (PARTITION BY topic, value ORDER BY partition, "offset") AS rn
  FROM (SELECT DISTINCT topic, partition, "offset", value FROM topic_records)
  WHERE value IS NOT NULL
)
WHERE rn = 1 AND copies >= 2
"""

TOPIC_READ_SQL = """
SELECT DISTINCT topic, partition, "offset", value FROM topic_records WHERE topic = 'spark_start_logger'
"""

_RESTORED = "WITH restored AS (SELECT * FROM (" + OFFSET_RESTORE_SQL + """)
  WHERE topic = 'spark_start_logger' AND group_id = 'spark_dau_logger')
"""

TOPIC_READ_FROM_OFFSETS_SQL = _RESTORED + """
SELECT r.* FROM (""" + TOPIC_READ_SQL + """) r LEFT JOIN restored s ON s.partition = r.partition
WHERE s.until_offset IS NULL OR r."offset" >= s.until_offset
"""

# A partition moves to its end, or stays where it is if that lies further on.
OFFSET_COMMIT_SQL = _RESTORED + """, ends AS (
  SELECT partition, MAX("offset") + 1 AS until_offset FROM topic_records
  WHERE topic = 'spark_start_logger' GROUP BY partition
)
SELECT 'spark_start_logger' AS topic, 'spark_dau_logger' AS group_id, e.partition,
       GREATEST(e.until_offset, COALESCE(r.until_offset, 0)) AS until_offset
FROM ends e LEFT JOIN restored r ON r.partition = e.partition
UNION ALL
SELECT topic, group_id, partition, until_offset FROM (""" + OFFSET_RESTORE_SQL + """)
WHERE NOT (topic = 'spark_start_logger' AND group_id = 'spark_dau_logger'
           AND partition IN (SELECT partition FROM ends))
"""

LATE_RECORDS_SQL = """
SELECT topic, CASE WHEN lag IS NULL THEN 'no_ts' WHEN lag < 0 THEN 'early' WHEN lag < 60000 THEN 'under_1m'
                   WHEN lag < 3600000 THEN 'under_1h' WHEN lag <= 93600000 THEN 'under_26h' ELSE 'over_26h' END AS bucket,
       count(*) AS records
FROM (
  SELECT r.topic, epoch_ms(r.record_time) - f.ts AS lag
  FROM (SELECT DISTINCT topic, partition, "offset", record_time FROM topic_records) r
  LEFT JOIN (""" + LOG_FIELDS_SQL + """) f
    ON f.topic = r.topic AND f.partition = r.partition AND f."offset" = r."offset"
)
GROUP BY ALL
"""

DAU_TAKEOVER_SQL = _RESTORED + """
, ends AS (
  SELECT partition, min("offset") AS first_offset, max("offset") + 1 AS end_offset
  FROM topic_records WHERE topic = 'spark_start_logger' GROUP BY partition
), work AS (
  SELECT partition, coalesce(until_offset, first_offset) AS start_offset,
         greatest(end_offset, coalesce(until_offset, first_offset)) AS until_offset
  FROM ends FULL JOIN restored USING (partition)
)
SELECT partition, start_offset, start_offset + (until_offset - start_offset) // 2 AS stale_until, until_offset FROM work
"""


def ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "offset_ledger")


def topic_read(spark: SparkSession, base_dir: str, topic: str = LAUNCH_TOPIC) -> DataFrame:
    """Every distinct record of ``topic`` from the earliest offset, envelope kept."""
    return read_topic(spark, table_path(base_dir, "topic_records"), topic).select(
        "topic", "partition", "offset", "value", "record_time"
    )


def topic_read_from_offsets(spark: SparkSession, base_dir: str, topic: str = LAUNCH_TOPIC,
                            group_id: str = DAU_GROUP) -> DataFrame:
    """Distinct records of ``topic`` at or past the offsets restored for ``group_id``.

    Copies are removed after the offset filter, so only new bodies are shuffled.
    """
    starts = offsets.restore_for(ledger(spark, base_dir), topic, group_id)
    stored = records.of_topic(read_table(spark, base_dir, "topic_records"), topic)
    return records.distinct_records(offsets.read_from(stored, starts)).select(
        "topic", "partition", "offset", "value", "record_time"
    )


def offset_restore(spark: SparkSession, base_dir: str) -> DataFrame:
    return offsets.restore(ledger(spark, base_dir))


def offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return offsets.ranges(read_table(spark, base_dir, "topic_records"))


def offset_commit(spark: SparkSession, base_dir: str, topic: str = LAUNCH_TOPIC,
                  group_id: str = DAU_GROUP) -> DataFrame:
    """Process every launch past the restored offsets, then commit the batch's ranges.

    The batch's first launches are written first; only then are its ranges
    appended to a copy of the ledger, and the restored state is read back.
    """
    out = new_dir(spark, "offset_commit")
    book = ledger(spark, base_dir)
    book.write.mode("overwrite").parquet(f"{out}/ledger")
    book = spark.read.schema(OFFSET_LEDGER).parquet(f"{out}/ledger")
    starts = offsets.restore_for(book, topic, group_id)
    # Copies of a record change neither the first launches nor the ranges.
    recs = records.of_topic(read_table(spark, base_dir, "topic_records"), topic)
    batch = offsets.read_from(recs, starts)
    valid = records.valid_launches(batch, dedup=False)
    storage.write_version(dau.as_daily_rows(dau.first_launches(valid)), f"{out}/daily", 1, 0)
    last = book.agg(F.max("committed_at"), F.max("batch_id")).first()
    committed_at = max(datetime.now(), (last[0] or datetime.min) + timedelta(seconds=1))
    commit = offsets.batch_commit(recs, starts, topic, group_id, (last[1] or 0) + 1, committed_at)
    commit.write.mode("append").parquet(f"{out}/ledger")
    restored = offsets.restore(spark.read.schema(OFFSET_LEDGER).parquet(f"{out}/ledger"))
    return restored.select("topic", "group_id", "partition", "until_offset")


def dau_takeover(spark: SparkSession, base_dir: str, topic: str = LAUNCH_TOPIC,
                 group_id: str = DAU_GROUP) -> DataFrame:
    """Replace a run of the daily-active job that is halfway through its records and still at work.

    The new run reads everything up to the end of the topic.  What the old run then tries to
    write and commit is refused.  Returns, per partition, where both runs started, how far the
    old run got and where a third run would start.
    """
    store = GuardedStore(spark, new_dir(spark, "dau_takeover"))
    store.load(ledger(spark, base_dir))
    in_group = (F.col("topic") == topic) & (F.col("group_id") == group_id)
    recs = records.of_topic(read_table(spark, base_dir, "topic_records"), topic)
    ends = recs.groupBy("partition").agg(F.min("offset").alias("first"), (F.max("offset") + 1).alias("end"))
    known = store.restored().filter(in_group).select("partition", F.col("until_offset").alias("restored"))
    start = F.coalesce("restored", "first")
    work = ends.join(known, "partition", "full_outer").select(
        "partition", start.alias("start_offset"), F.greatest(start, "end").alias("end_offset")
    )
    half = F.shiftright(F.col("end_offset") - F.col("start_offset"), 1)
    work = staged(work.withColumn("stale_until", F.col("start_offset") + half), "takeover-work")

    def first_launches(until: str) -> DataFrame:
        mine = join_small(recs, work, "partition").filter(F.col("offset").between(F.col("start_offset"), F.col(until) - 1))
        return dau.as_daily_rows(dau.first_launches(records.valid_launches(mine, dedup=False)))

    def ranges(until: str) -> DataFrame:
        return work.select(
            F.lit(topic).alias("topic"), F.lit(group_id).alias("group_id"), "partition",
            F.col("start_offset").alias("from_offset"), F.col(until).alias("until_offset"),
        )

    old = store.take_over()
    processed = staged(first_launches("stale_until"), "replaced-run")
    new = store.take_over()
    for run, rows, until in ((new, first_launches("end_offset"), "end_offset"), (old, processed, "stale_until")):
        store.write(rows, run, 0)
        store.commit(ranges(until), run, 0)
    restored = store.restored().filter(in_group).select("partition", "until_offset")
    return work.join(restored, "partition").select("partition", "start_offset", "stale_until", "until_offset")


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return offsets.consumer_lag(ledger(spark, base_dir), read_table(spark, base_dir, "topic_records"))


def offset_gap_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return offsets.gaps(read_table(spark, base_dir, "topic_records"))


def ledger_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return offsets.ledger_anomalies(ledger(spark, base_dir))


def duplicate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.duplicate_payloads(read_table(spark, base_dir, "topic_records"))


def late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.lateness_profile(read_table(spark, base_dir, "topic_records"))


def raw_retry_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.raw_retries(read_table(spark, base_dir, "app_logs"))

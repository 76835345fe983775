"""Jobs that build, maintain and audit the daily-active-device table.

The table is versioned Parquet (see ``dailypulse.storage``): each batch is an
immutable version folder and readers keep the newest row per (day, mid).
Jobs that write return the table read back from what they wrote.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse import storage
from dailypulse.functions import labels, logs
from dailypulse.live_table import LiveTable
from dailypulse.operators import daily_table, dau, records
from dailypulse.plans import activity
from dailypulse.schemas import DAILY_COLUMNS, DAU_COLUMNS
from dailypulse.sources.tables import read_table
from dailypulse.workspace import new_dir

log = logging.getLogger(__name__)

DAILY_SCHEMA = "mid STRING, uid STRING, ar STRING, ch STRING, vc STRING, dt STRING, hr STRING, mi STRING, ts BIGINT, day STRING"


# Reference SQL (DuckDB, tables as views under their names) for the daily-table
# reports; tests compare the jobs with it.  The newest row of a key has the
# largest (run_id, batch_id, write_seq).
DAU_TABLE_AUDIT_SQL = """
SELECT day, SUM(n) AS rows, COUNT(*) AS keys, COUNT(*) FILTER (WHERE n >= 2) AS rewritten,
       SUM(misfiled) AS misfiled, SUM(anonymous) AS anonymous
FROM (
  SELECT day, mid, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE dt IS DISTINCT FROM day) AS misfiled,
         COUNT(*) FILTER (WHERE uid IS NULL) AS anonymous
  FROM dau_writes GROUP BY day, mid
)
GROUP BY day
"""

WRITE_COUNTS_SQL = """
SELECT run_id, batch_id, day, 'spark_dau_info_' || day AS collection, COUNT(*) AS rows
FROM dau_writes GROUP BY run_id, batch_id, day
"""

DAU_COMPACT_SQL = """
SELECT day, mid, uid, ar, ch, vc, dt, hr, mi, ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY day, mid ORDER BY run_id DESC, batch_id DESC, write_seq DESC) AS rn
  FROM dau_writes
)
WHERE rn = 1
"""

DAU_COMPACT_LIVE_SQL = """
WITH newest AS (SELECT max((run_id, batch_id)) AS version FROM dau_writes)
SELECT write_seq, run_id, batch_id, day, mid, uid, ar, ch, vc, dt, hr, mi, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY day, mid, (run_id, batch_id) = (SELECT version FROM newest)
                               ORDER BY run_id DESC, batch_id DESC, write_seq DESC) AS place
  FROM dau_writes)
WHERE place = 1 OR (run_id, batch_id) = (SELECT version FROM newest)
"""

DAU_INCREMENTAL_SQL = (
    "WITH valid AS (" + activity.VALID_LAUNCHES_SQL + ") "
    """
SELECT dt AS day, mid, uid, ar, ch, vc, dt, hr, '00' AS mi, ts
FROM (SELECT *, row_number() OVER (PARTITION BY dt, mid ORDER BY ts, partition, "offset") AS rn FROM valid) f
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM dau_writes w WHERE w.day = f.dt AND w.mid = f.mid)
"""
)

DAU_BATCH_SQL = "WITH valid AS (" + activity.VALID_LAUNCHES_SQL + ") " + """
SELECT dt AS day, mid, uid, ar, ch, vc, dt, hr, '00' AS mi, ts
FROM (SELECT *, row_number() OVER (PARTITION BY dt, mid ORDER BY ts, partition, "offset") AS rn FROM valid)
WHERE rn = 1
"""

_BATCH_AND_TABLE = "WITH batch AS (" + DAU_BATCH_SQL + "), old AS (" + DAU_COMPACT_SQL + ") "

BULK_UPSERT_SQL = _BATCH_AND_TABLE + """
SELECT * FROM batch UNION ALL
SELECT * FROM old WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.day = old.day AND b.mid = old.mid)
"""

DAU_REBUILD_DAYS_SQL = _BATCH_AND_TABLE + """
SELECT * FROM batch UNION ALL
SELECT * FROM old WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.day = old.day)
"""

DAILY_PARTITION_WRITE_SQL = """
SELECT dt AS day, mid, uid, ar, ch, vc, dt, hr, mi, ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY dt, mid ORDER BY run_id DESC, batch_id DESC, write_seq DESC) AS rn
  FROM dau_writes
)
WHERE rn = 1
"""

KEY_LABELS_SQL = """
SELECT DISTINCT 'dedup_set' AS kind, dt AS source, 'dau:' || dt AS label FROM dau_writes
UNION ALL SELECT DISTINCT 'collection', dt, 'spark_dau_info_' || dt FROM dau_writes
UNION ALL SELECT DISTINCT 'offset_key', topic || ':' || group_id, 'offset:' || topic || ':' || group_id FROM offset_ledger
"""


def dau_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dau_writes")


def _next_run(writes: DataFrame) -> int:
    latest = writes.agg(F.max("run_id")).first()[0]
    return (latest or 0) + 1


def dau_batch(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Build daily rows from the launch topic into one partition per day.

    Launches failing validation are quarantined with their reason, and the number
    of rows written for each day is stored beside the table.
    """
    out = out or new_dir(spark, "dau_batch")
    parsed = records.parsed_launch_records(activity.topic_records(spark, base_dir), dedup=False)
    records.keep_where(parsed, F.col("reject").isin("missing_mid", "bad_ts")).dropDuplicates(
        ["partition", "offset"]
    ).select("partition", "offset", "record_time", "reject").write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    valid = records.keep_valid(parsed)
    rows = dau.as_daily_rows(dau.first_launches(valid))
    storage.write_by_day(rows, f"{out}/daily")
    written_per_day(spark, out).write.mode("overwrite").parquet(f"{out}/counts")
    return storage.read_by_day(spark, f"{out}/daily", DAILY_SCHEMA).select(*DAILY_COLUMNS)


def written_per_day(spark: SparkSession, out: str) -> DataFrame:
    """Rows written per daily partition of a ``dau_batch`` output."""
    table = storage.read_by_day(spark, f"{out}/daily", DAILY_SCHEMA)
    return table.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))


def bulk_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert a fresh batch of daily rows over the existing versions.

    The batch is written as its own version folder, in a run after the newest
    existing run, and the table is resolved from the existing versions (read
    where they are, never copied) plus the new folder.  Rewriting the same
    version replaces its folder, so a replay changes nothing.
    """
    root = new_dir(spark, "daily_table")
    writes = dau_writes(spark, base_dir)
    run_id = _next_run(writes)
    upsert_batch(spark, root, activity.dau_rows(spark, base_dir), run_id, 0)
    return daily_table.resolve(writes.unionByName(storage.read_versions(spark, root)))


def upsert_batch(spark: SparkSession, root: str, batch: DataFrame, run_id: int, batch_id: int) -> int:
    """Write one batch version into a table root and return its written-row count."""
    written = storage.write_version(batch, root, run_id, batch_id)
    log.info("version run_id=%s batch_id=%s wrote %s rows", run_id, batch_id, written)
    return written


def write_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_table.write_counts(dau_writes(spark, base_dir))


def dau_table_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    from dailypulse.operators.audits import daily_table_audit

    return daily_table_audit(dau_writes(spark, base_dir))


def dau_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_table.not_yet_written(activity.dau_rows(spark, base_dir), dau_writes(spark, base_dir))


def put_daily_rows(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Put ``rows`` into the day-partitioned table at ``path``, made if missing.

    A row takes the place of the one with its day and mid, and all others stay.  Touched
    days are merged in a folder of their own first, since a day is replaced as a whole.
    """
    try:
        table = storage.read_by_day(spark, path, DAILY_SCHEMA)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        storage.write_by_day(rows, path)
        return
    days = rows.select(F.col("day").alias("touched")).distinct()
    old = table.join(days, F.col("day").eqNullSafe(F.col("touched")), "left_semi")
    merged = new_dir(spark, "merged_days")
    storage.write_by_day(daily_table.upsert(old, rows), merged)
    storage.write_by_day(storage.read_by_day(spark, merged, DAILY_SCHEMA), path, replace_days=True)


def daily_partition_write(spark: SparkSession, base_dir: str, day_from: str = "event") -> DataFrame:
    """Write the newest row per (collection day, mid), one partition per day."""
    out = new_dir(spark, "daily_collections")
    writes = dau_writes(spark, base_dir)
    filed = daily_table.file_by(writes, day_from)
    put_daily_rows(spark, daily_table.resolve(filed), out)
    return storage.read_by_day(spark, out, DAILY_SCHEMA).select(*DAILY_COLUMNS)


def dau_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolve every key to its newest row and write the result to a new path."""
    out = new_dir(spark, "daily_compacted")
    storage.write_by_day(daily_table.resolve(dau_writes(spark, base_dir)), out)
    return storage.read_by_day(spark, out, DAILY_SCHEMA).select(*DAILY_COLUMNS)


def dau_compact_live(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row left in the live table after a compaction that its stream need not stop for."""
    table = LiveTable(spark, new_dir(spark, "daily_live"))
    table.load(dau_writes(spark, base_dir))
    table.compact()
    table.clear_merged()
    return table.read()


def dau_rebuild_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the partitions of every rebuilt day; leave other days untouched."""
    out = new_dir(spark, "daily_rebuilt")
    writes = dau_writes(spark, base_dir)
    storage.write_by_day(daily_table.resolve(writes), out)
    rebuilt = activity.dau_rows(spark, base_dir)
    storage.write_by_day(rebuilt.select(*DAILY_COLUMNS), out, replace_days=True)
    return storage.read_by_day(spark, out, DAILY_SCHEMA).select(*DAILY_COLUMNS)


def dau_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_table.reconcile(dau_writes(spark, base_dir), activity.dau_rows(spark, base_dir))


def dau_processing_day_collections(spark: SparkSession, base_dir: str) -> DataFrame:
    """First launches filed under their processing day with mid as the only id."""
    out = new_dir(spark, "processing_day_collections")
    filed = daily_table.file_by_arrival_day(activity.first_launches(spark, base_dir))
    storage.write_by_day(filed, out)
    return storage.read_by_day(spark, out, DAILY_SCHEMA).select(*DAILY_COLUMNS)


def late_launch_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild first launches from the raw archive and add the keys the table lacks.

    The recovered rows are written as a new version of the daily table.
    """
    bodies = read_table(spark, base_dir, "app_logs")
    parsed = records.with_log_fields(bodies, fields=logs.DAU_FIELDS)
    valid = records.keep_valid(parsed)
    row = F.struct(*[F.col(c) for c in ["uid", "ar", "ch", "vc", "hr", "ts"]])
    first = valid.groupBy("dt", "mid").agg(
        F.min_by(row, F.struct("ts", "received_at", "value")).alias("r")
    ).select("dt", "mid", "r.*").withColumn("mi", F.lit("00"))
    rows = first.select(F.col("dt").alias("day"), *DAU_COLUMNS)
    writes = dau_writes(spark, base_dir)
    missing = daily_table.not_yet_written(rows, writes)
    root = new_dir(spark, "daily_table")
    storage.write_version(missing, root, _next_run(writes), 0)
    return storage.read_versions(spark, root).select(*DAILY_COLUMNS)


def key_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    days = dau_writes(spark, base_dir).select("dt").distinct()
    pairs = read_table(spark, base_dir, "offset_ledger").select("topic", "group_id").distinct()
    return (
        days.select(F.lit("dedup_set").alias("kind"), F.col("dt").alias("source"),
                    labels.dedup_set_name(F.col("dt")).alias("label"))
        .unionByName(days.select(F.lit("collection").alias("kind"), F.col("dt").alias("source"),
                                 labels.collection_name(F.col("dt")).alias("label")))
        .unionByName(pairs.select(F.lit("offset_key").alias("kind"),
                                  F.concat("topic", F.lit(":"), "group_id").alias("source"),
                                  labels.offset_key(F.col("topic"), F.col("group_id")).alias("label")))
    )


# Date the bundled replay of the daily table is processed on.
REPLAY_RUN_DATE = "2024-03-06"


def processing_day(spark: SparkSession, base_dir: str, run_date: str | None = None) -> DataFrame:
    """Stamp every write with its processing date and the days since its event day.  Without
    ``run_date`` that is the UTC date at the start of the job."""
    return daily_table.stamp_processing_day(dau_writes(spark, base_dir), run_date)


def processing_day_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """``processing_day`` as in the bundled replay of the daily table."""
    return processing_day(spark, base_dir, REPLAY_RUN_DATE)

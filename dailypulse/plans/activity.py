"""Daily-active-device reports over the launch topic.

Each job takes a folder holding the activity tables and returns a DataFrame.
The first job of a session parses both topics into a log store, and the reports
read typed columns from there: their filters and column projections reach the
Parquet scan, and only small columns are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailypulse import LAUNCH_TOPIC, log_store
from dailypulse.functions import logs
from dailypulse.operators import approx, dau, drift, history, records
from dailypulse.sources.tables import read_table
from dailypulse.workspace import new_dir

# Log stores of this process, by session, folder and state of the topics, with the topics they
# hold; None stands for all.
_STORES: dict[tuple, tuple[str, frozenset[str | None]]] = {}

# Reference SQL (DuckDB, tables as views under their names) for the valid
# launches and the reports over them; tests compare the jobs with it.  A launch
# is a distinct launch-topic record whose body is a JSON object with ``start``
# an object (or a string holding one), a scalar ``common.mid`` and ``ts`` an
# integer or a string of digits.
VALID_LAUNCHES_SQL = r"""
WITH recs AS (
  SELECT DISTINCT partition, "offset", record_time, value
  FROM topic_records WHERE topic = 'spark_start_logger'
), parsed AS (
  SELECT partition, "offset", record_time, value FROM recs
  WHERE json_valid(value) AND regexp_matches(value, '^\s*\{')
), typed AS (
  SELECT partition, "offset", record_time,
         json_type(value, '$.start') AS start_type,
         json_extract_string(value, '$.start') AS start_text,
         CASE WHEN json_type(value, '$.common.mid') NOT IN ('OBJECT', 'ARRAY', 'NULL')
              THEN json_extract_string(value, '$.common.mid') END AS mid,
         CASE WHEN json_type(value, '$.common.uid') NOT IN ('OBJECT', 'ARRAY', 'NULL')
              THEN json_extract_string(value, '$.common.uid') END AS uid,
         CASE WHEN json_type(value, '$.common.ar') NOT IN ('OBJECT', 'ARRAY', 'NULL')
              THEN json_extract_string(value, '$.common.ar') END AS ar,
         CASE WHEN json_type(value, '$.common.ch') NOT IN ('OBJECT', 'ARRAY', 'NULL')
              THEN json_extract_string(value, '$.common.ch') END AS ch,
         CASE WHEN json_type(value, '$.common.vc') NOT IN ('OBJECT', 'ARRAY', 'NULL')
              THEN json_extract_string(value, '$.common.vc') END AS vc,
         json_type(value, '$.ts') AS ts_type,
         json_extract_string(value, '$.ts') AS ts_text
  FROM parsed
), launches AS (
  SELECT partition, "offset", record_time, mid, uid, ar, ch, vc,
         CASE WHEN ts_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ts_text AS BIGINT)
              WHEN ts_type = 'VARCHAR' AND regexp_matches(ts_text, '^[0-9]+$') THEN TRY_CAST(ts_text AS BIGINT)
         END AS ts
  FROM typed
  WHERE start_type = 'OBJECT'
     OR (start_type = 'VARCHAR' AND json_valid(start_text) AND regexp_matches(start_text, '^\s*\{'))
)
SELECT partition, "offset", record_time, mid, uid, ar, ch, vc, ts,
       CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999
            THEN strftime(make_timestamp(ts * 1000), '%Y-%m-%d') END AS dt,
       CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999
            THEN strftime(make_timestamp(ts * 1000), '%H') END AS hr
FROM launches
WHERE mid IS NOT NULL AND ts IS NOT NULL
"""


# Route of one body in DuckDB: malformed unless one JSON object; launch when
# start is an object or a string holding one; event when start is absent or
# null; bad_start otherwise.
ROUTE_SQL_EXPR = r"""
CASE
  WHEN value IS NULL OR NOT json_valid(value) OR NOT regexp_matches(value, '^\s*\{') THEN 'malformed'
  WHEN json_type(value, '$.start') IS NULL OR json_type(value, '$.start') = 'NULL' THEN 'event'
  WHEN json_type(value, '$.start') = 'OBJECT' THEN 'launch'
  WHEN json_type(value, '$.start') = 'VARCHAR'
       AND json_valid(json_extract_string(value, '$.start'))
       AND regexp_matches(json_extract_string(value, '$.start'), '^\s*\{') THEN 'launch'
  ELSE 'bad_start'
END"""

LOG_ROUTE_SQL = """
SELECT topic, partition, "offset", route, expected_topic,
       COALESCE(expected_topic <> topic, false) AS misplaced
FROM (
  SELECT topic, partition, "offset", route,
         CASE route WHEN 'launch' THEN 'spark_start_logger' WHEN 'event' THEN 'spark_event_logger' END
           AS expected_topic
  FROM (SELECT topic, partition, "offset", """ + ROUTE_SQL_EXPR + """ AS route
        FROM (SELECT DISTINCT topic, partition, "offset", value FROM topic_records))
)
"""

ROUTE_SUMMARY_SQL = """
WITH routed AS (
  SELECT topic, value, """ + ROUTE_SQL_EXPR + """ AS route
  FROM (SELECT DISTINCT topic, partition, "offset", value FROM topic_records)
), fields AS (
  SELECT topic, route,
         CASE WHEN route = 'launch' AND json_type(value, '$.common.mid') NOT IN ('OBJECT', 'ARRAY', 'NULL')
              THEN json_extract_string(value, '$.common.mid') END AS mid,
         CASE WHEN route <> 'launch' THEN NULL
              WHEN json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT)
              WHEN json_type(value, '$.ts') = 'VARCHAR' AND regexp_matches(json_extract_string(value, '$.ts'), '^[0-9]+$')
                THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT)
         END AS ts
  FROM routed
)
SELECT topic,
       CASE WHEN route <> 'launch' THEN route WHEN mid IS NULL THEN 'missing_mid'
            WHEN ts IS NULL THEN 'bad_ts' ELSE 'launch' END AS outcome,
       COUNT(*) AS records
FROM fields GROUP BY ALL
"""


def _over_valid(select: str) -> str:
    """``select`` over the valid launches; it may start with further named steps."""
    return "WITH valid AS (" + VALID_LAUNCHES_SQL + ") " + select


DAU_COUNT_SQL = _over_valid(
    "SELECT dt, COUNT(DISTINCT mid) AS devices, COUNT(*) AS launches FROM valid GROUP BY dt"
)

USERS_BY_DAY_SQL = _over_valid(
    "SELECT dt, COUNT(DISTINCT uid) AS users, COUNT(DISTINCT mid) AS devices, "
    "COUNT(*) FILTER (WHERE uid IS NULL) AS anonymous_launches FROM valid GROUP BY dt"
)

DAU_FIRST_LAUNCH_SQL = _over_valid("""
SELECT dt, mid, uid, ar, ch, vc, hr, '00' AS mi, ts, partition, "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY dt, mid ORDER BY ts, partition, "offset") AS rn FROM valid)
WHERE rn = 1
""")


def _dau_by_sql(dim: str) -> str:
    return _over_valid(f"""
SELECT dt, {dim}, COUNT(*) AS devices
FROM (SELECT *, row_number() OVER (PARTITION BY dt, mid ORDER BY ts, partition, "offset") AS rn FROM valid)
WHERE rn = 1
GROUP BY dt, {dim}
""")


DAU_BY_HOUR_SQL = _dau_by_sql("hr")
DAU_BY_AREA_SQL = _dau_by_sql("ar")
DAU_BY_CHANNEL_SQL = _dau_by_sql("ch")
DAU_BY_VERSION_SQL = _dau_by_sql("vc")

NEW_DEVICES_BY_DAY_SQL = _over_valid("""
SELECT f.dt, COUNT(*) AS new_devices, ANY_VALUE(d.devices) AS devices
FROM (SELECT mid, MIN(dt) AS dt FROM valid GROUP BY mid) f
JOIN (SELECT dt, COUNT(DISTINCT mid) AS devices FROM valid GROUP BY dt) d ON d.dt = f.dt
GROUP BY f.dt
""")

DEVICE_ACTIVE_DAYS_SQL = _over_valid("""
SELECT mid, COUNT(DISTINCT dt) AS active_days, MIN(dt) AS first_dt, MAX(dt) AS last_dt,
       COUNT(*) AS launches
FROM valid GROUP BY mid
""")

ROLLING_ACTIVE_DEVICES_SQL = _over_valid("""
SELECT d.dt,
       (SELECT COUNT(DISTINCT mid) FROM valid v WHERE v.dt = d.dt) AS devices_1d,
       (SELECT COUNT(DISTINCT mid) FROM valid v
        WHERE CAST(v.dt AS DATE) BETWEEN CAST(d.dt AS DATE) - 6 AND CAST(d.dt AS DATE)) AS devices_7d
FROM (SELECT DISTINCT dt FROM valid WHERE dt IS NOT NULL) d
""")

NEXT_DAY_RETENTION_SQL = _over_valid("""
SELECT t.dt, COUNT(*) AS devices, COUNT(n.mid) AS retained, COUNT(n.mid) / COUNT(*) AS rate
FROM (SELECT DISTINCT dt, mid FROM valid) t
LEFT JOIN (SELECT DISTINCT dt, mid FROM valid) n
  ON n.mid = t.mid AND CAST(n.dt AS DATE) = CAST(t.dt AS DATE) + 1
GROUP BY t.dt
""")

DAU_DAY_OVER_DAY_SQL = _over_valid("""
SELECT d.dt, d.devices, p.devices AS prev_devices, d.devices - p.devices AS change
FROM (SELECT dt, COUNT(DISTINCT mid) AS devices FROM valid GROUP BY dt) d
LEFT JOIN (SELECT dt, COUNT(DISTINCT mid) AS devices FROM valid GROUP BY dt) p
  ON CAST(p.dt AS DATE) = CAST(d.dt AS DATE) - 1
""")

RETENTION_COHORTS_SQL = _over_valid("""
, days AS (SELECT DISTINCT mid, CAST(dt AS DATE) AS day FROM valid WHERE dt IS NOT NULL),
firsts AS (SELECT mid, min(day) AS cohort FROM days GROUP BY mid),
sizes AS (SELECT cohort, count(*) AS cohort_devices FROM firsts GROUP BY cohort)
SELECT strftime(f.cohort, '%Y-%m-%d') AS cohort, d.day - f.cohort AS day_number, any_value(s.cohort_devices) AS cohort_devices,
       count(*) AS active_devices, count(*) / any_value(s.cohort_devices) AS retention
FROM days d JOIN firsts f ON f.mid = d.mid JOIN sizes s ON s.cohort = f.cohort
GROUP BY f.cohort, d.day
""")

DEVICE_HISTORY_SQL = _over_valid("""
, states AS (
  SELECT mid, ts, {'uid': uid, 'ar': ar, 'ch': ch, 'vc': vc} AS state
  FROM (SELECT *, row_number() OVER (PARTITION BY mid, ts ORDER BY partition, "offset") AS rn FROM valid)
  WHERE rn = 1
), compared AS (
  SELECT *, lag(state) OVER (PARTITION BY mid ORDER BY ts) AS before FROM states
)
SELECT mid, ts AS valid_from, lead(ts) OVER (PARTITION BY mid ORDER BY ts) AS valid_to,
       state.uid AS uid, state.ar AS ar, state.ch AS ch, state.vc AS vc
FROM compared WHERE before IS NULL OR state IS DISTINCT FROM before
""")

LAUNCH_FREQUENCY_SQL = _over_valid("""
SELECT dt, mid, COUNT(*) AS launches, MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM valid GROUP BY dt, mid
""")

TOP_DEVICES_SQL = _over_valid("""
SELECT dt, rank, mid, launches
FROM (
  SELECT dt, mid, COUNT(*) AS launches,
         row_number() OVER (PARTITION BY dt ORDER BY COUNT(*) DESC, mid) AS rank
  FROM valid GROUP BY dt, mid
)
WHERE rank <= 10
""")

USER_DEVICES_SQL = _over_valid("""
SELECT uid, COUNT(DISTINCT mid) AS devices, COUNT(DISTINCT dt) AS active_days, COUNT(*) AS launches
FROM valid WHERE uid IS NOT NULL GROUP BY uid
""")

CLOCK_AHEAD_LAUNCHES_SQL = _over_valid("""
SELECT partition, "offset", mid, ts, record_time, ts - epoch_ms(record_time) AS ahead_ms
FROM valid WHERE ts > epoch_ms(record_time)
""")

LOG_TIME_PARTS_SQL = _over_valid('SELECT partition, "offset", ts, dt, hr FROM valid')

LOG_FIELDS_SQL = """
SELECT topic, partition, "offset",
""" + "".join(f"""
       CASE WHEN json_type(value, '$.common.{name}') NOT IN ('OBJECT', 'ARRAY', 'NULL')
            THEN json_extract_string(value, '$.common.{name}') END AS {name},""" for name in logs.COMMON_FIELDS) + """
       CASE WHEN json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT')
              OR json_type(value, '$.ts') = 'VARCHAR' AND regexp_matches(json_extract_string(value, '$.ts'), '^[0-9]+$')
            THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) END AS ts
FROM (SELECT *, """ + ROUTE_SQL_EXPR + """ AS route FROM (SELECT DISTINCT topic, partition, "offset", value FROM topic_records))
WHERE route <> 'malformed'
"""

TOPIC_PAYLOAD_SQL = 'SELECT DISTINCT topic, partition, "offset", value FROM topic_records'

DAU_PROJECT_SQL = _over_valid(
    """SELECT partition, "offset", mid, uid, ar, ch, vc, dt, hr, '00' AS mi, ts FROM valid"""
)


def topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_records")


def parsed_logs(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    """The logs of both topics from a log store, which the jobs of a session share while the topics' files stay the same.

    A job that names the one ``topic`` it needs doesn't wait until the other one is parsed.
    """
    topics = topic_records(spark, base_dir)
    state = topics.agg(F.count(F.lit(1)), F.max("_metadata.file_modification_time")).first()
    key = (spark.sparkContext.applicationId, base_dir, *state)
    root, loaded = _STORES.get(key, ("", frozenset()))
    if not root or not log_store.loads(spark, root):
        root, loaded = new_dir(spark, "log-store"), frozenset()
    if not loaded & {topic, None}:
        log_store.load(records.of_topic(topics, topic) if topic else topics, root)
        _STORES[key] = root, loaded | {topic}
    return log_store.read(spark, root)


def launches(spark: SparkSession, base_dir: str, tz: str = "UTC", dedup: bool = True) -> DataFrame:
    """Valid launches of the launch topic, one row per distinct record."""
    return log_store.launches(parsed_logs(spark, base_dir, LAUNCH_TOPIC), tz=tz, dedup=dedup)


def first_launches(spark: SparkSession, base_dir: str, order: str = "event") -> DataFrame:
    """First valid launch per (dt, mid) under ``order``; copies cannot change it."""
    return dau.first_launches(launches(spark, base_dir, dedup=False), order)


def dau_first_launch(spark: SparkSession, base_dir: str, order: str = "event") -> DataFrame:
    return first_launches(spark, base_dir, order).select(
        "dt", "mid", "uid", "ar", "ch", "vc", "hr", "mi", "ts", "partition", "offset"
    )


def dau_first_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    return dau.as_daily_rows(first_launches(spark, base_dir, "arrival"))


def dau_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily-active rows: the first launch by event time per (dt, mid), day = dt."""
    return dau.as_daily_rows(first_launches(spark, base_dir))


def log_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fields of every launch record, with the reason if it can't count as a launch.

    One write sends valid records and the quarantine to folders of their own.
    """
    parsed = records.parsed_launch_records(topic_records(spark, base_dir), tz=None).select(
        "partition", "offset", "mid", "uid", "ar", "ch", "vc", "ts", "reject"
    )
    out = new_dir(spark, "parsed_launches")
    sink = F.when(F.col("reject").isNull(), "valid").otherwise("quarantine")
    parsed.withColumn("sink", sink).write.partitionBy("sink").parquet(out)
    return spark.read.schema(parsed.schema.add("sink", "string")).parquet(out).drop("sink")


def log_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.log_fields(parsed_logs(spark, base_dir))


def log_time_parts(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    from dailypulse.functions import time

    valid = launches(spark, base_dir, tz=tz)
    return valid.select(
        "partition", "offset", "ts", time.event_time(F.col("ts")).alias("event_time"), "dt", "hr"
    )


def log_route(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.route_records(parsed_logs(spark, base_dir))


def route_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.route_summary(parsed_logs(spark, base_dir))


def topic_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = records.distinct_records(topic_records(spark, base_dir))
    return recs.select("topic", "partition", "offset", "value")


def dau_project(spark: SparkSession, base_dir: str) -> DataFrame:
    return launches(spark, base_dir).select(
        "partition", "offset", "mid", "uid", "ar", "ch", "vc", "dt", "hr",
        F.lit("00").alias("mi"), "ts",
    )


def dau_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return dau.dau_count(launches(spark, base_dir))


def _dau_by(spark: SparkSession, base_dir: str, dim: str) -> DataFrame:
    return dau.dau_by(first_launches(spark, base_dir), dim)


def dau_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dau_by(spark, base_dir, "hr")


def dau_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dau_by(spark, base_dir, "ar")


def dau_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dau_by(spark, base_dir, "ch")


def dau_by_version(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dau_by(spark, base_dir, "vc")


def dau_by_version_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each app version's share of a day's active devices, to follow rollouts."""
    counts = dau_by_version(spark, base_dir)
    # A day has one row for each version, so its window is short.
    total = F.sum("devices").over(Window.partitionBy("dt"))
    return counts.select("dt", "vc", "devices", (F.col("devices") / total).alias("share"))


def users_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return dau.users_by_day(launches(spark, base_dir))


def new_devices_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return dau.new_devices_by_day(launches(spark, base_dir, dedup=False))


def device_active_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return dau.device_active_days(launches(spark, base_dir))


def rolling_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return dau.rolling_active_devices(launches(spark, base_dir, dedup=False))


def next_day_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return dau.next_day_retention(launches(spark, base_dir, dedup=False))


def launch_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return dau.launch_frequency(launches(spark, base_dir))


def top_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return dau.top_devices(launches(spark, base_dir))


def dau_day_over_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return dau.dau_day_over_day(launches(spark, base_dir, dedup=False))


def retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the devices first seen on a day, how many are active any number of days later."""
    return dau.retention_cohorts(launches(spark, base_dir, dedup=False))


def device_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's user, area, channel and version as periods, to join logs with what was true then."""
    return history.device_periods(launches(spark, base_dir, dedup=False))


def log_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields and types that clients really send in each topic, and since when."""
    return drift.schema_drift(topic_records(spark, base_dir))


def user_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return dau.user_devices(launches(spark, base_dir))


def clock_ahead_launches(spark: SparkSession, base_dir: str) -> DataFrame:
    return dau.clock_ahead(launches(spark, base_dir, dedup=False))


def approx_dau_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_devices_by_day(launches(spark, base_dir, dedup=False))


def approx_weekly_active(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_window_devices(launches(spark, base_dir, dedup=False), 7)


def approx_launch_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_launch_quantiles(launches(spark, base_dir))

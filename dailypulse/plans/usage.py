"""Reports over launches and events together: sessions, and errors by release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailypulse.operators import events
from dailypulse.plans.activity import ROUTE_SQL_EXPR, parsed_logs

# Reference SQL (DuckDB, tables as views under their names).
DEVICE_LOGS_SQL = """
SELECT * FROM (
  SELECT topic, route,
         CASE WHEN json_type(value, '$.common.mid') NOT IN ('OBJECT', 'ARRAY', 'NULL')
              THEN json_extract_string(value, '$.common.mid') END AS mid,
         CASE WHEN json_type(value, '$.common.vc') NOT IN ('OBJECT', 'ARRAY', 'NULL')
              THEN json_extract_string(value, '$.common.vc') END AS vc,
         CASE WHEN json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT')
                OR json_type(value, '$.ts') = 'VARCHAR' AND regexp_matches(json_extract_string(value, '$.ts'), '^[0-9]+$')
              THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) END AS ts,
         COALESCE(json_type(value, '$.err') = 'OBJECT', false) AS is_error
  FROM (SELECT topic, value, """ + ROUTE_SQL_EXPR + """ AS route
        FROM (SELECT DISTINCT topic, partition, "offset", value FROM topic_records))
  WHERE route <> 'malformed'
) WHERE mid IS NOT NULL AND ts IS NOT NULL
"""

LAUNCH_SESSIONS_SQL = "WITH logs AS (" + DEVICE_LOGS_SQL + """
), launches AS (
  SELECT DISTINCT mid, ts FROM logs WHERE topic = 'spark_start_logger' AND route = 'launch'
), events AS (
  SELECT e.mid, l.ts AS started, e.ts
  FROM (SELECT mid, ts FROM logs WHERE topic = 'spark_event_logger' AND route = 'event') e
  ASOF LEFT JOIN launches l ON e.mid = l.mid AND e.ts >= l.ts
)
SELECT mid, started, count(ts) AS events, max(ts) AS last_event
FROM (SELECT * FROM events UNION ALL SELECT mid, ts, NULL FROM launches)
GROUP BY mid, started
"""

RELEASE_ERRORS_SQL = "WITH logs AS (" + DEVICE_LOGS_SQL + """
)
SELECT CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999
            THEN strftime(make_timestamp(ts * 1000), '%Y-%m-%d') END AS dt,
       vc, count(DISTINCT mid) AS devices, count(*) FILTER (is_error) AS error_logs,
       count(DISTINCT mid) FILTER (is_error) AS error_devices,
       1 - count(DISTINCT mid) FILTER (is_error) / count(DISTINCT mid) AS error_free_share
FROM logs GROUP BY ALL
"""


def launch_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each device does between one launch and its next."""
    return events.sessions(parsed_logs(spark, base_dir))


def release_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of devices free of errors by day and app version."""
    return events.errors_by_release(parsed_logs(spark, base_dir))

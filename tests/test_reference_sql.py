"""Jobs against their reference SQL, run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pytest

from dailypulse.plans import activity, collector, daily, movies, topics, usage

TABLES = ["topic_records", "offset_ledger", "app_logs", "dau_writes", "movies", "movie_puts", "search_requests"]

# (job, reference SQL, columns compared)
CASES = [
    (topics.offset_ranges, topics.OFFSET_RANGES_SQL, ["topic", "partition", "from_offset", "until_offset", "records"]),
    (topics.offset_restore, topics.OFFSET_RESTORE_SQL, ["topic", "group_id", "partition", "until_offset", "batch_id"]),
    (topics.consumer_lag, topics.CONSUMER_LAG_SQL,
     ["group_id", "topic", "partition", "committed_until", "end_offset", "offset_lag", "records_behind"]),
    (topics.offset_gap_audit, topics.OFFSET_GAP_AUDIT_SQL, ["topic", "partition", "gap_from", "gap_until", "missing"]),
    (topics.ledger_audit, topics.LEDGER_AUDIT_SQL,
     ["topic", "group_id", "partition", "batch_id", "from_offset", "until_offset", "prev_until", "kind"]),
    (topics.duplicate_records, topics.DUPLICATE_RECORDS_SQL,
     ["topic", "value", "copies", "first_partition", "first_offset"]),
    (activity.dau_count, activity.DAU_COUNT_SQL, ["dt", "devices", "launches"]),
    (activity.users_by_day, activity.USERS_BY_DAY_SQL, ["dt", "users", "devices", "anonymous_launches"]),
    (activity.dau_first_launch, activity.DAU_FIRST_LAUNCH_SQL,
     ["dt", "mid", "uid", "ar", "ch", "vc", "hr", "ts", "partition", "offset"]),
    (activity.dau_by_hour, activity.DAU_BY_HOUR_SQL, ["dt", "hr", "devices"]),
    (activity.dau_by_area, activity.DAU_BY_AREA_SQL, ["dt", "ar", "devices"]),
    (activity.dau_by_channel, activity.DAU_BY_CHANNEL_SQL, ["dt", "ch", "devices"]),
    (activity.dau_by_version, activity.DAU_BY_VERSION_SQL, ["dt", "vc", "devices"]),
    (activity.new_devices_by_day, activity.NEW_DEVICES_BY_DAY_SQL, ["dt", "new_devices", "devices"]),
    (activity.device_active_days, activity.DEVICE_ACTIVE_DAYS_SQL,
     ["mid", "active_days", "first_dt", "last_dt", "launches"]),
    (activity.rolling_active_devices, activity.ROLLING_ACTIVE_DEVICES_SQL, ["dt", "devices_1d", "devices_7d"]),
    (activity.next_day_retention, activity.NEXT_DAY_RETENTION_SQL, ["dt", "devices", "retained", "rate"]),
    (activity.dau_day_over_day, activity.DAU_DAY_OVER_DAY_SQL, ["dt", "devices", "prev_devices", "change"]),
    (activity.launch_frequency, activity.LAUNCH_FREQUENCY_SQL, ["dt", "mid", "launches", "first_ts", "last_ts"]),
    (activity.top_devices, activity.TOP_DEVICES_SQL, ["dt", "rank", "mid", "launches"]),
    (activity.user_devices, activity.USER_DEVICES_SQL, ["uid", "devices", "active_days", "launches"]),
    (daily.dau_table_audit, daily.DAU_TABLE_AUDIT_SQL, ["day", "rows", "keys", "rewritten", "misfiled", "anonymous"]),
    (daily.write_counts, daily.WRITE_COUNTS_SQL, ["run_id", "batch_id", "day", "collection", "rows"]),
    (daily.dau_compact, daily.DAU_COMPACT_SQL, ["day", "mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts"]),
    (daily.dau_compact_live, daily.DAU_COMPACT_LIVE_SQL,
     ["write_seq", "run_id", "batch_id", "day", "mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts"]),
    (daily.dau_incremental, daily.DAU_INCREMENTAL_SQL, ["day", "mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts"]),
    (movies.search_sort, movies.SEARCH_SORT_SQL, ["pos", "_id", "doubanScore"]),
    (movies.search_page, movies.SEARCH_PAGE_SQL, ["pos", "_id", "name", "doubanScore"]),
    (movies.doc_get, movies.DOC_GET_SQL, ["_id", "id", "name", "doubanScore"]),
    (movies.search_term, movies.SEARCH_TERM_SQL, ["_id", "name"]),
    (activity.log_route, activity.LOG_ROUTE_SQL,
     ["topic", "partition", "offset", "route", "expected_topic", "misplaced"]),
    (activity.route_summary, activity.ROUTE_SUMMARY_SQL, ["topic", "outcome", "records"]),
    (collector.log_collect, collector.LOG_COLLECT_SQL, ["value", "route", "topic"]),
    (activity.clock_ahead_launches, activity.CLOCK_AHEAD_LAUNCHES_SQL, ["partition", "offset", "mid", "ts", "ahead_ms"]),
    (activity.topic_payload, activity.TOPIC_PAYLOAD_SQL, ["topic", "partition", "offset", "value"]),
    (activity.dau_project, activity.DAU_PROJECT_SQL,
     ["partition", "offset", "mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts"]),
    (collector.topic_write, collector.TOPIC_WRITE_SQL, ["topic", "value"]),
    (collector.log_archive, collector.LOG_ARCHIVE_SQL, ["arrival_day", "value"]),
    (topics.topic_read, topics.TOPIC_READ_SQL, ["topic", "partition", "offset", "value"]),
    (topics.topic_read_from_offsets, topics.TOPIC_READ_FROM_OFFSETS_SQL, ["topic", "partition", "offset", "value"]),
    (topics.offset_commit, topics.OFFSET_COMMIT_SQL, ["topic", "group_id", "partition", "until_offset"]),
    (daily.dau_batch, daily.DAU_BATCH_SQL, ["day", "mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts"]),
    (daily.bulk_upsert, daily.BULK_UPSERT_SQL, ["day", "mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts"]),
    (daily.dau_rebuild_days, daily.DAU_REBUILD_DAYS_SQL, ["day", "mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts"]),
    (daily.daily_partition_write, daily.DAILY_PARTITION_WRITE_SQL, ["day", "mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts"]),
    (daily.key_labels, daily.KEY_LABELS_SQL, ["kind", "source", "label"]),
    (movies.doc_put_typed, movies.DOC_PUT_TYPED_SQL, ["_id", "id", "name", "doubanScore"]),
    (movies.search_match, movies.SEARCH_MATCH_SQL, ["_id", "name"]),
    (movies.search_source, movies.SEARCH_MATCH_SQL, ["_id", "id", "name", "doubanScore"]),
    (movies.search_bool_requested, movies.SEARCH_BOOL_SQL, ["_id", "name", "doubanScore"]),
    (movies.search_top_k, movies.SEARCH_TOP_K_SQL, ["pos", "_id", "name", "doubanScore"]),
    (usage.launch_sessions, usage.LAUNCH_SESSIONS_SQL, ["mid", "started", "events", "last_event"]),
    (usage.release_errors, usage.RELEASE_ERRORS_SQL,
     ["dt", "vc", "devices", "error_logs", "error_devices", "error_free_share"]),
    (activity.log_time_parts, activity.LOG_TIME_PARTS_SQL, ["partition", "offset", "ts", "dt", "hr"]),
    (activity.log_fields, activity.LOG_FIELDS_SQL,
     ["topic", "partition", "offset", "mid", "uid", "ar", "ba", "ch", "md", "os", "vc", "is_new", "ts"]),
    (topics.late_records, topics.LATE_RECORDS_SQL, ["topic", "bucket", "records"]),
    (activity.retention_cohorts, activity.RETENTION_COHORTS_SQL,
     ["cohort", "day_number", "cohort_devices", "active_devices", "retention"]),
    (activity.device_history, activity.DEVICE_HISTORY_SQL, ["mid", "valid_from", "valid_to", "uid", "ar", "ch", "vc"]),
    (topics.dau_takeover, topics.DAU_TAKEOVER_SQL, ["partition", "start_offset", "stale_until", "until_offset"]),
    (movies.doc_search_where, movies.DOC_SEARCH_WHERE_SQL, ["pos", "_id", "name", "doubanScore"]),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    yield con
    con.close()


def _rows(df: pd.DataFrame, cols):
    return sorted(
        (tuple(None if pd.isna(v) else (int(v) if isinstance(v, np.integer | float) and v == int(v) else v) for v in r)
         for r in df[cols].itertuples(index=False)),
        key=repr,
    )


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables, duck, job, sql, cols):
    got = job(spark, tables).select(*cols).toPandas()
    want = duck.execute(sql).df()
    assert _rows(got, cols) == _rows(want, cols)

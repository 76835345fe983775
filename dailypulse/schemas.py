"""Schemas of the tables the jobs read and write, as Spark DDL."""

from __future__ import annotations

from pyspark.sql.types import StructType

APP_LOGS = "received_at TIMESTAMP, value STRING"
TOPIC_RECORDS = "topic STRING, partition INT, offset BIGINT, value STRING, record_time TIMESTAMP"
OFFSET_LEDGER = (
    "topic STRING, group_id STRING, partition INT, from_offset BIGINT, until_offset BIGINT, "
    "batch_id BIGINT, committed_at TIMESTAMP"
)
DAU_ROW = (
    "mid STRING, uid STRING, ar STRING, ch STRING, vc STRING, dt STRING, hr STRING, mi STRING, ts BIGINT"
)
DAU_WRITES = (
    "write_seq BIGINT, run_id INT, batch_id BIGINT, day STRING, mid STRING, uid STRING, ar STRING, "
    "ch STRING, vc STRING, dt STRING, hr STRING, mi STRING, ts BIGINT"
)
ACTOR = "struct<id:string,name:string>"
MOVIE = f"_id STRING, id BIGINT, name STRING, doubanScore FLOAT, actorList ARRAY<{ACTOR}>"
MOVIE_PUTS = "put_seq BIGINT, _id STRING, doc STRING"
SEARCH_REQUESTS = "request_id BIGINT, match_text STRING, term STRING, from_pos INT, page_size INT"

TABLES = {
    "app_logs": APP_LOGS,
    "topic_records": TOPIC_RECORDS,
    "offset_ledger": OFFSET_LEDGER,
    "dau_writes": DAU_WRITES,
    "movies": MOVIE,
    "movie_puts": MOVIE_PUTS,
    "search_requests": SEARCH_REQUESTS,
}

DAU_COLUMNS = ["mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts"]
DAILY_COLUMNS = ["day"] + DAU_COLUMNS
VERSION_COLUMNS = ["run_id", "batch_id", "write_seq"]


def struct_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)

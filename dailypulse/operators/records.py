"""Parse topic records and app logs into typed, validated log columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse import LAUNCH_TOPIC
from dailypulse.functions import logs, time

_DOC = "__doc"
_ADDRESS = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame, keys=("topic", "partition", "offset")) -> DataFrame:
    """Collapse exact copies of a record; a record is identified by its address."""
    return records.dropDuplicates(list(keys))


def of_topic(records: DataFrame, topic: str = LAUNCH_TOPIC) -> DataFrame:
    """Records of one topic; the predicate reaches the Parquet scan."""
    return records.filter(F.col("topic") == topic)


def with_route(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``route``: launch, event, bad_start or malformed."""
    return (
        df.withColumn(_DOC, logs.parse_doc(F.col(value)))
        .withColumn("route", logs.route(F.col(value), F.col(_DOC)))
        .drop(_DOC)
    )


def with_log_fields(
    df: DataFrame,
    value: str = "value",
    fields=logs.COMMON_FIELDS,
    tz: str | None = "UTC",
    doc: str | None = None,
) -> DataFrame:
    """Add ``route``, the ``common`` fields as text, ``ts`` in epoch ms, ``reject``
    and, when ``tz`` is given, the local ``dt`` and ``hr`` of ``ts``.  The parsed body
    stays as a column if ``doc`` names one."""
    body = F.col(_DOC)
    out = df.withColumn(_DOC, logs.parse_doc(F.col(value))).withColumn(
        "route", logs.route(F.col(value), body)
    )
    out = out.select(
        "*",
        *[logs.text_field(body, f"$.common.{name}").alias(name) for name in fields],
        logs.millis_field(body).alias("ts"),
    )
    out = out.withColumnRenamed(_DOC, doc) if doc else out.drop(_DOC)
    mid = F.col("mid") if "mid" in fields else F.lit(None)
    out = out.withColumn("reject", logs.launch_reject(F.col("route"), mid, F.col("ts")))
    if tz is not None:
        out = out.withColumn("dt", time.day_of(F.col("ts"), tz)).withColumn(
            "hr", time.hour_of(F.col("ts"), tz)
        )
    return out


def parsed_launch_records(records: DataFrame, tz: str = "UTC", dedup: bool = True) -> DataFrame:
    """Every launch-topic record with its parsed fields and reject reason.

    Copies are collapsed after parsing and projection, so the shuffle that
    removes them carries only the small typed columns, never the raw bodies.
    """
    launches = of_topic(records).select("partition", "offset", "record_time", "value")
    parsed = with_log_fields(launches, fields=logs.DAU_FIELDS, tz=tz).drop("value")
    return parsed.dropDuplicates(["partition", "offset"]) if dedup else parsed


def keep_where(df: DataFrame, condition: Column, drop: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, without the ``drop`` columns.

    A plain filter on columns derived from a parsed body would be pushed below
    the projection that parses it, with the parse inlined into every branch of
    the predicate, so each body would be parsed many times.  A generator is a
    barrier to that pushdown: each row becomes an array of zero or one struct,
    ``inline`` expands it, and the body is parsed once.
    """
    kept = [c for c in df.columns if c not in drop]
    row = F.struct(*[F.col(c) for c in kept])
    one = F.filter(F.array(F.struct(row.alias("r"), condition.alias("k"))), lambda x: x["k"])
    return df.select(F.inline(F.transform(one, lambda x: x["r"])))


def keep_valid(parsed: DataFrame) -> DataFrame:
    """Parsed records that can yield a daily-active row, without ``reject`` and ``route``."""
    return keep_where(parsed, F.col("reject").isNull(), drop=("reject", "route"))


def valid_launches(records: DataFrame, tz: str = "UTC", dedup: bool = True) -> DataFrame:
    """Launch-topic records that can yield a daily-active row.

    Columns: partition, offset, record_time, mid, uid, ar, ch, vc, ts, dt, hr.
    With ``dedup=False`` exact copies survive; callers whose aggregate ignores
    copies (min, max, min_by over the record address) skip that shuffle.
    """
    valid = keep_valid(parsed_launch_records(records, tz=tz, dedup=False))
    return valid.dropDuplicates(["partition", "offset"]) if dedup else valid


def log_fields(parsed: DataFrame) -> DataFrame:
    """Every common field as text and ts in epoch ms, for parsed records that are JSON objects."""
    return parsed.filter(F.col("route") != "malformed").select(*_ADDRESS, *logs.COMMON_FIELDS, "ts").dropDuplicates(_ADDRESS)


def route_records(parsed: DataFrame) -> DataFrame:
    """Route of each distinct parsed record, its expected topic and whether it sits elsewhere."""
    routed = parsed.select(*_ADDRESS, "route").dropDuplicates(_ADDRESS)
    expected = logs.topic_for(F.col("route"))
    return routed.select(
        *_ADDRESS, "route",
        expected.alias("expected_topic"),
        F.coalesce(expected != F.col("topic"), F.lit(False)).alias("misplaced"),
    )


def route_summary(parsed: DataFrame) -> DataFrame:
    """Distinct parsed records per topic and validation outcome.

    The outcome is computed before the copy-removing shuffle, so the shuffle
    carries (topic, partition, offset, outcome) only.
    """
    outcomes = parsed.select(
        "topic", "partition", "offset",
        logs.outcome(F.col("route"), F.col("mid"), F.col("ts")).alias("outcome"),
    ).dropDuplicates(["topic", "partition", "offset"])
    return outcomes.groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("records"))

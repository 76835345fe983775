"""Event logs: the facts they hold, sessions between launches, and errors by release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailypulse import EVENT_TOPIC, LAUNCH_TOPIC
from dailypulse.functions import logs, time

ADDRESS = ["topic", "partition", "offset"]
# A device's logs are joined within stretches of this length, so that a busy device is the work of many tasks.
BUCKET_MS = 600_000


def fact(kind: str, doc: Column, names: str, pos: Column, ts: Column) -> Column:
    """One fact as a struct; ``names`` is the field that names it."""
    return F.struct(
        F.lit(kind).alias("fact"), pos.cast("int").alias("pos"), ts.alias("ts"),
        logs.text_field(doc, f"$.{names}").alias("name"),
        *[logs.text_field(doc, f"$.{name}").alias(name) for name in ("item", "item_type", "last_page_id")],
        logs.millis_field(doc, "$.during_time").alias("during_time"), logs.text_field(doc, "$.msg").alias("msg"),
    )


def facts_of(doc: Column) -> Column:
    """The page view, error and actions of one parsed event log, as an array."""

    def part(path: str) -> Column:
        value = F.try_variant_get(doc, path, "variant")
        return F.filter(F.array(value), is_object)

    def is_object(value: Column) -> Column:
        return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))

    ts, none = logs.millis_field(doc), F.lit(0)
    actions = F.coalesce(F.try_variant_get(doc, "$.actions", "array<variant>"), F.array().cast("array<variant>"))
    numbered = F.transform(actions, lambda value, pos: F.struct(value.alias("value"), pos.alias("pos")))
    return F.concat(
        F.transform(part("$.page"), lambda page: fact("page", page, "page_id", none, ts)),
        F.transform(part("$.err"), lambda error: fact("error", error, "error_code", none, ts)),
        F.transform(
            F.filter(numbered, lambda a: is_object(a["value"])),
            lambda a: fact("action", a["value"], "action_id", a["pos"], logs.millis_field(a["value"])),
        ),
    )


def parsed_events(records: DataFrame) -> DataFrame:
    """Each record of the event topic with its ``facts``, or with its body and the reason why it is no event."""
    value, doc = F.col("value"), F.col("doc")
    parsed = (
        records.filter(F.col("topic") == EVENT_TOPIC).select("partition", "offset", "value", logs.parse_doc(value).alias("doc"))
        .withColumn("route", logs.route(value, doc))
    )
    is_event = F.col("route") == "event"
    return parsed.select(
        "partition", "offset", *[logs.text_field(doc, f"$.common.{name}").alias(name) for name in ("mid", "uid", "vc")],
        F.when(is_event, facts_of(doc)).alias("facts"),
        F.when(~is_event, F.col("route")).alias("reject"), F.when(~is_event, value).alias("value"),
    )


def device_logs(parsed: DataFrame, *extra: str | Column) -> DataFrame:
    """``route``, ``mid``, ``ts`` and ``extra`` columns of each distinct log with a valid device and time."""
    usable = (F.col("route") != "malformed") & F.col("mid").isNotNull() & F.col("ts").isNotNull()
    return parsed.filter(usable).select(*ADDRESS, "route", "mid", "ts", *extra).dropDuplicates(ADDRESS)


def sessions(parsed: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """What each device does between one launch and its next, from logs of the log store.

    A session starts at the ``ts`` of a launch and ends before the same device's next one.
    Returns ``mid``, ``started``, the number of ``events`` and the ``last_event``.  Events
    before a device's first launch form a row without ``started``.

    Launches and events are put together and the last launch is carried forward, first within
    stretches of time and then from each stretch to the following ones.
    """
    is_launch = (F.col("topic") == LAUNCH_TOPIC) & (F.col("route") == "launch")
    is_event = (F.col("topic") == EVENT_TOPIC) & (F.col("route") == "event")
    times = (
        device_logs(parsed).filter(is_launch | is_event)
        .groupBy("mid", F.floor(F.col("ts") / bucket_ms).alias("bucket"), "ts")
        .agg(F.max(F.when(is_launch, F.col("ts"))).alias("launch"), F.count_if(is_event).alias("events"))
    )
    until_now = Window.partitionBy("mid", "bucket").orderBy("ts")
    started = times.withColumn("started", F.max("launch").over(until_now))
    parts = started.groupBy("mid", "bucket", "started").agg(
        F.sum("events").alias("events"), F.max(F.when(F.col("events") > 0, F.col("ts"))).alias("last_event")
    )
    # One row for each session and stretch is left, in which only the first can lack its launch.
    before = Window.partitionBy("mid").orderBy("bucket", F.asc_nulls_first("started"))
    carried = parts.withColumn("started", F.max("started").over(before))
    return carried.groupBy("mid", "started").agg(F.sum("events").alias("events"), F.max("last_event").alias("last_event"))


def errors_by_release(parsed: DataFrame) -> DataFrame:
    """Devices, error logs and the share of devices without errors, by UTC day and app version.

    Takes logs of the log store, whose bodies say which of them report an error."""
    error = F.try_variant_get("doc", "$.err", "variant")
    found = device_logs(parsed, "vc", F.coalesce(F.schema_of_variant(error).startswith("OBJECT"), F.lit(False)).alias("is_error"))
    # By device first, so that no day or version is the work of one task.
    devices = found.groupBy(time.day_of(F.col("ts")).alias("dt"), "vc", "mid").agg(F.count_if("is_error").alias("errors"))
    return (
        devices.groupBy("dt", "vc")
        .agg(F.count(F.lit(1)).alias("devices"), F.sum("errors").alias("error_logs"), F.count_if(F.col("errors") > 0).alias("error_devices"))
        .withColumn("error_free_share", 1 - F.col("error_devices") / F.col("devices"))
    )

"""The report of fields and types against a plain walk of the same bodies."""

from __future__ import annotations

from datetime import datetime

import pytest

from dailypulse.operators.drift import schema_drift
from dailypulse.plans import activity
from dailypulse.schemas import TOPIC_RECORDS
from dailypulse.sources.tables import read_table


def report(spark, bodies):
    """(path, type) -> (records, first and last minute) for bodies that arrive a minute apart."""
    rows = [("t", 0, i, body, datetime(2024, 3, 4, 0, i)) for i, body in enumerate(bodies)]
    found = schema_drift(spark.createDataFrame(rows + rows[:1], TOPIC_RECORDS)).collect()
    return {(r.path, r.type): (r.records, r.first_seen.minute, r.last_seen.minute) for r in found}


def test_paths_types_and_times(spark):
    assert report(spark, ['{"a": [1, "x", {"b": null}], "c.d": true}', ' {"c": {"d": false}, "a": []} ', "7"]) == {
        ("$", "object"): (2, 0, 1), ("$", "number"): (1, 2, 2),
        ("$.a", "array"): (2, 0, 1), ("$.a[]", "number"): (1, 0, 0), ("$.a[]", "string"): (1, 0, 0),
        ("$.a[]", "object"): (1, 0, 0), ("$.a[].b", "null"): (1, 0, 0),
        ("$.c.d", "boolean"): (2, 0, 1), ("$.c", "object"): (1, 1, 1),
    }


# Bodies made up for the test.
@pytest.mark.parametrize("body", [None, "", "{} {}", '{"a":NaN}', "[1,]", "{'a':1}", '{"a":01}', "[" * 200_000, '"\t"', "\ufeff1"])
def test_malformed(spark, body):
    assert report(spark, [body]) == {("$", "malformed"): (1, 0, 0)}


def test_odd_but_valid(spark):
    assert set(report(spark, ['{"\\ud800": "\\udc00", "n": ' + "9" * 6000 + "}"])) == {("$", "object"), ("$.?", "string"), ("$.n", "number")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_record_has_one_outermost_type(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    roots = activity.log_schema_drift(spark, tables).filter("path = '$'").groupBy("topic").sum("records")
    records = read_table(spark, tables, "topic_records").select("topic", "partition", "offset").distinct()
    assert sorted(map(tuple, roots.collect())) == sorted(map(tuple, records.groupBy("topic").count().collect()))


def test_no_records(spark):
    assert schema_drift(spark.createDataFrame([], TOPIC_RECORDS)).count() == 0


def test_shapes_of_records_are_not_sorted(spark):
    rows = [("t", 0, i, '{"a": [1, {"b": 2}]}', datetime(2024, 3, 4)) for i in range(4)]
    plan = schema_drift(spark.createDataFrame(rows, TOPIC_RECORDS))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate(keys=[digest" in plan
    assert not [line for line in plan.splitlines() if "SortAggregate" in line and "shape" in line]

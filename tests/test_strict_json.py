"""Bodies that only begin like a JSON object are malformed.  All bodies are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dailypulse.functions import logs
from dailypulse.operators import documents

LAUNCH = '{"common":{"mid":"m1"},"start":{"entry":"icon"},"ts":1709640000000}'


@pytest.mark.parametrize(
    ("body", "route"),
    [
        (LAUNCH, "launch"), (f"  {LAUNCH}\n", "launch"), (LAUNCH + " garbage", "malformed"), (LAUNCH * 2, "malformed"),
        (LAUNCH + "}", "malformed"), (LAUNCH + ",1", "malformed"), ('{"a":1,"a":2}', "malformed"), ("", "malformed"),
        (None, "malformed"), ("[{}]", "malformed"), ('{"start":"{}"}', "launch"), ('{"start":"{} x"}', "bad_start"), ("{}", "event"),
    ],
)
def test_routes(spark, body, route):
    df = spark.createDataFrame([(body,)], "value string").withColumn("doc", logs.parse_doc(F.col("value")))
    assert df.select(logs.route(F.col("value"), F.col("doc"))).first()[0] == route


def test_time_with_a_newline_is_no_number(spark):
    df = spark.createDataFrame([('{"ts":"12"}',), ('{"ts":"12\\n"}',)], "value string")
    assert [r[0] for r in df.select(logs.millis_field(logs.parse_doc(F.col("value")))).collect()] == [12, None]


def test_fields_of_another_type_are_null(spark):
    doc = '{"id":1,"name":"n","doubanScore":"NaN","actorList":[{"id":5,"name":"A"},{"id":"6","name":"B"}]}'
    row = documents.parse_puts(spark.createDataFrame([(1, "1", doc)], "put_seq bigint, _id string, doc string")).first()
    assert row.doubanScore is None and [tuple(a) for a in row.actorList] == [(None, "A"), ("6", "B")]

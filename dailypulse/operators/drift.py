"""Which fields and types JSON bodies really hold, and since when.

Typed parsing reads the fields it knows.  This report reads every field, so that new ones and
changed types show up.  Spark's own JSON functions merge the types of array elements, so
bodies are walked in Python, in Arrow batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypulse.workspace import staged

ADDRESS = ["topic", "partition", "offset"]
SHAPES = "topic STRING, partition INT, offset BIGINT, record_time TIMESTAMP, shape ARRAY<STRUCT<path: STRING, type: STRING>>"


def shape_reader():
    """A function for ``mapInArrow`` that replaces each ``value`` by its ``shape``: its different
    paths and types.  It is made here so that Spark sends it whole to executors that lack this
    package."""

    def shape_of(text):
        import json

        def refuse(word):
            raise ValueError(word)

        # Numbers stay unread: only their type counts, and they may have any length.
        try:
            root = json.loads(text or "", parse_constant=refuse, parse_int=lambda _: 0, parse_float=lambda _: 0)
        except (ValueError, RecursionError):
            return [("$", "malformed")]
        names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number"}
        found, open_values = set(), [("$", root)]
        while open_values:
            path, value = open_values.pop()
            found.add((path, names[type(value)]))
            if isinstance(value, dict):
                open_values += [(f"{path}.{key}", inner) for key, inner in value.items()]
            elif isinstance(value, list):
                open_values += [(f"{path}[]", inner) for inner in value]
        # An escaped half of a surrogate pair is valid JSON but no valid text.
        return sorted({(path.encode("utf-8", "replace").decode(), kind) for path, kind in found})

    def read(batches):
        import pyarrow as pa

        pair = pa.struct([("path", pa.string()), ("type", pa.string())])
        for batch in batches:
            shapes = [shape_of(text) for text in batch.column("value").to_pylist()]
            kept = [name for name in batch.schema.names if name != "value"]
            columns = [batch.column(name) for name in kept] + [pa.array(shapes, pa.list_(pair))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "shape"])

    return read


def schema_drift(records: DataFrame) -> DataFrame:
    """Records, first and last time of each ``path`` and ``type`` in the bodies of each topic.

    ``$`` is the body itself; an object's key adds a dot and the key, an array element ``[]``.
    A record counts once for each path and type.  A body that is null, not exactly one JSON value
    or nested deeper than Python can read counts as ``malformed`` at ``$``.

    Few shapes cover nearly all logs.  Records are counted by a digest of their shape, and only
    then are the shapes spread out into paths.
    """
    bodies = records.select(*ADDRESS, "record_time", "value")
    shaped = staged(
        bodies.mapInArrow(shape_reader(), SHAPES).withColumn("digest", F.md5(F.to_json("shape"))), "log-shapes"
    )
    counted = (
        shaped.select(*ADDRESS, "record_time", "digest").dropDuplicates(ADDRESS).groupBy("topic", "digest")
        .agg(F.count(F.lit(1)).alias("records"), F.min("record_time").alias("first_seen"), F.max("record_time").alias("last_seen"))
    )
    # Found by hashing, a task holds each shape once.  An aggregate of shapes would sort those of all its records.
    shapes = shaped.select("digest", "shape").distinct()
    spread = counted.join(shapes, "digest").select("topic", F.inline("shape"), "records", "first_seen", "last_seen")
    return spread.groupBy("topic", "path", "type").agg(
        F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )

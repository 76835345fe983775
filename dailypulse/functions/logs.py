"""Column expressions over raw JSON app logs.

A log body is parsed once into a VARIANT with ``try_parse_json`` (JVM-side, no
Python), and every field is read from it with typed variant access.  That keeps
the exact JSON type of each value, which the validation rules need: a number and
a string holding digits are both acceptable ids, an object is not; ``start`` may be
an object or a string holding one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dailypulse import EVENT_TOPIC, LAUNCH_TOPIC

# Fields of the ``common`` object that a client sends.
COMMON_FIELDS = ("mid", "uid", "ar", "ba", "ch", "md", "os", "vc", "is_new")
# The subset carried into the daily-active row.
DAU_FIELDS = ("mid", "uid", "ar", "ch", "vc")

_OBJECT_START = r"^\s*\{"
_DIGITS = r"^[0-9]+\z"
# Stands after a body while it is parsed, since the parser stops at the end of a first value.
_END = "~end~"


def parse_doc(value: Column) -> Column:
    """The body as a VARIANT, or null when it is not one whole JSON value.

    Text after the value makes a body invalid, and so does an object that repeats a key.
    The lambda gives the parsed list a name, so that a body is parsed once.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_END}"]')))
    whole = F.transform(
        F.array(listed),
        lambda both: F.when(F.try_variant_get(both, "$[1]", "string") == _END, F.try_variant_get(both, "$[0]", "variant")),
    )
    return F.get(whole, F.lit(0))


def is_object(value: Column, doc: Column) -> Column:
    """True when the body parsed and its top level is a JSON object."""
    return doc.isNotNull() & value.rlike(_OBJECT_START)


def _type_of(doc: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def text_field(doc: Column, path: str) -> Column:
    """A scalar as text: strings as their content, numbers as their digits,
    booleans as ``true``/``false``; objects, arrays, null and missing give null."""
    kind = _type_of(doc, path)
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    return F.when(~nested, F.try_variant_get(doc, path, "string"))


def millis_field(doc: Column, path: str = "$.ts") -> Column:
    """Epoch milliseconds from a JSON integer or a string of decimal digits."""
    kind = _type_of(doc, path)
    as_text = F.try_variant_get(doc, path, "string")
    return (
        F.when(kind == "BIGINT", F.try_variant_get(doc, path, "bigint"))
        .when((kind == "STRING") & as_text.rlike(_DIGITS), as_text.try_cast("bigint"))
    )


def start_kind(doc: Column) -> Column:
    """Classify top-level ``start``: 'object', 'none' (absent or null) or 'other'.

    A string whose content is itself a JSON object counts as an object.
    """
    kind = _type_of(doc, "$.start")
    inner = F.try_variant_get(doc, "$.start", "string")
    inner_is_object = parse_doc(inner).isNotNull() & inner.rlike(_OBJECT_START)
    return (
        F.when(kind.isNull() | (kind == "VOID"), F.lit("none"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when((kind == "STRING") & inner_is_object, F.lit("object"))
        .otherwise(F.lit("other"))
    )


def route(value: Column, doc: Column) -> Column:
    """'launch', 'event', 'bad_start' or 'malformed', looking only at ``start``."""
    kind = start_kind(doc)
    return (
        F.when(~F.coalesce(is_object(value, doc), F.lit(False)), F.lit("malformed"))
        .when(kind == "object", F.lit("launch"))
        .when(kind == "none", F.lit("event"))
        .otherwise(F.lit("bad_start"))
    )


def topic_for(route_col: Column) -> Column:
    """The topic a routed body is published to; null for rejected bodies."""
    return (
        F.when(route_col == "launch", F.lit(LAUNCH_TOPIC))
        .when(route_col == "event", F.lit(EVENT_TOPIC))
    )


def launch_reject(route_col: Column, mid: Column, ts: Column) -> Column:
    """Why a record cannot yield a daily-active row, checked in order; null if it can."""
    return (
        F.when(route_col == "malformed", F.lit("malformed"))
        .when(route_col == "bad_start", F.lit("bad_start"))
        .when(route_col == "event", F.lit("not_launch"))
        .when(mid.isNull(), F.lit("missing_mid"))
        .when(ts.isNull(), F.lit("bad_ts"))
    )


def outcome(route_col: Column, mid: Column, ts: Column) -> Column:
    """Validation outcome of one record: the route, refined for launches."""
    return (
        F.when(route_col != "launch", route_col)
        .when(mid.isNull(), F.lit("missing_mid"))
        .when(ts.isNull(), F.lit("bad_ts"))
        .otherwise(F.lit("launch"))
    )

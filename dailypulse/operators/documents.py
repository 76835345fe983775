"""Keyed JSON document collections: parse puts, apply them, get by id.

A put is accepted when its body is one JSON object; each field is read with
its JSON type checked, so a field of the wrong type becomes null instead of
failing the put.  Applying puts is a keyed "latest wins" aggregate, never a
field-by-field merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.functions import logs
from dailypulse.schemas import ACTOR

MOVIE_COLUMNS = ["_id", "id", "name", "doubanScore", "actorList"]


_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _kind(doc: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def _string_field(doc: Column, path: str) -> Column:
    return F.when(_kind(doc, path) == "STRING", F.try_variant_get(doc, path, "string"))


def _number_field(doc: Column, path: str) -> Column:
    """A JSON number, or a string holding one, as FLOAT."""
    kind = _kind(doc, path)
    numeric = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    text = F.try_variant_get(doc, path, "string")
    return (
        F.when(numeric, F.try_variant_get(doc, path, "float"))
        .when((kind == "STRING") & text.rlike(_NUMBER), text.try_cast("float"))
    )


def _actor_list(doc: Column, path: str) -> Column:
    """The actors of a list; a field that is no string is null."""
    return F.when(
        _kind(doc, path).startswith("ARRAY"),
        F.transform(
            F.try_variant_get(doc, path, "array<variant>"),
            lambda actor: F.struct(
                _string_field(actor, "$.id").alias("id"), _string_field(actor, "$.name").alias("name")
            ).cast(ACTOR),
        ),
    )


def parse_puts(puts: DataFrame) -> DataFrame:
    """Every put with typed movie fields and ``reject`` ('null_doc', 'malformed' or null)."""
    doc = logs.parse_doc(F.col("doc"))
    ok = F.coalesce(logs.is_object(F.col("doc"), doc), F.lit(False))
    reject = F.when(F.col("doc").isNull(), "null_doc").when(~ok, "malformed")
    parsed = puts.select(
        "put_seq", "_id", "doc",
        doc.alias("__doc"),
        reject.alias("reject"),
    )
    d = F.col("__doc")
    keep = F.col("reject").isNull()
    return parsed.select(
        "put_seq", "_id",
        F.when(keep, logs.millis_field(d, "$.id")).alias("id"),
        F.when(keep, _string_field(d, "$.name")).alias("name"),
        F.when(keep, _number_field(d, "$.doubanScore")).alias("doubanScore"),
        F.when(keep, _actor_list(d, "$.actorList")).alias("actorList"),
        "reject",
    )


def apply_puts(collection: DataFrame | None, parsed_puts: DataFrame) -> DataFrame:
    """Collection after accepted puts: per _id the latest put wins, whole.

    Documents never put stay unchanged.  One partial aggregate on ``_id``.
    """
    accepted = parsed_puts.filter(F.col("reject").isNull()).select(
        *MOVIE_COLUMNS, F.struct(F.lit(1).alias("src"), F.col("put_seq").alias("seq")).alias("__v")
    )
    rows = accepted
    if collection is not None:
        base = collection.select(*MOVIE_COLUMNS, F.struct(F.lit(0).alias("src"), F.lit(0).cast("bigint").alias("seq")).alias("__v"))
        rows = base.unionByName(accepted)
    best = rows.groupBy("_id").agg(F.max_by(F.struct(*MOVIE_COLUMNS[1:]), "__v").alias("r"))
    return best.select("_id", *[F.col(f"r.{c}").alias(c) for c in MOVIE_COLUMNS[1:]])


def get_by_ids(collection: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored documents for each distinct id in ``ids._id``; unknown ids give nothing."""
    return collection.join(ids.select("_id"), "_id", "left_semi")

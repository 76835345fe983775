"""Jobs over the movie document collection: puts, gets and searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.operators import documents, search
from dailypulse.schemas import MOVIE
from dailypulse.sources.tables import read_table
from dailypulse.workspace import new_dir

# Parameters of the bundled example searches.
EXAMPLE_QUERY = "Jade river"
EXAMPLE_TOP_K_QUERY = "jade"
EXAMPLE_HIGHLIGHT_QUERY = "RIVER moon"
EXAMPLE_CONDITION = "doubanScore >= 8.0 AND size(actorList) >= 1"


# Reference SQL (DuckDB, tables as views under their names) for the searches
# that need no tokenizer; tests compare the jobs with it.  Score order is
# ascending with missing scores last, then _id.
SEARCH_SORT_SQL = """
SELECT row_number() OVER (ORDER BY doubanScore ASC NULLS LAST, _id) - 1 AS pos, _id, doubanScore
FROM movies
"""

SEARCH_PAGE_SQL = """
SELECT pos, _id, name, doubanScore
FROM (SELECT row_number() OVER (ORDER BY doubanScore ASC NULLS LAST, _id) - 1 AS pos, _id, name, doubanScore
      FROM movies)
WHERE pos < 10
"""

DOC_GET_SQL = """
SELECT _id, id, name, doubanScore, actorList FROM movies WHERE _id IN (SELECT _id FROM movie_puts)
"""

SEARCH_TERM_SQL = """
SELECT _id, name FROM movies
WHERE _id IN (
  SELECT c._id
  FROM (SELECT _id, UNNEST(actorList) AS a FROM movies) c
  JOIN search_requests r ON struct_extract(c.a, 'name') = r.term
)
"""

DOC_PUT_TYPED_SQL = "SELECT DISTINCT _id, id, name, doubanScore FROM movies"

# Words of a name in lower case, each Han character on its own.
_WORDS = r"regexp_extract_all(regexp_replace(lower(name), '(\p{Han})', ' \1 ', 'g'), '[\p{L}\p{N}]+')"

SEARCH_MATCH_SQL = (
    "SELECT _id, id, name, doubanScore FROM movies WHERE list_has_any(" + _WORDS + ", ['jade', 'river'])"
)

SEARCH_BOOL_SQL = "SELECT * FROM (" + SEARCH_MATCH_SQL + ") WHERE _id IN (SELECT _id FROM (" + SEARCH_TERM_SQL + "))"

SEARCH_TOP_K_SQL = """
SELECT row_number() OVER (ORDER BY doubanScore ASC NULLS LAST, _id) - 1 AS pos, _id, name, doubanScore
FROM movies WHERE list_contains(""" + _WORDS + """, 'jade')
ORDER BY pos LIMIT 10
"""

DOC_SEARCH_WHERE_SQL = """
SELECT row_number() OVER (ORDER BY doubanScore ASC NULLS LAST, _id) - 1 AS pos, _id, name, doubanScore
FROM movies WHERE doubanScore >= 8.0 AND len(actorList) >= 1
"""


def movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movies")


def puts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movie_puts")


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_requests")


def write_collection(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Write a keyed collection (one row per _id) and read it back."""
    docs.select(*documents.MOVIE_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.schema(MOVIE).parquet(path)


def quarantine_puts(parsed: DataFrame, path: str) -> None:
    parsed.filter(F.col("reject").isNotNull()).select("put_seq", "_id", "reject").write.mode(
        "overwrite"
    ).parquet(path)


def doc_put_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put every typed movie row into a new keyed collection; putting again changes nothing."""
    out = new_dir(spark, "movies_typed")
    docs = movies(spark, base_dir)
    keyed = docs.groupBy("_id").agg(F.max_by(F.struct(*documents.MOVIE_COLUMNS[1:]), F.lit(0)).alias("r"))
    return write_collection(
        spark, keyed.select("_id", *[F.col(f"r.{c}").alias(c) for c in documents.MOVIE_COLUMNS[1:]]), out
    )


def doc_parse_puts(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.parse_puts(puts(spark, base_dir))


def doc_put_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply JSON puts to an empty collection; bad puts go to quarantine."""
    out = new_dir(spark, "movies_from_json")
    parsed = documents.parse_puts(puts(spark, base_dir))
    quarantine_puts(parsed, f"{out}/quarantine")
    return write_collection(spark, documents.apply_puts(None, parsed), f"{out}/collection")


def movie_load_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply JSON puts over the existing collection; the latest put per id wins."""
    out = new_dir(spark, "movies_loaded")
    parsed = documents.parse_puts(puts(spark, base_dir))
    quarantine_puts(parsed, f"{out}/quarantine")
    merged = documents.apply_puts(movies(spark, base_dir), parsed)
    return write_collection(spark, merged, f"{out}/collection")


def doc_get(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.get_by_ids(movies(spark, base_dir), puts(spark, base_dir))


def doc_search_where(spark: SparkSession, base_dir: str, condition: str = EXAMPLE_CONDITION) -> DataFrame:
    hits = search.search_where(movies(spark, base_dir), condition)
    return search.sorted_positions(hits).select("pos", "_id", "name", search.SCORE)


def search_match(spark: SparkSession, base_dir: str, q: str = EXAMPLE_QUERY) -> DataFrame:
    return movies(spark, base_dir).filter(search.match(F.col("name"), q)).select("_id", "name")


def search_source(spark: SparkSession, base_dir: str, q: str = EXAMPLE_QUERY) -> DataFrame:
    return movies(spark, base_dir).filter(search.match(F.col("name"), q)).select(*search.SOURCE_COLUMNS)


def requested_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-null actor terms named by the search requests."""
    return requests(spark, base_dir).select("term").filter(F.col("term").isNotNull()).distinct()


def with_any_term(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Documents with an actor named exactly one of ``terms``.

    Cast lists meet the terms on an equi-join over actor names, then a
    semi-join keeps each document once.
    """
    casts = docs.select("_id", F.explode(F.array_distinct("actorList.name")).alias("term"))
    holders = casts.join(terms, "term", "left_semi").select("_id")
    return docs.join(holders, "_id", "left_semi")


def search_term(spark: SparkSession, base_dir: str, t: str | None = None) -> DataFrame:
    """Movies with an actor named exactly ``t``; by default, any requested term."""
    docs = movies(spark, base_dir)
    if t is not None:
        return docs.filter(search.has_term(F.col("actorList"), t)).select("_id", "name")
    return with_any_term(docs, requested_terms(spark, base_dir)).select("_id", "name")


def search_bool(spark: SparkSession, base_dir: str, q: str | None, t: str | None) -> DataFrame:
    """Movies matching ``q`` that also carry actor ``t``; a null ``t`` asks for no actor."""
    docs = movies(spark, base_dir).filter(search.match(F.col("name"), q))
    if t is not None:
        docs = docs.filter(search.has_term(F.col("actorList"), t))
    return docs.select("_id", "name", search.SCORE)


def search_bool_requested(spark: SparkSession, base_dir: str, q: str = EXAMPLE_QUERY.lower()) -> DataFrame:
    """Movies matching ``q`` with any of the actors that search requests ask for."""
    docs = movies(spark, base_dir).filter(search.match(F.col("name"), q))
    return with_any_term(docs, requested_terms(spark, base_dir)).select("_id", "name", search.SCORE)


def search_sort(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.sorted_positions(movies(spark, base_dir)).select("pos", "_id", search.SCORE)


def search_page(spark: SparkSession, base_dir: str, start: int = 0, size: int = 10) -> DataFrame:
    return search.page(movies(spark, base_dir), start, size).select("pos", "_id", "name", search.SCORE)


def search_top_k(spark: SparkSession, base_dir: str, q: str = EXAMPLE_TOP_K_QUERY,
                 t: str | None = None, start: int = 0, size: int = 10) -> DataFrame:
    return search.top_k(movies(spark, base_dir), q, t, start, size)


def search_highlight(spark: SparkSession, base_dir: str, q: str = EXAMPLE_HIGHLIGHT_QUERY) -> DataFrame:
    docs = movies(spark, base_dir).filter(search.match(F.col("name"), q))
    return search.with_highlight(docs, q).select("_id", "name", "highlight")


def search_hit_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.hit_totals(movies(spark, base_dir), requests(spark, base_dir))


def movie_search_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.search_batch(movies(spark, base_dir), requests(spark, base_dir))

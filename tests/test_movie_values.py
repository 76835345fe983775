"""Searches and JSON puts against a plain computation over the same documents."""

from __future__ import annotations

import json
import struct

import pytest
import regex
from dailypulse.plans import movies

TOKEN = regex.compile(r"\p{Han}|(?:(?!\p{Han})[\p{L}\p{N}])+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def words(text):
    return {word.lower() for word in TOKEN.findall(text or "")}


def highlighted(name, query):
    return TOKEN.sub(lambda m: f"<em>{m[0]}</em>" if m[0].lower() in words(query) else m[0], name)


def hits(docs, request):
    """Documents that a request finds, in the order of its pages."""
    found = [
        doc for doc in docs if words(doc.name) & words(request.match_text)
        and (request.term is None or any(actor and actor.name == request.term for actor in doc.actorList or []))
    ]
    return sorted(found, key=lambda doc: (doc.doubanScore is None, doc.doubanScore or 0, doc._id))


def test_batch_search_and_totals(spark, tables):
    docs, requests = movies.movies(spark, tables).collect(), movies.requests(spark, tables).collect()
    pages, totals = set(), set()
    for request in requests:
        found = hits(docs, request)
        start = request.from_pos or 0
        end = start + (10 if request.page_size is None else request.page_size)
        totals.add((request.request_id, len(found)))
        pages |= {
            (request.request_id, start + i, doc._id, doc.name, doc.doubanScore, highlighted(doc.name, request.match_text))
            for i, doc in enumerate(found[start:end])
        }
    got = movies.movie_search_batch(spark, tables).collect()
    assert len(got) == len(pages) and {tuple(row) for row in got} == pages
    assert {tuple(row) for row in movies.search_hit_totals(spark, tables).collect()} == totals


def test_highlight(spark, tables):
    query = movies.EXAMPLE_HIGHLIGHT_QUERY
    want = {(doc._id, doc.name, highlighted(doc.name, query)) for doc in movies.movies(spark, tables).collect() if words(doc.name) & words(query)}
    assert {tuple(row) for row in movies.search_highlight(spark, tables).collect()} == want


def stored(put):
    """The document of one put as it should be stored, or the reason why it is refused."""
    if put.doc is None:
        return "null_doc"
    try:
        doc = json.loads(put.doc)
    except ValueError:
        return "malformed"
    if not isinstance(doc, dict):
        return "malformed"

    def text(value):
        return value if isinstance(value, str) else None

    def score(value):
        try:
            return None if isinstance(value, bool | list | dict | None) else struct.unpack("f", struct.pack("f", float(value)))[0]
        except ValueError:
            return None

    number = doc.get("id")
    if isinstance(number, str) and regex.fullmatch("[0-9]+", number):
        number = int(number)
    actors = doc.get("actorList")
    if isinstance(actors, list):
        actors = tuple((text(actor.get("id")), text(actor.get("name"))) if isinstance(actor, dict) else (None, None) for actor in actors)
    else:
        actors = None
    return put._id, number if type(number) is int else None, text(doc.get("name")), score(doc.get("doubanScore")), actors


def plain(rows):
    return {row._id: (*row[:4], None if row.actorList is None else tuple(actor and tuple(actor) for actor in row.actorList)) for row in rows}


def test_json_puts(spark, tables):
    puts = sorted(movies.puts(spark, tables).collect(), key=lambda put: put.put_seq)
    results = [(put, stored(put)) for put in puts]
    accepted = {put._id: doc for put, doc in results if not isinstance(doc, str)}
    assert plain(movies.doc_put_json(spark, tables).collect()) == accepted
    assert plain(movies.movie_load_json(spark, tables).collect()) == plain(movies.movies(spark, tables).collect()) | accepted
    refused = {(row.put_seq, row.reject) for row in movies.doc_parse_puts(spark, tables).collect() if row.reject}
    assert refused == {(put.put_seq, doc) for put, doc in results if isinstance(doc, str)}

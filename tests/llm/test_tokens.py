"""Token operators against the tokenizers library.  All texts are made up."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dailypulse.llm import bpe, token_counts, token_files, tokenizing
from dailypulse.llm.tokenizing import library_encoder, read_tokenizer, tokenizer_path

PATH = tokenizer_path("byte_bpe_50k.json")
PIECES = ["a", "the", " the", "ing", " ", "  ", "\n", "\t", "é", "日本", "😀", "12", "'s", "--", "<|endoftext|>", "\x1c", "　", "\x00"]


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(3)
    found = ["".join(chance.choices(PIECES, k=chance.randrange(40))) for _ in range(1500)]
    return found + ["", None, "x" * 5000, "-" * 3000 + " x", "word " * 250_000 + "end", found[0], found[0]]


@pytest.fixture(scope="module")
def expected(texts):
    library = Tokenizer.from_file(PATH)
    return [np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string").repartition(4)


def test_encoders_equal_the_library(texts, expected):
    content = read_tokenizer(PATH)
    whole = [t or "" for t in texts]
    assert list(bpe.codec(content)[1].encode(whole)) == expected
    assert list(library_encoder(content).encode(whole)) == expected


def test_any_mix_of_letters_marks_and_spaces_is_encoded_as_the_library_does(monkeypatch):
    monkeypatch.setattr(tokenizing, "GROUP_CHARS", 60)  # long texts are encoded in parts
    chance = random.Random(5)
    signs = [*"abstTZéßʯ×÷ªжあ''.,-_&12\n\n\t—”", "'s", "'ll", " ", " ", " "]
    mixed = ["".join(chance.choices(signs, k=chance.randrange(90))) for _ in range(2000)]
    library = Tokenizer.from_file(PATH)
    for encoder in (library_encoder.__wrapped__(read_tokenizer(PATH)), bpe.codec.__wrapped__(read_tokenizer(PATH))[1]):
        for text, ids in zip(mixed, encoder.encode(mixed), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_a_word_is_encoded_once_whatever_marks_stand_around_it():
    encoder, asked = library_encoder.__wrapped__(read_tokenizer(PATH)), []
    encode_chunks = encoder.encode_chunks
    encoder.encode_chunks = lambda chunks: asked.extend(chunks) or encode_chunks(chunks)
    for text in ["A lantern, a lantern. One\nlantern!", "My lantern; lantern\nOne"]:
        list(encoder.encode([text]))
    assert sorted(c for c in asked if "lantern" in c) == [" lantern", "lantern"]


def test_round_trip(docs, texts, expected):
    rows = {r.doc_id: r for r in bpe.encode(docs, PATH, decode=True).collect()}
    assert [bytes(rows[i].ids) for i in range(len(texts))] == expected
    assert [rows[i].decoded for i in range(len(texts))] == [t or "" for t in texts]


def test_packed_files_give_every_document_back(spark, docs, expected, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"), PATH, shard_ids=2000)
    rows = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(rows, expected, strict=True):
        assert (row.start, zlib.crc32(row.ids)) == (start, zlib.crc32(ids + bytes(4)))
        start += len(ids) // 4 + 1


def test_spans_of_a_shard():
    ids = np.array(random.Random(4).choices([1, 2, 3, 70_000], k=5000) + [7] * 500, "<u4")
    shard = token_files.Shard(token_files.pack(ids))
    for start, stop in [(0, 5500), (17, 18), (4990, 5400), (5, 5)]:
        assert shard.read(start, stop) == ids[start:stop].tobytes()


def test_counts_are_read_from_the_cache(spark, docs, expected, tmp_path):
    cache = str(tmp_path / "cache")
    counts = [(i, len(ids) // 4) for i, ids in enumerate(expected)]
    for _ in range(2):
        got = token_counts.count_tokens(docs, PATH, cache)
        assert sorted((r.doc_id, r.n_tokens) for r in got.collect()) == counts
        assert spark.read.parquet(cache).count() == docs.fillna("").select("text").distinct().count()


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert bpe.encode(docs, PATH).count() == 0
    assert token_counts.count_tokens(docs, PATH, str(tmp_path / "cache")).count() == 0
    token_files.write_token_files(docs, str(tmp_path / "ids"), PATH)
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0

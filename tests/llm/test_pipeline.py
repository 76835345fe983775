"""Pipeline stages on made-up documents whose ids are missing or repeated."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string"
STAGES = dict(corpus_pipeline.STAGES)


def kept(spark, stage: str, rows: list[tuple[int | None, str]], folder: str = "") -> list[tuple[int | None, str]]:
    docs = spark.createDataFrame([(*row, "en") for row in rows], SCHEMA)
    got = STAGES[stage](spark, docs, folder)
    assert got.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in got.collect()), key=str)


def test_one_of_each_text_stays(spark):
    rows = [(None, "one text"), (None, "one text"), (3, "twice"), (3, "twice"), (3, "clean"), (4, "Clean"), (None, "clean"), (5, "x"), (3, "other")]
    assert kept(spark, "exact copies", rows) == sorted([(None, "one text"), (3, "twice"), (4, "Clean"), (5, "x"), (3, "other")], key=str)


def test_one_of_each_near_copy_stays(spark):
    rows = [(None, "a b c d"), (None, "a  b c d"), (7, "k l m n"), (7, "k  l m n"), (6, "k l  m n"), (None, "k l m  n"), (7, "p q r s t")]
    got = kept(spark, "near copies", rows)
    assert len(got) == 3 and (6, "k l  m n") in got and (7, "p q r s t") in got


def test_rows_are_dropped_by_themselves(spark, tmp_path):
    rows = [(None, "the house of the morning"), (None, "123 --"), (1, "456"), (1, "the window and the house")]
    assert kept(spark, "language", rows) == sorted([rows[0], rows[3]], key=str)
    item = " ".join(f"w{i}" for i in range(14))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, item), (None, "clean"), (2, item + " more"), (2, "clean too")]
    assert kept(spark, "benchmark leaks", rows, str(tmp_path)) == sorted([rows[1], rows[3]], key=str)


def test_columns_of_any_name_and_empty_tables(spark, tmp_path):
    # Columns with names that the stages might use themselves.
    schema = "doc_id bigint, text string, lang string, row int, document string, component_id string"
    spark.createDataFrame([(1, "a b c d e f g h i j k l m n")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "the house and the morning", "en", 7, "x", "y"), (2, None, None, None, None, None), (None, "word " * 200_000, "en", 1, "", "")]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(rows, schema)
        got = stage(spark, docs, str(tmp_path))
        expected = [r for r in rows if name != "language" or r[1]]
        assert got.schema == docs.schema
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
        assert stage(spark, spark.createDataFrame([], schema), str(tmp_path)).count() == 0


def test_whole_run(spark, tmp_path):
    item = " ".join(f"w{i}" for i in range(14))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["the house and the morning", "The House and the morning", "the  house and the morning", item + " more", "12 34", None, "a clean text"]
    spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.decoded) for r in got) == [(1, texts[1]), (6, texts[6])]
    assert all(len(r.ids) % 4 == 0 and r.ids for r in got)

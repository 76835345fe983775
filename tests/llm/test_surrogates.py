"""Surrogates keep kind, form, coreference and difference.  All personal data here is made up."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from dailypulse.llm import surrogates


def test_mentions_are_replaced_in_their_form(spark):
    texts = [
        "Write to ann.lee@mail.example.com or ANN.LEE@MAIL.EXAMPLE.COM, call +1 (437) 555-0689 today.",
        "Same phone +1 437 555 0689, other phone +1 (437) 555-0690; host 58.40.156.104, version 1.2.3 of 2024.",
        "Card 4152 7455 6587 7212, also 4152745565877212. Mr. Peter Stone met Mrs. Ada Stone and Herr Stone.",
        "господин Иван Петров and MR. wrote.", "nothing to see, 12 apples", "", None,
        "Write to ann.lee@mail.example.com or ANN.LEE@MAIL.EXAMPLE.COM, call +1 (437) 555-0689 today.",
    ]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id bigint, text string, new string, kind string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert {i: r.replaced for i, r in got.items()} == {0: 3, 1: 3, 2: 5, 3: 1, 4: 0, 5: 0, 6: 0, 7: 3}
    assert [got[i].text for i in (4, 5, 6)] == texts[4:7] and got[7].text == got[0].text
    first = re.fullmatch(r"Write to (\S+@example\.com) or (\S+), call (\+1 \(\d{3}\) \d{3}-\d{4}) today\.", got[0].text)
    assert first and first[1].upper() == first[2] and "555-0689" not in first[3]
    second = re.fullmatch(r"Same phone (\+1 \d{3} \d{3} \d{4}), other phone (.+); host (\S+), version 1.2.3 of 2024\.", got[1].text)
    digits = [re.sub(r"\D", "", s) for s in (first[3], second[1], second[2])]
    assert digits[0] == digits[1] != digits[2]
    assert second[3] != "58.40.156.104" and all(0 <= int(o) < 256 for o in second[3].split("."))
    third = re.fullmatch(r"Card (.{19}), also (\d{16})\. Mr\. (\w+) \w+ met Mrs\. (\w+) \w+ and Herr (\w+)\.", got[2].text)
    assert third[1].replace(" ", "") == third[2]
    assert third[3] in surrogates.GIVEN_NAMES["latin", "male"] and third[4] in surrogates.GIVEN_NAMES["latin", "female"]
    assert re.fullmatch(r"господин [А-я]+ [А-я]+ and MR\. wrote\.", got[3].text)


def test_names_of_one_person_stay_together(spark):
    texts = [
        "Mr. Peter Stone came. Mr. Stone spoke, then Stone left. Peter Stone's dog, Stones and Mrs. Stone stayed.",
        "Stone knew Mr. Stone before Mr. Paul Stone did; write to Stone@example.org.", "Stone is a word here, ann@example.org.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    first = re.fullmatch(r"Mr\. (\w+) (\w+) came\. Mr\. (\w+) spoke, then (\w+) left\. (\w+) (\w+)'s dog, Stones and Mrs\. (\w+) stayed\.", got[0].text)
    assert first[1] == first[5] != "Peter" and first[2] == first[3] == first[4] == first[6] != "Stone"
    assert first[7] not in (first[2], "Stone") and got[0].replaced == 5
    second = re.fullmatch(r"(\w+) knew Mr\. (\w+) before Mr\. (\w+) (\w+) did; write to user\w+@example\.org\.", got[1].text)
    assert second[1] == second[2] == second[4] not in ("Stone", first[2]) and got[2].text.startswith("Stone is")


def test_many_entities_stay_different(spark):
    # 1,000 of the 10,000 possible numbers of this length draw the same many times over.
    entities = spark.range(1000).select(F.lit("phone").alias("kind"), F.concat(F.lit("1"), F.lpad("id", 4, "0")).alias("entity"))
    got = surrogates.assign(entities, "key", attempts=60).collect()
    real = {f"1{i:04d}" for i in range(1000)}
    assert len({r.surrogate for r in got}) == 1000 and not real & {r.surrogate for r in got}


def test_names_get_longer_until_all_differ(spark, monkeypatch):
    # Two syllables make only 16 names of the shortest length.
    monkeypatch.setitem(surrogates.SYLLABLES, "latin", ["ba", "be"])
    entities = spark.range(300).select(F.lit("name").alias("kind"), F.concat(F.lit("male x"), "id").alias("entity"))
    got = surrogates.assign(entities, "key").collect()
    assert len({r.surrogate for r in got}) == len(got) == 300


def test_people_never_share_a_family_name(spark):
    words = ["".join(chr(97 + k // 26**i % 26) for i in range(3)) for k in range(6000)]
    docs = spark.createDataFrame([(k, f"Mr. Peter X{w} and then Mr. X{w}.") for k, w in enumerate(words)], "doc_id bigint, text string")
    got = [re.fullmatch(r"Mr\. \w+ (\w+) and then Mr\. (\w+)\.", r.text) for r in surrogates.replace_personal_data(docs, "key").collect()]
    assert all(m[1] == m[2] for m in got) and len({m[1] for m in got}) == 6000


def test_numbers_of_other_forms(spark):
    found = {
        "437-555-0689": r"4\d\d-\d{3}-\d{4}", "020 7946 0958": r"0\d\d \d{4} \d{4}", "437.555.0689": r"4\d\d\.\d{3}\.\d{4}",
        "GB29 NWBK 6016 1331 9268 19": r"GB\d\d NWBK \d{4} \d{4} \d{4} \d\d", "DE89370400440532013000": r"DE\d{20}",
        "2001:db8:85a3::8a2e:370:7334": r"2001:db8(:[0-9a-f]{4}){6}", "123-45-6789": r"1\d\d-\d\d-\d{4}",
    }
    clean = ["at 12:34:56 on 2024-03-05", "ISO 12345 and std::vector::end", "1 000 000 or 100 200 3000 apples", "version 10.20.30"]
    docs = spark.createDataFrame(list(enumerate([*found, *clean])), "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    for k, (text, form) in enumerate(found.items()):
        assert re.fullmatch(form, got[k]) and got[k] != text, (text, got[k])
    assert [got[len(found) + k] for k in range(len(clean))] == clean


def test_empty_table(spark):
    assert surrogates.replace_personal_data(spark.createDataFrame([], "doc_id bigint, text string"), "key").count() == 0

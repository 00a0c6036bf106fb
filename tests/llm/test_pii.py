import random
import re

import pytest
from pyspark.sql import types as T

from tickwise.llm import pii

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("spans", T.StringType())])


def plainly(text):
    """The definition, word for word; quadratic on long runs."""
    rules = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    out = []
    for kind, rule in rules.items():
        for m in re.finditer(rule, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((m.start(), list(rules).index(kind), kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(out)]


def test_spans_follow_the_definition():
    pick = random.Random(1)
    for letters in ("a1@.- ", "0123456789 -.+()", "12.4 ", "a%+@b.c-9"):
        for _ in range(3000):
            text = "".join(pick.choice(letters) for _ in range(pick.randint(0, 60)))
            assert [s[:3] for s in pii.identifiers(text)] == plainly(text), text


def test_long_runs_take_no_quadratic_time():
    assert pii.identifiers("1" * 300_000 + "a" * 300_000 + "@" * 1000) == []


# The addresses and texts below are made up for these tests.
@pytest.mark.parametrize("sent_to_all", [100_000, 0])
def test_words_that_give_an_identifier_away_are_masked(spark, monkeypatch, sent_to_all):
    monkeypatch.setattr(pii, "BROADCAST_TERMS", sent_to_all)
    tied = [(i, f"w{i} x{i} mail Zebulon at zeb@example.com or y{i} z{i}", None) for i in range(6)]
    common = [(10 + i, f"q{i} mail someone at or other{i}@example.com or r{i}", "own") for i in range(20)]
    docs = spark.createDataFrame(tied + common + [(40, "Zebulon is not near any", None), (41, None, None), (41, "", None), (None, "x@y.zz", None)], SCHEMA)
    out = pii.mask_personal_data(docs)
    assert out.columns == docs.columns
    text = {(r.doc_id, r.spans): r.text for r in out.collect()}
    assert text[0, None] == "w0 x0 mail <TERM> at <EMAIL> or y0 z0"
    assert text[10, "own"] == "q0 mail someone at or <EMAIL> or r0"
    assert text[40, None] == "<TERM> is not near any" and text[None, None] == "<EMAIL>"


def test_whole_texts_and_the_whole_corpus_count(spark):
    far = " ".join(["filler"] * 30)
    tied = [(i, f"Zebulon wrote a{i} {far} b{i} zeb@example.com c{i}. Often zebulon", None) for i in range(5)]
    docs = spark.createDataFrame(tied + [(10 + i, f"Often wrote {far} d{i}", None) for i in range(9)], SCHEMA)
    text = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert text[0] == f"<TERM> wrote a0 {far} b0 <EMAIL> c0. Often <TERM>"  # "often" is common in texts without the address
    assert text[10] == f"Often wrote {far} d0"


def test_copies_count_as_one_context_and_rows_stay(spark):
    docs = spark.createDataFrame([(1, "call Ada at ada@example.com now", None)] * 9 + [(2, None, None), (2, "", None)], SCHEMA)
    rows = pii.personal_data_report(docs).collect()
    assert len(rows) == 11 and {r.spans for r in rows if r.doc_id == 1} == {"email:12:27"}
    assert pii.personal_data_report(docs.limit(0)).count() == 0


def test_columns_named_like_internal_ones_stay(spark):
    names = ["text", "digest", "term", "told", "row", "found", "entities"]
    docs = spark.createDataFrame([("a@b.cc", *names[1:]), (None, *names[1:])], names)
    assert sorted(map(tuple, pii.mask_personal_data(docs).collect()), key=str) == sorted([("<EMAIL>", *names[1:]), (None, *names[1:])], key=str)

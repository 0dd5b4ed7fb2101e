"""The stages of the corpus pipeline that choose among documents."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import STAGES, known_languages, new_passages, one_of_each_group
from shoplens.llm.batches import stored

SCHEMA = "doc_id long, text string, lang string"
# All texts are made up for the test.
PARTS = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "er", "ß"], "other": ["wyx", "ogv", "dzu", "fj"]}


def made_up(draw, lang, words):
    return " ".join("".join(draw.choices(PARTS[lang], k=draw.randrange(1, 4))) for _ in range(words))


def test_only_languages_that_were_learned_stay(spark):
    draw = random.Random(2)
    rows = [(i, made_up(draw, lang, draw.randrange(20, 90)), lang) for i, lang in enumerate(draw.choices(["aa", "bb"], k=700))]
    short = [(1000, "kato mire", None), (None, made_up(draw, "aa", 40), None), (None, made_up(draw, "bb", 40), None)]
    foreign = [(2000 + i, made_up(draw, "other", 60), None) for i in range(20)] + [(None, made_up(draw, "other", 60), None), (3000, "12 ?!", None)]
    docs = spark.createDataFrame(rows + short + foreign + rows[:1], SCHEMA)
    kept = [tuple(r) for r in known_languages(spark, docs, "").collect()]
    assert not set(kept) & set(foreign)
    assert set(short) <= set(kept)
    assert len(set(rows) - set(kept)) <= 2
    assert kept.count(rows[0]) == 2


def test_documents_without_an_id_stay(spark):
    draw = random.Random(3)
    rows = [(i, made_up(draw, lang, 40), lang) for i, lang in enumerate(["aa", "bb"] * 20)] + [(None, made_up(draw, "aa", 40), None)]
    kept = known_languages(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows, key=str)


def test_one_row_of_each_group_stays(spark):
    draw = random.Random(5)
    a, b, c, d = (made_up(draw, "aa", 50) for _ in range(4))
    rows = [(7, a, "x"), (7, a, "x"), (9, a, "x"), (None, a, "x"), (None, b, "x"), (None, b, "x"), (3, c, "x"), (3, d, "x"), (3, d, "x")]
    kept = [tuple(r) for r in one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "").collect()]
    assert sorted(kept, key=str) == sorted([(7, a, "x"), (None, b, "x"), (3, c, "x"), (3, d, "x")], key=str)


def test_documents_that_are_mostly_known_passages_go(spark):
    draw = random.Random(7)
    prose = lambda sentences: " ".join(made_up(draw, "bb", 7) + "." for _ in range(sentences))
    passage = prose(30)
    rows = [(1, f"{prose(6)} {passage} {prose(6)}", "x"), (2, f"{passage} {prose(3)}", "x"),
            (3, f"{prose(60)} {passage}", "x"), (4, None, None), (5, "", None)]
    kept = {r.doc_id: r.text for r in new_passages(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}
    assert set(kept) == {1, 3, 4, 5} and kept[1] == rows[0][1] and len(kept[3]) < len(rows[2][1]) - len(passage) / 2


@pytest.mark.parametrize("rows", [62, 0])
def test_all_stages_with_odd_columns_and_without_languages(spark, rows):
    draw = random.Random(8)
    given = [(i, made_up(draw, "aa", 30), None, i, "k", i, 0.5, "c") for i in range(60)]
    given = [*given, (None,) * 8, given[0]][:rows]
    docs = spark.createDataFrame(given, f"{SCHEMA}, _key long, key string, _id long, removed_chars double, cuts string").coalesce(1)
    table = docs
    for name, stage in STAGES[:-1]:
        table = stored(stage(spark, table, ""), "stage")
        assert table.schema == docs.schema, name
    kept = list(map(tuple, table.collect()))
    assert sorted(kept, key=repr) == sorted(set(given), key=repr)
    assert {r.doc_id for r in STAGES[-1][1](spark, table, "").collect()} == {r[0] for r in kept}

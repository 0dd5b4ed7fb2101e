"""Language identification: accuracy on texts that weren't learned from, and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm.languages import (LOST_SHARE, held_out, identify, identify_documents_job, learned_languages, least_scores,
                                    letter_vectors, profile, prototypes)

PARTS = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "er", "ß"], "cc": ["éa", "ux", "qu", "oi"]}


def made_up(draw, lang, words):
    return " ".join("".join(draw.choices(PARTS[lang], k=draw.randrange(1, 4))) for _ in range(words))


def test_a_profile_is_the_sum_of_bound_letters():
    _, letters = letter_vectors()
    a, b = letters[1].astype(int), letters[2].astype(int)
    space = letters[0].astype(int)
    want = (np.roll(space, 2) * np.roll(a, 1) * b) + (np.roll(a, 2) * np.roll(b, 1) * space)
    assert (profile("...Ab! ") == want).all()
    assert profile(None) is None and profile("12 ..") is None


def test_odd_rows_and_held_out_accuracy(spark):
    draw = random.Random(1)
    rows = [(i, made_up(draw, lang, draw.randrange(5, 60)), lang, "x")
            for i, lang in enumerate(draw.choices(list(PARTS), k=300))]
    rows += [(1000, None, "aa", None), (1001, "", None, None), (1002, "123 ?!", "bb", None),
             (1003, made_up(draw, "cc", 20000), None, None), (1004, made_up(draw, "aa", 9), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    found = {r.doc_id: r for r in identify(docs, learned_languages(docs)).collect()}
    assert len(found) == len(rows)
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows[:300])
    assert [found[i].lang_pred for i in range(1000, 1005)] == ["und", "und", "und", "cc", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_nothing_to_learn_from(spark):
    schema = "doc_id long, text string, lang string"
    empty = spark.createDataFrame([], schema)
    assert identify(empty, learned_languages(empty)).collect() == []
    alone = spark.createDataFrame([(1, "text", None)], schema)
    assert identify(alone, learned_languages(alone)).first().lang_pred == "und"


def test_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = identify_documents_job(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.count() == docs.count()
    assert found.where(F.col("held_out") != held_out(F.col("doc_id"))).isEmpty()
    right = found.where("held_out and lang is not null").select(F.avg(F.expr("int(lang = lang_pred)"))).first()[0]
    assert right > 0.95


def test_all_texts_count_for_prototypes_and_least_scores(spark):
    draw = random.Random(2)
    rows = [(i, made_up(draw, "aa", 1)[:4] or "kato", "aa") for i in range(15000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    total = sum(profile(text).astype(np.int64) for _, text, _ in rows)
    known = prototypes(docs)
    assert np.allclose(known["aa"], total / np.linalg.norm(total), atol=1e-12)
    own = [r.doc_id for r in docs.where(held_out(F.col("doc_id"))).collect()]
    scores = {}
    for text in (rows[i][1] for i in own):  # texts of 2 letters have 2 triples, those of 4 letters 4
        if len(text) == 4 and len({text[i:i + 3] for i in range(2)}) == 2:
            scores.setdefault(4, []).append(float(known["aa"] @ profile(text) / np.linalg.norm(profile(text))))
    ordered = sorted(scores[4])
    assert abs(least_scores(docs, known)[4] - ordered[int(LOST_SHARE * len(ordered))]) <= 1e-4

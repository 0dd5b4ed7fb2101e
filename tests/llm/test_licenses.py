"""License scans against regular expressions over whole texts."""

from __future__ import annotations

import random
import re

import pytest

from shoplens.llm.license_templates import TEMPLATES
from shoplens.llm.licenses import PHRASES, TemplateAutomaton, licenses_in, license_places
from shoplens.llm.terms import terms_of

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SMALL = "a b <<optional>>c <<optional>>d<<end>> e<<end>> <<words 1-3>> f<<optional>> g<<end>>"
AS_PATTERN = r"a b (?:c (?:d )?e )?(?:\S+ ){1,3}f (?:g )?"


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def expected(text):
    words = re.findall(WORD, lowered(text))
    found = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                   if words[i:i + phrase.count(" ") + 1] == phrase.split(" "))
    return (len(words), len(found), found[0][0] if found else None, found[-1][0] if found else None,
            ",".join(sorted({label for _, label in found})))


def test_an_automaton_accepts_what_its_template_says():
    draw = random.Random(4)
    automaton = TemplateAutomaton(SMALL)
    for _ in range(20000):
        words = draw.choices("abcdefgh", k=draw.randrange(2, 12))
        if draw.random() < 0.8:
            words[:2] = "ab"
        text = " ".join(words) + " "
        ends = [n for n in range(1, len(words) + 1) if re.fullmatch(AS_PATTERN, " ".join(words[:n]) + " ")]
        assert automaton.end_of([w.encode() for w in words], 0) == (max(ends) if ends else None), text


@pytest.mark.parametrize("template", ["<<optional>>a<<end>> b", "a <<optional>>b", ""])
def test_a_template_that_cannot_be_compiled_is_named(template):
    with pytest.raises(ValueError):
        TemplateAutomaton(template)


def test_phrases_and_counts_equal_a_plain_reading(spark):
    draw = random.Random(8)
    parts = [*" ".join(PHRASES).split(), "MIT", "License", "É", "ı", "2.0", "x_y", ";", "\n", "GNU"]
    texts = [None, "", "...", "mit license mit license", "word " * 300000 + "mit LICENSE"]
    texts += [draw.choice(" -\t").join(draw.choices(parts, k=draw.randrange(0, 40))) for _ in range(400)]
    rows = [(i, t, "y") for i, t in enumerate(texts)] + [(None, "cc by", None), (0, "cc by", None), (0, "cc by", None)]
    found = licenses_in(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()
    got = sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found), key=repr)
    assert got == sorted(((i, *expected(t)) for i, t, _ in rows), key=repr)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found)


def test_templates_need_their_mandatory_words(spark):
    filled = lambda label: re.sub(r"<<words.*?>>", "Some Body", re.sub(r"<<(optional|end)>>", " ", TEMPLATES[label]))
    texts = [f"Copyright 2031\n{filled('MIT').upper()} More.", filled("MIT").replace("merge, ", ""), filled("BSD"), filled("ISC"),
             "Released under the MIT License.", "Licensed under CC BY-NC 4.0.", "Licensed under the Apache License, Version 2.0.",
             "This work is licensed under the GNU General Public License, version 3.", "under the GNU Public License", "mit license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: sorted(m.label for m in r.matched) for r in license_places(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [
        ["MIT"], [], ["BSD"], ["ISC"], ["MIT-notice"], ["CC-BY-NC-4.0"], ["Apache-2.0"], ["GPL"], [], []]
    scores = {r.doc_id: r.score for r in licenses_in(docs).collect()}
    assert scores[4] == 4 / 5 and scores[9] == 1.0 and scores[8] == 0.0
    assert len(terms_of(texts[0].encode())) * scores[0] == len(terms_of(texts[0].encode())) - 3


def test_an_empty_table(spark):
    assert licenses_in(spark.createDataFrame([], "doc_id long, text string")).collect() == []

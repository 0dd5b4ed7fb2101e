"""Strict spans against their plain patterns, and loose formats that the trees should find."""

from __future__ import annotations

import hashlib
import random
import re

from shoplens.llm import private_data as module
from shoplens.llm.private_data import CARD, IP, KINDS, PHONE, passes_check_digit, private_data, proposals, strict_spans, without_overlaps

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and passes_check_digit(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((m.start(), number, m.end()))
    return sorted(found)


def test_strict_spans_equal_the_plain_patterns():
    draw = random.Random(9)
    parts = ["@", "a", "b.c", ".", "-", " ", "+1", "(555)", "12", "4111 1111 1111 1111", "255", "0001", "1.2.3.4", "é", "%", "\n"]
    texts = ["", "@", "a@b", "a@b.c@d.e.f", "a@@b.c", "1.2.3.4.5.6.7.8", "256.1.1.1", "x@y.z" * 5]
    texts += ["".join(draw.choices(parts, k=draw.randrange(1, 30))) for _ in range(3000)]
    for text in texts:
        assert strict_spans(text) == plain_spans(text), text


def test_documents_with_loose_formats_and_odd_rows(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    number = lambda n: "".join(draw.choices("0123456789", k=n))
    rows = []
    # All addresses and numbers are made up for the test.
    for i in range(400):
        own = draw.choice((f"{word()}@{word()}.com", f"+1 ({number(3)}) 555-{number(4)}", "4111111111111111"))
        rows.append((i, f"{prose(12)} {own} {prose(12)}", 1))
    loose = f"{prose(5)} (212) 555-0142 {prose(5)}"
    rows += [(900, None, None), (901, "", 1), (902, loose, 1), (902, loose, 1), (903, f"{prose(9)} 2031-04-12 {prose(3)}", 1),
             (904, prose(60000), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind int")
    found = private_data(docs).collect()
    assert len(found) == len(rows)
    texts = {i: t or "" for i, t, _ in rows}
    for r in found:
        base = plain_spans(texts[r.doc_id])
        joined = ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in base)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == n for _, k, _ in base) for n in range(4)]
        assert set(filter(None, joined.split(","))) <= set(r.spans.split(","))
    at = loose.index("(212)")
    assert [r.spans for r in found if r.doc_id == 902] == [f"phone:{at}:{at + 14}"] * 2
    assert {r.spans for r in found if r.doc_id in (900, 901, 903, 904)} == {""}


def test_numbers_side_by_side_are_proposed_each_for_itself():
    # All addresses and numbers are made up for the test.
    for kind, parts in ((PHONE, ["212-555-0142", "212-555-0143"]), (PHONE, ["2031-04-12", "(212) 555-0142"]),
                        (CARD, ["4111 1111 1111 1111", "2031"]), (IP, ["10[.]0[.]0[.]7", "5"]), (IP, ["300.10.0.0.1"])):
        text = " ".join(parts)
        found = {(k, text[s:e]) for s, k, e in proposals(text, strict_spans(text))}
        wanted = {"2031-04-12": "(212) 555-0142", "300.10.0.0.1": "10.0.0.1"}.get(parts[0], parts[0])
        assert (kind, wanted) in found, text
    assert (PHONE, "212-555-0143") in {(k, "212-555-0142 212-555-0143"[s:e]) for s, k, e in proposals("212-555-0142 212-555-0143", [])}


def test_the_likeliest_spans_stay():
    span = lambda start, end, p: {"start": start, "kind": PHONE, "end": end, "p": p}
    spans = [span(0, 12, 0.9), span(4, 16, 0.8), span(13, 25, 0.9), span(17, 25, 0.9), span(30, 40, 0.6)]
    assert without_overlaps(spans) == [spans[0], spans[2], spans[4]]


def test_phone_numbers_side_by_side_are_found(spark):
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randrange(2, 9)))
    number = lambda n: "".join(draw.choices("0123456789", k=n))
    # All addresses and numbers are made up for the test.
    owns = lambda: (f"+1 ({number(3)}) 555-{number(4)}", "4111111111111111", f"10.{draw.randrange(256)}.0.{draw.randrange(256)}")
    prose = lambda: " ".join(word() for _ in range(12))
    rows = [(i, f"{prose()} {draw.choice(owns())} {prose()}") for i in range(1500)]
    rows += [(9000, "call 212-555-0142 212-555-0143 now"), (9001, "on 2031-04-12 (212) 555-0142 again")]
    found = {r.doc_id: r.spans for r in private_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 9000").collect()}
    assert found == {9000: "phone:5:17,phone:18:30", 9001: "phone:14:28"}


def test_an_empty_table(spark):
    assert private_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_very_long_texts_full_of_numbers_take_time_in_proportion():
    text = "a.b@example.com 10.0.0.7 +1 212 555 0142 call 212-555-0143 mail me at site dot example " * 20000
    known = strict_spans(text)
    assert len(known) == 3 * 20000 and len(proposals(text, known)) >= 20000


def test_the_trees_learn_from_all_texts(spark, monkeypatch):
    # All addresses are made up for the test.
    docs = spark.createDataFrame([(i, f"write to a{i}@example.com now") for i in range(3000)] + [(9000, "none"), (9001, None)], "doc_id long, text string")
    seen, rows_of = [], module.training_rows
    monkeypatch.setattr(module, "training_rows", lambda given: seen.append(given.where("text like '%@%'").count()) or rows_of(given))
    assert private_data(docs).count() == 3002
    assert seen == [3000]

"""Repeated passages: removed everywhere but at their first place, and nothing else touched."""

from __future__ import annotations

import random

from shoplens.llm.line_dedup import without_repeated_passages


def test_repeated_passages_go_and_clean_texts_stay(spark):
    draw = random.Random(12)
    line = lambda words: " ".join("".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(words))
    block = lambda lines: "\n".join(line(8) for _ in range(lines))
    passage, long_line = block(30), line(60)
    clean = {i: block(draw.randrange(1, 12)) for i in range(40)}
    inserted = {i: f"{block(5)}\n{passage}\n{block(5)}" for i in range(100, 110)}
    with_line = {i: f"{line(9)}\n{long_line}\n{line(9)}" for i in range(200, 205)}
    odd = {300: None, 301: "", 302: "\n\n", 303: "one line", 304: "one line", 305: block(20000)}
    texts = clean | inserted | with_line | odd
    rows = [(i, t, None if t is None else len(t), 7) for i, t in texts.items()]
    rows.append(rows[0])
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, start int")
    found = without_repeated_passages(docs)
    assert found.columns == [*docs.columns, "removed_chars"]
    found = found.collect()
    assert len(found) == len(rows)
    after = {r.doc_id: r for r in found}
    for i in [*clean, *odd, 100, 200]:
        assert after[i].text == texts[i] and after[i].removed_chars == 0
    for i in range(201, 205):
        first, _, last = texts[i].split("\n")
        assert after[i].text == f"{first}\n{last}" and after[i].removed_chars == len(long_line) + 1
    for i in range(101, 110):
        own = texts[i].split("\n")
        kept = after[i].text.split("\n")
        assert set(own[:5] + own[-5:]) <= set(kept)
        assert after[i].removed_chars == len(texts[i]) - len(after[i].text) and len(own) - len(kept) >= 20
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in found)


def test_passages_inside_paragraphs(spark):
    draw = random.Random(5)

    def prose(words: int) -> str:
        return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randrange(2, 12))) + draw.choice(("", "", "", "", ",", "."))
                        for _ in range(words))

    passages = [prose(55) for _ in range(20)]
    shared = {10 * n + i: f"{prose(70)} {p} {prose(70)}" for n, p in enumerate(passages) for i in range(4)}
    short = prose(12)  # too short to count
    clean = {1000 + i: f"{prose(40)}\n{short}\n{prose(40)}" for i in range(10)}
    refrain = prose(60)
    clean[2000] = f"{refrain}\n{prose(30)}\n{refrain}"
    docs = spark.createDataFrame(list((shared | clean).items()), "doc_id long, text string")
    after = {r.doc_id: r.text for r in without_repeated_passages(docs).collect()}
    assert all(after[i] == text for i, text in clean.items())
    for i, text in shared.items():
        if i % 10 == 0:
            assert after[i] == text
        else:
            own = passages[i // 10]
            before, behind = text.split(own)
            assert own not in after[i] and after[i].startswith(before) and after[i].endswith(behind)


def test_a_text_made_of_known_passages_becomes_empty(spark):
    line = "word " * 60
    docs = spark.createDataFrame([(2, line), (1, line)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_repeated_passages(docs).collect()} == {1: line, 2: ""}


def test_an_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []

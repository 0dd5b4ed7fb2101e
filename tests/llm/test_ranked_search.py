"""Ranked search against a plain scoring of every item with every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from shoplens.llm.ranked_search import query_blocks, search
from shoplens.llm.term_sums import shared_sums

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in re.findall(TERM, text or "")]


def plain_search(docs, items, top=10):
    counted = [(i, Counter(plain_terms(t))) for i, t in docs]
    documents = sum(1 for _, c in counted if c)
    length = sum(c.total() for _, c in counted)
    spread = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, c in counted:
            score = 0
            for t in plain_terms(text):
                if c[t]:
                    w = math.floor(1000 * math.log((2 * documents + 2) / (2 * spread[t] + 1)))
                    m = 100 - 75 + (75 * c.total() * documents) // length
                    score += w * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item, rank, doc_id, -s) for rank, (s, _, doc_id) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:top], 1)]
    return sorted(out, key=repr)


def test_shared_sums_add_up_to_every_query():
    draw = random.Random(3)
    for _ in range(200):
        queries = [set(draw.sample(range(30), draw.randrange(0, 15))) for _ in range(draw.randrange(1, 12))]
        terms, sums, rows = shared_sums(queries)
        held = [[t] for t in terms]
        for a, b in sums:
            held.append(held[a] + held[b])
        assert [sorted(t for node in row for t in held[node]) for row in rows] == [sorted(q) for q in queries]


def test_what_two_queries_share_is_added_once():
    terms, sums, rows = shared_sums([{"a", "b", "c", "x"}, {"a", "b", "c", "y"}])
    assert len(sums) == 2 and all(len(row) == 2 for row in rows)


def test_results_equal_a_plain_scoring(spark):
    draw = random.Random(9)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "Straße", "ΑΒ", "w1-w2", "W3_W4", "."]
    text = lambda most: draw.choice((" ", "\n", ", ")).join(draw.choices(words, weights=[60 // (i + 1) + 1 for i in range(len(words))],
                                                                      k=draw.randrange(0, most)))
    docs = [(i, text(60)) for i in range(500)]
    # Groups of copies make ties; the rest are odd rows.
    docs += [(1000 + i, docs[3][1]) for i in range(40)] + [(7, docs[7][1])] * 2 + [(None, docs[3][1]), (None, None), (600, None), (601, ""), (602, "w1 " * 200000)]
    items = [(i, text(30)) for i in range(60)] + [(100, None), (101, "nowhere"), (102, docs[3][1]), (103, "W5 w5 w5 w59")]
    found = search(spark.createDataFrame([(i, t, "z") for i, t in docs], "doc_id long, text string, item_id string").repartition(5),
                   spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=repr) == plain_search(docs, items)


def test_queries_are_taken_in_blocks(spark):
    items = spark.createDataFrame([(i, f"a{i} b a{i}") for i in range(50)] + [(3, "a3 b a3"), (None, "c"), (None, "d")], "item_id long, text string")
    blocks = list(query_blocks(items, most=60))
    assert len(blocks) > 3
    merged = {k: v for block in blocks for k, v in block.items()}
    assert merged == {i: Counter({f"a{i}".encode(): 2, b"b": 1}) for i in range(50)} | {None: Counter([b"c", b"d"])}
    docs = spark.createDataFrame([(1, "b"), (2, "a4 c")], "doc_id long, text string")
    assert search(docs, items).where("item_id = 4 or item_id is null").count() == 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(none, items).collect() == []
    assert search(none.union(items), items.where("item_id > 1")).collect() == []

"""SimHash components against a comparison of every pair."""

from __future__ import annotations

import random

import numpy as np

from shoplens.llm.components import connected
from shoplens.llm.simhash import fingerprint, links_within, near_duplicates


def components_of(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_a_fingerprint_takes_the_majority_of_shingle_hashes(spark):
    text = "One two\tTHREE four\n five é"
    words = ["one", "two", "three", "four", "five", "é"]
    shingles = [(" ".join(words[i:i + 3]),) for i in range(4)]
    hashes = [r[0] & (2**64 - 1) for r in spark.createDataFrame(shingles, "s string").selectExpr("xxhash64(s)").collect()]
    want = sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) > 2)
    # The stored number has the bits in the order of the hash itself.
    assert fingerprint(text) & (2**64 - 1) == want
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_links_connect_what_all_pairs_within_the_radius_connect(spark):
    draw = random.Random(3)
    prints = {0, -1}
    for _ in range(60):
        value = draw.getrandbits(64)
        for _ in range(draw.choice((1, 2, 12))):
            prints.add(value - 2**64 if value >= 2**63 else value)
            for _ in range(draw.randrange(1, 5)):
                value ^= 1 << draw.randrange(64)
    prints = sorted(prints)
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    roots = {r.node: r.root for r in connected(links_within(frame, 3, tile=4)).collect()}
    want = components_of(prints, lambda a, b: int(np.bitwise_count(np.uint64((a ^ b) & (2**64 - 1)))) <= 3)
    groups = lambda of: {frozenset(n for n in prints if of(n) == r) for r in map(of, prints)}
    assert groups(lambda n: roots.get(n, n)) == groups(want.get)


def test_components_of_documents_with_odd_rows(spark):
    draw = random.Random(5)
    words = [f"word{i}" for i in range(500)]
    texts = [None, "", " \n ", "one", "one", "ONE", "two words"]
    for _ in range(12):
        text = draw.choices(words, k=draw.randrange(3, 300))
        for _ in range(draw.randrange(1, 4)):
            texts.append(" ".join(text))
            text = text[:-1] + ["changed"]
    texts.append("long " * 50_000)
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = {i * 3: fingerprint(t) & (2**64 - 1) for i, t in enumerate(texts)}
    want = components_of(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r.fingerprint for i, r in rows.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in rows.items()} == want


def test_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []

"""Fingerprints against a single pass over sorted documents, and how well they tell edits apart."""

from __future__ import annotations

import hashlib
import random

from shoplens.llm import digests as module
from shoplens.llm.digests import as_hex, digests, digests_job, edited, likeness, quartiles


def check(docs, found):
    """``docs``: pairs of different ids and texts."""
    order = sorted(docs, reverse=True)
    assert sorted(r.doc_id for r in found) == sorted(i for i, _ in docs)
    rows = {r.doc_id: r for r in found}
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, following, r = text or "", following or "", rows[i]
        changed = edited(text, following)
        codes = quartiles(text)
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert r.fingerprint == as_hex(codes) and r.edited_fingerprint == as_hex(quartiles(changed))
        assert r.near_edited == likeness(codes, quartiles(changed)) and r.near_next == likeness(codes, quartiles(following))


def test_edits_of_odd_documents_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 5)
    draw = random.Random(8)
    texts = [None, "", "é", "ab", "abc", "same text", "same text", "x" * 300_000, "漢字" * 40]
    texts += ["".join(draw.choices("abcdé \n", k=draw.randrange(500))) for _ in range(90)]
    docs = list(zip(draw.sample(range(2**62, 2**62 + 900), len(texts)), texts))
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, block string").repartition(7)
    check(docs, digests(frame).collect())


def test_one_document_and_none(spark):
    schema = "doc_id long, text string"
    check([(5, "a single text")], digests(spark.createDataFrame([(5, "a single text")], schema)).collect())
    assert digests(spark.createDataFrame([], schema)).collect() == []


def test_repeated_and_missing_ids_keep_their_rows(spark):
    rows = [(1, "one"), (1, "one"), (2, "two"), (None, "no id"), (None, None)]
    found = digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in found) == [(0, 0), (0, 5), (1, 3), (1, 3), (2, 3)]


def test_edits_are_nearer_than_other_documents(spark, sf001):
    found = digests_job(spark, sf001).where("n_chars > 200").collect()
    nearer = sum(r.near_edited > r.near_next for r in found)
    assert nearer > 0.9 * len(found)
    assert all(0 <= x <= 1 for r in found for x in (r.near_edited, r.near_next))

"""Shards: sizes, slots and copies."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from shoplens.llm.sharding import shard


def test_shards_are_near_equal_gapless_and_keep_copies_together(spark):
    draw = random.Random(2)
    texts = [None, "", "é", "x" * 20000] + ["pair"] * 2 + ["hot text " * 30] * 1500
    texts += ["".join(draw.choices("abc ", k=draw.randrange(900))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, size int").repartition(5)
    rows = shard(docs, 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes, slots, places = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        places[data].add(r.shard)
    assert set(sizes) == set(range(8))
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for text, p in places.items() if not text.startswith(b"hot"))


def test_copies_stay_together_if_a_shard_holds_them(spark):
    draw = random.Random(3)
    # A third of a shard in long copies, and a third of all rows with one short text.
    texts = ["copy " * 70] * 100 + ["."] * 1000 + ["".join(draw.choices("abcdef ", k=400)) for _ in range(1900)]
    rows = shard(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4), 8).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len({r.shard for r in rows if texts[r.doc_id] == t}) == 1 for t in texts[:200:100])
    assert len({r.shard for r in rows if texts[r.doc_id] == "."}) == 1


def test_repeated_rows_few_rows_and_none(spark):
    schema = "doc_id long, text string"
    rows = shard(spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], schema), 4).collect()
    assert len(rows) == 3 and len({(r.shard, r.slot) for r in rows}) == 3
    assert shard(spark.createDataFrame([], schema), 4).collect() == []

"""Token pieces against the tokenizers library, and packings against their rules and bounds."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm.packing import RANKS_FILE, best_fit, evolve, fitness, pack, pack_documents, token_ids


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def check_sequences(rows, capacity):
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(held)


@pytest.mark.parametrize("blank", [" ", "\n", " \n", "\u3000"])
def test_very_long_blank_runs(folder, blank):
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [blank * 60_001, f"{blank * 60_000}7 x{blank * 60_001}", f"é{blank * 60_000}\t.", f"{blank * 60_001}<|endoftext|> a"]
    for text in texts + [f"a{blank * 2_000_000}b"] * (blank == " "):
        same = token_ids(text, os.path.join(folder, RANKS_FILE)).tolist() == library.encode(text, add_special_tokens=False).ids
        assert same, (len(text), text[-20:])


def test_pieces_hold_the_ids_of_the_library(spark, folder):
    draw = random.Random(2)
    # Made up for the test.
    texts = [None, "", " ", "same", "same", "a  b \n\n c\t", "I'll <|endoftext|> don't", "é漢字😀 ½²٣", "x " * 3000, "q" * 5000]
    texts += ["".join(draw.choices("abc  \n'.,12éß", k=draw.randrange(300))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack_documents(docs, os.path.join(folder, RANKS_FILE), capacity=64).collect()
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 64)))
        assert [r.length for r in own[1:]] == [64] * (len(own) - 1)
        assert own[0].start == 0 and own[-1].start + own[-1].length == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    check_sequences(rows, 64)


def test_evolved_packings_come_close_to_the_bound_and_beat_best_fit():
    draw = np.random.default_rng(4)
    sizes = draw.integers(1, 2048, size=3000)
    everything = np.arange(len(sizes))
    simple = best_fit(sizes, np.zeros(len(sizes), dtype=np.int64), everything, 2048)
    found = evolve(sizes, [], 2048, seed=1)
    assert np.bincount(found, sizes).max() <= 2048
    assert fitness(sizes, found) <= fitness(sizes, simple)
    assert fitness(sizes, found)[0] <= 1.02 * sizes.sum() / 2048 + 1


def test_packing_of_repeated_rows_and_of_an_empty_table(spark):
    schema = "doc_id long, piece int, length long"
    rows = [(1, 0, 5), (1, 0, 5), (2, 0, 10), (3, 0, 10), (4, 0, 1), (5, 0, 9)]
    packed = pack(spark.createDataFrame(rows, schema), capacity=10).collect()
    assert len(packed) == len(rows)
    assert check_sequences(packed, 10) == 4
    assert pack(spark.createDataFrame([], schema), capacity=10).collect() == []

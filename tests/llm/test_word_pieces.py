"""The pair index encoder against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from shoplens.llm.word_pieces import VOCABULARY_FILE, encode_and_decode, encoder

# Made up for the test.
ODD_TEXTS = [
    "", " ", "\n\t ", "aaaa aaaaaaa aaa", "Hello, wor'sld's  I'LL don't", "ΟΔΟΣ Σας İstanbul ǅ ß",
    "x<|endoftext|>y <|startoftext|>", "<|endoftext|><|endoftext|>", "< | endoftext|> <|end", "é ́a é",
    "12 345 ½ ²٣", "a b c\x1cd\x85e", "😀😀 👩‍👩‍👧 漢字かな", "...!!??--__", "word\n" * 50, "z" * 3000,
]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, VOCABULARY_FILE)


def expected(library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    return " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)


def test_equals_the_library_on_odd_and_random_texts(path):
    library = Tokenizer.from_file(path)
    draw = random.Random(7)
    letters = "aaaabcdeeeefghinnorsttthuéüñß'’.,-_ \n0123ABSTΣ<|>"
    texts = ODD_TEXTS + ["".join(draw.choices(letters, k=draw.randrange(1, 400))) for _ in range(400)]
    assert encoder(path).encode(texts) == [expected(library, t) for t in texts]


def test_equals_the_library_on_every_character(path):
    library = Tokenizer.from_file(path)
    texts = ["a" + "b1 Cd".join(map(chr, range(start, start + 64))) for start in range(0, 0x110000, 64) if not 0xD800 <= start < 0xE000]
    encoded = library.encode_batch(texts, add_special_tokens=False)
    assert [ids for ids, _ in encoder(path).encode(texts)] == [" ".join(map(str, e.ids)) for e in encoded]


def test_digests_of_rows_with_nulls_and_repeats(spark, path):
    library = Tokenizer.from_file(path)
    texts = [None, "", "The same text", "The same text", "other " * 2000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    rows = {r.doc_id: r for r in encode_and_decode(docs, path).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids, decoded = expected(library, text or "")
        assert rows[i].n_tokens == len(ids.split())
        assert rows[i].ids_sha256 == hashlib.sha256(ids.encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_an_empty_table(spark, path):
    assert encode_and_decode(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []

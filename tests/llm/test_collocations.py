"""Collocations against counts of every phrase, and the hashes they are found by."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from shoplens.llm.collocations import KINDS, PhraseFilter, collocations, in_large_parts, reports, shards, summed
from shoplens.llm.word_hashes import phrase_hashes, words_in


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def plain_collocations(docs, support, longest, most):
    words, phrases = Counter(), defaultdict(Counter)
    for _, text, lang in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for i in range(len(found)):
                for j in range(i + 1, min(len(found), i + longest) + 1):
                    phrases[lang][tuple(found[i:j])] += 1
    out = []
    for lang, counts in phrases.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= support}
        rows = []
        for p, a in frequent.items():
            inside = lambda q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
            if any(b >= a and inside(q) for q, b in frequent.items()):
                continue
            score, k = min((1000 * a * words[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


def test_words_have_the_same_hash_wherever_they_stand():
    text = b"one two\tone. two  one;one" + b"x" * 5000 + b" two"
    hashes, starts, ends, pieces = words_in(text, KINDS)
    words = [text[s:e] for s, e in zip(starts, ends)]
    assert words == re.findall(rb"[^ \t.;]+", text)
    assert len(set(hashes.tolist())) == len(set(words)) == len(set(zip(words, hashes.tolist())))
    assert pieces.tolist() == [0, 0, 0, 1, 1, 2, 2]
    pairs, whole = phrase_hashes(hashes, pieces, 2)
    assert pairs[0] != pairs[1] and whole.tolist() == [True, True, False, True, False, True]
    assert all(len(a) == 0 for a in words_in(b"", KINDS))


def test_the_filter_holds_what_was_put_in(spark):
    own = np.random.default_rng(1).integers(0, 2**64, 3000, dtype=np.uint64)
    kept = PhraseFilter.of(spark.createDataFrame([(h,) for h in own[:1000].view(np.int64).tolist()], "phrase long"))
    held = kept.holds(own)
    assert held[:1000].all() and held[1000:].sum() < 5


def test_a_shard_counts_phrases_over_all_its_blocks():
    draw = random.Random(5)
    texts = [" ".join(draw.choices("abcdefgh", k=30)) for _ in range(200)]
    langs = draw.choices(["en", "de"], k=200)
    rows = pa.RecordBatch.from_pydict({"lang": langs, "text": [t.encode() for t in texts]})
    expected = {k: Counter(" ".join(p) for t, lang in zip(texts, langs) if lang == k for w in [t.split()] for n in (1, 2) for p in zip(*(w[i:] for i in range(n))))
                for k in ("en", "de")}
    for most in (1 << 20, 3000):
        found, sizes, parts = defaultdict(Counter), Counter(), 0
        for lang, size, counted in shards((rows.slice(i, 5) for i in range(0, 200, 5)), range(1, 3), most=most, block_bytes=500):
            own = [(h, n) for hashes, counts in summed(counted) for h, n in zip(hashes.tolist(), counts.tolist())]
            assert len(own) == len(dict(own))
            found[lang].update(dict(own))
            sizes[lang] += size
            parts += 1
        assert parts == 2 if most > 3000 else parts > 2
        assert {k: sorted(c.values()) for k, c in found.items()} == {k: sorted(c.values()) for k, c in expected.items()}
        assert sizes == {k: sum(len(t) for t, lang in zip(texts, langs) if lang == k) for k in expected}


def test_reports_do_not_multiply_with_the_files_read(spark):
    rows = [("en", b"one two three four")] * 640
    texts = spark.createDataFrame(rows, "lang string, text binary").repartition(64)
    size = sum(len(t) for _, t in rows)
    found = reports(in_large_parts(texts, size), {"en": size}, range(1, 3), 100).where("phrase is not null").groupBy("phrase").count().collect()
    assert len(found) == 7 and max(r["count"] for r in found) <= 2 * spark.sparkContext.defaultParallelism


def test_results_equal_counts_of_every_phrase(spark):
    draw = random.Random(12)
    words = [f"w{i}" for i in range(25)] + ["É", "é", "New", "York", "a\x1fb", "\xa0x", "1", "-"]
    fixed = ["new york city", "New York", "w1 w2 w3 w4 w5 w6", "de  facto\tde facto", "x x x x x x"]

    def text():
        parts = []
        for _ in range(draw.randrange(0, 40)):
            parts += [draw.choice(fixed)] if draw.random() < 0.3 else draw.choices(words, weights=[40 // (i + 1) + 1 for i in range(len(words))])
            parts.append(draw.choice([" ", " ", " ", "\t", ". ", ",", "\n", "\x0b", " ! "]))
        return "".join(parts)

    rows = [(i, text(), draw.choice(["en", "en", "en", "de", None])) for i in range(300)]
    rows += [(1, rows[0][1], "en")] * 30 + [(None, None, "en"), (900, "", None), (901, "the end " * 60000, "long")]
    docs = spark.createDataFrame([(*r, "q") for r in rows], "doc_id long, text string, lang string, phrase string")
    for parts, support, most in ((1, 20, 10000), (40, 20, 10000), (7, 9, 15)):
        found = sorted(map(tuple, collocations(docs.repartition(parts), support=support, most=most).collect()))
        assert found == plain_collocations(rows, support, 5, most)


def test_an_empty_table(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []

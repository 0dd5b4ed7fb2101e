"""Byte-pair encoding and decoding with a vocabulary of word pieces.

Texts are encoded through a *pair occurrence index*. All different words of a
slice of a partition lie in one array of symbols; the index maps each pair of
neighbouring symbols that has a merge rank to all positions where it stands.
Ranks that occur are applied in ascending order, each to all of its positions
at once, and the pairs that a merge makes join the lists of their own ranks.
A word that occurs a thousand times in a slice is thus encoded once.

The result equals that of the ``tokenizers`` library for a vocabulary file with
NFC normalization, single spaces, lower case, word ends marked ``</w>`` and
byte-level symbols. Strings of special tokens in a text become those tokens.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, Tokenizer, pre_tokenizers

from shoplens.llm.batches import map_texts, read_table

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from code point 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


class PairIndexEncoder:
    """Encodes sets of words with the merges of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.width = max([*vocabulary.values(), *self.special.values()]) + 1
        self.tokens = [""] * self.width
        for token, number in [*vocabulary.items(), *self.special.items()]:
            self.tokens[number] = token
        self.numbers = [str(n) for n in range(self.width)]
        symbols = byte_symbols()
        self.inner = np.array([vocabulary[s] for s in symbols], dtype=np.int64)
        self.last = np.array([vocabulary[s + WORD_END] for s in symbols], dtype=np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left = [vocabulary[a] for a, _ in merges]
        self.right = [vocabulary[b] for _, b in merges]
        self.merged = [vocabulary[a + b] for a, b in merges]
        keys = np.array(self.left, dtype=np.int64) * self.width + self.right
        self.rank_order = np.argsort(keys)
        self.sorted_keys = keys[self.rank_order]
        self.splits = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
        recent, self.lower, no_letters = recent_letters(path)
        self.recent = re.compile(f"[{recent}]") if recent else None
        letters = rf"[\p{{L}}--[{no_letters}]]" if no_letters else r"\p{L}"
        self.words_with_recent = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|{letters}+|\p{{N}}|(?:(?!{letters})[^\s\p{{N}}])+", regex.V1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, -1 where the pair never merges."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.sorted_keys, keys), len(self.sorted_keys) - 1)
        return np.where(self.sorted_keys[at] == keys, self.rank_order[at], -1)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The token ids of each word."""
        if not words:
            return []
        data = [w.encode() for w in words]
        ends = np.cumsum([len(d) for d in data])
        codes = np.frombuffer(b"".join(data), dtype=np.uint8)
        symbol = self.inner[codes]
        symbol[ends - 1] = self.last[codes[ends - 1]]
        after = np.arange(1, len(symbol) + 1)
        before = np.arange(-1, len(symbol) - 1)
        after[ends - 1] = -1
        before[np.concatenate(([0], ends[:-1]))] = -1

        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def note(positions: np.ndarray) -> None:
            ranks = self.ranks(symbol[positions], symbol[after[positions]])
            order = np.argsort(ranks, kind="stable")[np.count_nonzero(ranks < 0):]
            ranks, positions = ranks[order], positions[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1))
            for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(waiting, rank)
                index[rank].append(positions[start:end])

        note(np.flatnonzero(after >= 0))
        while waiting:
            rank = heapq.heappop(waiting)
            left, right = self.left[rank], self.right[rank]
            at = np.concatenate(index.pop(rank))
            follower = after[at]
            at = at[(symbol[at] == left) & (follower >= 0) & (symbol[follower] == right)]
            if left == right:
                at = without_overlaps(at, after)
            if not len(at):
                continue
            gone = after[at]
            behind = after[gone]
            symbol[at], symbol[gone], after[at] = self.merged[rank], -1, behind
            before[behind[behind >= 0]] = at[behind >= 0]
            ahead = before[at]
            note(np.concatenate((ahead[ahead >= 0], at[behind >= 0])))

        kept = np.flatnonzero(symbol >= 0)
        flat = symbol[kept].tolist()
        bounds = [0, *np.searchsorted(kept, ends).tolist()]
        return [flat[a:b] for a, b in zip(bounds, bounds[1:])]

    def words_of(self, text: str) -> list[str]:
        """The normalized words and the special tokens of a text, in order."""
        parts = self.splits.split(text) if self.splits and "<" in text else [text]
        if len(parts) == 1:
            return self.plain_words(text)
        return [w for p in parts for w in ([p] if p in self.special else self.plain_words(p))]

    def plain_words(self, text: str) -> list[str]:
        """The normalized words of a text without special tokens."""
        # Letters that Python doesn't know yet are all beyond Latin and Greek ones; looking for them takes longer.
        if text.isascii() or max(text) < "\u0530" or not self.recent or not self.recent.search(text):
            return self.words.findall(normalized(text))
        return self.words_with_recent.findall(normalized(text).translate(self.lower))

    def encode(self, texts: list[str]) -> list[tuple[str, str]]:
        """For each text its ids in decimal and its tokens, each joined by single spaces."""
        words = [self.words_of(t) for t in texts]
        different = [w for w in dict.fromkeys(chain.from_iterable(words)) if w not in self.special]
        ids = self.encode_words(different)
        numbers = {w: " ".join([self.numbers[i] for i in found]) for w, found in zip(different, ids)}
        tokens = {w: " ".join([self.tokens[i] for i in found]) for w, found in zip(different, ids)}
        numbers |= {s: str(n) for s, n in self.special.items()}
        tokens |= {s: s for s in self.special}
        return [(" ".join(map(numbers.__getitem__, ws)), " ".join(map(tokens.__getitem__, ws))) for ws in words]


def recent_letters(path: str) -> tuple[str, dict[int, str], str]:
    """Letters that Python's own tables don't have yet, and what the tokenizers library makes of them.

    Each new release of Unicode adds letters. Returned are all of them, the lower
    case of those that have one, and those that the library doesn't take for letters.
    """
    letters = regex.findall(r"\p{L}", "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000)))))
    unknown = [c for c in letters if unicodedata.category(c) == "Cn"]
    lower = Tokenizer.from_file(path).normalizer.normalize_str
    others = pre_tokenizers.Split(Regex(r"\p{L}"), "removed").pre_tokenize_str("".join(unknown))
    return "".join(unknown), {ord(c): lower(c) for c in unknown if lower(c) != c}, "".join(part for part, _ in others)


def normalized(text: str) -> str:
    """NFC in lower case, letter by letter: a capital sigma doesn't depend on its place."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def without_overlaps(positions: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs of equal symbols, those that merge when a run is read from its start."""
    kept, taken = [], -1
    for p in sorted(set(positions.tolist())):
        if p != taken:
            kept.append(p)
            taken = after[p]
    return np.array(kept, dtype=np.int64)


@lru_cache(maxsize=2)
def encoder(path: str) -> PairIndexEncoder:
    return PairIndexEncoder(path)


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """Per document the number of tokens, the digest of its ids and of the decoded text.

    ``path`` names the vocabulary file, readable on every executor. A null text
    counts as empty: no tokens. Decoding joins tokens by single spaces, as the
    vocabulary has no decoder of its own.
    """
    def columns(batch: pa.RecordBatch) -> dict:
        encoded = encoder(path).encode([t or "" for t in batch.column("text").to_pylist()])
        return {
            "doc_id": batch.column("doc_id"),
            "n_tokens": [ids.count(" ") + 1 if ids else 0 for ids, _ in encoded],
            "ids_sha256": [hashlib.sha256(ids.encode()).hexdigest() for ids, _ in encoded],
            "decoded_sha256": [hashlib.sha256(text.encode()).hexdigest() for _, text in encoded],
        }

    return map_texts(docs.select("doc_id", "text"), columns,
                     "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def encode_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; see :func:`encode_and_decode`."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return encode_and_decode(read_table(spark, folder, "documents"), path)

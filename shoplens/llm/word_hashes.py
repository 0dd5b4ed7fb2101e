"""Words of many texts as arrays of hashes, without a Python object for each word."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
WORD, SPACE, PIECE_END = range(3)


def byte_kinds(space: bytes, piece_end: bytes) -> np.ndarray:
    """For each byte whether it belongs to a word, parts words, or ends a piece of text."""
    kinds = np.full(256, WORD, dtype=np.uint8)
    kinds[list(space)] = SPACE
    kinds[list(piece_end)] = PIECE_END
    return kinds


@lru_cache(maxsize=2)
def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the power of 0, 1, 2 and so on, modulo 2 ** 64."""
    factors = np.full(size, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread what tells hashes apart over all of their bits."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (29, 0xC4CEB9FE1A85EC53)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
    return hashes ^ (hashes >> np.uint64(32))


def words_in(text: bytes, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash, start, end and piece of each word; words with the same piece stand in one.

    A word's hash is a sum over its bytes times powers of a base, taken from a
    running sum over the text and moved back to the word's start.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    kind = kinds[data]
    edges = np.flatnonzero(np.diff(kind == WORD, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(20, len(data).bit_length())
    total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum((data + np.uint64(1)) * powers(BASE, size)[:len(data)], dtype=np.uint64)))
    hashes = mixed((total[ends] - total[starts]) * powers(pow(BASE, -1, 1 << 64), size)[starts])
    return hashes, starts, ends, np.cumsum(kind == PIECE_END, dtype=np.int64)[starts]


def phrase_hashes(words: np.ndarray, pieces: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the phrase of ``length`` words at each place, and whether it lies in one piece."""
    places = max(0, len(words) - length + 1)
    found = words[:places].copy()
    for i in range(1, length):
        found = found * np.uint64(BASE) + words[i:places + i]
    return mixed(found + np.uint64(length)), pieces[:places] == pieces[length - 1:]

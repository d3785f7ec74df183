"""Hashed word n-grams of whole texts, computed over arrays of bytes.

Words are what stands between spaces, tabs and line breaks, with A-Z in lower
case. A text with fewer words than n gives one n-gram of all its words; a text
without words gives none.
"""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20)
# One random number for each byte, capital letters as small ones; 0 for white space.
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
INVERSE = pow(BASE, -1, 2**64)


class _Powers:
    """Powers of BASE and its inverse, as many as the longest text so far needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << n.bit_length()
            cls.up, cls.down = (
                np.cumprod(np.r_[np.uint64(1), np.full(size - 1, x, np.uint64)], dtype=np.uint64) for x in (BASE, INVERSE)
            )
        return cls.up[:n], cls.down


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each number's bits over all 64."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) ^ (x >> np.uint64(29))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash, and the first and last-but-one byte place, of each word."""
    data = np.frombuffer(text, np.uint8)
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~IS_SPACE[data]
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _Powers.get(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts]), starts, ends


def grams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` words, in order; one of all words if there are fewer."""
    if not len(words):
        return words
    n = min(n, len(words))
    found = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        found = mixed(found * np.uint64(BASE) + words[i : len(words) - n + 1 + i])
    return found


def long_grams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` words, in order, at the same cost for any ``n``; none if there are fewer."""
    if len(words) < n:
        return words[:0]
    up, down = _Powers.get(len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=total[1:])
    return mixed((total[n:] - total[:-n]) * down[: len(words) - n + 1])


def gram_set(text: str | None, n: int) -> np.ndarray:
    """The different n-grams of a text, in ascending order."""
    return np.unique(grams(word_hashes((text or "").encode())[0], n))

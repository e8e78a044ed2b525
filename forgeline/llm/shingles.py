"""Hashes of words and word shingles of whole texts, computed with array operations."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_GAP = np.isin(np.arange(256), (32, 9, 10, 11, 12, 13))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as long as any text needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << n.bit_length()
            steps = np.full(size, _BASE), np.full(size, _INVERSE)
            steps[0][0] = steps[1][0] = 1
            self.up, self.down = np.cumprod(steps[0]), np.cumprod(steps[1])
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash per word, which ends at a space, tab or line break.

    A-Z count as lower case.  Every hash is the difference of two prefix sums,
    so no word is touched on its own.
    """
    data = np.frombuffer(text.translate(_LOWER), np.uint8)
    edge = np.flatnonzero(np.diff(_GAP[data], prepend=True, append=True)) if len(data) else np.zeros(0, np.int64)
    starts, ends = edge[::2], edge[1::2]
    return starts, ends, stretch_hashes(_BYTES[data], starts, ends)


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each stretch of a sequence of 64-bit values."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _POWERS.upto(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: bytes) -> np.ndarray:
    return word_places(text)[2]


def runs(words: np.ndarray, n: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of ``n`` words, in order; of the whole if it is shorter."""
    if not len(words):
        return words
    n = min(n, len(words))
    count = len(words) - n + 1
    total = np.full(count, np.uint64(n))
    for k in range(n):
        total = total * _BASE + words[k:k + count]
    return mix(total)


def shingle_set(text: bytes | None) -> np.ndarray:
    """The distinct shingle hashes of a whole text, sorted."""
    return np.unique(runs(word_hashes(text or b"")))

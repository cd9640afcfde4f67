"""Word codes and shingles inside Python tasks."""

from __future__ import annotations

import numpy as np
import xxhash

CACHED_WORDS = 200_000
LONGEST_CACHED = 64  # characters
SHINGLE_WORDS = 5
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Cached(dict):
    """A table of ``make(key)`` for short keys, emptied when full.  It outlives its task, so it must stay small."""

    def __init__(self, make, most: int = CACHED_WORDS):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self.make(key)
        if isinstance(key, int) or len(key) <= LONGEST_CACHED:
            self[key] = value
        return value


word_codes = Cached(xxhash.xxh64_intdigest)


def mixed(codes: np.ndarray, seed: int = 0) -> np.ndarray:
    """An even 64-bit hash of 64-bit codes, another one for each seed."""
    h = codes ^ np.uint64(seed)
    h = (h ^ (h >> np.uint64(31))) * FACTOR
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct hashes of all runs of ``size`` lower-cased words, in order of hash.

    A shorter text is one shingle; a text without words has none."""
    words = (text or "").lower().split()
    codes = np.fromiter(map(word_codes.__getitem__, words), np.uint64, len(words))
    if not len(codes):
        return codes
    size = min(size, len(codes))
    runs = codes[: len(codes) - size + 1].copy()
    for k in range(1, size):
        runs = runs * FACTOR + codes[k: len(codes) - size + 1 + k]
    return np.unique(mixed(runs))

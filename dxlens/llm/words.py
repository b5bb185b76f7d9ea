"""Words and word shingles of whole texts, for code that runs inside tasks.

A word is a run of characters other than the ASCII blanks (space, tab, line
feed, vertical tab, form feed, carriage return). ``bytes.split()`` cuts at
exactly these, so texts travel as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

# The same words in Java's and Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to ``limit`` words at a time."""

    def __init__(self, limit: int = 100_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    x = values ^ (values >> np.uint64(32))
    x = x * _MULTIPLIER
    x = x ^ (x >> np.uint64(29))
    x = x * _MULTIPLIER
    return x ^ (x >> np.uint64(32))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text
    counts as one run, a text without words has none."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    runs = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        runs = mixed(runs + hashes[i:len(hashes) - width + 1 + i])
    return np.unique(runs)

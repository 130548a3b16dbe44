"""Words, word hashes and shingle hashes of texts, for use inside tasks.

A word is a run of characters other than ASCII white space, with A-Z lower-cased. Hashes
are 64-bit and the same in every process.
"""

from __future__ import annotations

import string

import numpy as np
import xxhash

_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MARKS = string.punctuation.encode()


def words_of(text: str | None) -> list[bytes]:
    """The words of `text` in order, as UTF-8; none for a null text."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


class WordHashes(dict):
    """Word to hash; remembers up to `size` words, since most words of a text are common."""

    def __init__(self, size: int = 400_000):
        super().__init__()
        self.size = size

    @staticmethod
    def hash_of(word: bytes) -> int:
        return xxhash.xxh3_64_intdigest(word)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.size:
            self.clear()
        h = self[word] = self.hash_of(word)
        return h

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


class BareWordHashes(WordHashes):
    """Hashes of words without ASCII punctuation at their ends."""

    @staticmethod
    def hash_of(word: bytes) -> int:
        return xxhash.xxh3_64_intdigest(word.strip(_MARKS) or word)


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * _MIX1
    h = (h ^ (h >> np.uint64(27))) * _MIX2
    return h ^ (h >> np.uint64(31))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of `width` words, in order; a shorter text is one run, an empty one none."""
    n = len(hashes)
    if n == 0:
        return hashes
    width = min(width, n)
    out = np.full(n - width + 1, width, np.uint64)
    for j in range(width):
        out = out * _STEP + hashes[j:n - width + 1 + j]
    return mixed(out)

"""Hashed words and word sequences of texts."""

from __future__ import annotations

import numpy as np
import xxhash

REMEMBERED_WORDS = 250_000
LONG_WORD = 64
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                     0x85EBCA77C2B2AE63], np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, computed once each; it starts anew when it holds too many.

    Long words seldom repeat and are not remembered.
    """

    def __missing__(self, word: bytes) -> int:
        if len(word) > LONG_WORD:
            return xxhash.xxh3_64_intdigest(word)
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words (5 at most), in order."""
    count = len(hashes) - size + 1
    if count < 1:
        return np.empty(0, np.uint64)
    mixed = hashes[:count] * _FACTORS[0]
    for k in range(1, size):
        mixed ^= mixed >> np.uint64(29)
        mixed = mixed * _FACTORS[0] + hashes[k : count + k] * _FACTORS[k]
    return mixed ^ (mixed >> np.uint64(32))

"""Words of a text as numbers, shared by the operators on word n-grams.

A word is a run of characters other than the six ASCII white-space
characters.  Texts reach the Python steps as UTF-8 bytes, whose ``split``
and ``lower`` treat exactly these characters and A-Z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

CACHED_WORDS = 500_000
CHUNK_BYTES = 2_000_000


class WordHashes(dict):
    """64-bit hashes of words; each distinct word is hashed once until the table is full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` consecutive word hashes, by start; empty for shorter texts."""
    count = len(words) - n + 1
    if count <= 0:
        return words[:0]
    total = words[:count].copy()
    for i in range(1, n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
    return mix(total)


def in_chunks(texts, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of a batch that hold about ``size`` bytes of text each, to bound what a step holds at once."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or b"") + 100
        if held >= size:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))

"""Word shingles of whole texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd constants that spread hashes over all bits.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, each worked out once until ``most`` words are held."""

    def __init__(self, most: int = 500_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, text: str) -> np.ndarray:
        """Hashes of the words between ASCII white space, with A-Z in lower case."""
        words = text.encode("utf-8", "surrogatepass").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def spread(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(29))
    values = values * MIX[1]
    return values ^ (values >> np.uint64(32))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words; a shorter text is one run, no words are none."""
    runs = max(len(words) - size + 1, min(len(words), 1))
    size = min(size, len(words))
    found = np.full(runs, size, np.uint64)
    for k in range(size):
        found = spread(found * MIX[0] + words[k : k + runs])
    return np.unique(found)

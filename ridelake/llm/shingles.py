"""Word shingles of texts as sets of 64-bit hashes, with numpy."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

_CACHED_WORDS = 200_000


class _WordHashes(dict):
    """Hashes of words, remembered; the memory is emptied when it is full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


_hashes = _WordHashes()


def mix64(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    Letters A to Z count as lower case. Fewer words form one shingle; no
    words give an empty set.
    """
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(_hashes.__getitem__, found), np.uint64, len(found))
    width = min(words, len(found))
    runs = len(found) - width + 1
    total = np.full(runs, width, np.uint64)
    for k in range(width):
        total = mix64(total + each[k:k + runs])
    return np.unique(total)

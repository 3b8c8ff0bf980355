"""Words and word shingles of whole texts."""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd multipliers that combine the word hashes of one shingle, position by position.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    Words are runs of anything but space and the characters 09 to 0D, with A-Z in lower case.
    A text of fewer than ``width`` words has its whole sequence as one shingle; a null text or one
    without words has none.
    """
    # On bytes, lower() and split() touch ASCII letters and exactly these separators only.
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(width, len(words))
    found = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        found = found * _STEP + hashes[i:i + len(found)]
    found = (found ^ (found >> np.uint64(32))) * _MIX
    return np.unique(found ^ (found >> np.uint64(29)))


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())

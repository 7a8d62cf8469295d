"""Hashes of words and of runs of words, vectorised over a text."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word; bytes split at the same white space as the word rule."""
    words = (text or b"").split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; none if there are fewer words."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, np.uint64)
    for at in range(size):
        out = out * FACTOR + words[at:at + count]
    return mixed(out)

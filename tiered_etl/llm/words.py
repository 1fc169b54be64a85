"""Hashes of words and of runs of words, as arrays."""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each number's bits over all of it."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` words, by where it starts; none if there are fewer words."""
    total = np.full(max(0, len(hashes) - size + 1), size, np.uint64)
    for i in range(size):
        total = mixed(total * MULTIPLIERS[i % 3] + hashes[i : i + len(total)])
    return total

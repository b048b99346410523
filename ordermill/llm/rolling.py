"""Codes for words and for every run of consecutive words, in numpy arrays.

Two equal runs have equal codes. Two different ones have equal codes with a
chance of about 2**-64, as codes are 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """A code for each run of ``length`` words, by its first word; none if there are fewer words."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    run = np.zeros(n, np.uint64)
    for i in range(length):
        run = (run ^ codes[i : i + n]) * _MIX
        run ^= run >> np.uint64(31)
    return run

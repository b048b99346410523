"""SimHash fingerprints of texts: 64 bits, each the majority of that bit over the hashes of all word shingles."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
#: Shingle hashes whose bits are unpacked at a time, which bounds the memory that a long text takes.
CHUNK = 1 << 16


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, with A-Z in lower case; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def shingle_hashes(parts: list[bytes], length: int) -> np.ndarray:
    """XXH64 of every run of ``length`` words, or of the whole sequence if it is shorter."""
    if 0 < len(parts) < length:
        parts, length = [b" ".join(parts)], 1
    runs = map(b" ".join, zip(*(parts[i:] for i in range(length)), strict=False))
    return np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest bit first."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        octets = hashes[at : at + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return counts


def majority(counts: np.ndarray, total: int | np.ndarray) -> np.ndarray:
    """Pack 64 counts a row into signed 64-bit fingerprints; a bit is set if more than half of ``total`` had it."""
    bits = (2 * counts > np.asarray(total)[..., None]).astype(np.uint8)
    return np.packbits(bits, axis=-1, bitorder="little").view("<i8")[..., 0]


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text as a signed long; zero for a text without words and for null."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = (shingle_hashes(words(t), shingle_words) for t in texts)
        return pd.Series([int(majority(bit_counts(h), len(h))) for h in found], dtype="int64")

    return simhash(text)


def fingerprint_hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))

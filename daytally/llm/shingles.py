"""Hash the shingles (overlapping word n-grams) of a text."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from xxhash import xxh64_intdigest

# Matches the seed of Spark's `xxhash64`, so the hashes can be reproduced in SQL.
_SEED = 42


def shingle_hashes(text: str, length: int) -> np.ndarray:
    """Return the unsigned XXH64 hash of every shingle of `length` words, including duplicates.

    ASCII letters are lowercased and words are joined with a single space. A text shorter than
    `length` words yields one shingle, and a text with no words yields none.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(length, len(words))))
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )


def require_shingle_length(length: int) -> None:
    """Validate the number of words in a shingle."""
    if length < 1:
        raise ValueError(f"A shingle must have at least one word, not {length}")

"""Hashed character n-grams of many texts at once, as numpy arrays."""

from __future__ import annotations

import numpy as np

# Odd 32-bit multipliers mix the characters of an n-gram.
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F],
                       dtype=np.uint32)
# Follows every text, so no n-gram reaches into the next one.
GAP = "\n" * len(MULTIPLIERS)


def hashed_ngrams(texts: list[str], sizes: tuple[int, ...], buckets: int):
    """``(starts, ids)``: one array of bucket ids per n-gram size, and where
    each text's n-grams start in them (the same for every size).

    ``buckets`` is a power of two. A text of n characters has n + 4 ids, of
    which the last few also cover the gap after it.
    """
    lengths = np.fromiter((len(text) for text in texts), np.int64, len(texts))
    starts = np.concatenate(([0], np.cumsum(lengths + len(GAP))))[:-1]
    codes = np.frombuffer((GAP.join(texts) + 2 * GAP).encode(
        "utf-32-le", "surrogatepass"), np.uint32)
    n_ids = len(codes) - len(GAP)
    shift = np.uint32(32 - int(buckets).bit_length() + 1)
    found, mixed = [], np.zeros(n_ids, np.uint32)
    for place in range(max(sizes)):
        mixed = (mixed ^ codes[place:place + n_ids]) * MULTIPLIERS[place]
        mixed ^= mixed >> np.uint32(15)
        if place + 1 in sizes:
            found.append((mixed * MULTIPLIERS[0]) >> shift)
    return starts, found

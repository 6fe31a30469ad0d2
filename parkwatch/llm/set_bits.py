"""Sets of hashes as small bitmaps that bound how much two sets can share.

A bit tells whether an odd number of hashes fall on it. Each hash that only one of two sets
has changes one bit, so the sets differ in at least as many hashes as their bitmaps do in bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 16
TYPE = "array<long>"


def parity(hashes: np.ndarray) -> np.ndarray:
    """The bitmap of a set, as WORDS 64-bit integers."""
    odd = np.bincount((hashes & np.uint64(64 * WORDS - 1)).astype(np.int64), minlength=64 * WORDS) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def as_array(rows: list[np.ndarray]) -> pa.Array:
    """Rows of equally many integers as one column."""
    flat = np.concatenate(rows) if rows else np.empty(0, np.int64)
    width = len(rows[0]) if rows else 0
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * width), pa.array(flat))


def may_share(a: Column, b: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether sets with these bitmaps and sizes can share ``percent`` of their union; true where a bitmap is null."""
    differing = sum((F.bit_count(F.get(a, i).bitwiseXOR(F.get(b, i))) for i in range(WORDS)), F.lit(0))
    both = size_a + size_b
    return F.coalesce((100 + percent) * (both - differing) >= 2 * percent * both, F.lit(True))

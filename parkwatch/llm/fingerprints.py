"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A fingerprint holds the k smallest distinct shingle hashes of a text, ascending, as 16 hex digits
each. Fingerprints of parts merge into that of the whole. Two of them
estimate resemblance and containment; one estimates how many distinct shingles its text has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from parkwatch.llm.encoding import in_blocks
from parkwatch.llm.shingles import shingle_sets

KEPT = 64
WIDTH = 5
HEX = 16
CHARS_AT_ONCE = 500_000


def sketches(texts: list[bytes | None], kept: int = KEPT, width: int = WIDTH) -> list[np.ndarray]:
    """The hashes in the fingerprints of some texts."""
    return [hashes[:kept].copy() for hashes in shingle_sets(texts, width)]


def written(hashes: np.ndarray) -> str:
    """A fingerprint as text."""
    return hashes.astype(">u8").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> float:
    """What :func:`resemblance` gives for two fingerprints, from their hashes."""
    joint = np.union1d(a, b)[:kept]
    return float(np.isin(joint, a).sum() + np.isin(joint, b).sum() - len(joint)) / len(joint) if len(joint) else 1.0


def fingerprint(text: Column, kept: int = KEPT, width: int = WIDTH) -> Column:
    """The fingerprint of each text; null, empty and blank texts have the empty one."""
    @F.pandas_udf("string")
    def sketch(texts: pd.Series) -> pd.Series:
        out: list[str] = []
        for _, block in in_blocks(texts.tolist(), CHARS_AT_ONCE):
            out += map(written, sketches([t.encode() for t in block], kept, width))
        return pd.Series(out, dtype=object)

    return sketch(text)


def _hashes(sketch: Column) -> Column:
    """The hashes of a fingerprint, as an array of equally long hex strings."""
    return F.when(F.length(sketch) > 0, F.regexp_extract_all(sketch, F.lit(f"(.{{{HEX}}})"), 1)).otherwise(
        F.array().cast("array<string>"))


def merged(a: Column, b: Column, kept: int = KEPT) -> Column:
    """The fingerprint of two parts' joint shingles."""
    return F.array_join(F.slice(F.array_sort(F.array_union(_hashes(a), _hashes(b))), 1, kept), "")


def resemblance(a: Column, b: Column, kept: int = KEPT) -> Column:
    """The share of joint shingles that both texts have, 0 to 1; two empty fingerprints count as 1."""
    joint = _hashes(merged(a, b, kept))
    both = F.size(F.array_intersect(joint, F.array_intersect(_hashes(a), _hashes(b))))
    return F.when(F.size(joint) > 0, both / F.size(joint)).otherwise(F.when(a == b, 1.0))


def distinct_shingles(sketch: Column, kept: int = KEPT) -> Column:
    """The number of distinct shingles: exact below ``kept``, else estimated from the largest hash kept."""
    largest = F.conv(F.substring(sketch, -HEX, 13), 16, 10).cast("double") / F.lit(float(1 << 52))
    size = F.length(sketch) / HEX
    return F.when(size < kept, size).otherwise((kept - 1) / largest)


def containment(a: Column, b: Column, kept: int = KEPT) -> Column:
    """The estimated share of the first text's shingles that the second has, 0 to 1; 0 for an empty first text."""
    both = resemblance(a, b, kept) * distinct_shingles(merged(a, b, kept), kept)
    return F.when(F.length(a) > 0, F.least(F.lit(1.0), both / distinct_shingles(a, kept))).otherwise(0.0)

"""64-bit hashes of word shingles, computed for many texts at once with numpy.

Words are runs of bytes other than space and \\t to \\r, with A-Z lower-cased.
A text's shingles are its runs of ``width`` words; a text with fewer words has
one shingle, its whole word sequence; a text without words has none.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
BLOCK_BYTES = 1 << 18
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_TABLE: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, at least n of each."""
    if len(_TABLE.get("up", ())) < n:
        size = max(n, 2 * BLOCK_BYTES)
        _TABLE["up"] = _powers(BASE, size)
        _TABLE["down"] = _powers(pow(BASE, -1, 1 << 64), size)
    return _TABLE["up"], _TABLE["down"]


def _block(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    up, down = _power_tables(len(data))
    space = _SPACE[data]
    before = np.concatenate([[True], space[:-1]])
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(space & ~before)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((mix(_LOWER[data].astype(np.uint64) + np.uint64(1))) * up[:len(data)], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes + 1)]))
    counts = np.diff(bounds)
    rows = np.maximum(counts - width + 1, np.minimum(counts, 1))
    first = np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(rows)[:-1]]), rows) + np.arange(rows.sum())
    owner = np.repeat(np.arange(len(texts)), rows)
    out = np.repeat(np.minimum(counts, width).astype(np.uint64), rows)
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    for k in range(width):
        inside = k < counts[owner]
        out = mix(out * np.uint64(BASE) + np.where(inside, padded[first + k], np.uint64(0)))
    return out, rows


def shingle_hashes(texts: list[bytes | None], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts in order, repeats included, and how many each text has."""
    hashes, rows, block, size = [], [], [], 0
    for i, text in enumerate(texts):
        block.append(text or b"")
        size += len(block[-1])
        if size >= BLOCK_BYTES or i == len(texts) - 1:
            h, r = _block(block, width)
            hashes.append(h)
            rows.append(r)
            block, size = [], 0
    if not hashes:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    return np.concatenate(hashes), np.concatenate(rows)


def shingle_sets(texts: list[bytes | None], width: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, ascending."""
    hashes, rows = shingle_hashes(texts, width)
    return [np.unique(part) for part in np.split(hashes, np.cumsum(rows)[:-1])] if len(rows) else []

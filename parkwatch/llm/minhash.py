"""Near duplicates through MinHash signatures from a single permutation.

Every shingle of a text falls into one of BINS bins by the leading bits of its hash, and a bin keeps its smallest hash. An
empty bin takes the value of another one, the first in an order of its own that is filled (optimal
densification), so that short texts have whole signatures as well. Runs of ROWS bins are bands. Texts that
agree on a band meet in its bucket: two that share 85% miss each other in all 32 bands once in 100 million cases.

In a bucket, only its centre is paired with the other members, so that pairs grow with the members and not
with their square. Confirmed links join components. Buckets that then still hold several components draw new centres. What
is left apart in a bucket after that is compared in full, but only where sizes and bitmaps of the shingle sets allow a link.
Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwatch.llm.bitmaps import bitmap_of, may_hold
from parkwatch.llm.set_bits import TYPE, as_array, may_share, parity
from parkwatch.llm.shingles import BASE, mix, shingle_sets
from parkwatch.llm.tables import saved, slices
from parkwatch.llm.verifying import merged, verified

PERCENT = 85
WIDTH = 5
BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
STAR_ROUNDS = 2
STARTS = np.array([-(-(i << 64) // BINS) for i in range(BINS)], dtype=np.uint64)


@lru_cache(maxsize=1)
def _orders() -> np.ndarray:
    """For each bin, the place of every bin in the order in which it borrows."""
    draws = mix(np.arange(BINS * BINS, dtype=np.uint64) + np.uint64(BASE)).reshape(BINS, BINS)
    return draws.argsort(axis=1).argsort(axis=1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin for a set of ascending 64-bit hashes, not empty."""
    first = np.searchsorted(hashes, STARTS)
    filled = np.diff(first, append=len(hashes)) > 0
    values = hashes[np.minimum(first, len(hashes) - 1)]
    if not filled.all():
        there, empty = np.flatnonzero(filled), np.flatnonzero(~filled)
        values[empty] = values[there[_orders()[np.ix_(empty, there)].argmin(axis=1)]]
    return values


def bands(signatures: np.ndarray) -> np.ndarray:
    """One key for each band of each signature."""
    parts = signatures.reshape(-1, BANDS, ROWS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(parts), 1))
    for k in range(ROWS):
        keys = mix(keys * np.uint64(BASE) + parts[:, :, k])
    return keys.view(np.int64)


def _signed(docs: DataFrame, width: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part["text"].cast(pa.binary()).to_pylist(), width)
                full = np.array([len(s) > 0 for s in sets], dtype=bool)
                keys = iter(bands(np.array([signature(s) for s in sets if len(s)], dtype=np.uint64).reshape(-1, BINS)))
                none = np.zeros(0, np.int64)
                rows = [next(keys) if f else none for f in full]
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)),
                                                 pa.array(np.concatenate([none, *rows])))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                     as_array([parity(s) for s in sets]), lists],
                    names=["doc_id", "text_key", "n_shingles", "set_key", "bits", "bands"])

    return docs.mapInArrow(sign, f"doc_id long, text_key long, n_shingles long, set_key binary, bits {TYPE}, bands array<long>")


def _centres(shared: DataFrame, placed: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of each bucket's centre of this turn with its members of other components, where they may link."""
    draw = F.struct(F.xxhash64(F.lit(turn), "node").alias("draw"), "node")
    centres = shared.groupBy("band").agg(F.min(draw)["node"].alias("b"))
    pairs = shared.join(centres, "band").where("node != b").select(F.col("node").alias("a"), "b").distinct()
    return _apart(pairs, placed)


def _side(placed: DataFrame, end: str) -> DataFrame:
    return placed.select(F.col("node").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("component", "n", "bits")])


def _may_link():
    n = F.col("n_a"), F.col("n_b")
    return (F.col("component_a") != F.col("component_b")) & (100 * F.least(*n) >= PERCENT * F.greatest(*n)) & may_share(F.col("bits_a"), F.col("bits_b"), *n, PERCENT)


def _apart(pairs: DataFrame, placed: DataFrame) -> DataFrame:
    return pairs.join(_side(placed, "a"), "a").join(_side(placed, "b"), "b").where(_may_link()).select("a", "b")


def _open(shared: DataFrame, placed: DataFrame) -> DataFrame:
    """The rows of buckets that hold several components."""
    inside = shared.join(placed.select("node", "component"), "node")
    several = inside.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("band")
    return inside.join(several, "band").select("band", "node")


def find_similar(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs`` (doc_id, text).

    Texts link when they share at least PERCENT of their distinct shingles. ``component_id`` is the smallest doc_id
    that links reach from the document, and the document of that id is kept. Texts without words, null ones too, have no shingles and link
    to nothing. Rows that repeat a doc_id are compared each by its own text; rows without a doc_id join no component and are kept.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "xxhash64(text) text_key", "text")
    signed = saved(_signed(docs, width), "minhash-signatures")
    nodes = saved(signed.where("set_key is not null and doc_id is not null").groupBy("set_key")
                  .agg(F.min(F.struct("text_key", F.col("n_shingles").alias("n"), "bits", "bands")).alias("one"), F.min("doc_id").alias("first_id"))
                  .select("set_key", F.col("one.text_key").alias("node"), "one.n", "one.bits", "one.bands", "first_id"), "minhash-nodes")
    members = nodes.select("node", F.explode("bands").alias("band"))
    full = members.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").select("band")
    shared = saved(members.join(full, "band").select("band", "node"), "minhash-buckets")
    texts = saved(may_hold(docs.where("doc_id is not null and text is not null"), bitmap_of(shared.select("node").distinct()), "text_key")
                  .dropDuplicates(["text_key"]), "minhash-texts")

    placed = nodes.select("node", "n", "bits", F.col("node").alias("component"))
    for turn in range(STAR_ROUNDS):
        links = saved(verified(_centres(shared, placed, turn), texts, width, PERCENT), "star-links")
        placed = saved(merged(placed, links), "minhash-placed")
        shared = saved(_open(shared, placed), "open-buckets")
    inside = shared.join(placed, "node")
    one, two = (inside.select("band", F.col("node").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("component", "n", "bits")]) for end in "ab")
    left = one.join(two, "band").where((F.col("a") < F.col("b")) & _may_link()).select("a", "b").distinct()
    placed = merged(placed, saved(verified(left, texts, width, PERCENT), "last-links"))

    by_set = saved(nodes.select("set_key", "node", "first_id").join(placed.select("node", "component"), "node"), "minhash-components")
    named = by_set.groupBy("component").agg(F.min("first_id").alias("_first"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_first", "doc_id"))
    return (signed.select("doc_id", "n_shingles", "set_key").join(by_set.join(named, "component").select("set_key", "_first"), "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")))

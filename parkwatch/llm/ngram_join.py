"""Near duplicates: a grouped prefix join on the Jaccard similarity of word shingles.

Two texts link when their shingle sets share at least PERCENT of their union. With one
order of all shingles, rare ones first, linked sets share a shingle among the
first few of each. Documents with equal sets are one node, named by the hash of one of their texts; nodes with equal size and prefix are one
group, which enters the join once. The join runs in three steps, so that no large family of copies is compared
pair by pair:

1. Every list of groups that share a prefix shingle draws a few heads. Each group is paired with the
   heads it meets most often, and each node with the first of its group. Verified pairs form components.
2. In long lists, groups outside the main component meet more of its members.
3. Of groups that share a prefix shingle, only pairs from different components
   are left. Most must share many prefix shingles to link, so each group meets others in its shortest lists only.
   Small bitmaps of the sets rule out most pairs there; the others are expanded to their nodes and verified.

So every link is either verified or lies inside a component, and components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.llm.bitmaps import BITS, bitmap_of, holds, may_hold
from parkwatch.llm.set_bits import TYPE, as_array, may_share, parity
from parkwatch.llm.shingles import shingle_sets
from parkwatch.llm.tables import handing_back, saved, slices
from parkwatch.llm.verifying import merged, verified

PERCENT = 80
WIDTH = 5
FREQUENT = 20
HASHES_PER_RANGE = 4_000_000
HASHES_HELD = 1_000_000
HEADS = 3
FAMILY = 32


def prefix_length(size):
    """How many of a set's first shingles must be looked at to find every set that may link to it."""
    return size - (PERCENT * size + 99) // 100 + 1


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield part["doc_id"], part["text_key"], shingle_sets(part["text"].cast(pa.binary()).to_pylist(), width)


def frequent_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """The bitmap of shingles that more than FREQUENT documents hold, by the leading bits of their hashes.

    Every shingle of every document is counted. Tasks send their hashes as sorted
    32-bit numbers in ranges of the leading bits, with like bytes side by side, which compresses well.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = min(BITS - 3, max(3, int(size / 6 / HASHES_PER_RANGE).bit_length()))

    def ranges(hashes: list[np.ndarray]) -> pa.RecordBatch:
        ordered = np.concatenate(hashes)
        ordered.sort()
        firsts = np.arange(1 << range_bits, dtype=np.uint64) << np.uint64(64 - range_bits)
        bounds = [*np.searchsorted(ordered, firsts), len(ordered)]
        low = (ordered >> np.uint64(32 - range_bits)).astype("<u4")
        planes = [low[a:b].view(np.uint8).reshape(-1, 4).T.tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
        return pa.RecordBatch.from_arrays([pa.array(range(1 << range_bits), pa.int32()), pa.array(planes, pa.binary())],
                                          names=["range", "hashes"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for _, _, sets in _sets(batches, width):
            held += sets
            count += sum(map(len, sets))
            if count >= HASHES_HELD:
                yield ranges(held)
                held, count = [], 0
        if held:
            yield ranges(held)

    def count(sent: pd.DataFrame) -> pd.DataFrame:
        low = np.concatenate([np.frombuffer(h, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel() for h in sent["hashes"]])
        low.sort()
        often = low[FREQUENT:][low[FREQUENT:] == low[:-FREQUENT]] if len(low) > FREQUENT else low[:0]
        bits = np.zeros(1 << (BITS - range_bits), dtype=bool)
        bits[often >> np.uint32(32 - BITS + range_bits)] = True
        return pd.DataFrame({"range": [int(sent["range"].iloc[0])], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    found = docs.mapInArrow(handing_back(send), "range int, hashes binary").groupBy("range").applyInPandas(count, "range int, bits binary")
    bitmap = np.zeros((1 << range_bits, 1 << (BITS - range_bits - 3)), dtype=np.uint8)
    for row in found.collect():
        bitmap[row["range"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def _prefix(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    late = holds(frequent, (hashes >> np.uint64(64 - BITS)).astype(np.int64))
    return np.concatenate([hashes[~late], hashes[late]])[:prefix_length(len(hashes))]


def _number(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def _signatures(docs: DataFrame, frequent, width: int) -> DataFrame:
    """doc_id, text_key, n_shingles, set_key, group_key and bits of every document; both keys are null without shingles."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, sets in _sets(batches, width):
            keys = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            groups = [_number(_prefix(s, frequent.value).tobytes() + len(s).to_bytes(8, "little")) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([ids, texts, pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()),
                                              pa.array(groups, pa.int64()), as_array([parity(s) for s in sets])],
                                             names=["doc_id", "text_key", "n_shingles", "set_key", "group_key", "bits"])

    return docs.mapInArrow(handing_back(sign), f"doc_id long, text_key long, n_shingles long, set_key binary, group_key long, bits {TYPE}")


def _prefixes(docs: DataFrame, frequent, width: int) -> DataFrame:
    """One row per group and prefix shingle (each task sends a group once): shingle, g, n."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for _, _, sets in _sets(batches, width):
            found, keys, sizes = [np.empty(0, np.uint64)], [], []
            for hashes in sets:
                if len(hashes):
                    prefix = _prefix(hashes, frequent.value)
                    key = _number(prefix.tobytes() + len(hashes).to_bytes(8, "little"))
                    if key not in sent:
                        sent.add(key)
                        found.append(prefix)
                        keys.append(key)
                        sizes.append(len(hashes))
            lengths = list(map(len, found[1:]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(np.array(keys, np.int64), lengths)),
                 pa.array(np.repeat(np.array(sizes, np.int32), lengths))], names=["shingle", "g", "n"])

    return docs.mapInArrow(handing_back(spread), "shingle long, g long, n int")


def _alike(a: Column, b: Column) -> Column:
    """Whether sets of these sizes can link at all."""
    return (100 * F.least(a, b) >= PERCENT * F.greatest(a, b))


def _open_lists(shared: DataFrame, placed: DataFrame) -> DataFrame:
    """The lists of groups that share a prefix shingle, where they hold several components.

    ``low`` and ``high`` are a group's smallest and largest component, ``first`` its first node and ``groups`` the list's length.
    """
    together = Window.partitionBy("shingle")
    groups = placed.groupBy("g").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("node").alias("first"))
    return (shared.select("shingle", "g", "n").join(groups, "g")
            .select("*", F.count("*").over(together).alias("groups"), F.min("low").over(together).alias("_low"), F.max("high").over(together).alias("_high"))
            .where("_low != _high").drop("_low", "_high"))


def _family_pairs(shared: DataFrame, placed: DataFrame) -> DataFrame:
    """For each group in a long list, pairs with FAMILY groups of other components there.

    Long lists belong to large families of copies, whose last stragglers these pairs bring in.
    """
    lists = saved(_open_lists(shared, placed).where(F.col("groups") > FAMILY), "long-lists")
    order = Window.partitionBy("shingle").orderBy(F.xxhash64("g"), "g")
    heads = (lists.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= FAMILY)
             .select("shingle", F.col("n").alias("_n"), F.col("low").alias("_low"), F.col("first").alias("b")))
    own = lists.groupBy("g", "n", "low", F.col("first").alias("a")).agg(F.max(F.struct("groups", "shingle"))["shingle"].alias("shingle"))
    return own.join(heads, "shingle").where((F.col("low") != F.col("_low")) & _alike(F.col("n"), F.col("_n"))).select("a", "b").distinct()


def _needed(a: Column, b: Column) -> Column:
    """How many prefix shingles two sets of these sizes must share to link.

    Beyond the shared part of their prefixes, two sets share at most what follows one of the prefixes.
    """
    rest = F.greatest(*[F.ceil(PERCENT * n / 100) - 1 for n in (a, b)])
    return F.greatest(F.ceil(PERCENT * (a + b) / (100 + PERCENT)) - rest, F.lit(1))


def _telling_lists(lists: DataFrame) -> DataFrame:
    """The rows of each group's shortest lists that are enough to meet every group it may link to.

    Groups that must share k of their lists also share one when each leaves out its k - 1 longest.
    ``after`` counts a group's lists from this one on.
    """
    together, own = Window.partitionBy("shingle"), Window.partitionBy("g")
    n = F.col("n")
    smallest = F.greatest(F.min("n").over(together), F.ceil(PERCENT * n / 100))
    largest = F.least(F.max("n").over(together), F.floor(100 * n / PERCENT))
    # Among larger partners the number falls with their size, but for one that rounding may add.
    fewest = F.least(_needed(n, smallest), _needed(n, largest) - (largest > n).cast("int"))
    return (lists.withColumn("_fewest", fewest)
            .select("*", F.greatest(F.min("_fewest").over(own), F.lit(1)).alias("_needed"),
                    (F.count("*").over(own) - F.row_number().over(own.orderBy("groups", "shingle")) + 1).alias("after"))
            .where("after >= _needed"))


def _pairs_left(shared: DataFrame, placed: DataFrame) -> DataFrame:
    """Every pair of nodes from different components that sizes, shared prefixes and bitmaps allow to link."""
    alone = placed.groupBy("g").agg(F.count("*").alias("nodes"), F.any_value("bits").alias("bits")).where("nodes = 1").select("g", "bits")
    lists = saved(_telling_lists(_open_lists(shared, placed)).join(alone, "g", "left"), "open-lists")
    one, two = (lists.select("shingle", *[F.col(c).alias(c + side) for c in ("g", "n", "low", "high", "after", "bits")]) for side in "12")
    apart = F.least("low1", "low2") != F.greatest("high1", "high2")
    groups = (one.join(two, "shingle").where((F.col("g1") < F.col("g2")) & apart & _alike(F.col("n1"), F.col("n2"))
                                             & (F.least("after1", "after2") >= _needed(F.col("n1"), F.col("n2")))
                                             & may_share(F.col("bits1"), F.col("bits2"), F.col("n1"), F.col("n2"), PERCENT))
              .select("g1", "g2").distinct())
    divided = placed.groupBy("g").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    groups = saved(groups.unionByName(divided.select(F.col("g").alias("g1"), F.col("g").alias("g2"))), "open-groups")
    one, two = (placed.select(F.col("g").alias("g" + side), F.col("node").alias(node), F.col("component").alias("c" + side),
                              F.col("n").alias("n" + side), F.col("bits").alias("bits" + side)) for side, node in ("1a", "2b"))
    possible = F.expr("c1 != c2 and (g1 != g2 or a < b)") & may_share(F.col("bits1"), F.col("bits2"), F.col("n1"), F.col("n2"), PERCENT)
    return groups.join(one, "g1").join(two, "g2").where(possible).select("a", "b")


def find_near_duplicates(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach from the document. Texts
    without words, null ones too, have no shingles and link to nothing. Rows that repeat a
    doc_id are compared each by its own text; rows without a doc_id take that of their equals, if any.
    """
    spark = docs.sparkSession
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "xxhash64(text) text_key", "text")
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs, width))
    signed = saved(_signatures(docs, frequent, width), "signatures")
    nodes = saved(signed.where("set_key is not null and doc_id is not null").groupBy("set_key", "group_key", "n_shingles")
                  .agg(F.min("text_key").alias("node"), F.min("doc_id").alias("first_id"), F.any_value("bits").alias("bits")), "nodes")
    firsts = nodes.groupBy(F.col("group_key").alias("g")).agg(F.min("node").alias("first"), F.count("*").alias("nodes"))

    # Any group of a list may head it. Each list draws HEADS of them, the same ones in all lists that share them.
    together = Window.partitionBy("shingle")
    heads = [f"h{i}" for i in range(HEADS)]
    drawn = [F.min(F.struct(F.xxhash64(F.lit(i), "g").alias("draw"), "g", "n")).over(together).alias(h) for i, h in enumerate(heads)]
    shared = saved(_prefixes(docs.where("doc_id is not null"), frequent, width)
                   .select("shingle", "g", "n", F.min("g").over(together).alias("_low"), F.max("g").over(together).alias("_high"), *drawn)
                   .where("_low != _high").dropDuplicates(["shingle", "g"])
                   .select("shingle", "g", "n", *[F.struct(f"{h}.g", f"{h}.n").alias(h) for h in heads]), "shared-prefixes")
    near = (shared.select("g", "n", F.posexplode(F.array(*heads)).alias("draw", "head"))
            .where((F.col("g") != F.col("head.g")) & _alike(F.col("n"), F.col("head.n")))
            .groupBy("g", "draw", F.col("head.g").alias("h")).count())
    nearest = saved(near.groupBy("g", "draw").agg(F.max(F.struct("count", "h"))["h"].alias("h")).select("g", "h").distinct(), "nearest-heads")
    to_first = firsts.select(F.col("g").alias("h"), F.col("first").alias("b"))
    between = nearest.join(firsts, "g").join(to_first, "h").select(F.col("first").alias("a"), "b")
    inside = (nodes.join(firsts.where("nodes > 1"), nodes["group_key"] == firsts["g"]).where("node != first")
              .select(F.col("node").alias("a"), F.col("first").alias("b")))
    pairs = saved(between.unionByName(inside), "first-pairs")

    live = (shared.select("g").unionByName(firsts.where("nodes > 1").select("g")).distinct()
            .join(nodes, F.col("g") == F.col("group_key")).select("node"))
    texts = saved(may_hold(docs.where("doc_id is not null and text is not null"), bitmap_of(live), "text_key").dropDuplicates(["text_key"]), "live-texts")
    links = saved(verified(pairs, texts, width, PERCENT), "first-links")

    placed = saved(merged(nodes.select("node", F.col("group_key").alias("g"), F.col("n_shingles").alias("n"),
                                       F.col("node").alias("component"), "bits"), links), "placed")
    pairs = saved(_family_pairs(shared, placed), "family-pairs")
    links = saved(verified(pairs, texts, width, PERCENT), "family-links")
    placed = saved(merged(placed, links), "placed-again")
    pairs = saved(_pairs_left(shared, placed), "last-pairs")
    links = saved(verified(pairs, texts, width, PERCENT), "last-links")
    by_set = saved(nodes.join(merged(placed, links).select("node", "component"), "node").select("set_key", "component", "first_id"), "components")
    named = by_set.groupBy("component").agg(F.min("first_id").alias("_first"))
    return (signed.join(by_set.join(named, "component").select("set_key", "_first"), "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("_first", "doc_id").alias("component_id")))

"""Exact copies, found with mergeable counting quotient filters.

Every text without its white space has a 64-bit fingerprint. Each partition counts its
fingerprints in quotient filters: the leading bits (the quotient) say which run a fingerprint belongs
to, and the run holds the other bits (the remainder) in ascending order with a count. Filters of the same
range merge without loss, as nothing is hashed away, and are as large as what they hold. Only documents whose
fingerprint counts more than once are compared, by their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwatch.llm.tables import saved

# Distinct fingerprints to a merged filter, and fingerprints that a task holds before it hands on its filters.
PER_FILTER = 1_000_000
HELD = 2_000_000
FILTER = "range int, run_bits int, runs binary, remainders binary, counts binary"


def normalised(text: Column) -> Column:
    """The text without space and \\t to \\r; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")


def build_filters(fingerprints: np.ndarray, counts: np.ndarray, range_bits: int) -> pd.DataFrame:
    """Counting quotient filters of unsigned 64-bit fingerprints, one for each range that holds any.

    The leading ``range_bits`` name the range. A filter has about one run for eight fingerprints.
    """
    distinct, where = np.unique(fingerprints, return_inverse=True)
    total = np.bincount(where, weights=counts, minlength=len(distinct)).astype(np.uint64)
    numbers, starts = np.unique(distinct >> np.uint64(64 - range_bits), return_index=True)
    rows = []
    for number, a, b in zip(numbers, starts, [*starts[1:], len(distinct)], strict=True):
        run_bits = int((b - a) // 8).bit_length()
        shift = np.uint64(64 - range_bits - run_bits)
        quotients = (distinct[a:b] >> shift).astype(np.int64) & ((1 << run_bits) - 1)
        remainders = distinct[a:b] & ((np.uint64(1) << shift) - np.uint64(1))
        runs = np.bincount(quotients, minlength=1 << run_bits).astype("<u4")
        rows.append((int(number), run_bits, runs.tobytes(), remainders.tobytes(), total[a:b].tobytes()))
    return pd.DataFrame(rows, columns=["range", "run_bits", "runs", "remainders", "counts"])


def read_filter(row: pd.Series, range_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of a filter, ascending, and their counts."""
    run_bits = int(row["run_bits"])
    runs = np.repeat(np.arange(1 << run_bits, dtype=np.uint64), np.frombuffer(row["runs"], dtype="<u4"))
    quotients = np.uint64(int(row["range"]) << run_bits) | runs
    return ((quotients << np.uint64(64 - range_bits - run_bits)) | np.frombuffer(row["remainders"], dtype=np.uint64),
            np.frombuffer(row["counts"], dtype=np.uint64))


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """``fingerprint`` of every value that the column ``fingerprint`` holds more than once."""
    range_bits = max(1, int(rows // PER_FILTER).bit_length())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch["fingerprint"].to_numpy(dtype=np.int64).view(np.uint64))
            size += len(batch)
            if size >= HELD:
                yield build_filters(np.concatenate(held), np.ones(size), range_bits)
                held, size = [], 0
        if size:
            yield build_filters(np.concatenate(held), np.ones(size), range_bits)

    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        parts = [read_filter(row, range_bits) for _, row in filters.iterrows()]
        whole = build_filters(*(np.concatenate(side) for side in zip(*parts, strict=True)), range_bits)
        values, counts = read_filter(whole.iloc[0], range_bits)
        return pd.DataFrame({"fingerprint": values[counts > 1].view(np.int64)})

    return fingerprints.mapInPandas(count, FILTER).groupBy("range").applyInPandas(merge, "fingerprint long")


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """Which rows of ``docs`` (doc_id, text) stay when equal texts are kept once.

    Texts are equal if they are without white space; null counts as empty. The text
    with the most characters stays, then the smallest doc_id, nulls last. Returns doc_id, keep_id,
    group_size, kept and text_sha256 for every row; rows that repeat a doc_id and its text
    count each in group_size and share their decision.
    """
    text = normalised(F.col("text"))
    known = saved(docs.select("doc_id", F.xxhash64(text).alias("fingerprint"), F.sha2(text, 256).alias("text_sha256")), "texts")
    repeated = saved(repeated_fingerprints(known.select("fingerprint"), known.count()), "repeated-fingerprints")
    best = F.max(F.struct("_chars", F.col("doc_id").isNotNull(), -F.col("doc_id"), "doc_id"))["doc_id"]
    compared = (docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("_chars"), text.alias("_text"), F.xxhash64(text).alias("fingerprint"))
                .join(repeated, "fingerprint", "left_semi")
                .groupBy("_text").agg(best.alias("keep_id"), F.count("*").alias("group_size"))
                .select(F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return (known.join(compared.where("group_size > 1").withColumn("_copied", F.lit(True)), "text_sha256", "left")
            .withColumn("keep_id", F.when(F.col("_copied"), F.col("keep_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))

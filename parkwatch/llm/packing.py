"""Packs tokenized documents into sequences of a fixed window with little padding.

Documents are cut into pieces of at most one window. Piece lengths, counted in
steps of a few tokens, form a histogram. Every combination of up to three
steps that fills a window is a candidate; non-negative least squares finds how often to
use each one so that together they reproduce the histogram. The counts are rounded down and
the pieces left over are packed greedily, largest first. This plan depends only on the
histogram, whose size is fixed; pieces then find their place by their rank
among pieces of their step.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.llm.encoding import WordEncoder, in_blocks
from parkwatch.llm.tables import handing_back, running_totals, saved, slices, spread_bucket

STEPS = 128
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, window: int) -> DataFrame:
    """Pieces of at most ``window`` ids of every text of ``docs`` (doc_id, text), each text closed by ``end_id``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path, end_id)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            names = batch["doc_id"]
            for first, texts in in_blocks(batch["text"].to_pylist()):
                ids, bounds = encoder.encode(texts)
                sizes = np.diff(bounds)
                pieces = -(-sizes // window)
                owner = np.repeat(np.arange(len(texts)), pieces)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                length = np.minimum(sizes[owner] - start, window)
                begin = bounds[owner] + start
                sums = [zlib.crc32(ids[a:a + n].astype("<u4")) for a, n in zip(begin, length, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(owner + first)), pa.array(start), pa.array(length), pa.array(sums, pa.int64()),
                     pa.array(sizes[owner])], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(handing_back(cut), PIECES)


def filling_combinations(steps: int) -> list[tuple[int, ...]]:
    """Every way to fill ``steps`` with one, two or three lengths, largest first."""
    return ([(steps,)] + [(a, steps - a) for a in range(steps - 1, 0, -1) if a >= steps - a]
            + [(a, b, steps - a - b) for a in range(steps - 2, 0, -1) for b in range(min(a, steps - a - 1), 0, -1)
               if b >= steps - a - b])


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 1000) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by an active set of columns."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], dtype=bool)
    least = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(rounds):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= least:
            break
        active[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (trial <= 0)
            if not low.any():
                break
            part = (x[low] / np.maximum(x[low] - trial[low], 1e-300)).min()
            x += part * (trial - x)
            active &= x > 1e-9 * max(1.0, x.max())
            x[~active] = 0
        x = trial
    return x


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of steps and how many sequences use each, covering the histogram exactly.

    ``histogram[s]`` counts the pieces of s steps; a sequence holds ``len(histogram) - 1`` steps.
    """
    steps = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    choices = filling_combinations(steps)
    uses = np.zeros((steps, len(choices)))
    for column, choice in enumerate(choices):
        np.add.at(uses[:, column], np.array(choice) - 1, 1)
    repeats = nonnegative_least_squares(uses, left[1:].astype(float))
    plan = []
    for column in np.argsort(-repeats, kind="stable"):
        need = uses[:, column].astype(np.int64)
        times = int(min(np.floor(repeats[column] + 1e-6), (left[1:][need > 0] // need[need > 0]).min()))
        if times > 0:
            plan.append((choices[column], times))
            left[1:] -= times * need
    while left.any():
        room, chosen, need = steps, [], np.zeros_like(left)
        for size in range(steps, 0, -1):
            fit = min(int(left[size]), room // size)
            chosen += [size] * fit
            need[size] = fit
            room -= fit * size
        times = int((left[need > 0] // need[need > 0]).min())
        plan.append((tuple(chosen), times))
        left -= times * need
    return plan


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 2048) -> DataFrame:
    """Where every piece of ``docs`` (doc_id, text) lies in the packed sequences.

    Returns one row per piece: doc_id, start (its document's ids before it), length, ids_crc32,
    doc_tokens (the document's ids with its end), sequence_id and offset in the sequence. Null texts count as empty and hold the
    end id alone; repeated rows are packed each; an empty table gives no rows.
    ``window`` is a multiple of STEPS.
    """
    spark, step = docs.sparkSession, window // STEPS
    pieces = saved(cut_documents(docs, tokenizer_path, end_id, window)
                   .withColumn("_step", F.ceil(F.col("length") / step).cast("int")).withColumn("_one", F.lit(1)), "pieces")
    histogram = np.zeros(STEPS + 1, dtype=np.int64)
    for row in pieces.groupBy("_step").count().collect():
        histogram[row["_step"]] = row["count"]
    taken = np.zeros(STEPS + 1, dtype=np.int64)
    first, places = 0, [([], [], []) for _ in range(STEPS + 1)]
    for choice, times in plan_sequences(histogram):
        for slot, size in enumerate(choice):
            for column, value in zip(places[size], (int(taken[size]), first, slot), strict=True):
                column.append(value)
            taken[size] += times
        first += times
    table = spark.createDataFrame([(s, *p) for s, p in enumerate(places) if p[0]],
                                  "_step int, _from array<long>, _sequence array<long>, _slot array<int>")
    bucket = spread_bucket(int(histogram.sum()), F.col("doc_id"), F.col("start"), F.col("ids_crc32"))
    ranked = running_totals(pieces.withColumn("_bucket", bucket), "_step", "_bucket",
                            ["doc_id", "start", "ids_crc32", "length"], "_one", "_rank")
    at = F.expr("size(filter(_from, f -> f <= _rank)) - 1")
    placed = (ranked.join(F.broadcast(table), "_step").withColumn("_at", at)
              .withColumn("sequence_id", F.expr("_sequence[_at] + _rank - _from[_at]"))
              .withColumn("_slot", F.expr("_slot[_at]")))
    before = Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))

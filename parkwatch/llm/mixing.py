"""Mixes sources to target weights, cutting each at its exact budget of words.

Documents take a random place within their source from a hash of their id.
Running totals of word counts in that order say which documents a source's budget
reaches; budgets above a source's size go through it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.llm.tables import ROWS_PER_BUCKET, free_names, numbered, running_totals, saved

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Adds ``target`` to ``sources`` (source_key, source_size), one row per source.

    Sources in order of their key take the weights in turn and split ``share`` times the
    total size. No target exceeds ``most`` times its source's size: the excess goes to the
    others by weight. In order of size per weight, the sources at that limit come
    first; the others share what is left.
    """
    order = Window.orderBy("source_key")
    fill = Window.orderBy(F.col("_cap") / F.col("_weight"), "source_key")
    everything = Window.partitionBy()
    weighted = (sources
                .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)),
                                                    (F.row_number().over(order) - 1) % len(weights) + 1))
                .withColumn("_cap", F.col("source_size") * F.lit(float(most)))
                .withColumn("_left", F.sum("source_size").over(everything) * F.lit(float(share))
                            - F.coalesce(F.sum("_cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
                .withColumn("_open", F.sum("_weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
                .withColumn("_rate", F.col("_left") / F.col("_open")))
    below = F.when(F.col("_rate") * F.col("_weight") <= F.col("_cap"), F.struct(F.col("_cap") / F.col("_weight"), "source_key", "_rate"))
    return (weighted.withColumn("_level", F.min(below).over(everything)["_rate"])
            .withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), "_cap")))
            .select("source_key", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: list[int], share: float = 1.5, most: float = 2.0, seed: int = 0,
                row: str | None = None) -> DataFrame:
    """What the mix takes of each row of ``docs`` (doc_id, text, source).

    Returns doc_id, size (words; null texts have none), source_size, target and taken: the
    words taken, repeats counted. ``taken`` sums to the rounded target in every source; the document at
    the cut gives only its first words. Null sources form one source, the last.
    Reruns agree; equal rows stand side by side. ``row`` names a column that numbers the rows: it is
    returned too, and rows without a doc_id then take their place from their text.
    """
    number = [row] if row else []
    unnamed = [F.when(F.col("doc_id").isNull(), F.col("text"))] if row else []
    bucket_key = F.pmod(F.xxhash64(F.lit(seed), "doc_id", *unnamed), F.lit(1 << 40))
    sized = saved(docs.select(*number, "doc_id", F.concat(F.when(F.col("source").isNull(), "1").otherwise("0"),
                                                 F.coalesce("source", F.lit(""))).alias("source_key"),
                              word_count(F.col("text")).alias("size"), bucket_key.alias("_place")), "mix-sizes")
    sources = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sources, weights, share, most), "mix-targets")
    buckets = sized.count() // ROWS_PER_BUCKET + 1
    placed = sized.withColumn("_bucket", F.floor(F.col("_place") * F.lit(buckets) / F.lit(float(1 << 40))).cast("int"))
    ranged = running_totals(placed, "source_key", "_bucket", ["_place", "doc_id", "size", *number], "size", "_before")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - epochs * F.col("source_size")
    last = F.greatest(F.lit(0), F.least("size", rest - F.col("_before")))
    return (ranged.join(targets, "source_key")
            .select(*number, "doc_id", "size", "source_size", "target", (epochs * F.col("size") + last).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, weights: list[int], share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as it takes them, with the columns of ``docs``.

    The document at a source's cut ends after the last word its budget pays for, and its
    ``n_chars``, if there is such a column, follows. Texts without words are never taken. Further columns
    of ``docs`` may have any names.
    """
    rows, row = numbered(docs, "mix-rows")
    mix, copy = free_names(rows, "_mix", "_copy")
    decided = saved(mix_sources(rows.select(row, "doc_id", "text", "source"), weights, share, most, seed, row=row).where("taken > 0").select(
        row, F.struct("size", "taken").alias(mix)), "mix-taken")
    size, taken = F.col(mix)["size"], F.col(mix)["taken"]
    words_left = F.least(size, taken - F.col(copy) * size)
    after = F.element_at(F.split("text", r"(?<=[^\x20\x09-\x0D])[\x20\x09-\x0D]+", (words_left + 1).cast("int")), -1)
    cut = F.when(words_left < size, F.substring("text", F.lit(1), F.length("text") - F.length(after))).otherwise(F.col("text"))
    rows = (rows.join(decided, row)
            .withColumn(copy, F.explode(F.sequence(F.lit(0), F.ceil(taken / size).cast("int") - 1)))
            .withColumn("text", cut))
    return (rows.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else rows).select(*docs.columns)

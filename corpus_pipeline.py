"""From raw documents to packed training sequences, one stage after another.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is written
before the next stage reads it. All but the last return the columns of ``documents``.
Rows are kept or dropped one by one, also where they have no doc_id or share one, and
``documents`` may have further columns of any name. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwatch.llm.exact_dedup import find_exact_copies
from parkwatch.llm.mixing import mixed_documents
from parkwatch.llm.ngram_join import find_near_duplicates
from parkwatch.llm.packing import pack_documents
from parkwatch.llm.queries import DOCUMENTS, SOURCE_WEIGHTS, WINDOW, tokenizer
from parkwatch.llm.tables import numbered, saved, without
from parkwatch.llm.toxicity import score_texts, train_tagger
from parkwatch.plans.catalog import load


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below 0.5, learned from all labels. Null and empty texts stay."""
    tagger = train_tagger(docs, load(spark, tables_dir, "labels"))
    rows, row = numbered(docs, "toxicity-rows")
    scored = saved(score_texts(tagger, rows, row), "toxicity-scores")
    return without(rows, scored.where("score >= 0.5").select(row), row)


def first_of_each(rows: DataFrame, row: str, groups: DataFrame, *order: Column) -> DataFrame:
    """``rows`` without all but one row of each group of ``groups`` (the number ``row``, group).

    The first by ``order`` stays, then the smallest doc_id, nulls last. Rows in no group stay.
    """
    groups = saved(groups, "row-groups")
    place = F.struct(*order, F.col("doc_id").isNull(), "doc_id", row).alias("place")
    kept = rows.select(row, place).join(groups, row).groupBy("group").agg(F.min("place")[row].alias(row))
    dropped = saved(groups.select(row).join(kept, row, "left_anti"), "dropped-rows")
    return without(rows, dropped, row)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts, the longest as written."""
    rows, row = numbered(docs, "exact-rows")
    copies = find_exact_copies(rows.select(F.col(row).alias("doc_id"), "text")).where("group_size > 1")
    return first_of_each(rows, row, copies.select(F.col("doc_id").alias(row), F.col("keep_id").alias("group")), -F.length(F.coalesce("text", F.lit(""))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each near-duplicate component."""
    rows, row = numbered(docs, "near-rows")
    near = find_near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"))
    return first_of_each(rows, row, near.select(F.col("doc_id").alias(row), F.col("component_id").alias("group")))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    return mixed_documents(docs, SOURCE_WEIGHTS, share=1.5, most=2.0)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences. Null and empty texts hold the end id alone."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"), end_id=1, window=WINDOW)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources to target weights", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = load(spark, tables_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

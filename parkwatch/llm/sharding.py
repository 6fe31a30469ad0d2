"""Weighted rendezvous hashing of records onto shards.

Each shard draws a number from a hash of the record key and the shard, scaled by
the shard's weight; the record goes to the highest. A record's place depends on its
key and the shards alone, and a new shard only takes records, from all others evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwatch.llm.tables import running_totals, saved, spread_bucket


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a key; records with a null key share one shard.

    A shard gets records in proportion to its weight; one of weight 0 gets none.
    """
    draws = [F.struct((F.lit(float(weight)) / -F.log(
        (F.pmod(F.xxhash64(key, F.lit(shard)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52)))).alias("draw"),
        F.lit(shard).alias("shard")) for shard, weight in enumerate(weights) if weight > 0]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """The shard of every row of ``docs`` (doc_id, text) and its slot there.

    ``size`` is the text's UTF-8 bytes plus 8 for its id, ``grown_shard`` the shard
    if there were one more. Slots count from 0 without gaps in each shard. Null texts
    count as empty; repeated doc_ids share a shard and get slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    placed = saved(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
        F.lit(1).alias("_one")), "shards")
    numbered = placed.withColumn("_bucket", spread_bucket(placed.count(), F.col("doc_id"), F.col("text_crc32")))
    return (running_totals(numbered, "shard", "_bucket", ["doc_id", "text_crc32", "size"], "_one", "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))

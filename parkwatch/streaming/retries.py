"""Filters producer retries out of topic streams.

A record is a retry when an earlier record of its topic has the same payload and a
timestamp at most the window before; equal times put the smaller partition
and offset first. Triggers log each record's key, time and payload
hash, and the filter runs over the log, so that a record which arrives late still
decides about those after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RETRY_WINDOW_US = 10 * 60 * 1_000_000

DELIVERIES = "deliveries"

DELIVERY_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("payload", T.StringType())])


def deliveries(records: DataFrame) -> DataFrame:
    """Key, time and payload hash of each record; null for records without a payload."""
    return records.select("topic", "partition", "offset", "timestamp",
                          F.when(F.length("value") > 0, F.sha2("value", 256)).alias("payload"))


def drop_retries(delivered: DataFrame) -> DataFrame:
    """``topic, partition, offset, timestamp`` of every delivery that is not a retry; empty payloads never are."""
    same = Window.partitionBy("topic", "payload").orderBy("timestamp", "partition", "offset")
    since = F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(same))
    full = delivered.where("payload is not null").withColumn("_since", since)
    kept = full.where(F.col("_since").isNull() | (F.col("_since") > RETRY_WINDOW_US)).drop("_since")
    return kept.unionByName(delivered.where("payload is null")).select("topic", "partition", "offset", "timestamp")

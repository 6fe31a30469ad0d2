"""Rebuild the message archive from its topics with damaged payloads repaired."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwatch.functions.messages import MESSAGE_FIELDS, decode_payload, payload_members, payload_text
from parkwatch.functions.repairs import repaired_fields, whole_object
from parkwatch.sources.table_sets import TableSet
from parkwatch.sources.tables import ARCHIVE_TABLE
from parkwatch.sources.topics import RECORD_KEY, distinct_records

QUARANTINE = "quarantine"
REPAIRED = "topic string, partition int, offset long, " + ", ".join(f"{name} string" for name in MESSAGE_FIELDS) + ", repaired boolean"


def repaired_messages(records: DataFrame) -> DataFrame:
    """Each record's place in its topic, its value, and the six fields after repair.

    ``repaired`` tells whether a field changed, ``readable`` whether the value is an object after all.
    """
    # One projection after the other, so that each payload is parsed once for all its fields.
    whole = (distinct_records(records).withColumn("_text", payload_text("value")).withColumn("_before", decode_payload("_text"))
             .withColumn("_whole", whole_object(F.col("_text"), F.col("_before").isNotNull()))
             .withColumn("_members", payload_members("_whole")))
    fields = whole.select(*RECORD_KEY, "value", "_before", F.col("_members").isNotNull().alias("readable"),
                          *repaired_fields(F.col("_whole"), F.col("_members")))
    same = [F.col(name).eqNullSafe(F.col("_before")[name]) for name in MESSAGE_FIELDS]
    return fields.withColumn("repaired", ~F.forall(F.array(*same), lambda s: s)).drop("_before")


def rebuild_archive(records: DataFrame, output: str) -> None:
    """Write the repaired archive of ``records`` as a new version of the table set ``output``.

    The reports read it like any archive. Values that stay undecodable are archived as six nulls, and stand
    unchanged in the table ``quarantine``.
    """
    tables = TableSet(records.sparkSession, output)
    messages = repaired_messages(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written = {ARCHIVE_TABLE: [tables.write(ARCHIVE_TABLE, messages.drop("value", "readable"))],
                   QUARANTINE: [tables.write(QUARANTINE, messages.where(~F.col("readable")).select(*RECORD_KEY, "value"))]}
    finally:
        messages.unpersist()
    tables.switch(lambda _: written)


def read_rebuilt(spark: SparkSession, output: str) -> DataFrame:
    """The repaired messages with their records' places in the topics."""
    return TableSet(spark, output).read(ARCHIVE_TABLE, REPAIRED)

"""Message topics, read and written through Kafka or a file topic.

A topic record has the Kafka source columns: ``key``, ``value`` (bytes),
``topic``, ``partition``, ``offset``, ``timestamp`` and ``timestampType``.
Two transports yield those columns:

* ``kafka``: a broker, given by ``bootstrap_servers``.
* ``files``: a folder of Parquet files of topic records. Records this
  library publishes there are unique. A folder of *overlapping dumps* of a
  topic can hold a record twice with the same (topic, partition, offset);
  for such a transport readers keep one row per record.

Streams start at the earliest offset. Kafka triggers bring 6000 records at most; what a file topic
brings at once is dealt into batches of that size when it is written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkwatch.sources.table_sets import TableSet

DRONE_TOPIC = "drone-messages"
TICKET_TOPIC = "ticket-messages"
ALERT_TOPIC = "drone-alerts"

RECORD_KEY = ["topic", "partition", "offset"]

TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# Record headers, as the Kafka source gives them with includeHeaders.
HEADERS_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.BinaryType(), True),
]))

TOPIC_RECORD_WITH_HEADERS_SCHEMA = T.StructType(
    TOPIC_RECORD_SCHEMA.fields + [T.StructField("headers", HEADERS_TYPE, True)])

MAX_RECORDS_PER_TRIGGER = 6000

# The table of a table set that holds topic records.
RECORDS_TABLE = "records"


@dataclass(frozen=True)
class Transport:
    """Where topics live: ``kafka`` with servers, or ``files`` with a folder."""

    kind: str
    location: str
    options: dict[str, str] = field(default_factory=dict)
    overlapping: bool = False

    @staticmethod
    def kafka(bootstrap_servers: str, **options: str) -> "Transport":
        return Transport("kafka", bootstrap_servers, dict(options))

    @staticmethod
    def files(path: str, overlapping: bool = False, **options: str) -> "Transport":
        """A folder of record files, or a table set with a table of records.

        ``overlapping`` marks dumps that may repeat a record.
        """
        return Transport("files", path, dict(options), overlapping)


def kafka_source_options(transport: Transport, topics: list[str], streaming: bool = True,
                         with_headers: bool = False) -> dict[str, str]:
    """The options a Kafka read of ``topics`` is opened with.

    Reads start at the earliest offsets; streams take at most 6000 offsets
    per micro-batch and batch reads end at the latest offsets. Options given
    with the transport override these.
    """
    options = {
        "kafka.bootstrap.servers": transport.location,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    }
    if streaming:
        options["maxOffsetsPerTrigger"] = str(MAX_RECORDS_PER_TRIGGER)
    else:
        options["endingOffsets"] = "latest"
    if with_headers:
        options["includeHeaders"] = "true"
    options.update(transport.options)
    return options


def kafka_sink_options(transport: Transport, topic: str) -> dict[str, str]:
    """The options a Kafka write to ``topic`` uses; records carry no key."""
    options = {"kafka.bootstrap.servers": transport.location, "topic": topic}
    options.update(transport.options)
    return options


def _kafka_reader(reader, transport: Transport, topics: list[str], streaming: bool, with_headers: bool = False):
    return reader.format("kafka").options(**kafka_source_options(transport, topics, streaming, with_headers)).load()


def read_topics(spark: SparkSession, transport: Transport, topics: list[str],
                with_headers: bool = False) -> DataFrame:
    """Batch read of every record of ``topics``, one row per record."""
    if transport.kind == "kafka":
        return _kafka_reader(spark.read, transport, topics, streaming=False, with_headers=with_headers)
    schema = TOPIC_RECORD_WITH_HEADERS_SCHEMA if with_headers else TOPIC_RECORD_SCHEMA
    tables = TableSet(spark, transport.location)
    if tables.exists():
        records = tables.read(RECORDS_TABLE, schema)
    else:
        records = spark.read.schema(schema).options(**transport.options).parquet(transport.location)
    records = records.where(F.col("topic").isin(topics))
    return distinct_records(records) if transport.overlapping else records


def stream_topics(spark: SparkSession, transport: Transport, topics: list[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of ``topics`` from their earliest records.

    A file topic may bring a record more than once: where dumps overlap, and where a table set's files
    were merged. Streams that write a table set take each record once.
    """
    if transport.kind == "kafka":
        return _kafka_reader(spark.readStream, transport, topics, streaming=True)
    reader = spark.readStream.schema(TOPIC_RECORD_WITH_HEADERS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    tables = TableSet(spark, transport.location)
    path = tables.files_of(RECORDS_TABLE) if tables.exists() else transport.location
    return reader.options(**transport.options).parquet(path).where(F.col("topic").isin(topics))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies from overlapping dumps go.

    Copies of a record are equal in every column, so keeping any one of them
    loses nothing. The aggregation is partial on the map side.
    """
    return records.dropDuplicates(RECORD_KEY)


def as_records(values: DataFrame, topic: str, partition: Column | None = None,
               offset: Column | None = None, timestamp: Column | None = None) -> DataFrame:
    """Give a ``value`` column the topic record columns of a file topic.

    Without explicit columns the partition is the writing task's partition, and
    offsets count up from a number made of the write's start time. Later
    writes start higher, so no two records of a topic share a key.
    """
    row = F.monotonically_increasing_id() % F.lit(1 << 33)
    counted = F.shiftleft(F.unix_millis(F.current_timestamp()), 20) + row
    headers = (F.col("headers") if "headers" in values.columns else F.lit(None)).cast(HEADERS_TYPE)
    return values.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        (partition if partition is not None else F.spark_partition_id()).cast("int").alias("partition"),
        (offset if offset is not None else counted).cast("long").alias("offset"),
        (timestamp if timestamp is not None else F.current_timestamp()).alias("timestamp"),
        F.lit(0).alias("timestampType"),
        headers.alias("headers"),
    )


def publish(values: DataFrame, transport: Transport, topic: str) -> None:
    """Write every row's ``value`` as one record of ``topic``, with no key.

    An optional ``headers`` column (Kafka record headers) travels with it.
    """
    if transport.kind == "kafka":
        cols = [F.col("value").cast("string").alias("value")]
        if "headers" in values.columns:
            cols.append(F.col("headers").cast(HEADERS_TYPE))
        values.select(*cols).write.format("kafka").options(**kafka_sink_options(transport, topic)).save()
        return
    as_records(values, topic).write.mode("append").parquet(transport.location)

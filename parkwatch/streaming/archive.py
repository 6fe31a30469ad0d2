"""Archive message and alert topics with Structured Streaming.

An archive is a table set of its own: the messages, a ledger of its batches and the spans of
offsets it holds. Records are decoded into the six-field message; an undecodable payload is archived
as six nulls and adds nothing to any count. Each message keeps its batch and its record's place in the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parkwatch.functions.messages import as_messages, decode_messages
from parkwatch.sources.table_sets import TableSet
from parkwatch.sources.tables import ARCHIVE_TABLE
from parkwatch.sources.topics import ALERT_TOPIC, DRONE_TOPIC, RECORDS_TABLE, TICKET_TOPIC, Transport, stream_topics
from parkwatch.streaming.alerts import alert_records
from parkwatch.streaming.offsets import LEDGER
from parkwatch.streaming.recorded import BATCHES, start_recorded
from parkwatch.streaming.sinks import StreamPaths

MESSAGE_TOPICS = [TICKET_TOPIC, DRONE_TOPIC]


def archived(records: DataFrame) -> DataFrame:
    """The archive's rows for ``records``."""
    return as_messages(records, ["batch", "topic", "partition", "offset"])


def archived_with_telemetry(records: DataFrame) -> DataFrame:
    """The archive's rows with the source, battery and altitude that newer drones send."""
    return decode_messages(records, keep=["batch", "topic", "partition", "offset"], telemetry=True)


def start_archive(spark: SparkSession, transport: Transport, topics: list[str], paths: StreamPaths, name: str,
                  trigger: dict | None = None, preview: bool = False, telemetry: bool = False) -> StreamingQuery:
    """Start archiving ``topics``; ``preview`` prints the first messages of every trigger.

    An archive can go on with ``telemetry`` at any time: its earlier files stay as they are, and their rows have nulls in the new columns.
    """
    rows = archived_with_telemetry if telemetry else archived
    return start_recorded(stream_topics(spark, transport, topics), {ARCHIVE_TABLE: rows}, paths, name, trigger, preview)


def start_drone_archive(spark: SparkSession, transport: Transport, paths: StreamPaths, trigger: dict | None = None,
                        preview: bool = False) -> StreamingQuery:
    """Archive the drone message topic."""
    return start_archive(spark, transport, [DRONE_TOPIC], paths, "drone-archive", trigger, preview)


def start_unified_archive(spark: SparkSession, transport: Transport, paths: StreamPaths, trigger: dict | None = None,
                          preview: bool = False, telemetry: bool = False) -> StreamingQuery:
    """Archive both message topics, drone reports and ticket backfill, into one table."""
    return start_archive(spark, transport, MESSAGE_TOPICS, paths, "unified-archive", trigger, preview, telemetry)


def start_alert_archive(spark: SparkSession, transport: Transport, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Archive the alert topic; every record is kept, whatever its code."""
    return start_archive(spark, transport, [ALERT_TOPIC], paths, "alert-archive", trigger)


def start_fan_out(spark: SparkSession, transport: Transport, paths: StreamPaths, trigger: dict | None = None,
                  preview: bool = False) -> StreamingQuery:
    """Feed the unified archive and the alert topic from one read of both message topics.

    Both lie in one table set and change together, so that every alert is in the archive too. ``Transport.files``
    over the output folder reads the alert topic. Messages are decoded as they arrive, once for both.
    """
    outputs = {ARCHIVE_TABLE: archived, RECORDS_TABLE: alert_records}
    messages = decode_messages(stream_topics(spark, transport, MESSAGE_TOPICS), keep=["topic", "partition", "offset", "timestamp"])
    return start_recorded(messages, outputs, paths, "fan-out", trigger, preview)


def batch_ledger(spark: SparkSession, archive: str) -> DataFrame:
    """``batch, topic, partition, first_offset, last_offset, records`` of every batch of an archive.

    The archive's rows carry their batch, so that one batch can be read and replayed alone.
    """
    return TableSet(spark, archive).read(BATCHES, LEDGER)

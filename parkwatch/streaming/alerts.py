"""Alert routing and the notification outbox.

The router reads the drone topic only, so a ticket never raises an alert. An
alert is a message whose code is exactly the text ``00``. Each alert is
republished to the alert topic as compact JSON with null fields omitted.
The outbox turns every alert record into one HTML email row; sending the
email is left to a mailer that reads the outbox.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parkwatch.functions.html import alert_body
from parkwatch.functions.locations import location_key
from parkwatch.functions.messages import as_messages, decode_messages, decode_payload, encode_message, is_alert, payload_text
from parkwatch.sources.topics import (ALERT_TOPIC, DRONE_TOPIC, RECORDS_TABLE, Transport, as_records, kafka_sink_options,
                                      stream_topics)
from parkwatch.streaming.recorded import start_recorded
from parkwatch.streaming.sinks import StreamPaths, start_with_state_partitions, triggered

SUBJECT = "Drone Alerting"
CONTENT_TYPE = "text/html"
OUTBOX_TABLE = "outbox"
DISPATCH_TABLE = "dispatches"
DISPATCHES = "partition int, offset long, droneID string, location string, violations long, alerts long, usual_code string"
OUTBOX = "partition int, offset long, recipient string, subject string, content_type string, body string"
# Offsets that each batch of alerts has to itself; a batch holds fewer records.
OFFSETS_PER_BATCH = 1 << 20


def alert_records(records: DataFrame) -> DataFrame:
    """The alerts among message records, as alert topic records.

    Ticket messages never alert. Alerts keep the partition and timestamp of their record, and
    are numbered within each ``batch`` and partition, so that a repeated batch gives the same records.
    """
    drones = records.where(F.col("topic") == DRONE_TOPIC)
    alerts = as_messages(drones, ["batch", "partition", "offset", "timestamp"]).where(is_alert())
    order = Window.partitionBy("batch", "partition").orderBy("offset")
    numbered = alerts.withColumn("_offset", F.col("batch") * OFFSETS_PER_BATCH + F.row_number().over(order) - 1)
    values = numbered.select("partition", "_offset", "timestamp", encode_message().alias("value"))
    return as_records(values, ALERT_TOPIC, F.col("partition"), F.col("_offset"), F.col("timestamp"))


def start_alert_router(spark: SparkSession, source: Transport, sink: Transport, checkpoint: str, trigger: dict | None = None,
                       preview: bool = False) -> StreamingQuery:
    """Republish the drone topic's alerts to the alert topic."""
    records = stream_topics(spark, source, [DRONE_TOPIC])
    if sink.kind != "kafka":
        return start_recorded(records, {RECORDS_TABLE: alert_records}, StreamPaths(sink.location, checkpoint), "alert-router", trigger, preview)
    values = decode_messages(records).where(is_alert()).select(encode_message().alias("value"))
    writer = (values.writeStream.format("kafka").options(**kafka_sink_options(sink, ALERT_TOPIC))
              .option("checkpointLocation", checkpoint).queryName("alert-router"))
    return start_with_state_partitions(spark, lambda: triggered(writer, trigger).start())


def notifications(alert_topic_records: DataFrame, recipient: str) -> DataFrame:
    """One outbox row per alert record whose value is a JSON object.

    Members are looked up by exact key; a string is used verbatim, a number
    or object as its JSON text, and a missing or null member as empty text.
    The code is not filtered again.
    """
    message = F.col("_message")
    decoded = alert_topic_records.select("partition", "offset", decode_payload(payload_text("value")).alias("_message"))
    return decoded.where(message.isNotNull()).select(
        "partition", "offset",
        F.lit(recipient).alias("recipient"),
        F.lit(SUBJECT).alias("subject"),
        F.lit(CONTENT_TYPE).alias("content_type"),
        alert_body(message["droneID"], message["violationCode"], message["time"], message["location"]).alias("body"),
    )


def start_outbox(spark: SparkSession, source: Transport, paths: StreamPaths, recipient: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Fill the outbox from the alert topic, from its earliest record."""
    outputs = {OUTBOX_TABLE: lambda records: notifications(records, recipient)}
    return start_recorded(stream_topics(spark, source, [ALERT_TOPIC]), outputs, paths, "alert-outbox", trigger)


def with_history(alert_topic_records: DataFrame, history: DataFrame) -> DataFrame:
    """Alerts with what ``history`` (location_key, violations, alerts, usual_code) holds about their place."""
    message = F.col("_message")
    decoded = alert_topic_records.select("partition", "offset", decode_payload(payload_text("value")).alias("_message")).where(message.isNotNull())
    placed = decoded.select("partition", "offset", message["droneID"].alias("droneID"), message["location"].alias("location"),
                            location_key(message["location"]).alias("location_key"))
    return (placed.join(history, "location_key", "left")
            .select("partition", "offset", "droneID", "location", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("violations", "alerts")], "usual_code"))


def start_dispatches(spark: SparkSession, source: Transport, history: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Pass each alert on when it arrives, with the history of its place; alerts without one have counts of 0.

    ``history`` is read again for every trigger, so keep it in a written table.
    """
    outputs = {DISPATCH_TABLE: lambda records: with_history(records, history)}
    return start_recorded(stream_topics(spark, source, [ALERT_TOPIC]), outputs, paths, "alert-dispatches", trigger)

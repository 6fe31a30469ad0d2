"""Streaming jobs run over topic dumps, each ``(spark, tables_dir)``.

Each query replays a dump table through the streaming job with an
``availableNow`` trigger into a fresh folder and checkpoint, waits for the
end of the replay, and returns what the job committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwatch.functions.messages import MESSAGE_FIELDS, decode_messages
from parkwatch.operators.places import place_history
from parkwatch.plans.catalog import ALERT_RECORDS, TOPIC_RECORDS, topic_dump
from parkwatch.plans.catalog import archive as messages_of
from parkwatch.session import work_dir
from parkwatch.sources.table_sets import TableSet
from parkwatch.sources.tables import read_archive, write_table
from parkwatch.sources.topics import ALERT_TOPIC, DRONE_TOPIC, TICKET_TOPIC, Transport, read_topics, stream_topics
from parkwatch.streaming import alerts, archive, retries, sessions, windows
from parkwatch.streaming.recorded import start_recorded
from parkwatch.streaming.sinks import StreamPaths, run_to_end, summed

# Recipient of alert notifications in the outbox.
DEFAULT_RECIPIENT = "alerts@parkwatch.invalid"


def _paths(spark: SparkSession, name: str) -> StreamPaths:
    root = work_dir(spark, name)
    return StreamPaths(f"{root}/tables", f"{root}/checkpoint")


def archive_drone_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the drone topic into its own archive and return the archive."""
    paths = _paths(spark, "drone-archive")
    run_to_end([archive.start_drone_archive(spark, topic_dump(tables_dir, TOPIC_RECORDS), paths)])
    return read_archive(spark, paths.output)


def archive_all_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay both message topics into the unified archive and return it."""
    paths = _paths(spark, "unified-archive")
    run_to_end([archive.start_unified_archive(spark, topic_dump(tables_dir, TOPIC_RECORDS), paths)])
    return read_archive(spark, paths.output)


def archive_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the alert topic into its own archive and return it."""
    paths = _paths(spark, "alert-archive")
    run_to_end([archive.start_alert_archive(spark, topic_dump(tables_dir, ALERT_RECORDS), paths)])
    return read_archive(spark, paths.output)


def archive_batch_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay both message topics into the unified archive and return what each of its batches took from the topics."""
    paths = _paths(spark, "archive-ledger")
    run_to_end([archive.start_unified_archive(spark, topic_dump(tables_dir, TOPIC_RECORDS), paths)])
    return archive.batch_ledger(spark, paths.output)


def single_read_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed the archive and the alert topic from one read of both message topics; returns the rows of each sink."""
    paths = _paths(spark, "fan-out")
    run_to_end([archive.start_fan_out(spark, topic_dump(tables_dir, TOPIC_RECORDS), paths)])
    alert_messages = decode_messages(read_topics(spark, Transport.files(paths.output), [ALERT_TOPIC]))
    return (read_archive(spark, paths.output).select(F.lit("archive").alias("sink"), *MESSAGE_FIELDS)
            .unionByName(alert_messages.select(F.lit("alerts").alias("sink"), *MESSAGE_FIELDS)))


def route_drone_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republish the drone topic's alerts to a new alert topic and return its payloads."""
    paths = _paths(spark, "alert-router")
    sink = Transport.files(paths.output)
    run_to_end([alerts.start_alert_router(spark, topic_dump(tables_dir, TOPIC_RECORDS), sink, paths.checkpoint)])
    return read_topics(spark, sink, [ALERT_TOPIC]).select(F.col("value").cast("string").alias("value"))


def alert_notification_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill a notification outbox from the alert topic and return its rows."""
    paths = _paths(spark, "outbox")
    run_to_end([alerts.start_outbox(spark, topic_dump(tables_dir, ALERT_RECORDS), paths, DEFAULT_RECIPIENT)])
    return TableSet(spark, paths.output).read(alerts.OUTBOX_TABLE, alerts.OUTBOX)


def alert_place_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream each alert on to dispatchers with what the archive holds about its place; returns what was passed on."""
    paths = _paths(spark, "alert-dispatches")
    stored = f"{work_dir(spark, 'place-history')}/places"
    write_table(place_history(messages_of(spark, tables_dir)), stored)
    history = spark.read.parquet(stored)
    run_to_end([alerts.start_dispatches(spark, topic_dump(tables_dir, ALERT_RECORDS), history, paths)])
    return TableSet(spark, paths.output).read(alerts.DISPATCH_TABLE, alerts.DISPATCHES)


def _summaries(spark, tables_dir, topics, summarise, schema, name):
    paths = _paths(spark, name)
    run_to_end([windows.start_windowed(spark, topic_dump(tables_dir, TOPIC_RECORDS), topics, summarise, paths, name)])
    return TableSet(spark, paths.output).read(windows.SUMMARIES, schema)


def stream_code_counts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed records per code in hourly windows, summed over the triggers."""
    log = _summaries(spark, tables_dir, windows.MESSAGE_TOPICS, windows.code_counts_per_hour,
                     windows.CODE_COUNTS_SCHEMA, "code-counts-hourly")
    return summed(log, ["window_start", "window_end", "violationCode"])


def stream_alerts_per_drone_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed alerts per drone in one-hour windows sliding every 15 minutes."""
    log = _summaries(spark, tables_dir, [DRONE_TOPIC], windows.alerts_per_drone_window,
                     windows.DRONE_ALERTS_SCHEMA, "drone-alert-windows")
    return summed(log, ["window_start", "window_end", "droneID"])


def stream_drone_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed activity sessions per drone with a 30-minute gap."""
    log = _summaries(spark, tables_dir, [DRONE_TOPIC], sessions.drone_sessions,
                     windows.SESSIONS_SCHEMA, "drone-sessions")
    return sessions.merge_sessions(log)


def stream_daily_hotspots(spark: SparkSession, tables_dir: str, threshold: int = 20) -> DataFrame:
    """Streamed normalised locations with at least ``threshold`` drone reports in a UTC day."""
    log = _summaries(spark, tables_dir, [DRONE_TOPIC], windows.daily_location_reports,
                     windows.HOTSPOTS_SCHEMA, "daily-hotspots")
    return windows.hotspots(summed(log, ["day", "location"]), threshold)


def stream_running_code_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed running totals per code."""
    paths = _paths(spark, "running-code-totals")
    run_to_end([windows.start_running_totals(spark, topic_dump(tables_dir, TOPIC_RECORDS), paths)])
    return TableSet(spark, paths.output).read(windows.TOTALS, windows.TOTALS_SCHEMA)


def stream_dedup_redelivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of both dumps that are not producer retries."""
    paths = _paths(spark, "dedup-retries")
    messages = stream_topics(spark, topic_dump(tables_dir, TOPIC_RECORDS), [DRONE_TOPIC, TICKET_TOPIC])
    alert_stream = stream_topics(spark, topic_dump(tables_dir, ALERT_RECORDS), [ALERT_TOPIC])
    run_to_end([start_recorded(messages.unionByName(alert_stream), {retries.DELIVERIES: retries.deliveries}, paths, "dedup-retries")])
    return retries.drop_retries(TableSet(spark, paths.output).read(retries.DELIVERIES, retries.DELIVERY_SCHEMA))

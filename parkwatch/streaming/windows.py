"""Event-time stream analytics over topic records.

Windows are on the record timestamp (UTC). The records of every trigger are summarised by
themselves and readers add the summaries up, so each record counts
whatever its arrival order, and no window is held in state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parkwatch.functions.dates import utc_day
from parkwatch.functions.locations import location_key
from parkwatch.functions.messages import decode_payload, is_alert, payload_text
from parkwatch.sources.topics import DRONE_TOPIC, TICKET_TOPIC, Transport, stream_topics
from parkwatch.streaming.recorded import Rewritten, start_recorded
from parkwatch.streaming.sinks import StreamPaths

SUMMARIES, TOTALS = "summaries", "totals"
MESSAGE_TOPICS = [DRONE_TOPIC, TICKET_TOPIC]


def _decoded(records: DataFrame) -> DataFrame:
    message = decode_payload(payload_text("value"))
    return records.select("timestamp", message["droneID"].alias("droneID"),
                          message["violationCode"].alias("violationCode"),
                          message["location"].alias("location"))


def code_counts_per_hour(records: DataFrame) -> DataFrame:
    """Records per non-null code in tumbling one-hour windows."""
    rows = _decoded(records).where(F.col("violationCode").isNotNull())
    counts = rows.groupBy(F.window("timestamp", "1 hour"), "violationCode").agg(F.count(F.lit(1)).alias("records"))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "violationCode", "records")


CODE_COUNTS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("violationCode", T.StringType()), T.StructField("records", T.LongType())])


def alerts_per_drone_window(records: DataFrame) -> DataFrame:
    """Alerts per drone in one-hour windows sliding every 15 minutes."""
    rows = _decoded(records).where(F.col("droneID").isNotNull() & is_alert())
    counts = rows.groupBy(F.window("timestamp", "1 hour", "15 minutes"), "droneID").agg(
        F.count(F.lit(1)).alias("alerts"))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "droneID", "alerts")


DRONE_ALERTS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("droneID", T.StringType()), T.StructField("alerts", T.LongType())])


SESSIONS_SCHEMA = T.StructType([
    T.StructField("droneID", T.StringType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("records", T.LongType()),
    T.StructField("alerts", T.LongType())])


def daily_location_reports(records: DataFrame) -> DataFrame:
    """Drone reports per raw location text and UTC day of arrival.

    The stream counts raw spellings; :func:`hotspots` maps the distinct
    spellings to location keys when the counts are read, so no Python runs
    per record inside the stream.
    """
    rows = _decoded(records).where(F.col("location").isNotNull())
    counts = rows.groupBy(F.window("timestamp", "1 day"), "location").agg(F.count(F.lit(1)).alias("reports"))
    return counts.select(utc_day(F.col("window.start")).alias("day"), "location", "reports")


HOTSPOTS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("location", T.StringType()),
    T.StructField("reports", T.LongType())])


def hotspots(daily_spellings: DataFrame, threshold: int) -> DataFrame:
    """``day, location_key, reports`` with at least ``threshold`` reports."""
    keys = daily_spellings.select("location").distinct().withColumn("location_key", location_key("location"))
    per_key = daily_spellings.join(keys, "location").groupBy("day", "location_key").agg(
        F.sum("reports").alias("reports"))
    return per_key.where(F.col("reports") >= threshold)


TOTALS_SCHEMA = "violationCode string, total long"


def running_code_totals(records: DataFrame, totals: DataFrame) -> DataFrame:
    """``totals`` (violationCode, total) with ``records`` counted in; null codes are not counted."""
    codes = _decoded(records).where(F.col("violationCode").isNotNull())
    added = codes.groupBy("violationCode").agg(F.count(F.lit(1)).alias("total"))
    return totals.unionByName(added).groupBy("violationCode").agg(F.sum("total").alias("total"))


def start_running_totals(spark: SparkSession, transport: Transport, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table TOTALS of a table set up to date with every trigger."""
    totals = Rewritten(running_code_totals, TOTALS_SCHEMA)
    return start_recorded(stream_topics(spark, transport, MESSAGE_TOPICS), {TOTALS: totals}, paths, "running-code-totals", trigger)


def start_windowed(spark: SparkSession, transport: Transport, topics: list[str], summarise, paths: StreamPaths,
                   name: str, trigger: dict | None = None) -> StreamingQuery:
    """Write one of the summaries above for every trigger, into the table SUMMARIES of a table set."""
    return start_recorded(stream_topics(spark, transport, topics), {SUMMARIES: summarise}, paths, name, trigger)

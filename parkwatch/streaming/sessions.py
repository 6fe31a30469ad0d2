"""Activity sessions per drone.

A session is a maximal run of a drone's records, ordered by timestamp, in
which each record comes less than the gap after the previous one; it ends
at its last timestamp plus the gap. A record is a session of its own, and
sessions that overlap are one. Micro-batches write the sessions of their own
records; readers merge them by the same rule, in whatever order they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.functions.messages import decode_payload, is_alert, payload_text

GAP = "30 minutes"


def merge_sessions(parts: DataFrame) -> DataFrame:
    """Join overlapping sessions of a drone: ``droneID, session_start, session_end, records, alerts``."""
    order = Window.partitionBy("droneID").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("session_start") < reached, 0).otherwise(1)
    return (parts.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("droneID", "_session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("records").alias("records"), F.sum("alerts").alias("alerts"))
            .drop("_session"))


def drone_sessions(records: DataFrame) -> DataFrame:
    """The sessions that ``records`` alone make up."""
    message = decode_payload(payload_text("value"))
    alert = F.coalesce(is_alert(message["violationCode"]), F.lit(False))
    rows = records.select(message["droneID"].alias("droneID"), F.col("timestamp").alias("session_start"),
                          (F.col("timestamp") + F.expr(f"interval {GAP}")).alias("session_end"),
                          F.lit(1).cast("long").alias("records"), alert.cast("long").alias("alerts"))
    return merge_sessions(rows.where(F.col("droneID").isNotNull()))

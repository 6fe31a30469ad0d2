"""The whole flow: raw CSV feeds in, reports and the alert outbox out.

1. Ingest drone lines and backfill ticket lines to their topics, with the
   short lines quarantined.
2. Feed the unified archive and the alert topic from one read of both message topics.
3. Fill the notification outbox from the alert topic.
4. Write the four reports over the unified archive as CSV.

Every stage has its own output folder and checkpoint under ``root``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from parkwatch.plans import jobs
from parkwatch.sources.topics import Transport
from parkwatch.streaming import alerts, archive
from parkwatch.streaming.sinks import StreamPaths, run_to_end


@dataclass(frozen=True)
class FlowOutputs:
    archive: str
    alert_topic: str
    outbox: str
    quarantine: str
    reports: dict[str, str]


def run_csv_to_reports(spark: SparkSession, drone_lines: DataFrame, ticket_lines: DataFrame, root: str,
                       recipient: str, trigger: dict | None = None) -> FlowOutputs:
    """Run every stage once over the given feed lines; returns the output folders."""
    root = root.rstrip("/")
    messages = Transport.files(f"{root}/topics/messages")
    quarantine = f"{root}/quarantine"
    jobs.ingest_drone_csv(drone_lines, messages, f"{quarantine}/drone")
    jobs.backfill_ticket_csv(ticket_lines, messages, f"{quarantine}/ticket")
    unified = StreamPaths(f"{root}/archive", f"{root}/_checkpoints/archive")
    run_to_end([archive.start_fan_out(spark, messages, unified, trigger)])
    alert_topic = Transport.files(unified.output)
    outbox = StreamPaths(f"{root}/outbox", f"{root}/_checkpoints/outbox")
    run_to_end([alerts.start_outbox(spark, alert_topic, outbox, recipient, trigger)])
    folders = jobs.write_violation_reports(spark, unified.output, f"{root}/viz")
    return FlowOutputs(unified.output, alert_topic.location, outbox.output, quarantine, folders)

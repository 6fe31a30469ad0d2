"""Command-line entry points for the jobs.

Run with ``spark-submit`` (ship the package with ``--py-files``) or
``python -m parkwatch.plans.cli``::

    ingest-drones    --input DIR  (--kafka SERVERS | --topic-dir DIR) [--topic NAME] --quarantine DIR
    backfill-tickets --input DIR  (--kafka SERVERS | --topic-dir DIR) [--topic NAME] --quarantine DIR
    archive          (--kafka SERVERS | --topic-dir DIR) --topics T1,T2 --output DIR --checkpoint DIR [--preview] [--telemetry]
    repair-archive   (--kafka SERVERS | --topic-dir DIR) --topics T1,T2 --output DIR
    route-alerts     (--kafka SERVERS | --topic-dir DIR) --alert-topic-dir DIR --checkpoint DIR [--preview]
    outbox           (--kafka SERVERS | --topic-dir DIR) --output DIR --checkpoint DIR --recipient ADDRESS
    merge-files      --archive DIR
    reports          --archive DIR --output DIR [--append] [--preview]

Streaming commands run until stopped unless ``--once`` is given, which
processes what is available and exits.
"""

from __future__ import annotations

import argparse

from parkwatch.plans import jobs
from parkwatch.plans.repair import rebuild_archive
from parkwatch.session import build_session
from parkwatch.sources.csv_feeds import read_feed_files
from parkwatch.sources.table_sets import TableSet
from parkwatch.sources.tables import ARCHIVE_TABLE
from parkwatch.sources.topics import DRONE_TOPIC, TICKET_TOPIC, Transport, read_topics
from parkwatch.streaming import alerts, archive
from parkwatch.streaming.sinks import StreamPaths


def _transport(args) -> Transport:
    if args.kafka:
        return Transport.kafka(args.kafka)
    return Transport.files(args.topic_dir)


def _trigger(args) -> dict:
    return {"availableNow": True} if args.once else {"processingTime": args.interval}


def _wait(spark, query, once: bool) -> None:
    if once:
        query.awaitTermination()
    else:
        spark.streams.awaitAnyTermination()


def _add_transport(parser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--kafka", help="Kafka bootstrap servers")
    group.add_argument("--topic-dir", help="folder of topic record files")


def _add_stream(parser) -> None:
    parser.add_argument("--once", action="store_true", help="process what is available, then stop")
    parser.add_argument("--interval", default="30 seconds", help="trigger interval of a continuous run")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="parkwatch")
    commands = parser.add_subparsers(dest="command", required=True)
    for name, topic in (("ingest-drones", DRONE_TOPIC), ("backfill-tickets", TICKET_TOPIC)):
        command = commands.add_parser(name)
        command.add_argument("--input", required=True, help="folder of CSV files")
        _add_transport(command)
        command.add_argument("--topic", default=topic)
        command.add_argument("--quarantine", required=True, help="folder of the rejected-lines table")
    command = commands.add_parser("archive")
    _add_transport(command)
    _add_stream(command)
    command.add_argument("--topics", default=f"{TICKET_TOPIC},{DRONE_TOPIC}")
    command.add_argument("--output", required=True)
    command.add_argument("--checkpoint", required=True)
    command.add_argument("--preview", action="store_true")
    command.add_argument("--telemetry", action="store_true", help="also archive the source, battery and altitude of newer drones")
    command = commands.add_parser("repair-archive", help="write a new archive from the topics, with damaged payloads repaired")
    _add_transport(command)
    command.add_argument("--topics", default=f"{TICKET_TOPIC},{DRONE_TOPIC}")
    command.add_argument("--output", required=True)
    command = commands.add_parser("route-alerts")
    _add_transport(command)
    _add_stream(command)
    command.add_argument("--alert-topic-dir", help="file topic for alerts; defaults to the Kafka alert topic")
    command.add_argument("--checkpoint", required=True)
    command.add_argument("--preview", action="store_true")
    command = commands.add_parser("outbox")
    _add_transport(command)
    _add_stream(command)
    command.add_argument("--output", required=True)
    command.add_argument("--checkpoint", required=True)
    command.add_argument("--recipient", required=True)
    command = commands.add_parser("merge-files", help="merge an archive's small files, also while it is written and read")
    command.add_argument("--archive", required=True)
    command = commands.add_parser("reports")
    command.add_argument("--archive", required=True)
    command.add_argument("--output", required=True)
    command.add_argument("--append", action="store_true", help="append instead of overwriting")
    command.add_argument("--preview", action="store_true")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session()
    if args.command in ("ingest-drones", "backfill-tickets"):
        run = jobs.ingest_drone_csv if args.command == "ingest-drones" else jobs.backfill_ticket_csv
        run(read_feed_files(spark, args.input), _transport(args), args.quarantine, topic=args.topic)
    elif args.command == "archive":
        paths = StreamPaths(args.output, args.checkpoint)
        query = archive.start_archive(spark, _transport(args), args.topics.split(","), paths, "archive", _trigger(args), args.preview,
                                      args.telemetry)
        _wait(spark, query, args.once)
    elif args.command == "repair-archive":
        rebuild_archive(read_topics(spark, _transport(args), args.topics.split(",")), args.output)
    elif args.command == "route-alerts":
        sink = Transport.files(args.alert_topic_dir) if args.alert_topic_dir else _transport(args)
        query = alerts.start_alert_router(spark, _transport(args), sink, args.checkpoint, _trigger(args), args.preview)
        _wait(spark, query, args.once)
    elif args.command == "outbox":
        query = alerts.start_outbox(spark, _transport(args), StreamPaths(args.output, args.checkpoint),
                                    args.recipient, _trigger(args))
        _wait(spark, query, args.once)
    elif args.command == "merge-files":
        TableSet(spark, args.archive).merge_files(ARCHIVE_TABLE)
    elif args.command == "reports":
        jobs.write_violation_reports(spark, args.archive, args.output, mode="append" if args.append else "overwrite",
                                     preview=args.preview)


if __name__ == "__main__":
    main()

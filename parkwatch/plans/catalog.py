"""Named tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkwatch.functions.messages import MESSAGE_SCHEMA
from parkwatch.sources.topics import TOPIC_RECORD_SCHEMA, Transport

ARCHIVE = "message_archive"
TOPIC_RECORDS = "topic_records"
ALERT_RECORDS = "alert_records"
DRONE_LINES = "drone_csv_lines"
TICKET_LINES = "ticket_csv_lines"
END_OFFSETS = "topic_end_offsets"
MAIL_LOG = "alert_mail_log"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unified message archive, read with its declared text schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(tables_dir, ARCHIVE))


def records(spark: SparkSession, tables_dir: str, *names: str) -> DataFrame:
    """Topic record tables, unioned."""
    frames = [spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(table_path(tables_dir, n)) for n in names]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def topic_dump(tables_dir: str, name: str) -> Transport:
    """A topic dump table as a file topic a stream can replay.

    A file stream source watches a folder or a glob; the one-character class
    makes a glob that matches exactly this table's file.
    """
    path = table_path(tables_dir, name)
    return Transport.files(path[:-1] + f"[{path[-1]}]", overlapping=True)

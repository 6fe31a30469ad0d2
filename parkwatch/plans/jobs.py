"""Batch jobs: CSV ingest to topics, the four reports, and archive rewrites.

Jobs take their inputs as DataFrames or paths and write to the paths they
are given; they never delete anything.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkwatch.functions.messages import MESSAGE_FIELDS, MESSAGE_SCHEMA, encode_messages
from parkwatch.operators import ingest, reports
from parkwatch.sources import tables
from parkwatch.sources.csv_feeds import DRONE_REQUIRED, TICKET_REQUIRED, header_lines, require_headers
from parkwatch.sources.topics import DRONE_TOPIC, TICKET_TOPIC, Transport, publish

def line_headers() -> F.Column:
    """Record headers naming the source file and line of a published message."""
    return F.array(
        F.struct(F.lit("file").alias("key"), F.col("file").cast("binary").alias("value")),
        F.struct(F.lit("line_no").alias("key"), F.col("line_no").cast("string").cast("binary").alias("value")),
    )


@contextmanager
def bound_lines(lines: DataFrame, feed: str, required: list[str], bind: Callable[[DataFrame], DataFrame]) -> Iterator[DataFrame]:
    """The lines of a feed bound by ``bind`` and persisted, once every file's header holds the ``required`` names."""
    headers = header_lines(lines).persist()
    try:
        require_headers(lines, feed, required)
        bound = bind(lines).persist()
        try:
            yield bound
        finally:
            bound.unpersist()
    finally:
        headers.unpersist()


def ingest_drone_csv(lines: DataFrame, transport: Transport, quarantine_path: str,
                     topic: str = DRONE_TOPIC) -> None:
    """Publish accepted drone CSV lines as six-member JSON messages.

    Fails before publishing anything when a file header lacks a required
    column. Short lines go to the quarantine table with their raw text.
    """
    with bound_lines(lines, "drone", DRONE_REQUIRED, ingest.bind_drone_lines) as bound:
        tables.write_table(ingest.rejected_lines(bound, "drone"), quarantine_path)
        payloads = ingest.drone_payloads(ingest.drone_messages(bound))
        publish(payloads.withColumn("headers", line_headers()), transport, topic)


def backfill_ticket_csv(lines: DataFrame, transport: Transport, quarantine_path: str,
                        topic: str = TICKET_TOPIC) -> None:
    """Publish accepted ticket CSV lines as three-member JSON messages."""
    with bound_lines(lines, "ticket", TICKET_REQUIRED, ingest.bind_ticket_lines) as bound:
        tables.write_table(ingest.rejected_lines(bound, "ticket"), quarantine_path)
        payloads = ingest.ticket_payloads(ingest.ticket_messages(bound))
        publish(payloads.withColumn("headers", line_headers()), transport, topic)


def published_lines(records: DataFrame) -> DataFrame:
    """``file, line_no, value`` of records published by the ingest jobs."""
    headers = F.map_from_entries("headers")
    return records.select(
        F.element_at(headers, F.lit("file")).cast("string").alias("file"),
        F.element_at(headers, F.lit("line_no")).cast("string").cast("long").alias("line_no"),
        F.col("value").cast("string").alias("value"))


def write_violation_reports(spark: SparkSession, archive_path: str, output_path: str,
                            mode: str = "overwrite", preview: bool = False) -> dict[str, str]:
    """Write the four reports as headerless CSV folders under ``output_path``.

    The archive folder is read recursively but through its sink log when it
    has one, so sibling archives are never mixed in. The default overwrite
    makes a rerun idempotent; ``mode="append"`` adds another copy.
    Returns report name to folder.
    """
    messages = tables.read_archive(spark, archive_path, recursive=True)
    counts = reports.grouped_counts(messages).persist()
    try:
        folders = {}
        for name, df in reports.report_rows(counts).items():
            folder = f"{output_path.rstrip('/')}/{name}"
            tables.write_report_csv(df, folder, mode=mode)
            folders[name] = folder
            if preview and name != "violPerDate":
                tables.preview(df)
    finally:
        counts.unpersist()
    return folders


def read_violation_reports(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """The written reports back as ``report, key, count``."""
    frames = []
    for name, folder in folders.items():
        key, count_col, _ = reports.REPORTS[name]
        frames.append(tables.read_report_csv(spark, folder, [key, count_col]))
    return reports.report_suite(dict(zip(folders, frames)))


def append_code_counts(messages: DataFrame, folder: str) -> None:
    """Append the per-code counts to a headerless CSV folder."""
    tables.write_report_csv(reports.count_by_code(messages), folder, mode="append")


def rewrite_partitioned_by_code(messages: DataFrame, path: str) -> None:
    """Write the archive with one folder per code value into a new ``path``.

    Folders are named ``c`` and the code, so that ``''`` has one of its own next
    to null's default folder and ``00``, ``0`` and ``07`` are never read back
    as numbers. The exact code text stays in the data files.
    """
    # Rebalancing on the code lets adaptive execution split a code holding a
    # large share of rows over several writers and merge rare codes.
    (messages.withColumn("code", F.concat(F.lit("c"), "violationCode"))
     .hint("rebalance", "code")
     .write.mode("errorifexists").partitionBy("code").parquet(path))


def read_partitioned_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a code-partitioned archive back with the declared text schema."""
    schema = T.StructType(MESSAGE_SCHEMA.fields + [T.StructField("code", T.StringType(), True)])
    return spark.read.schema(schema).parquet(path).select(*MESSAGE_FIELDS)


def publish_messages(messages: DataFrame, transport: Transport, topic: str) -> None:
    """Publish each message row as a compact JSON record; null fields are omitted."""
    publish(encode_messages(messages), transport, topic)


TICKET_KEY = ["file", "line_no"]
TICKET_SCHEMA = "file string, line_no long, location string, time string, violationCode string, folder int"
TICKET_FOLDERS = 64


def upsert_ticket_messages(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Merge accepted ticket lines into a table keyed by (file, line_no).

    A hash of the source file's name deals the rows into ``TICKET_FOLDERS``
    folders, however many files there are. Only the folders of files present in
    ``lines`` are rewritten: their stored rows whose key is not re-sent are
    kept and re-sent keys are replaced, so re-sending or re-running a file adds
    nothing twice. The kept rows are checkpointed before the folders they came
    from are overwritten; the sent ones do not come from there.
    """
    with bound_lines(lines, "ticket", TICKET_REQUIRED, ingest.bind_ticket_lines) as bound:
        tables.write_table(ingest.rejected_lines(bound, "ticket"), quarantine_path)
        folder = F.pmod(F.crc32(F.coalesce("file", F.lit("")).cast("binary")), F.lit(TICKET_FOLDERS)).cast("int")
        incoming = ingest.ticket_messages(bound).select(*TICKET_KEY, "location", "time", "violationCode", folder.alias("folder"))
        jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path)
        exists = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)
        if exists:
            stored = spark.read.schema(TICKET_SCHEMA).parquet(table_path)
            sent = incoming.select(*[F.col(name).alias(f"sent_{name}") for name in TICKET_KEY])
            same_key = [F.col(name).eqNullSafe(F.col(f"sent_{name}")) for name in TICKET_KEY]
            kept = (stored.join(F.broadcast(incoming.select("folder").distinct()), "folder", "left_semi")
                    .join(sent, same_key, "left_anti"))
            incoming = incoming.unionByName(kept.checkpoint())
        (incoming.hint("rebalance", "folder").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("folder").parquet(table_path))


def read_ticket_messages(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(TICKET_SCHEMA).parquet(table_path).select(*TICKET_KEY, "location", "time", "violationCode")

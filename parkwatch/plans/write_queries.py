"""Queries whose answer is what a writing job wrote, each ``(spark, tables_dir)``.

Each run writes into a new folder under the session's checkpoint folder and
returns the written data read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwatch.operators import reports
from parkwatch.plans import jobs
from parkwatch.plans.catalog import ARCHIVE, archive, table_path
from parkwatch.plans.star_schema import load_violations, violations_by_place
from parkwatch.session import work_dir
from parkwatch.sources import tables
from parkwatch.sources.topics import Transport, read_topics

PUBLISH_TOPIC = "message-replay"


def violation_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four reports over the archive and read them back."""
    root = work_dir(spark, "reports")
    folders = jobs.write_violation_reports(spark, table_path(tables_dir, ARCHIVE), f"{root}/viz")
    return jobs.read_violation_reports(spark, folders)


def append_report_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-code report appended twice to one folder, read back as text."""
    folder = f"{work_dir(spark, 'append-rerun')}/top10Viol"
    messages = archive(spark, tables_dir)
    jobs.append_code_counts(messages, folder)
    jobs.append_code_counts(messages, folder)
    return tables.read_report_csv(spark, folder, ["violationCode", reports.CODE_COUNT])


def partitioned_archive_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive rewritten with one folder per code, read back."""
    path = f"{work_dir(spark, 'partitioned-archive')}/archive"
    jobs.rewrite_partitioned_by_code(archive(spark, tables_dir), path)
    return jobs.read_partitioned_archive(spark, path)


def publish_table_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive row published as a compact JSON record; the records read back."""
    topic = Transport.files(f"{work_dir(spark, 'publish')}/topic")
    jobs.publish_messages(archive(spark, tables_dir), topic, PUBLISH_TOPIC)
    return read_topics(spark, topic, [PUBLISH_TOPIC]).select(F.col("value").cast("string").alias("value"))


def violation_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations loaded into fact and place tables, drone reports first and then tickets, and read back."""
    root = f"{work_dir(spark, 'star-schema')}/violations"
    messages = archive(spark, tables_dir)
    load_violations(spark, messages.where("droneID is not null"), root, "drone reports")
    load_violations(spark, messages.where("droneID is null"), root, "tickets")
    return violations_by_place(spark, root)

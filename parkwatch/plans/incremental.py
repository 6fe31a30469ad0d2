"""The four violation reports, brought up to date from new messages only.

A table set holds the counts of every report group. A run takes the topics' new records, adds
their counts and writes the reports anew. The version of the set before the run tells how each count changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwatch.functions.messages import decode_messages
from parkwatch.operators import reports
from parkwatch.sources.table_sets import TableSet
from parkwatch.sources.tables import write_report_csv
from parkwatch.sources.topics import Transport, stream_topics
from parkwatch.streaming.archive import MESSAGE_TOPICS
from parkwatch.streaming.recorded import Rewritten, start_recorded
from parkwatch.streaming.sinks import StreamPaths, run_to_end

COUNTS = "report_counts"
COUNTS_SCHEMA = "dim string, key string, count long"


def add_counts(records: DataFrame, counts: DataFrame) -> DataFrame:
    """``counts`` with the messages of ``records`` counted in."""
    new = reports.grouped_counts(decode_messages(records))
    return counts.unionByName(new).groupBy("dim", "key").agg(F.sum("count").alias("count"))


def update_reports(spark: SparkSession, source: Transport, paths: StreamPaths, output: str) -> DataFrame:
    """Count what is new in both message topics, write each report to a folder of its own below ``output`` and return them.

    Returns report, key, count and previous: the group's count before this run, 0 if it had none. A run that is
    repeated after a failure counts nothing twice, and one without new records changes no count.
    """
    tables = TableSet(spark, paths.output)
    before, _ = tables.current()
    run_to_end([start_recorded(stream_topics(spark, source, MESSAGE_TOPICS), {COUNTS: Rewritten(add_counts, COUNTS_SCHEMA)}, paths, "report-counts")])
    rows = reports.report_rows(tables.read(COUNTS, COUNTS_SCHEMA))
    for name, report in rows.items():
        write_report_csv(report, f"{output.rstrip('/')}/{name}")
    dims = F.create_map(*[F.lit(x) for name, (dim, _, _) in reports.REPORTS.items() for x in (name, dim)])
    now = reports.report_suite(rows).withColumn("dim", dims[F.col("report")]).alias("now")
    old = tables.read(COUNTS, COUNTS_SCHEMA, before).alias("old")
    same = (F.col("now.dim") == F.col("old.dim")) & F.col("now.key").eqNullSafe(F.col("old.key"))
    return now.join(old, same, "left").select("report", "now.key", "now.count", F.coalesce("old.count", F.lit(0)).alias("previous"))

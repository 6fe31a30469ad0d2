"""Streaming jobs agree with batch answers and brute force, across restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from parkwatch.functions.locations import location_key
from parkwatch.operators import reports
from parkwatch.plans import feed_queries, stream_queries
from parkwatch.plans.catalog import ALERT_RECORDS, TOPIC_RECORDS, records
from parkwatch.streaming.retries import drop_retries
from parkwatch.streaming.sessions import merge_sessions
from tests.compare import spark_bag


def test_csv_to_reports_equals_reports_over_parsed_feeds(spark, sf0001):
    flowed = feed_queries.csv_to_reports_end_to_end(spark, sf0001)
    direct = reports.report_suite(reports.report_rows(reports.grouped_counts(feed_queries.union_feeds(spark, sf0001))))
    assert spark_bag(flowed) == spark_bag(direct, flowed.columns)


STREAMED = [
    stream_queries.stream_code_counts_per_hour, stream_queries.stream_running_code_totals,
    stream_queries.stream_alerts_per_drone_window, stream_queries.stream_drone_sessions,
    stream_queries.stream_dedup_redelivered,
]


@pytest.fixture(scope="module")
def shuffled_tables(spark, sf0001):
    """The topic tables dealt at random over hundreds of files, so that they arrive in several batches."""
    root = tempfile.mkdtemp(prefix="shuffled-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    for name, files in ((TOPIC_RECORDS, 300), (ALERT_RECORDS, 20)):
        dump = spark.read.parquet(f"{sf0001}/{name}.parquet")
        dump.repartition(files, F.rand(7)).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("query", STREAMED, ids=lambda q: q.__name__)
def test_arrival_order_changes_nothing(spark, sf0001, shuffled_tables, query):
    assert spark_bag(query(spark, shuffled_tables)) == spark_bag(query(spark, sf0001))


def test_a_late_record_does_not_join_a_later_session(spark):
    # Made-up partial sessions; the second batch brings a record from before the first one's.
    parts = [("D1", "10:00", "10:30", 1, 0), ("D1", "09:12", "09:42", 1, 1), ("D1", "10:29", "10:59", 2, 0), ("D1", "10:59", "11:29", 1, 0)]
    rows = spark.createDataFrame(parts, "droneID string, a string, b string, records long, alerts long").selectExpr(
        "droneID", "timestamp('2024-01-01 ' || a) session_start", "timestamp('2024-01-01 ' || b) session_end", "records", "alerts")
    got = sorted((r.session_start.strftime("%H:%M"), r.session_end.strftime("%H:%M"), r.records, r.alerts) for r in merge_sessions(rows).collect())
    assert [g[2:] for g in got] == [(1, 1), (3, 0), (1, 0)]


def test_retry_window_is_exact_to_the_microsecond(spark):
    # Made-up deliveries of one payload: ten minutes apart, and then ten minutes and 400 microseconds.
    rows = spark.sql("""select 't' topic, 0 partition, offset, timestamp_micros(at) timestamp, 'p' payload
                        from values (0L, 0L), (1L, 600000000L), (2L, 1200000400L) as v(offset, at)""")
    assert sorted(r.offset for r in drop_retries(rows).collect()) == [0, 2]

"""The keyed ticket table: its folders do not grow in number with the source files, and re-sent lines replace their rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from parkwatch.plans.jobs import TICKET_FOLDERS, read_ticket_messages, upsert_ticket_messages
from parkwatch.session import work_dir

HEADER = "House Number,Street Name,Issue Date,Violation Code"


def feed(spark, files, code):
    # Tickets made up for this test.
    rows = [row for name in files for row in ((name, 1, HEADER), (name, 2, f"1,Main St,01/02/2020,{code}"), (name, 3, "2,,,"))]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def test_many_files_share_a_bounded_number_of_folders(spark):
    root = work_dir(spark, "ticket-table-test")
    names = [f"export-{i}.csv" for i in range(3 * TICKET_FOLDERS)]
    upsert_ticket_messages(spark, feed(spark, names, "07"), f"{root}/tickets", f"{root}/rejected/1")
    upsert_ticket_messages(spark, feed(spark, names[:5], "21"), f"{root}/tickets", f"{root}/rejected/2")
    got = read_ticket_messages(spark, f"{root}/tickets").collect()
    assert sorted((r.file, r.line_no, r.location, r.time, r.violationCode) for r in got) == sorted(
        (name, 2, "1 Main St", "01/02/2020", "21" if name in names[:5] else "07") for name in names)
    assert len([name for name in os.listdir(f"{root}/tickets") if "=" in name]) <= TICKET_FOLDERS


def test_headers_are_read_once_for_the_check_and_the_binding(spark):
    root = work_dir(spark, "ticket-headers-test")
    read = spark.sparkContext.accumulator(0)

    def counted(line):
        read.add(line == HEADER)
        return line

    lines = feed(spark, ["a.csv", "b.csv"], "07").withColumn("line", F.udf(counted)("line"))
    upsert_ticket_messages(spark, lines, f"{root}/tickets", f"{root}/rejected")
    assert read_ticket_messages(spark, f"{root}/tickets").count() == 2
    assert read.value == 2


def test_only_kept_rows_are_checkpointed(spark, monkeypatch):
    root = work_dir(spark, "ticket-kept-test")
    upsert_ticket_messages(spark, feed(spark, ["a.csv"], "07"), f"{root}/tickets", f"{root}/rejected/1")
    frame, checkpointed = type(spark.range(1)), []
    checkpoint = frame.checkpoint

    def noted(df, *args):
        checkpointed.append(sorted(r.line_no for r in df.collect()))
        return checkpoint(df, *args)

    monkeypatch.setattr(frame, "checkpoint", noted)
    # Tickets made up for this test.
    sent = spark.createDataFrame([("a.csv", 1, HEADER), ("a.csv", 5, "9,Elm St,01/03/2020,21")], "file string, line_no long, line string")
    for _ in range(2):
        upsert_ticket_messages(spark, sent, f"{root}/tickets", f"{root}/rejected/2")
        got = read_ticket_messages(spark, f"{root}/tickets").collect()
        assert sorted((r.line_no, r.violationCode) for r in got) == [(2, "07"), (5, "21")]
    assert checkpointed == [[2], [2]]

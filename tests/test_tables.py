"""Table scans and writes: recursive listing, options, append and sink logs."""

from __future__ import annotations

import os
import tempfile

import pytest

from parkwatch.functions.messages import MESSAGE_FIELDS
from parkwatch.plans import jobs
from parkwatch.sources import tables
from parkwatch.sources.csv_feeds import read_feed_files
from parkwatch.streaming.sinks import CheckpointMismatchError, StreamPaths, run_to_end, start_file_sink


def scratch(spark) -> str:
    return tempfile.mkdtemp(prefix="tables-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))


def messages(spark, n: int):
    # Made-up messages for the test.
    rows = [(f"D{i}", f"{i} Elm St", "01/02/2023", "00" if i % 2 else "07", "", "null") for i in range(n)]
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in MESSAGE_FIELDS))


def test_append_keeps_both_copies_and_recursive_scan_finds_nested_files(spark):
    root = scratch(spark)
    tables.write_table(messages(spark, 3), f"{root}/t/a")
    tables.write_table(messages(spark, 3), f"{root}/t/a")
    tables.write_table(messages(spark, 2), f"{root}/t/b/c")
    assert tables.read_table(spark, f"{root}/t/a").count() == 6
    assert tables.read_table(spark, f"{root}/t").count() == 8
    assert tables.read_archive(spark, f"{root}/t").where("violationCode = '07'").count() == 5


def test_options_replace_the_recursive_default(spark):
    root = scratch(spark)
    tables.write_table(messages(spark, 2), f"{root}/csv", fmt="csv", options={"header": "true"})
    df = tables.read_table(spark, f"{root}/csv", fmt="csv", options={"header": "true"})
    assert df.columns == MESSAGE_FIELDS and df.count() == 2


def test_a_sink_folder_is_read_through_its_log(spark):
    root = scratch(spark)
    source = f"{root}/in"
    tables.write_table(messages(spark, 4), source)
    stream = spark.readStream.schema(messages(spark, 1).schema).parquet(source)
    paths = StreamPaths(f"{root}/archive", f"{root}/checkpoint")
    run_to_end([start_file_sink(stream, paths, "log-read")])
    # A stray file beside the committed ones is not part of the archive.
    tables.write_table(messages(spark, 5), os.path.join(paths.output, "stray"))
    assert tables.read_archive(spark, paths.output, recursive=False).count() == 4
    with pytest.raises(CheckpointMismatchError):
        start_file_sink(stream, StreamPaths(paths.output, f"{root}/new-checkpoint"), "log-read")


def test_report_csv_keeps_spaces_empty_text_and_nulls(spark):
    root = scratch(spark)
    df = spark.createDataFrame([(" OAK LN ", 2), ("", 1), (None, 0)], "location string, n long")
    tables.write_report_csv(df, f"{root}/r")
    back = {r.location: r.n for r in tables.read_report_csv(spark, f"{root}/r", ["location", "n"]).collect()}
    assert back == {" OAK LN ": "2", "": "1", None: "0"}


def test_report_keys_with_line_breaks_read_back(spark):
    # Made-up messages whose places hold line breaks and quotes.
    places = ["1 Elm\nRoad", 'a "b"\r\n, c', "\n", "plain", "\\"]
    rows = messages(spark, 1).drop("location").crossJoin(spark.createDataFrame([(p,) for p in places], "location string"))
    root = scratch(spark)
    tables.write_table(rows, f"{root}/archive")
    written = jobs.read_violation_reports(spark, jobs.write_violation_reports(spark, f"{root}/archive", f"{root}/viz"))
    assert {(r.key, r["count"]) for r in written.where("report = 'topViolPerLoc'").collect()} == {(p, 1) for p in places}


def test_feed_files_are_numbered_across_splits(spark):
    root = scratch(spark)
    # Made-up drone report lines, enough to span many input splits.
    lines = ["id,address,date,violationCode,imageId,imageCode,"] + [
        f"D{i},{i} Elm Road,01/02/2023,{i % 90},{i % 7},img{i}," for i in range(20000)]
    os.makedirs(f"{root}/in/sub")
    for name in ("a.csv", "sub/b.csv"):
        with open(f"{root}/in/{name}", "w", encoding="utf-8") as handle:
            handle.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_feed_files(spark, f"{root}/in")
        assert got.rdd.getNumPartitions() > 4
        rows = {(r.file.rsplit("/", 1)[-1], r.line_no): r.line for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = {(name, i + 1): line for name in ("a.csv", "b.csv") for i, line in enumerate(lines)}
    assert rows == expected

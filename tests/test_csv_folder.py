"""The landing-folder watcher on made-up drone files, one of them read by many tasks."""

from __future__ import annotations

import json

from parkwatch.plans.jobs import published_lines
from parkwatch.session import work_dir
from parkwatch.streaming.csv_folder import start_csv_folder_ingest
from parkwatch.streaming.sinks import run_to_end

HEADER = "id,address,date,violationCode,imageId,imageCode,"


def test_lines_of_split_files_keep_their_numbers(spark, tmp_path):
    landing, root = tmp_path / "landing", work_dir(spark, "watch")
    (landing / "a").mkdir(parents=True)
    large = [HEADER + "\r", *[f"D{i},{i} Elm Road,1/02/2023,21,{i},img{i},\r" for i in range(2, 3000)]]
    large[1000] = "D1001,short,,"
    large[2000] = ""
    (landing / "a" / "large.csv").write_bytes("\n".join(large).encode())
    (landing / "no-code.csv").write_text("id,address\nD1,x\n")
    args = (landing.as_uri(), *[f"{root}/{name}" for name in ("topic", "quarantine", "headers", "checkpoint")])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        run_to_end([start_csv_folder_ingest(spark, *args)])
        (landing / "later.csv").write_text(HEADER + "\nD7,7 Elm Road,1/02/2023,00,,null,\n")
        run_to_end([start_csv_folder_ingest(spark, *args)])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    topic, quarantine, headers = (spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/{name}") for name in ("topic", "quarantine", "headers"))
    got = {(r.file, r.line_no): json.loads(r.value)["droneID"] for r in published_lines(topic).collect()}
    assert got == {("a/large.csv", i): f"D{i}" for i in range(2, 3000) if i not in (1001, 2001)} | {("later.csv", 2): "D7"}
    assert topic.count() == len(got)
    assert [(r.file, r.line_no) for r in quarantine.collect()] == [("a/large.csv", 1001)]
    assert [r.file for r in headers.collect()] == ["no-code.csv"]

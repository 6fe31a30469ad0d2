"""Long CSV fields, line ends and payloads that are not one JSON object; all rows are made up."""

from __future__ import annotations

from parkwatch.functions.csv_text import split_csv_line, strip_line_end
from parkwatch.plans.jobs import read_partitioned_archive, rewrite_partitioned_by_code
from parkwatch.session import work_dir
from parkwatch.sources.topics import RECORD_KEY, Transport, publish, read_topics


def test_long_quoted_fields_split(spark):
    note = "x" * 200_000 + '""' + ", y"
    row = spark.createDataFrame([(f'a,"{note}",b',)], "line string").select(split_csv_line("line").alias("f")).first()
    assert row.f == ["a", note.replace('""', '"'), "b"]


def test_one_final_carriage_return_goes(spark):
    rows = spark.createDataFrame([("a\r",), ("a\r\r",), ("a\r\n",), ("a",)], "line string").select(strip_line_end("line").alias("l"))
    assert [r.l for r in rows.collect()] == ["a", "a\r", "a\r\n", "a"]


def test_two_writes_share_no_record_key(spark):
    topic = Transport.files(work_dir(spark, "twice"))
    for _ in range(2):
        publish(spark.range(50).selectExpr("cast(id as string) value"), topic, "t")
    assert read_topics(spark, topic, ["t"]).select(*RECORD_KEY).distinct().count() == 100


def test_empty_and_null_codes_have_folders_of_their_own(spark):
    path = work_dir(spark, "codes")
    rows = spark.sql("""select 'D1' droneID, 'x' location, 't' time, code violationCode, '' imageID, 'null' image
                        from values (''), (null), ('00'), ('0') as v(code)""")
    rewrite_partitioned_by_code(rows, path)
    folders = {r.folder for r in spark.read.parquet(path).selectExpr("regexp_extract(_metadata.file_path, 'code=([^/]*)/', 1) folder").collect()}
    assert folders == {"c", "__HIVE_DEFAULT_PARTITION__", "c00", "c0"}
    assert {r.violationCode for r in read_partitioned_archive(spark, path).collect()} == {"", None, "00", "0"}

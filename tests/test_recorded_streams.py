"""Streams that write table sets: batch bounds, restarts, failures, merges and readers meanwhile."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from parkwatch.plans.catalog import TOPIC_RECORDS, records
from parkwatch.session import work_dir
from parkwatch.sources.table_sets import TableSet
from parkwatch.sources.tables import ARCHIVE_TABLE, read_archive
from parkwatch.sources.topics import Transport
from parkwatch.streaming import archive
from parkwatch.streaming.offsets import SPANS, not_taken, spans_of
from parkwatch.streaming.recorded import TAKEN, take_records
from parkwatch.streaming.sinks import StreamPaths


@pytest.fixture
def paths(spark):
    root = work_dir(spark, "recorded")
    return StreamPaths(f"{root}/archive", f"{root}/checkpoint")


def ledger_laws(spark, folder, dump, most):
    rows = archive.batch_ledger(spark, folder).toPandas().sort_values("batch")
    assert rows.groupby("batch").records.sum().max() <= most
    offsets = {key: set(g.offset) for key, g in dump.select("topic", "partition", "offset").distinct().toPandas().groupby(["topic", "partition"])}
    for key, part in rows.groupby(["topic", "partition"]):
        assert (part.first_offset.to_numpy()[1:] > part.last_offset.to_numpy()[:-1]).all()
        for r in part.itertuples():
            assert r.records == sum(r.first_offset <= o <= r.last_offset for o in offsets[key])
    assert rows.records.sum() == sum(map(len, offsets.values()))
    return rows


def read_archive_rows(spark, paths):
    tables = TableSet(spark, paths.output)
    return tables.read(ARCHIVE_TABLE, "batch long").count()


def test_spans_hold_exactly_the_offsets_taken(spark):
    taken = [("t", 0, o) for o in [0, 1, 2, 5, 6, 4095, 4096, 4097, 9000]] + [("u", 1, 3)]
    schema = "topic string, partition int, offset long"
    spans = spans_of(spark.createDataFrame(taken, schema))
    assert {tuple(r) for r in spans.collect()} == {("t", 0, 0, 2), ("t", 0, 5, 6), ("t", 0, 4095, 4097), ("t", 0, 9000, 9000), ("u", 1, 3, 3)}
    asked = spark.createDataFrame([("t", 0, o) for o in range(9100)] + [("u", 1, 3), ("u", 2, 3)], schema)
    left = {tuple(r) for r in not_taken(asked, spans).collect()}
    assert left == {tuple(r) for r in asked.collect()} - set(taken)


def test_new_records_are_read_once_and_repeated_ones_left_out(spark, paths):
    tables, read = TableSet(spark, paths.output), spark.sparkContext.accumulator(0)

    def counted(offset):
        read.add(1)
        return offset

    for offsets, held in ((range(10), 10), (range(10, 20), 20), (range(15, 25), 25), (range(5), 25)):
        # Records made up for this test.
        dump = spark.createDataFrame([("t", 0, o, "{}") for o in offsets], "topic string, partition int, offset long, value string")
        take_records(tables, dump.withColumn("offset", F.udf(counted, "long")("offset")), {ARCHIVE_TABLE: archive.archived})
        rows = tables.read(ARCHIVE_TABLE, "offset long").collect()
        assert sorted(r.offset for r in rows) == list(range(held))
        assert [tuple(r) for r in tables.read(TAKEN, SPANS).collect()] == [("t", 0, 0, held - 1)]
    assert read.value == 35


def test_fan_out_parses_each_payload_once(spark, sf0001, paths, monkeypatch):
    plans = []

    def noted(records, outputs, *_):
        plans.extend([records, *[output(records.withColumn("batch", F.lit(1))) for output in outputs.values()]])

    monkeypatch.setattr(archive, "start_recorded", noted)
    monkeypatch.setattr(archive, "stream_topics", lambda *_: records(spark, sf0001, TOPIC_RECORDS))
    archive.start_fan_out(spark, Transport.files("unused"), paths)
    arrived, *outputs = plans
    parsed = [df._jdf.queryExecution().analyzed().toString().count("AS _message") for df in (arrived, *outputs)]
    assert parsed == [1, 1, 1]

"""Streams that write what they take from topics into a table set, each record once.

Every trigger reads its records once and writes all tables from them. The new rows, the spans of offsets taken and the
ledger of batches become visible in one switch. So a trigger that is repeated after a failure finds its records
taken, and a topic whose files overlap, arrive in any order or are replayed with a new checkpoint adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parkwatch.sources.table_sets import Tables, TableSet
from parkwatch.sources.topics import MAX_RECORDS_PER_TRIGGER, distinct_records
from parkwatch.streaming.offsets import LEDGER, SPANS, dealt, joined_spans, ledger_rows, not_taken, overlap, spans_of
from parkwatch.streaming.sinks import StreamPaths, start_with_state_partitions, triggered

TAKEN, BATCHES = "taken_spans", "ledger"
SPAN_COLUMNS = [c.split()[0] for c in SPANS.split(", ")]


@dataclass(frozen=True)
class Rewritten:
    """A table that each trigger replaces: ``update(records, table)`` gives its new rows."""

    update: Callable[[DataFrame, DataFrame], DataFrame]
    schema: str


def take_records(tables: TableSet, records: DataFrame, outputs: dict[str, Callable[[DataFrame], DataFrame] | Rewritten],
                 batch_records: int = MAX_RECORDS_PER_TRIGGER, preview: bool = False) -> None:
    """Write the outputs of those ``records`` that ``tables`` has not taken yet, and switch to them.

    Outputs get the columns of ``records`` and ``batch``. The source is read once; records are compared one by one with
    what was taken only if their spans overlap it, as after a failure or where files repeat records.
    """
    old = tables.read(TAKEN, SPANS)
    last = tables.read(BATCHES, LEDGER).agg(F.max("batch")).first()[0] or 0
    new = single = distinct_records(records).persist(StorageLevel.MEMORY_AND_DISK)
    arrived = spans_of(single).select(*SPAN_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if last and overlap(old, arrived):
            new = not_taken(single, old).persist(StorageLevel.MEMORY_AND_DISK)
        fresh = dealt(new, batch_records, last)
        if fresh is None:
            return
        added = {BATCHES: tables.write(BATCHES, ledger_rows(fresh).coalesce(1))}
        replaced = {TAKEN: tables.write(TAKEN, joined_spans(old, arrived).select(*SPAN_COLUMNS).coalesce(1))}
        for name, output in outputs.items():
            if isinstance(output, Rewritten):
                replaced[name] = tables.write(name, output.update(fresh, tables.read(name, output.schema)))
                continue
            rows = output(fresh)
            added[name] = tables.write(name, rows)
            if preview:
                rows.show(truncate=False)
    finally:
        for kept in (new, arrived, single):
            kept.unpersist()

    def switched(now: Tables) -> Tables:
        return now | {name: [*now.get(name, []), folder] for name, folder in added.items()} | {name: [folder] for name, folder in replaced.items()}

    tables.switch(switched)


def start_recorded(records: DataFrame, outputs: dict[str, Callable[[DataFrame], DataFrame] | Rewritten], paths: StreamPaths, name: str,
                   trigger: dict | None = None, preview: bool = False) -> StreamingQuery:
    """Run :func:`take_records` on every trigger of the stream ``records``, into the table set ``paths.output``."""
    spark: SparkSession = records.sparkSession

    def handle(batch: DataFrame, _: int) -> None:
        take_records(TableSet(batch.sparkSession, paths.output), batch, outputs, preview=preview)

    writer = records.writeStream.queryName(name).option("checkpointLocation", paths.checkpoint).foreachBatch(handle)
    return start_with_state_partitions(spark, lambda: triggered(writer, trigger).start())

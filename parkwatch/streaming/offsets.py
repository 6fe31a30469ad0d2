"""Which topic offsets a stream has taken, and how its records are dealt over batches.

Offsets taken are held as spans without gaps, per topic partition: their number grows with the gaps in what
arrived and not with the records. Offsets are compared with spans and turned into spans block by block,
so that a partition with most of the records is handled by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
PARTITION = ["topic", "partition"]
SPANS = "topic string, partition int, first_offset long, last_offset long"
LEDGER = "batch long, topic string, partition int, first_offset long, last_offset long, records long"


def _joined(spans: DataFrame) -> DataFrame:
    """``spans`` with those joined that overlap or follow each other."""
    order = Window.partitionBy(*PARTITION).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first_offset") <= reached + 1, 0).otherwise(1)
    return (spans.withColumn("_opens", opens).withColumn("_span", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*PARTITION, "_span").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("_span"))


def spans_of(records: DataFrame) -> DataFrame:
    """The spans that ``records`` (topic, partition, offset) cover."""
    blocks = records.groupBy(*PARTITION, F.floor(F.col("offset") / BLOCK)).agg(F.array_sort(F.collect_set("offset")).alias("_o"))
    ends = [F.expr(f"filter(_o, (o, i) -> coalesce(get(_o, i {side} 1) != o {side} 1, true))") for side in "-+"]
    single = (blocks.select(*PARTITION, F.explode(F.arrays_zip(ends[0].alias("first_offset"), ends[1].alias("last_offset"))).alias("_span"))
              .select(*PARTITION, "_span.*"))
    return _joined(single)


def joined_spans(*spans: DataFrame) -> DataFrame:
    """All spans as one table without overlaps."""
    together = spans[0]
    for more in spans[1:]:
        together = together.unionByName(more)
    return _joined(together)


def overlap(spans: DataFrame, others: DataFrame) -> bool:
    """Whether two tables of spans share an offset. Spans of one table share none with each other."""
    order = Window.partitionBy(*PARTITION).orderBy("first_offset", "last_offset")
    together = spans.unionByName(others).withColumn("_reached", F.lag("last_offset").over(order))
    return not together.where(F.col("_reached") >= F.col("first_offset")).isEmpty()


def not_taken(records: DataFrame, spans: DataFrame) -> DataFrame:
    """The rows of ``records`` whose offset lies in no span."""
    low, high = F.floor(F.col("first_offset") / BLOCK), F.floor(F.col("last_offset") / BLOCK)
    reach = records.groupBy(*PARTITION).agg(F.floor(F.min("offset") / BLOCK).alias("_from"), F.floor(F.max("offset") / BLOCK).alias("_to"))
    blocks = (spans.join(reach, PARTITION).where((high >= F.col("_from")) & (low <= F.col("_to")))
              .select(*PARTITION, "first_offset", "last_offset", F.explode(F.sequence(F.greatest(low, "_from"), F.least(high, "_to"))).alias("_block")))
    inside = F.col("offset").between(F.col("s.first_offset"), F.col("s.last_offset"))
    same = [F.col(f"r.{c}") == F.col(f"s.{c}") for c in (*PARTITION, "_block")]
    cut = records.withColumn("_block", F.floor(F.col("offset") / BLOCK))
    return cut.alias("r").join(blocks.alias("s"), [*same, inside], "left_anti").drop("_block")


def dealt(records: DataFrame, most: int, after: int) -> DataFrame | None:
    """Adds ``batch``, from ``after`` + 1 on: at most ``most`` records each, with offsets that rise from batch to batch.

    A batch takes an equally long range of offsets from every partition, so that a record's own offset tells its
    batch and nothing is sorted. Numbers of ranges without records are left out. None if there are no records.
    With more than ``most`` partitions, a batch holds one record of each.
    """
    lowest, partitions = records.agg(F.min("offset"), F.count_distinct(*PARTITION)).first()
    if lowest is None:
        return None
    length = max(1, most // partitions)
    return records.withColumn("batch", F.floor(F.col("offset") / length) - lowest // length + after + 1)


def ledger_rows(records: DataFrame) -> DataFrame:
    """What each batch took from each topic partition."""
    return records.groupBy("batch", *PARTITION).agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("records"))

"""Written intermediate tables and running totals over many tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.operators.joins import join_dimension
from parkwatch.session import work_dir

ROWS_PER_BUCKET = 20_000
ROWS_AT_ONCE = 500
BYTES_AT_ONCE = 4_000_000
# A row's number is its file's, shifted by so many bits, plus its place in the file.
PLACE_BITS = 40
BLOCKS_SENT = 1_000_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read files instead of repeating the work, also after an
    executor is lost. Plans stay short too: each stage and each scan that starts takes a
    few megabytes of the driver, so one plan should not start many at once.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores added as it takes to be no column of ``df``."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def numbered(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` with a number of its own for every row, the same at every reading, and the new column's name.

    Where ``df`` holds every row of its Parquet files once, the number comes from the file and the
    place in it, and nothing is copied. Any other ``df`` is written once first.
    """
    row, file, place, order = free_names(df, "_row", "_file", "_place", "_order")
    try:
        source = df.metadataColumn("_metadata")
        placed = df.withColumns({file: source["file_path"], place: source["row_index"]})
        stored = df.sparkSession.read.parquet(*map(unquote, df.inputFiles())).count()
    except AnalysisException:
        return saved(df.withColumn(row, F.monotonically_increasing_id()), name), row
    files = saved(placed.groupBy(file).agg(F.count("*").alias("rows"), F.count_distinct(place).alias("places"))
                  .withColumn(order, F.row_number().over(Window.orderBy(file)).cast("long")), f"{name}-files")
    found = files.agg(F.sum("rows").alias("rows"), F.sum("places").alias("places")).first()
    if not found["rows"] == found["places"] == stored:
        return saved(df.withColumn(row, F.monotonically_increasing_id()), name), row
    return (join_dimension(placed, files.select(file, order), file).withColumn(row, F.shiftleft(order, PLACE_BITS) + F.col(place))
            .select(*[F.col(f"`{c.replace('`', '``')}`") for c in [*df.columns, row]])), row


def without(rows: DataFrame, dropped: DataFrame, row: str) -> DataFrame:
    """``rows`` less those whose number ``row`` is in ``dropped``, and without that column.

    Numbers lie close together, so 64 of them become one row with a bit for each. That table is
    small enough to be sent to every task, and the texts are not shuffled.
    """
    block, bits = free_names(rows, "_block", "_bits")
    number = F.shiftright(row, 6).alias(block)
    bit = F.expr(f"shiftleft(1L, cast({row} & 63 as int))")
    gone = dropped.groupBy(number).agg(F.bit_or(bit).alias(bits))
    return (join_dimension(rows.withColumn(block, number), gone, block, "left", row_limit=BLOCKS_SENT)
            .where(F.coalesce(F.col(bits).bitwiseAND(bit), F.lit(0)) == 0).drop(row, block, bits))


def spread_bucket(rows: int, *cols: Column) -> Column:
    """A bucket number from a hash of ``cols``, about ROWS_PER_BUCKET rows to a bucket."""
    return F.pmod(F.xxhash64(F.lit("bucket"), *cols), F.lit(rows // ROWS_PER_BUCKET + 1)).cast("int")


def running_totals(df: DataFrame, group: str, bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows of a group are ordered by ``bucket``, then ``order``. Each bucket is
    summed by itself and the buckets' totals carry over, so that no task holds
    a whole group. ``group`` and ``bucket`` hold no nulls; ``order`` must
    leave no ties but between equal rows.
    """
    within = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = saved(df.groupBy(group, bucket).agg(F.sum(value).alias("_total"))
                    .select(group, bucket, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carried")), "bucket-totals")
    return (df.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(carried, [group, bucket])
            .withColumn(name, F.col(name) + F.col("_carried")).drop("_carried"))


def handing_back(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` for ``mapInArrow``, after which a task returns the memory that it no longer uses to the system.

    Spark keeps Python workers for later tasks, also of other jobs. Arrow and the C library keep what was
    freed, which would stay with the executor beside all that comes later.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
        if trim:
            trim(0)

    return run


def slices(batch: pa.RecordBatch, *texts: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of few rows and, where a row allows it, of about BYTES_AT_ONCE in the columns ``texts``."""
    sizes = sum(pc.fill_null(pc.binary_length(batch[c]), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in texts)
    ends, first = np.cumsum(sizes), 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = min(max(int(np.searchsorted(ends, before + BYTES_AT_ONCE)), first + 1), first + ROWS_AT_ONCE)
        yield batch.slice(first, last - first)
        first = last

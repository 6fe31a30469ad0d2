"""How streaming queries start, write files and end."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = {"availableNow": True}


@dataclass(frozen=True)
class StreamPaths:
    """Output and checkpoint folders of one streaming query."""

    output: str
    checkpoint: str


def triggered(writer, trigger: dict | None):
    """``writer`` with its trigger; by default it takes what is there and ends."""
    return writer.trigger(**(trigger or AVAILABLE_NOW))


def start_with_state_partitions(spark: SparkSession, start, state_partitions: int | None = None) -> StreamingQuery:
    """Call ``start()`` with the shuffle partition count stateful operators keep.

    A streaming query fixes its number of state partitions when its
    checkpoint is created and keeps it across restarts. One state partition
    per core of the cluster (``defaultParallelism``) keeps every task busy
    without paying for hundreds of nearly empty state stores per trigger.
    The session setting is restored once the query has started.
    """
    wanted = str(state_partitions or spark.sparkContext.defaultParallelism)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", wanted)
    try:
        return start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


class CheckpointMismatchError(ValueError):
    """A file sink folder already holds a commit log but its checkpoint is new."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def check_sink_and_checkpoint(spark: SparkSession, paths: StreamPaths) -> None:
    """Refuse a new checkpoint for a sink folder that already has commits.

    The file sink skips batch ids already in its log, so a fresh checkpoint
    over an old sink folder would silently drop the first batches' rows.
    A sink and its checkpoint are created together and reused together.
    """
    has_log = _exists(spark, f"{paths.output.rstrip('/')}/_spark_metadata")
    has_offsets = _exists(spark, f"{paths.checkpoint.rstrip('/')}/offsets")
    if has_log and not has_offsets:
        raise CheckpointMismatchError(
            f"{paths.output} already holds a streaming sink log but {paths.checkpoint} is a new checkpoint; "
            "use the sink's own checkpoint or a new output folder")


def start_file_sink(df: DataFrame, paths: StreamPaths, name: str, trigger: dict | None = None,
                    fmt: str = "parquet") -> StreamingQuery:
    """Append the stream to files, with its own checkpoint."""
    check_sink_and_checkpoint(df.sparkSession, paths)
    writer = (df.writeStream.format(fmt).outputMode("append").queryName(name)
              .option("checkpointLocation", paths.checkpoint))
    return start_with_state_partitions(df.sparkSession, lambda: triggered(writer, trigger).start(paths.output))


def start_preview(df: DataFrame, checkpoint: str, name: str, trigger: dict | None = None,
                  rows: int = 20) -> StreamingQuery:
    """Print each micro-batch to the console; opt-in, with its own checkpoint."""
    writer = (df.writeStream.format("console").outputMode("append").queryName(name)
              .option("checkpointLocation", checkpoint).option("numRows", str(rows))
              .option("truncate", "false"))
    return start_with_state_partitions(df.sparkSession, lambda: triggered(writer, trigger).start())


def summed(log: DataFrame, keys: list[str]) -> DataFrame:
    """The partial counts of all triggers added up per key."""
    counts = [name for name in log.columns if name not in keys]
    return log.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in counts])


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for bounded (``availableNow``) queries, raising the first failure."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        error = query.exception()
        if error is not None:
            raise error

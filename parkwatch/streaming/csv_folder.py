"""Watch a landing folder for drone CSV files and publish their accepted rows.

New files are read line by line, a large one by many tasks, and their lines are
numbered and handled by the same batch code as the drone ingest: columns bound by the
file's own header, short lines quarantined, accepted lines published as
six-member JSON messages. The file source's checkpoint records which files
were processed, so each file is handled once, also across restarts. Each
micro-batch writes into folders named by its batch id and overwrites them
when retried, which keeps the outputs exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parkwatch.operators import ingest
from parkwatch.plans.jobs import line_headers
from parkwatch.sources import tables
from parkwatch.sources.csv_feeds import DRONE_REQUIRED, TEXT_COLUMNS, numbered_lines, validate_headers
from parkwatch.sources.topics import DRONE_TOPIC, as_records
from parkwatch.streaming.sinks import AVAILABLE_NOW, start_with_state_partitions


def relative_to(path: str, landing_uri: str) -> F.Column:
    """The file path in column ``path`` as seen from the landing folder."""
    prefix = landing_uri.rstrip("/") + "/"
    return F.when(F.col(path).startswith(prefix), F.expr(f"substring({path}, {len(prefix) + 1})")).otherwise(F.col(path))


def publish_batch(lines: DataFrame, topic_path: str, quarantine_path: str, rejected_headers_path: str,
                  batch_id: int) -> None:
    """Handle one micro-batch of files; files whose header lacks a column are set aside whole."""
    lines = lines.persist()
    try:
        checks = validate_headers(lines, "drone", DRONE_REQUIRED)
        bad = checks.where(F.col("status") != "ok").select("file")
        tables.write_table(checks.where(F.col("status") != "ok"), f"{rejected_headers_path}/batch-{batch_id:010d}",
                           mode="overwrite")
        good = lines.join(bad, "file", "left_anti")
        bound = ingest.bind_drone_lines(good)
        tables.write_table(ingest.rejected_lines(bound, "drone"), f"{quarantine_path}/batch-{batch_id:010d}",
                           mode="overwrite")
        payloads = ingest.drone_payloads(ingest.drone_messages(bound)).withColumn("headers", line_headers())
        records = as_records(payloads, DRONE_TOPIC)
        records.write.mode("overwrite").parquet(f"{topic_path}/batch-{batch_id:010d}")
    finally:
        lines.unpersist()


def start_csv_folder_ingest(spark: SparkSession, landing: str, topic_path: str, quarantine_path: str,
                            rejected_headers_path: str, checkpoint: str, trigger: dict | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start watching ``landing`` (searched recursively) for new CSV files.

    The landing folder is created when it does not exist yet. Lines end at line feeds; a final carriage return
    stays on its line. A file without any line publishes nothing.
    """
    jvm = spark.sparkContext._jvm
    landing_path = jvm.org.apache.hadoop.fs.Path(landing)
    folders = landing_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders.mkdirs(landing_path)
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    texts = reader.text(landing, lineSep="\n").selectExpr(*TEXT_COLUMNS)
    landing_uri = folders.getFileStatus(landing_path).getPath().toString()

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = numbered_lines(batch).withColumn("file", relative_to("file", landing_uri))
        publish_batch(lines, topic_path, quarantine_path, rejected_headers_path, batch_id)

    writer = (texts.writeStream.queryName("drone-csv-folder").option("checkpointLocation", checkpoint)
              .foreachBatch(handle))
    return start_with_state_partitions(spark, lambda: writer.trigger(**(trigger or AVAILABLE_NOW)).start())

"""Batch tables: scans, appends, report CSV folders and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkwatch.functions.messages import MESSAGE_SCHEMA, TELEMETRY_SCHEMA
from parkwatch.sources.table_sets import TableSet

ARCHIVE_TABLE = "archive"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               options: dict[str, str] | None = None, schema=None) -> DataFrame:
    """Scan a table in any format.

    Without ``options`` the folder is listed recursively, so part files in
    nested folders are read too. Given ``options``, they replace that default.
    A folder written by a streaming file sink is read through its own commit
    log, so only committed files are seen; keep each sink in its own folder.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    reader = reader.options(**options) if options is not None else reader.option("recursiveFileLookup", "true")
    return reader.load(path)


def read_archive(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """A message archive with the six-field text schema declared.

    Declaring the schema keeps codes such as ``00`` and ``07`` as text even if
    a folder was partitioned by code. A table set gives its table ``archive``.
    """
    tables = TableSet(spark, path)
    if tables.exists():
        return tables.read(ARCHIVE_TABLE, MESSAGE_SCHEMA)
    options = {"recursiveFileLookup": "true"} if recursive else {}
    return spark.read.schema(MESSAGE_SCHEMA).options(**options).parquet(path)


def read_telemetry(spark: SparkSession, path: str) -> DataFrame:
    """A streamed archive's messages with the drones' source, battery and altitude, null where they were not archived."""
    schema = ", ".join(f"{name} string" for name in MESSAGE_SCHEMA.names)
    return TableSet(spark, path).read(ARCHIVE_TABLE, f"{schema}, {TELEMETRY_SCHEMA}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "append",
                options: dict[str, str] | None = None, partition_by: list[str] | None = None) -> None:
    """Write a table, appending by default."""
    writer = df.write.format(fmt).mode(mode)
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


# CSV settings that keep report keys exactly as they are: no trimming of
# leading or trailing spaces, and the empty string written as "" so it reads
# back as empty text while a null key reads back as null.
REPORT_CSV_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one report as a headerless CSV folder."""
    write_table(df, path, fmt="csv", mode=mode, options=REPORT_CSV_OPTIONS)


# Reading back, an unquoted empty field is null and a quoted one ("") the
# empty string. The reader maps unquoted empty fields to its null marker, so
# the marker must be a text no report key can hold for the two to differ.
# Keys may hold line breaks, which end no row inside quotes.
REPORT_CSV_READ_OPTIONS = dict(REPORT_CSV_OPTIONS, nullValue="\u0000", multiLine="true")


def read_report_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a headerless report folder back with every column as text."""
    schema = ", ".join(f"`{name}` string" for name in columns)
    return spark.read.schema(schema).options(**REPORT_CSV_READ_OPTIONS).csv(path)


def preview(df: DataFrame, rows: int = 20) -> None:
    """Print the first rows of a table."""
    df.show(rows, truncate=False)

"""Raw CSV feed files, held as one row per line: ``file``, ``line_no``, ``line``.

Line 1 of a file is its header. Columns are bound by header name, never by
position, because files of one feed do not share a column order. Splitting,
binding and the short-row test are Spark SQL expressions; the only join
brings each data line its file's header positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.functions.csv_text import all_empty_from, field_at, split_csv_line, strip_line_end
from parkwatch.functions.dates import DAY_FIRST, MONTH_FIRST, parse_date
from parkwatch.operators.joins import join_dimension

# Column names each feed's header must hold, matched exactly.
DRONE_REQUIRED = ["id", "address", "date", "violationCode", "imageId", "imageCode"]
TICKET_REQUIRED = ["House Number", "Street Name", "Issue Date", "Violation Code"]
# Every column of a ticket export that the parser binds.
TICKET_COLUMNS = ["Ticket", "Plate", "Issue Date", "Violation Code", "House Number",
                  "Street Name", "Precinct", "Note"]

# The column from which a short row is detected: a data line is rejected when
# every field from this column on is empty or absent.
DRONE_CUTOFF = "imageCode"
TICKET_CUTOFF = "Street Name"


# What a text source is asked for, so that its lines can be numbered.
TEXT_COLUMNS = ["_metadata.file_path AS file", "_metadata.file_block_start AS _split", "value AS line"]


def read_feed_files(spark, path: str) -> DataFrame:
    """Lines of every CSV file under ``path``: ``file, line_no, line``.

    Files are read with the splittable text source, so a large export is
    read by many tasks. ``file`` is the full path; line separators
    (``\n``, ``\r\n``, ``\r``) are removed by the reader.
    """
    return numbered_lines(spark.read.option("recursiveFileLookup", "true").text(path).selectExpr(*TEXT_COLUMNS))


def numbered_lines(raw: DataFrame) -> DataFrame:
    """``file, line_no, line`` from the ``TEXT_COLUMNS`` of a text scan, just as its tasks read them.

    Line numbers are rebuilt per file: rows of one split keep their order, so
    a line's number is the count of lines in the file's earlier splits plus its
    position in its own split. The per-split table has one row per split and is
    joined back after a counted bound.
    """
    raw = raw.withColumn("_row", F.monotonically_increasing_id())
    splits = raw.groupBy("file", "_split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    numbered = join_dimension(raw, splits.select("file", "_split", "_first", "_before"), on=["file", "_split"])
    return numbered.select("file", (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"), "line")


class MissingColumnsError(ValueError):
    """A feed file's header lacks a required column; nothing was ingested."""


def header_lines(lines: DataFrame) -> DataFrame:
    """Line 1 of every file.

    Persist it while files are both checked and bound: both then read their
    headers from one scan.
    """
    return lines.where(F.col("line_no") == 1)


def header_columns(lines: DataFrame) -> DataFrame:
    """``file, columns``: each file's header names in file order.

    The header is line 1 split as CSV, a final carriage return removed and a
    trailing empty name (from a trailing comma) dropped.
    """
    names = split_csv_line(strip_line_end("line"))
    trimmed = F.when(F.element_at(names, -1) == F.lit(""), F.slice(names, 1, F.size(names) - 1)).otherwise(names)
    return header_lines(lines).select("file", trimmed.alias("columns"))


def validate_headers(lines: DataFrame, feed: str, required: list[str]) -> DataFrame:
    """``feed, file, columns, missing, status`` for every file of a feed.

    ``missing`` lists the required names absent from the header in the given
    order; ``status`` is ``ok`` or ``missing_columns``.
    """
    headers = header_columns(lines)
    wanted = F.array(*[F.lit(name) for name in required])
    missing = F.filter(wanted, lambda name: ~F.array_contains(F.col("columns"), name))
    return headers.select(
        F.lit(feed).alias("feed"), "file", "columns", missing.alias("missing"),
        F.when(F.size(missing) == 0, F.lit("ok")).otherwise(F.lit("missing_columns")).alias("status"),
    )


def require_headers(lines: DataFrame, feed: str, required: list[str]) -> None:
    """Fail before anything is published when a file lacks a required name."""
    bad = validate_headers(lines, feed, required).where(F.col("status") != "ok").limit(5).collect()
    if bad:
        detail = "; ".join(f"{row.file}: missing {list(row.missing)}" for row in bad)
        raise MissingColumnsError(f"{feed} files lack required columns: {detail}")


def bind_columns(lines: DataFrame, names: list[str], cutoff: str) -> DataFrame:
    """Data lines with the fields of ``names`` bound by header position.

    Returns ``file, line_no, line, <one column per name>, short``. Empty lines
    give no row. A field that is absent from the line or the header is null;
    an empty field is the empty string. ``short`` marks a line whose fields
    from the ``cutoff`` column on are all empty or absent.
    """
    headers = header_lines(lines).select(
        "file", split_csv_line(strip_line_end("line")).alias("_header"))
    positions = headers.select(
        "file",
        *[F.array_position("_header", name).alias(f"_pos{i}") for i, name in enumerate(names)],
        F.array_position("_header", cutoff).alias("_cut"),
    )
    data = (lines.where(F.col("line_no") > 1)
            .withColumn("_text", strip_line_end("line"))
            .where(F.col("_text") != F.lit(""))
            .select("file", "line_no", "line", split_csv_line("_text").alias("_fields")))
    bound = join_dimension(data, positions, on="file")
    return bound.select(
        "file", "line_no", "line",
        *[field_at(F.col("_fields"), F.col(f"_pos{i}")).alias(name) for i, name in enumerate(names)],
        F.when(F.col("_cut") > 0, all_empty_from(F.col("_fields"), F.col("_cut")))
         .otherwise(F.lit(True)).alias("short"),
    )


def _empty_to_null(c: str) -> F.Column:
    return F.when(F.col(c) != F.lit(""), F.col(c))


def parse_drone_lines(lines: DataFrame) -> DataFrame:
    """One row per non-empty drone data line, fields as text, empty as null.

    Short lines are kept here with nulls for their missing fields.
    """
    bound = bind_columns(lines, DRONE_REQUIRED, DRONE_CUTOFF)
    return bound.select("file", "line_no", *[_empty_to_null(name).alias(name) for name in DRONE_REQUIRED])


TICKET_OUTPUT_NAMES = ["ticket", "plate", "issue_date", "violation_code", "house_number",
                       "street_name", "precinct", "note"]


def parse_ticket_lines(lines: DataFrame) -> DataFrame:
    """One row per non-empty ticket data line, the eight fields as text, empty as null."""
    bound = bind_columns(lines, TICKET_COLUMNS, TICKET_CUTOFF)
    return bound.select("file", "line_no", *[
        _empty_to_null(src).alias(dst) for src, dst in zip(TICKET_COLUMNS, TICKET_OUTPUT_NAMES)])


# The order in which each feed writes its dates.
FEED_DATE_ORDER = {"drone": DAY_FIRST, "ticket": MONTH_FIRST}


def date_order(lines: DataFrame, feed: str, column: str) -> DataFrame:
    """``feed, file, dates, day_first, month_first, date_order``: what each file's own dates say about their order.

    ``dates`` name a real day in either order, the other two counts only in one. The larger of these decides; equal
    ones leave ``date_order`` null, as does a file without a header or that column.
    """
    texts = bind_columns(lines, [column], column).select("file", F.col(column).alias("_text"))
    day, month = (parse_date("_text", order).isNotNull() for order in (DAY_FIRST, MONTH_FIRST))
    counts = texts.groupBy("file").agg(F.count(F.when(day | month, 1)).alias("dates"), F.count(F.when(day & ~month, 1)).alias("day_first"),
                                       F.count(F.when(month & ~day, 1)).alias("month_first"))
    order = F.when(F.col("day_first") > F.col("month_first"), DAY_FIRST).when(F.col("day_first") < F.col("month_first"), MONTH_FIRST)
    return (lines.select("file").distinct().join(counts, "file", "left")
            .select(F.lit(feed).alias("feed"), "file", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("dates", "day_first", "month_first")],
                    order.alias("date_order")))


def misordered_files(orders: DataFrame) -> DataFrame:
    """The rows of :func:`date_order` whose order is not their feed's."""
    usual = F.when(F.col("feed") == "drone", FEED_DATE_ORDER["drone"]).otherwise(FEED_DATE_ORDER["ticket"])
    return orders.where(F.col("date_order") != usual)

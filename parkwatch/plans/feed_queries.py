"""Queries over the raw CSV feeds, each ``(spark, tables_dir)``.

``tables_dir`` holds ``drone_csv_lines.parquet`` and ``ticket_csv_lines.parquet``:
one row per line of each feed file. Jobs that publish write into a fresh
folder under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwatch.functions.dates import MONTH_FIRST, parse_date
from parkwatch.operators import ingest
from parkwatch.operators.ranking import top_k_per_group
from parkwatch.plans import jobs
from parkwatch.plans.catalog import DRONE_LINES, TICKET_LINES, load
from parkwatch.plans.end_to_end import run_csv_to_reports
from parkwatch.session import work_dir
from parkwatch.sources.csv_feeds import (DRONE_REQUIRED, TICKET_REQUIRED, date_order, parse_drone_lines,
                                         parse_ticket_lines, validate_headers)
from parkwatch.sources.topics import DRONE_TOPIC, TICKET_TOPIC, Transport, read_topics


def parse_drone_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty drone data line with its fields bound by header name."""
    return parse_drone_lines(load(spark, tables_dir, DRONE_LINES))


def parse_ticket_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty ticket data line with its eight fields bound by header name."""
    return parse_ticket_lines(load(spark, tables_dir, TICKET_LINES))


def csv_header_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header check of every feed file against the names its feed requires."""
    drones = validate_headers(load(spark, tables_dir, DRONE_LINES), "drone", DRONE_REQUIRED)
    tickets = validate_headers(load(spark, tables_dir, TICKET_LINES), "ticket", TICKET_REQUIRED)
    return drones.unionByName(tickets)


def rejected_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of data lines too short to become messages, from both feeds."""
    drones = ingest.rejected_lines(ingest.bind_drone_lines(load(spark, tables_dir, DRONE_LINES)), "drone")
    tickets = ingest.rejected_lines(ingest.bind_ticket_lines(load(spark, tables_dir, TICKET_LINES)), "ticket")
    return drones.unionByName(tickets)


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds' accepted lines as one six-field message bag."""
    drones = ingest.drone_messages(ingest.bind_drone_lines(load(spark, tables_dir, DRONE_LINES)))
    tickets = ingest.ticket_messages(ingest.bind_ticket_lines(load(spark, tables_dir, TICKET_LINES)))
    return ingest.union_feeds(drones, tickets)


def ticket_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket numbers on two or more accepted lines, and whether the lines are identical."""
    bound = ingest.bind_ticket_lines(load(spark, tables_dir, TICKET_LINES)).where(~F.col("short"))
    tickets = bound.select("file", "line", F.trim(F.col("Ticket")).alias("ticket")).where(
        F.col("ticket").isNotNull() & (F.col("ticket") != ""))
    groups = tickets.groupBy("ticket").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("file").alias("files"),
        (F.countDistinct("line") == 1).alias("identical"))
    return groups.where(F.col("lines") >= 2)


def ticket_precinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted ticket lines per precinct, with streets and the most common code.

    ``precinct`` is the Precinct field trimmed of spaces, null when empty or
    absent. Per precinct: ``tickets``, its accepted lines (repeated lines
    count); ``streets``, distinct non-empty Street Name texts; ``top_code``,
    the most frequent non-empty Violation Code (ties by code); ``top_code_tickets``.
    """
    bound = ingest.bind_ticket_lines(load(spark, tables_dir, TICKET_LINES)).where(~F.col("short"))
    rows = bound.select(F.when(F.trim("Precinct") != "", F.trim("Precinct")).alias("precinct"),
                        F.when(F.col("Street Name") != "", F.col("Street Name")).alias("street"),
                        F.when(F.col("Violation Code") != "", F.col("Violation Code")).alias("code"))
    totals = rows.groupBy("precinct").agg(F.count(F.lit(1)).alias("tickets"),
                                          F.countDistinct("street").alias("streets"))
    codes = rows.where(F.col("code").isNotNull()).groupBy("precinct", "code").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(codes, ["precinct"], [F.col("n").desc(), F.col("code").asc()], 1, spread_by=["code"])
    return (totals.join(top.select("precinct", F.col("code").alias("top_code"), F.col("n").alias("top_code_tickets")),
                        totals["precinct"].eqNullSafe(top["precinct"]), "left")
            .select(totals["precinct"], "tickets", "streets", "top_code", "top_code_tickets"))


def vehicle_ticket_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: its distinct tickets, violation codes in order, and first and last ticket dates."""
    bound = ingest.bind_ticket_lines(load(spark, tables_dir, TICKET_LINES)).where(~F.col("short"))
    plate, ticket, code = (F.trim(F.col(c)) for c in ("Plate", "Ticket", "Violation Code"))
    rows = bound.select(plate.alias("plate"), ticket.alias("ticket"), F.when(code != "", code).alias("code"),
                        parse_date("Issue Date", MONTH_FIRST).alias("date")).where("plate != '' and ticket != ''")
    return rows.groupBy("plate").agg(F.count_distinct("ticket").alias("tickets"), F.array_sort(F.collect_set("code")).alias("codes"),
                                     F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def csv_date_order_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each feed file's own dates are day-first or month-first."""
    return (date_order(load(spark, tables_dir, DRONE_LINES), "drone", "date")
            .unionByName(date_order(load(spark, tables_dir, TICKET_LINES), "ticket", "Issue Date")))


def ingest_drone_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the drone ingest into a new file topic and return what it published."""
    root = work_dir(spark, "ingest-drones")
    topic = Transport.files(f"{root}/topic")
    jobs.ingest_drone_csv(load(spark, tables_dir, DRONE_LINES), topic, f"{root}/quarantine")
    return jobs.published_lines(read_topics(spark, topic, [DRONE_TOPIC], with_headers=True))


def backfill_ticket_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ticket backfill into a new file topic and return what it published."""
    root = work_dir(spark, "backfill-tickets")
    topic = Transport.files(f"{root}/topic")
    jobs.backfill_ticket_csv(load(spark, tables_dir, TICKET_LINES), topic, f"{root}/quarantine")
    return jobs.published_lines(read_topics(spark, topic, [TICKET_TOPIC], with_headers=True))


# Recipient of alert notifications in the outbox.
DEFAULT_RECIPIENT = "alerts@parkwatch.invalid"


def csv_to_reports_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole flow from both CSV feeds and return the four reports."""
    outputs = run_csv_to_reports(spark, load(spark, tables_dir, DRONE_LINES), load(spark, tables_dir, TICKET_LINES),
                                 work_dir(spark, "csv-to-reports"), DEFAULT_RECIPIENT)
    return jobs.read_violation_reports(spark, outputs.reports)

"""CSV feed lines to violation messages, with a quarantine of short lines.

A drone line becomes a six-member message; a ticket line a three-member one
whose location is the house number, a space and the street. Every member is
a JSON string and an empty or absent field is the empty string, so a ticket
without a house number has a location that starts with a space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwatch.functions.messages import MESSAGE_FIELDS
from parkwatch.sources.csv_feeds import (DRONE_CUTOFF, DRONE_REQUIRED, TICKET_COLUMNS, TICKET_CUTOFF,
                                         bind_columns)

# Drone CSV column feeding each message field.
DRONE_FIELD_SOURCES = {
    "droneID": "id",
    "location": "address",
    "time": "date",
    "violationCode": "violationCode",
    "imageID": "imageId",
    "image": "imageCode",
}


def _text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def ticket_location(house: Column, street: Column) -> Column:
    """House number, one space, street; a missing part is empty text."""
    return F.concat(F.coalesce(house, F.lit("")), F.lit(" "), F.coalesce(street, F.lit("")))


def bind_drone_lines(lines: DataFrame) -> DataFrame:
    return bind_columns(lines, DRONE_REQUIRED, DRONE_CUTOFF)


def bind_ticket_lines(lines: DataFrame) -> DataFrame:
    return bind_columns(lines, TICKET_COLUMNS, TICKET_CUTOFF)


def drone_messages(bound: DataFrame) -> DataFrame:
    """Accepted drone lines to ``file, line_no`` and the six message fields."""
    return bound.where(~F.col("short")).select(
        "file", "line_no", *[_text(src).alias(dst) for dst, src in DRONE_FIELD_SOURCES.items()])


def ticket_messages(bound: DataFrame) -> DataFrame:
    """Accepted ticket lines to ``file, line_no`` and the six message fields.

    Tickets carry no drone or image, so those fields are null.
    """
    return bound.where(~F.col("short")).select(
        "file", "line_no",
        F.lit(None).cast("string").alias("droneID"),
        ticket_location(F.col("House Number"), F.col("Street Name")).alias("location"),
        _text("Issue Date").alias("time"),
        _text("Violation Code").alias("violationCode"),
        F.lit(None).cast("string").alias("imageID"),
        F.lit(None).cast("string").alias("image"),
    )


def rejected_lines(bound: DataFrame, feed: str) -> DataFrame:
    """``feed, file, line_no, line`` of the short lines, raw text unchanged."""
    return bound.where(F.col("short")).select(F.lit(feed).alias("feed"), "file", "line_no", "line")


def drone_payloads(messages: DataFrame) -> DataFrame:
    """``file, line_no, value``: the six-member JSON payload of each message."""
    return messages.select("file", "line_no", F.to_json(F.struct(*MESSAGE_FIELDS)).alias("value"))


def ticket_payloads(messages: DataFrame) -> DataFrame:
    """``file, line_no, value``: the three-member JSON payload of each ticket."""
    return messages.select("file", "line_no",
                           F.to_json(F.struct("location", "time", "violationCode")).alias("value"))


def union_feeds(drones: DataFrame, tickets: DataFrame) -> DataFrame:
    """Both message feeds as one six-field bag; duplicates are kept."""
    return drones.select(*MESSAGE_FIELDS).unionByName(tickets.select(*MESSAGE_FIELDS))

"""HTML text for alert notifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def escape_html(text: Column) -> Column:
    """Escape ``&`` first, then ``<`` and ``>``; nothing else changes."""
    escaped = F.replace(text, F.lit("&"), F.lit("&amp;"))
    escaped = F.replace(escaped, F.lit("<"), F.lit("&lt;"))
    return F.replace(escaped, F.lit(">"), F.lit("&gt;"))


def alert_body(drone: Column, code: Column, time: Column, location: Column) -> Column:
    """The HTML body of one alert email; missing values render as empty text."""
    def part(c: Column) -> Column:
        return escape_html(F.coalesce(c, F.lit("")))

    return F.concat(
        F.lit("<html><body><h1>An alert was detected from "), part(drone),
        F.lit(": </h1> <br><h3>Violation code : "), part(code),
        F.lit("<br>Violation Time : "), part(time),
        F.lit("<br>Location : "), part(location),
        F.lit("<br></h3><br></body></html>"),
    )

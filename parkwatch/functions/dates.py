"""Violation dates: text as reported, and the real calendar day behind it.

Drones write dates day-first (``14/05/2020``, sometimes ``7/08/2021``) and
ticket exports month-first (``08/07/2021``). The same text can therefore name
two different days, so a typed date is always parsed with the order of the
feed the row came from.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST = "day_first"
MONTH_FIRST = "month_first"

# One or two digit day and month, a four-digit year, '/' between them and
# nothing else in the text, not even spaces.
DATE_TEXT_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parts(text: Column, order: str) -> tuple[Column, Column, Column]:
    """Day, month and year of ``d/m/y`` or ``m/d/y`` text as nullable ints."""
    parts = F.split(text, "/")
    first, second = F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int")
    year = F.get(parts, 2).try_cast("int")
    if order == DAY_FIRST:
        return first, second, year
    if order == MONTH_FIRST:
        return second, first, year
    raise ValueError(f"unknown date order {order!r}")


def parse_date(text: Column | str, order: str) -> Column:
    """The calendar day named by ``text`` in the given order, else null.

    Null is returned when the text is null, does not match the strict
    pattern, or names no real day such as ``31/02/2022``. The day is built
    with date arithmetic from the first of its month, clamped so that no
    input can raise an error; Catalyst may evaluate shared subexpressions
    outside the guarding ``CASE``, so nothing here may fail on bad text.
    """
    text = _col(text)
    day, month, year = _parts(text, order)
    safe_year = F.greatest(F.coalesce(year, F.lit(1)), F.lit(1))
    safe_month = F.least(F.greatest(F.coalesce(month, F.lit(1)), F.lit(1)), F.lit(12))
    first_of_month = F.make_date(safe_year, safe_month, F.lit(1))
    valid = (text.rlike(DATE_TEXT_PATTERN) & (year >= 1) & month.between(1, 12) & (day >= 1)
             & (day <= F.dayofmonth(F.last_day(first_of_month))))
    return F.when(valid, F.date_add(first_of_month, day - 1))


def message_date(time: Column | str = "time", drone_id: Column | str = "droneID") -> Column:
    """Typed date of an archived message: drone rows day-first, others month-first."""
    time, drone_id = _col(time), _col(drone_id)
    return F.when(drone_id.isNotNull(), parse_date(time, DAY_FIRST)).otherwise(parse_date(time, MONTH_FIRST))


def feed_of(drone_id: Column | str = "droneID") -> Column:
    """``drone`` for rows with a drone, ``ticket`` otherwise."""
    return F.when(_col(drone_id).isNotNull(), F.lit("drone")).otherwise(F.lit("ticket"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def valid_date_group(date: Column | str, measure: Column | str) -> Column:
    """Filter for aggregated rows: the group's date is valid and ``measure`` is set.

    Written as one predicate over both columns so that Catalyst cannot push
    the date test below the aggregation, where it would parse every row's
    date a second time.
    """
    date, measure = _col(date), _col(measure)
    return F.when(measure.isNotNull(), date).isNotNull()

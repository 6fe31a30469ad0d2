"""Queries that join feeds, logs and history, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from parkwatch.functions.locations import normalize_location
from parkwatch.functions.messages import MESSAGE_FIELDS
from parkwatch.operators.places import alert_ticket_followup
from parkwatch.operators.quality import archive_profile
from parkwatch.plans import feed_queries
from parkwatch.plans.catalog import archive, records
from parkwatch.sources.csv_feeds import date_order, misordered_files


def day(text, drone):
    parts = (text or "").split("/")
    if len(parts) != 3 or not all(p.isascii() and p.isdigit() for p in parts) or [len(p) for p in parts] not in ([1, 1, 4], [1, 2, 4], [2, 1, 4], [2, 2, 4]):
        return None
    a, b, year = map(int, parts)
    try:
        return dt.date(year, b if drone else a, a if drone else b)
    except ValueError:
        return None


def followups(rows):
    alerts, tickets = Counter(), Counter()
    for r in rows:
        when = day(r.time, r.droneID is not None)
        if r.location is None or when is None or (r.droneID is not None and r.violationCode != "00"):
            continue
        (tickets if r.droneID is None else alerts)[normalize_location(r.location), when] += 1
    days = defaultdict(list)
    for place, when in tickets:
        days[place].append(when)
    out = set()
    for (place, when), n in alerts.items():
        after = min((d for d in days[place] if d >= when), default=None)
        out.add((place, when, n, after, (after - when).days if after else None, tickets.get((place, after), 0)))
    return out


def test_followup_equals_brute_force(spark, sf0001):
    messages = archive(spark, sf0001)
    # Made-up rows: an alert with tickets on the same day, one followed later, and one never.
    extra = [("D1", "1 Elm ST", "05/01/2023", "00"), (None, " 1 elm street", "01/05/2023", None), (None, "1 Elm St", "1/5/2023", "7"),
             ("D1", "2 Elm St", "05/01/2023", "00"), ("D2", "2 ELM street", "05/01/2023", "00"), (None, "2 Elm St", "01/04/2023", "7"), (None, "2 Elm St", "02/04/2023", "7"),
             ("D1", "3 Elm St", "05/01/2023", "00"), (None, "3 Elm St", "01/04/2023", "7"), ("D1", None, "05/01/2023", "00"), ("D1", "3 Elm St", "31/02/2023", "00")]
    rows = spark.createDataFrame([(*r, None, None) for r in extra], "droneID string, location string, time string, violationCode string, imageID string, image string")
    for table in (rows, messages):
        assert {tuple(r) for r in alert_ticket_followup(table).collect()} == followups(table.collect())
    assert len(followups(rows.collect())) == 3


def test_profile_of_an_empty_archive_names_every_field(spark, sf0001):
    rows = archive_profile(archive(spark, sf0001).limit(0)).collect()
    assert {r.name for r in rows} == set(MESSAGE_FIELDS)
    assert all((r.nulls, r.distinct_values, r.longest, r.top_value, r.top_count) == (0, 0, None, None, 0) for r in rows)


def test_date_order_of_files(spark):
    # Made-up files: one in each order, one that cannot tell, one without the column and one without a header.
    lines = [("day", 1, "id,date"), ("day", 2, "1,31/01/2023"), ("day", 3, "1,01/02/2023"), ("day", 4, "1,31/02/2023"), ("month", 1, "date,id"), ("month", 2, "01/31/2023,2"),
             ("none", 1, "date"), ("none", 2, "1/1/2023"), ("other", 1, "id"), ("other", 2, "31/01/2023"), ("bare", 2, "31/01/2023")]
    orders = date_order(spark.createDataFrame(lines, "file string, line_no long, line string"), "drone", "date")
    assert {tuple(r)[1:] for r in orders.collect()} == {("day", 2, 1, 0, "day_first"), ("month", 1, 0, 1, "month_first"), ("none", 1, 0, 0, None),
                                                         ("other", 0, 0, 0, None), ("bare", 0, 0, 0, None)}
    assert [r.file for r in misordered_files(orders).collect()] == ["month"]


def test_vehicles_and_repeated_tickets_equal_plain_python(spark, sf0001):
    parsed = [r for r in feed_queries.parse_ticket_csv(spark, sf0001).collect() if r.street_name or r.precinct or r.note or r.house_number]
    accepted = {(r.file, r.line_no) for r in parsed} - {(r.file, r.line_no) for r in feed_queries.rejected_csv_rows(spark, sf0001).where("feed = 'ticket'").collect()}
    cars, lines = defaultdict(list), defaultdict(list)
    text = {(r.file, r.line_no): r.line for r in spark.read.parquet(f"{sf0001}/ticket_csv_lines.parquet").collect()}
    for r in feed_queries.parse_ticket_csv(spark, sf0001).collect():
        if (r.file, r.line_no) in accepted and (r.ticket or "").strip(" "):
            lines[r.ticket.strip(" ")].append((r.file, text[r.file, r.line_no]))
            if (r.plate or "").strip(" "):
                cars[r.plate.strip(" ")].append(r)
    got = {r.plate: (r.tickets, r.codes, r.first_date, r.last_date) for r in feed_queries.vehicle_ticket_history(spark, sf0001).collect()}
    want = {}
    for plate, own in cars.items():
        dates = [d for r in own if (d := day(r.issue_date, False))]
        want[plate] = (len({r.ticket.strip(" ") for r in own}), sorted({c for r in own if (c := (r.violation_code or "").strip(" "))}),
                       min(dates, default=None), max(dates, default=None))
    assert got == want
    repeats = {(r.ticket, r.lines, r.files, r.identical) for r in feed_queries.ticket_repeats(spark, sf0001).collect()}
    assert repeats == {(t, len(own), len({f for f, _ in own}), len({x for _, x in own}) == 1) for t, own in lines.items() if len(own) > 1} and repeats

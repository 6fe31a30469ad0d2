"""Counts per place and day over made-up messages, against answers worked out by hand."""

from __future__ import annotations

import pytest

from parkwatch.functions.messages import MESSAGE_SCHEMA
from parkwatch.operators import places, sketches


@pytest.fixture(scope="module")
def messages(spark):
    rows = [
        ("D1", "12 Kelbrook Road", "05/03/2022", "21", "", "null"), ("D2", "12  KELBROOK road ", "5/03/2022", "00", "", "null"),
        (None, "12 kelbrook Road", "03/05/2022", "21", None, None), (None, "14 Kelbrook Road", "03/05/2022", "7", None, None),
        ("D1", "9 Elm Court", "06/03/2022", "21", "", "null"), ("D1", "9 Elm Court", "31/02/2022", "21", "", "null"),
        (None, "9 Elm Court", "03/07/2022", "21", None, None), (None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_spellings_of_a_place_count_together(messages):
    got = {r.location_key: (r.violations, r.spellings) for r in places.normalized_location_counts(messages).collect()}
    assert sorted(got.values()) == [(1, 1), (3, 1), (3, 3)]


def test_streets_add_up_their_houses(messages):
    got = sorted((r.violations, r.locations) for r in places.street_counts(messages).collect())
    assert got == [(3, 1), (4, 2)]


def test_drones_and_tickets_meet_on_one_place_and_day(messages):
    got = [(str(r.date), r.drone_reports, r.tickets) for r in places.drone_ticket_overlap(messages).collect()]
    assert got == [("2022-03-05", 2, 1)]


def test_few_drones_are_counted_exactly(messages):
    got = sorted(tuple(map(str, r)) for r in sketches.approx_distinct_drones_per_day(messages).collect())
    assert got == [("2022-03-05", "2"), ("2022-03-06", "1")]

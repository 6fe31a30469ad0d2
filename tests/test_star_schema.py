"""The fact and place tables, against plain Python over made-up and given messages."""

from __future__ import annotations

from collections import Counter

from parkwatch.functions.locations import normalize_location
from parkwatch.functions.messages import MESSAGE_SCHEMA
from parkwatch.plans.catalog import archive
from parkwatch.plans.star_schema import FACTS, PLACE_SCHEMA, PLACES, load_violations, violations_by_place
from parkwatch.plans.write_queries import violation_star_schema
from parkwatch.session import work_dir
from parkwatch.sources.table_sets import TableSet
from tests.test_followups import day


def expected(rows):
    return Counter((("drone" if r.droneID is not None else "ticket"), day(r.time, r.droneID is not None), r.violationCode,
                    None if r.location is None else normalize_location(r.location)) for r in rows if r.violationCode is not None)


def found(df):
    rows = df.collect()
    ids = {(r.place_id, r.location_key) for r in rows}
    assert len(ids) == len({i for i, _ in ids}) == len({k for _, k in ids}) and None not in {i for i, _ in ids}
    out = {(r.feed, r.date, r.violationCode, r.location_key): r.violations for r in rows}
    assert len(out) == len(rows)
    return out


def messages(spark, *rows):
    return spark.createDataFrame([(drone, place, time, code, None, None) for drone, place, time, code in rows], MESSAGE_SCHEMA)


def test_places_keep_their_numbers_and_loads_count_once(spark):
    root = f"{work_dir(spark, 'star-test')}/star"
    first = messages(spark, ("d1", "1 Elm Street", "01/02/2019", "00"), ("d1", " 1  ELM st", "01/02/2019", "00"), ("d1", None, "x", "00"),
                     ("d2", "", "31/12/2019", "7"), ("d2", "2 Oak", "31/12/2019", None))
    second = messages(spark, (None, "1 elm st", "02/01/2019", "00"), (None, None, None, "00"), (None, "3 Ash Ave", "13/13/2019", "46"))
    load_violations(spark, first, root, "a")
    places = TableSet(spark, root).read(PLACES, PLACE_SCHEMA)
    before = {r.location_key: r.place_id for r in places.collect()}
    assert len(before) == 3
    load_violations(spark, second, root, "b")
    for name in ("a", "b"):
        load_violations(spark, first, root, name)
    assert found(violations_by_place(spark, root)) == expected([*first.collect(), *second.collect()])
    after = {r.location_key: r.place_id for r in TableSet(spark, root).read(PLACES, PLACE_SCHEMA).collect()}
    assert len(after) == 4 and before.items() <= after.items()
    TableSet(spark, root).merge_files(FACTS)
    load_violations(spark, second, root, "b")
    load_violations(spark, second, root, "c")
    assert found(violations_by_place(spark, root)) == expected([*first.collect(), *second.collect(), *second.collect()])


def test_no_messages_make_empty_tables(spark):
    root = f"{work_dir(spark, 'star-empty')}/star"
    load_violations(spark, messages(spark), root, "nothing")
    assert violations_by_place(spark, root).collect() == []


def test_whole_archive(spark, sf0001):
    assert found(violation_star_schema(spark, sf0001)) == expected(archive(spark, sf0001).collect())

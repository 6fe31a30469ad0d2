"""Repaired payloads and telemetry columns; all payloads are made up, most of them damaged on purpose."""

from __future__ import annotations

import json

from parkwatch.functions.messages import MESSAGE_FIELDS, decode_messages, decode_telemetry
from parkwatch.functions.repairs import complete_members
from parkwatch.plans.jobs import write_violation_reports
from parkwatch.plans.repair import QUARANTINE, read_rebuilt, rebuild_archive
from parkwatch.session import work_dir
from parkwatch.sources.table_sets import TableSet
from parkwatch.sources.tables import read_archive, read_telemetry
from parkwatch.sources.topics import TICKET_TOPIC, Transport, publish
from parkwatch.streaming.archive import archived_with_telemetry, start_unified_archive
from parkwatch.streaming.sinks import StreamPaths, run_to_end
from tests.test_plans import plan_of


def test_an_object_cut_anywhere_keeps_the_members_before_a_comma():
    members = ['"a": "x, {\\"y"', '"b\\\\" :{"c":[1, -2.5e+3,{"d":null}], "e" : "}"}', '"f":[true,false , "\\u00e9\\n"]', '"g":-0.25', '"h":"last"']
    text = " {" + " , ".join(members) + "\n}"
    assert len(json.loads(text)) == 5
    commas, at = [], 2
    for member in members[:-1]:
        at += len(member) + 1
        commas.append(at)
        at += 2
    assert all(text[c] == "," for c in commas)
    for end in range(2, len(text)):
        kept = members[:sum(c < end for c in commas)]
        got = complete_members(text[:end])
        assert got is not None and json.loads(got) == json.loads("{" + ",".join(kept) + "}"), text[:end]


def test_texts_that_lost_more_than_their_end_are_no_cut_objects():
    for text in ['{"a":1,b', '{"a":1,"b" 2', '{"a":1}{', '{"a":1,,', '[{"a":1,"b":2', '{"a":[1},"b', "{'a':1,", '{"a":1} x', '{"a":NaN,"b":1', "{]", '{"a":01,"b":"c']:
        assert complete_members(text) is None, text


GOOD = {"droneID": "D1", "location": "1 Elm Road", "time": "1/02/2023", "violationCode": "00", "imageID": "", "image": "null"}
WHOLE = json.dumps(GOOD)
# Payload, the fields that differ from GOOD after repair (None: six nulls), and whether the repair changed anything.
CASES = [
    (WHOLE, {}, False),
    (f" [ {WHOLE} ]\n", {}, True),
    (f"[{WHOLE},{WHOLE}]", None, False),
    (f"[[{WHOLE}]]", None, False),
    ("[]", None, False),
    (WHOLE[:-1], {"image": None}, True),
    (WHOLE[:WHOLE.index("00") + 1], {"violationCode": None, "imageID": None, "image": None}, True),
    (WHOLE[:5], None, False),
    (WHOLE + "x", None, False),
    (WHOLE.replace("droneID", "droneId"), {}, True),
    (WHOLE.replace('"droneID"', '"droneId":"D2","DRONEID"'), {"droneID": None}, False),
    (WHOLE.replace('"droneID"', '"droneId":"D2","droneID"'), {}, False),
    (WHOLE.replace('"D1"', 'null,"droneid":"D2"'), {"droneID": None}, False),
    (WHOLE.replace('"1 Elm Road"', '{"zone": 2, "text": "1 Elm Road"}'), {}, True),
    (WHOLE.replace('"1 Elm Road"', '{"text": 5}'), {"location": '{"text":5}'}, False),
    (json.dumps(GOOD | {"location": '{"text":"x"}'}), {"location": '{"text":"x"}'}, False),
    ("[" + WHOLE.replace('location": "1 Elm Road"', 'Location": {"text": "1 Elm Road"}') + "]", {}, True),
    ("7", None, False), ("", None, False), (None, None, False),
]


def test_archive_is_rebuilt_with_repairs_and_a_quarantine(spark):
    rows = [(None, None if text is None else text.encode(), TICKET_TOPIC, 0, i, None, 0) for i, (text, _, _) in enumerate(CASES)]
    records = spark.createDataFrame(rows + rows[:3], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    output = work_dir(spark, "rebuilt")
    rebuild_archive(records, output)
    got = {r.offset: r for r in read_rebuilt(spark, output).collect()}
    assert len(got) == len(CASES) == read_archive(spark, output).count()
    for i, (text, changes, repaired) in enumerate(CASES):
        want = dict.fromkeys(GOOD) if changes is None else GOOD | changes
        assert ({name: got[i][name] for name in MESSAGE_FIELDS}, got[i].repaired) == (want, repaired), text
    kept = {r.offset: r.value for r in TableSet(spark, output).read(QUARANTINE, "offset long, value binary").collect()}
    unreadable = [i for i, (text, changes, _) in enumerate(CASES) if changes is None and text != WHOLE[:5]]
    assert kept == {i: rows[i][1] for i in unreadable}
    assert set(write_violation_reports(spark, output, work_dir(spark, "reports"))) >= {"violPerDate"}


def test_telemetry_takes_numbers_in_range(spark):
    cases = [
        ('{"source":"fw-2","battery":0.32,"altitude_m":38}', ("fw-2", 0.32, 38)),
        ('{"source":7,"battery":1,"altitude_m":38.0}', ("7", 1.0, None)),
        ('{"Source":"x","battery":"0.5","altitude_m":"38"}', (None, None, None)),
        ('{"battery":1e999,"altitude_m":9223372036854775808}', (None, None, None)),
        ('{"battery":-2.5e3,"altitude_m":1e2}', (None, -2500.0, None)),
        ('{"battery":true,"altitude_m":-9223372036854775808}', (None, None, -9223372036854775808)),
        ('{"battery":{"level":1},"altitude_m":null}', (None, None, None)),
        ('{"source":"cut","battery":1', (None, None, None)), ('[{"source":"x"}]', (None, None, None)), (None, (None, None, None)),
    ]
    found = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "i int, text string").select("i", *decode_telemetry("text"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {i: want for i, (_, want) in enumerate(cases)}


def test_archived_telemetry_is_parsed_once_and_equals_its_columns(spark):
    # Payloads made up for this test, some of them damaged.
    payloads = ['{"violationCode":"21","source":"fw","battery":1,"altitude_m":3}', '{"battery":0.5,"altitude_m":1.5}', "{}", '{"battery":1} x', "[1]", '{"battery":1', "", None]
    records = spark.createDataFrame([(1, "t", 0, i, p) for i, p in enumerate(payloads)],
                                    "batch long, topic string, partition int, offset long, value string")
    found = archived_with_telemetry(records)
    want = decode_messages(records, keep=["batch", "topic", "partition", "offset", "value"]).select("*", *decode_telemetry("value")).drop("value")
    assert found.columns == want.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
    assert plan_of(archived_with_telemetry(records.repartition(2))).count("from_json(StructField(source") == 1


def test_an_archive_goes_on_with_telemetry(spark):
    root = work_dir(spark, "upgraded")
    topic, paths = Transport.files(f"{root}/topic"), StreamPaths(f"{root}/archive", f"{root}/checkpoint")
    payload = '{"violationCode":"21","battery":0.5}'
    folders = []
    for telemetry in (False, True):
        publish(spark.createDataFrame([(payload,)], "value string"), topic, TICKET_TOPIC)
        run_to_end([start_unified_archive(spark, topic, paths, telemetry=telemetry)])
        folders.append(TableSet(spark, paths.output).file_sizes("archive"))
    assert folders[0].items() <= folders[1].items()
    assert {(r.violationCode, r.battery) for r in read_telemetry(spark, paths.output).collect()} == {("21", None), ("21", 0.5)}
    TableSet(spark, paths.output).merge_files("archive")
    assert sorted(str(r.battery) for r in read_telemetry(spark, paths.output).collect()) == ["0.5", "None"]

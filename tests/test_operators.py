"""Operator tests on small invented rows, one case per edge the data can show."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from parkwatch.functions.csv_text import split_csv_line
from parkwatch.functions.dates import DAY_FIRST, MONTH_FIRST, parse_date
from parkwatch.functions.html import alert_body
from parkwatch.functions.locations import location_key, normalize_location
from parkwatch.functions.messages import MESSAGE_FIELDS, decode_messages, encode_message, is_alert
from parkwatch.operators import ingest, reports
from parkwatch.sources.csv_feeds import validate_headers
from parkwatch.sources.topics import Transport, kafka_sink_options, kafka_source_options

# Invented drone report lines: an unpadded day, an alert without an image,
# a quoted address with a comma, two short lines and an HTML-like address.
DRONE_LINES = [
    "id,address,date,violationCode,imageId,imageCode,",
    "A1,4 Elm Road,7/08/2021,12,1,pic1,",
    "A2,4 Elm Road,07/08/2021,00,,null,",
    'A3,"9 Oak Lane, rear",31/02/2021,0,2,pic2,',
    "A4,2 Ash Way,09/08/2021,5,pic3,",
    "A5,<b>Pier & Dock</b>,10/08/2021,00,4,pic4",
    "A6,8 Fir Walk,11/08/2021,12,5,,",
    "",
]

# Invented ticket export lines in another column order, with a missing house
# number, an empty code, trailing fields dropped and one cut short.
TICKET_LINES = [
    "Ticket,Issue Date,Violation Code,House Number,Street Name,Note",
    "1,08/07/2021,21,4,ELM RD,",
    "2,08/07/2021,00,,OAK LN,",
    "3,08/08/2021,,7,ASH WAY,",
    "4,08/09/2021,38,9,,towed",
    "5,08/10/2021,38,9,,",
    "6,08/11/2021",
]


def lines_frame(spark, name, lines):
    rows = [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def test_split_csv_line_handles_quotes_and_empty_fields(spark):
    cases = {
        "a,b,": ["a", "b", ""],
        ",b": ["", "b"],
        "": [""],
        'a,"x,""y""",': ["a", 'x,"y"', ""],
        '"quoted"': ["quoted"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.fields for r in df.select("line", split_csv_line("line").alias("fields")).collect()}
    assert got == cases


def test_drone_lines_accept_reject_and_payloads(spark):
    bound = ingest.bind_drone_lines(lines_frame(spark, "d.csv", DRONE_LINES))
    rejected = sorted(r.line_no for r in ingest.rejected_lines(bound, "drone").collect())
    assert rejected == [5, 7]
    payloads = {r.line_no: json.loads(r.value) for r in ingest.drone_payloads(ingest.drone_messages(bound)).collect()}
    assert sorted(payloads) == [2, 3, 4, 6]
    assert payloads[3] == {"droneID": "A2", "location": "4 Elm Road", "time": "07/08/2021",
                           "violationCode": "00", "imageID": "", "image": "null"}
    assert payloads[4]["location"] == "9 Oak Lane, rear"
    assert payloads[6]["location"] == "<b>Pier & Dock</b>"


def test_drone_columns_bind_by_header_name(spark):
    lines = ["imageCode,violationCode,date,address,id,imageId", "p1,12,1/02/2020,5 Elm Road,Z9,3"]
    bound = ingest.bind_drone_lines(lines_frame(spark, "swapped.csv", lines))
    (row,) = [json.loads(r.value) for r in ingest.drone_payloads(ingest.drone_messages(bound)).collect()]
    assert row == {"droneID": "Z9", "location": "5 Elm Road", "time": "1/02/2020", "violationCode": "12",
                   "imageID": "3", "image": "p1"}


def test_ticket_lines_build_location_and_reject_short(spark):
    bound = ingest.bind_ticket_lines(lines_frame(spark, "t.csv", TICKET_LINES))
    rejected = sorted(r.line_no for r in ingest.rejected_lines(bound, "ticket").collect())
    assert rejected == [6, 7]
    messages = {r.line_no: r for r in ingest.ticket_messages(bound).collect()}
    assert [messages[i].location for i in (2, 3, 4, 5)] == ["4 ELM RD", " OAK LN", "7 ASH WAY", "9 "]
    assert messages[4].violationCode == ""
    assert messages[2].droneID is None and messages[2].image is None
    payload = json.loads(ingest.ticket_payloads(ingest.ticket_messages(bound)).where("line_no = 2").first().value)
    assert payload == {"location": "4 ELM RD", "time": "08/07/2021", "violationCode": "21"}


def test_header_validation_lists_missing_names_in_order(spark):
    lines = lines_frame(spark, "bad.csv", ["id,date,violationCode,imageCode,", "x,y,z,w,"])
    (row,) = validate_headers(lines, "drone", ["id", "address", "date", "violationCode", "imageId", "imageCode"]).collect()
    assert row.columns == ["id", "date", "violationCode", "imageCode"]
    assert row.missing == ["address", "imageId"]
    assert row.status == "missing_columns"


def test_decoding_follows_the_payload_rules(spark):
    # Invented payloads covering extra keys, numbers, nested objects, wrong
    # case, arrays and malformed text.
    payloads = [
        '{"droneID":"A","violationCode":"00","z":1}',
        '{"violationCode":0}',
        '{"location":{"a": 1}}',
        '{"droneid":"A"}',
        "{}",
        "",
        None,
        "oops",
        '{"violationCode":00}',
        '[{"droneID":"A"}]',
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "value string")
    rows = decode_messages(df, keep=["value"]).collect()
    by_value = {r.value: r for r in rows}
    assert by_value[payloads[0]].droneID == "A" and by_value[payloads[0]].violationCode == "00"
    assert by_value[payloads[1]].violationCode == "0"
    assert by_value[payloads[2]].location == '{"a":1}'
    for p in payloads[3:]:
        assert all(getattr(by_value[p], f) is None for f in MESSAGE_FIELDS), p


def test_encode_omits_nulls_and_keeps_empty_and_null_text(spark):
    # A made-up message and an undecodable all-null row.
    df = spark.createDataFrame([("D1", None, "", "00", "", "null"), (None,) * 6], ",".join(
        f"{f} string" for f in MESSAGE_FIELDS))
    values = [r.v for r in df.select(encode_message().alias("v")).collect()]
    assert json.loads(values[0]) == {"droneID": "D1", "time": "", "violationCode": "00", "imageID": "", "image": "null"}
    assert values[1] == "{}"
    back = decode_messages(spark.createDataFrame([(v,) for v in values], "value string")).collect()
    assert tuple(back[0]) == ("D1", None, "", "00", "", "null")


def test_alert_filter_is_exact_text(spark):
    df = spark.createDataFrame([("00",), ("0",), (" 00",), ("000",), (None,)], "violationCode string")
    assert [bool(r.a) for r in df.select(is_alert().alias("a")).collect()] == [True, False, False, False, False]
    assert df.where(is_alert()).count() == 1


def test_dates_parse_per_feed_order(spark):
    df = spark.createDataFrame([("7/08/2021",), ("07/08/2021",), ("31/02/2021",), (" 07/08/2021",),
                                ("2021-08-07",), (None,)], "t string")
    rows = df.select(parse_date("t", DAY_FIRST).alias("d"), parse_date("t", MONTH_FIRST).alias("m")).collect()
    assert rows[0].d == rows[1].d == dt.date(2021, 8, 7)
    assert rows[1].m == dt.date(2021, 7, 8)
    assert [r.d for r in rows[2:]] == [None, None, None, None]


def test_location_key_merges_spellings():
    assert normalize_location("  4  Elm   ROAD ") == "4 elm rd"
    assert normalize_location("Straße Lane") == "strasse ln"
    assert normalize_location("Caf\u00e9 Street") == normalize_location("Cafe\u0301 street") == "caf\u00e9 st"
    assert normalize_location("Road Way") == "road way"
    assert normalize_location("") == ""


def test_location_key_udf_matches_python(spark):
    texts = ["  4  Elm   ROAD ", "Café Street", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "location string")
    got = [r.k for r in df.select(location_key("location").alias("k")).collect()]
    assert got == [normalize_location(t) for t in texts]


def test_alert_body_escapes_and_renders_missing_as_empty(spark):
    # A made-up alert with an HTML-like location.
    df = spark.createDataFrame([("D1", "00", None, "<b>Pier & Dock</b>")], "d string, c string, t string, l string")
    (row,) = df.select(alert_body(F.col("d"), F.col("c"), F.col("t"), F.col("l")).alias("b")).collect()
    assert row.b == ("<html><body><h1>An alert was detected from D1: </h1> <br><h3>Violation code : 00"
                     "<br>Violation Time : <br>Location : &lt;b&gt;Pier &amp; Dock&lt;/b&gt;<br></h3><br></body></html>")


def test_counts_skip_null_codes_and_keep_null_keys(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), (None, "y"), (None, None), ("", "z")],
                               "violationCode string, location string")
    counts = {r.violationCode: r.number_of_violations for r in reports.count_by_code(df).collect()}
    assert counts == {"a": 2, None: 0, "": 1}
    top = reports.top_k(reports.count_by_location(df), "location", reports.LOCATION_COUNT, 2).collect()
    assert [(r.rank, r.location) for r in top] == [(1, "x"), (2, "z")]


def test_kafka_options_replay_from_earliest_in_bounded_batches():
    broker = Transport.kafka("broker-1:9092")
    stream = kafka_source_options(broker, ["ticket-messages", "drone-messages"])
    assert stream == {"kafka.bootstrap.servers": "broker-1:9092", "subscribe": "ticket-messages,drone-messages",
                      "startingOffsets": "earliest", "maxOffsetsPerTrigger": "6000"}
    batch = kafka_source_options(broker, ["drone-alerts"], streaming=False, with_headers=True)
    assert batch["endingOffsets"] == "latest" and batch["includeHeaders"] == "true"
    assert "maxOffsetsPerTrigger" not in batch
    tuned = kafka_source_options(Transport.kafka("b:9092", maxOffsetsPerTrigger="500"), ["drone-messages"])
    assert tuned["maxOffsetsPerTrigger"] == "500"
    assert kafka_sink_options(broker, "drone-alerts") == {"kafka.bootstrap.servers": "broker-1:9092",
                                                           "topic": "drone-alerts"}


def test_binary_record_values_decode_like_text(spark):
    payload = '{"droneID":"D1","violationCode":"00","location":"1 Elm St"}'
    df = spark.createDataFrame([(bytearray(payload.encode("utf-8")),)], "value binary")
    (row,) = decode_messages(df).collect()
    assert (row.droneID, row.violationCode, row.location) == ("D1", "00", "1 Elm St")

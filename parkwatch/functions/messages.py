"""The six-field violation message and its JSON payload encoding.

A message is one reported violation. It has no identifier and no time of day,
so two equal messages may be two real violations: tables of messages are bags
and are never deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field names of a message, in payload and archive order.
MESSAGE_FIELDS = ["droneID", "location", "time", "violationCode", "imageID", "image"]

MESSAGE_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in MESSAGE_FIELDS])

# The open-schema view of a payload: every top-level member as text.
PAYLOAD_MAP_SCHEMA = T.MapType(T.StringType(), T.StringType(), True)

# What newer drones send besides, as archived.
TELEMETRY_SCHEMA = "source string, battery double, altitude_m long"

ALERT_CODE = "00"


def payload_text(value: Column | str) -> Column:
    """A record value as UTF-8 text; text columns pass through unchanged."""
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("string")


def _only_value(text: Column, element: T.DataType) -> Column:
    """A payload parsed as ``element``, if it is exactly one JSON value of that kind in strict quoting, else null.

    The parser stops after a first complete value. So the payload is parsed as the first of two array
    elements, and the second shows that nothing else stood between: it is the payload's own hash, which no payload holds.
    """
    hashed = F.xxhash64(text).cast("string")
    name = MESSAGE_FIELDS[0]
    marker = F.concat(F.lit('"'), hashed, F.lit('"'))
    if not isinstance(element, T.StringType):
        marker = F.concat(F.lit(f'{{"{name}":'), marker, F.lit("}"))
    both = F.from_json(F.concat(F.lit("["), text, F.lit(","), marker, F.lit("]")), T.ArrayType(element),
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    second = F.get(both, 1)
    found = second if isinstance(element, T.StringType) else second[name]
    return F.when((F.size(both) == 2) & (found == hashed), F.get(both, 0))


def json_value(text: Column) -> Column:
    """The text of the only JSON value in ``text``, as compact JSON or, for a string, verbatim; null if it holds none or more."""
    return _only_value(text, T.StringType())


def decode_payload(text: Column | str) -> Column:
    """Parse a JSON payload into the message struct.

    Members are matched by exact key; strings come back unescaped, a number or
    nested object as its compact JSON text, and missing members as null.
    Extra members are ignored. A null, empty, malformed or non-object payload
    gives null, so that each of its six fields is null, which adds nothing to any count.
    """
    text = F.col(text) if isinstance(text, str) else text
    return _only_value(text, MESSAGE_SCHEMA)


def decode_messages(records: DataFrame, value_col: str = "value", keep: list[str] | None = None, telemetry: bool = False) -> DataFrame:
    """Records with a payload column to flat six-field messages.

    ``keep`` names record columns to carry next to the message fields, such as
    topic, partition and offset. ``telemetry`` adds the columns of ``TELEMETRY_SCHEMA``.
    """
    keep = keep or []
    fields = [F.col("_message")[name].alias(name) for name in MESSAGE_FIELDS]
    if not telemetry:
        return records.select(*keep, decode_payload(payload_text(value_col)).alias("_message")).select(*keep, *fields)
    # What is parsed gets a column of its own: an expression used in several places would parse the text for each.
    decoded = (records.select(*keep, payload_text(value_col).alias("_text")).withColumn("_message", decode_payload("_text"))
               .withColumn("_members", telemetry_members("_text", F.col("_message"))))
    return decoded.select(*keep, *fields, *decode_telemetry("_text", F.col("_members")))


def as_messages(records: DataFrame, keep: list[str]) -> DataFrame:
    """The six-field messages of records that hold a payload in ``value``, or hold the fields as they were decoded before."""
    return decode_messages(records, keep=keep) if "value" in records.columns else records.select(*keep, *MESSAGE_FIELDS)


def telemetry_members(text: Column | str, message: Column) -> Column:
    """The telemetry members of a JSON payload as a struct, null if its ``message`` is."""
    text = F.col(text) if isinstance(text, str) else text
    return F.from_json(F.when(message.isNotNull(), text), "source string, battery variant, altitude_m variant")


def decode_telemetry(text: Column | str, members: Column | None = None) -> list[Column]:
    """The columns of ``TELEMETRY_SCHEMA`` of a JSON payload, read by exact key.

    ``source`` follows the text rules of :func:`decode_payload`. ``battery`` takes any JSON number, ``altitude_m`` one without
    fraction or exponent. Other values, numbers outside a column's range, missing members and payloads that are no object give null.
    ``members`` is a column that already holds the :func:`telemetry_members` of the payload.
    """
    found = telemetry_members(text, decode_payload(text)) if members is None else members
    battery, altitude = found["battery"], found["altitude_m"]
    level = F.when(F.schema_of_variant(battery).rlike("^(BIGINT|DECIMAL.*|FLOAT|DOUBLE)$"), F.try_variant_get(battery, "$", "double"))
    return [found["source"].alias("source"), F.when(F.abs(level) < float("inf"), level).alias("battery"),
            F.when(F.schema_of_variant(altitude) == "BIGINT", F.try_variant_get(altitude, "$", "long")).alias("altitude_m")]


def encode_message(fields: list[str] | None = None) -> Column:
    """Compact JSON object of the message fields; null fields are omitted.

    The empty string and the text ``null`` are kept as strings, so decoding
    the payload with the message schema gives the row back.
    """
    fields = fields or MESSAGE_FIELDS
    return F.to_json(F.struct(*[F.col(name) for name in fields]))


def encode_messages(messages: DataFrame) -> DataFrame:
    """Six-field messages to one ``value`` column of JSON payloads."""
    return messages.select(encode_message().alias("value"))


def payload_members(text: Column | str) -> Column:
    """A payload as a map of member name to text value, keeping every key.

    Values follow the same text rules as :func:`decode_payload`; JSON null is
    a null value. Non-object payloads give null.
    """
    text = F.col(text) if isinstance(text, str) else text
    return _only_value(text, PAYLOAD_MAP_SCHEMA)


def is_alert(code: Column | str = "violationCode") -> Column:
    """True when the violation code is exactly the text ``00``.

    ``0``, `` 00`` and ``000`` are not alerts; a null code gives null, which
    a filter treats as false. The plain string equality lets Parquet scans
    skip row groups, and no ``'00' = 0`` style number coercion can happen.
    """
    code = F.col(code) if isinstance(code, str) else code
    return code == F.lit(ALERT_CODE)


def all_fields_null(fields: list[str] | None = None) -> Column:
    """True for an undecodable message: every field is null."""
    fields = fields or MESSAGE_FIELDS
    return F.coalesce(*[F.col(name) for name in fields]).isNull()

"""Repairs of damaged message payloads: wrapped in an array, cut short, misnamed members, or a location held as an object."""

from __future__ import annotations

import json
import re
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkwatch.functions.messages import MESSAGE_FIELDS, payload_members

JSON_SPACE = r"[ \t\r\n]*"
# What a payload's structure consists of: strings, the last perhaps open, brackets and commas.
STRUCTURE = re.compile(r'"(?:[^"\\]|\\.)*"?|[\[\]{},]', re.DOTALL)
# A text that ends inside a string, a key, a word or a number, or before a value or member, becomes whole with one of these.
STRING_ENDS = ['"', '\\"', '0"', '00"', '000"', '0000"']
ENDS = ["", *STRING_ENDS, *[end + ":0" for end in STRING_ENDS], ":0", "0", '"":0',
        *[word[i:] for word in ("true", "false", "null") for i in range(1, len(word))]]


def _refuse(word: str) -> None:
    raise ValueError(f"{word} is no JSON value")


def _parses(text: str) -> bool:
    try:
        json.loads(text, parse_int=str, parse_float=str, parse_constant=_refuse)
        return True
    except (ValueError, RecursionError):
        return False


def complete_members(text: str) -> str | None:
    """An object with those members of a JSON object cut short that a comma follows; null if only its end being lost doesn't explain ``text``."""
    closing, comma = [], None
    for found in STRUCTURE.finditer(text):
        mark = found[0]
        if mark in ("{", "["):
            closing.append("}" if mark == "{" else "]")
        elif mark in ("}", "]"):
            if not closing or closing.pop() != mark:
                return None
        elif mark == "," and len(closing) == 1:
            comma = found.start()
    rest = "".join(reversed(closing))
    if not closing or closing[0] != "}" or not any(_parses(text + end + rest) for end in ENDS):
        return None
    return "{}" if comma is None else text[:comma] + "}"


@F.pandas_udf(T.StringType())
def _complete_members(texts: pd.Series) -> pd.Series:
    return texts.map(complete_members, na_action="ignore")


def whole_object(text: Column, intact: Column) -> Column:
    """``text`` as one JSON object: taken out of an array that holds just it, or without the member at which it was cut.

    Texts that are an object already, as ``intact`` tells, and those that are none come back as they are.
    """
    inner = F.regexp_extract(text, rf"(?s)^{JSON_SPACE}\[(.*)\]{JSON_SPACE}$", 1)
    cut = F.when(~intact & text.rlike(f"^{JSON_SPACE}\\{{"), text)
    return F.when(intact, text).when(payload_members(inner).isNotNull(), inner).otherwise(F.coalesce(_complete_members(cut), text))


def _member(members: Column, name: str) -> Column:
    """The value of member ``name``, the last if it is repeated; if there is none, that of the only member named so but for ASCII case."""
    entries = F.map_entries(members)
    exact = F.filter(entries, lambda e: e["key"] == name)
    similar = F.filter(entries, lambda e: F.translate(e["key"], ascii_uppercase, ascii_lowercase) == name.lower())
    return F.element_at(F.when(F.size(exact) > 0, exact).when(F.size(similar) == 1, similar), -1)["value"]


def repaired_fields(whole: Column, members: Column) -> list[Column]:
    """The six message fields of a text from :func:`whole_object` with these ``members``; all null if it is no object.

    A location that is an object with a string member ``text`` becomes that string.
    """
    typed = F.from_json(F.when(_member(members, "location").startswith("{"), whole), "map<string, variant>")
    inside = F.try_variant_get(_member(typed, "location"), "$.text", "variant")
    place = F.when(F.schema_of_variant(inside) == "STRING", inside.cast("string"))
    return [(F.coalesce(place, _member(members, name)) if name == "location" else _member(members, name)).alias(name) for name in MESSAGE_FIELDS]

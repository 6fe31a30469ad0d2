"""Normalised location keys, so spellings of one place group together.

Addresses arrive in many spellings of the same place: different case, extra
spaces, decomposed accents, ``Road`` against ``RD``. The key applies Unicode
NFC, full case folding (``ß`` becomes ``ss``), trims and collapses white
space, then abbreviates a final street-type word. Nothing else changes.

Spark SQL has no Unicode normalisation or full case folding, so the key is a
vectorised pandas UDF. Callers aggregate by the raw text first and key only
the distinct spellings, which keeps the Python work proportional to the
number of spellings rather than rows.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tasks carry this module's Python code with them, so executors run it
# without an installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Final street-type words and their abbreviations.
STREET_TYPE_ABBREVIATIONS = {
    "street": "st",
    "avenue": "ave",
    "road": "rd",
    "lane": "ln",
    "boulevard": "blvd",
    "place": "pl",
    "court": "ct",
    "drive": "dr",
    "terrace": "ter",
}


def normalize_location(text: str | None) -> str | None:
    """The location key of one address text."""
    if text is None:
        return None
    words = unicodedata.normalize("NFC", text).casefold().split()
    if words and words[-1] in STREET_TYPE_ABBREVIATIONS:
        words[-1] = STREET_TYPE_ABBREVIATIONS[words[-1]]
    return " ".join(words)


@F.pandas_udf(T.StringType())
def _location_key_udf(texts: pd.Series) -> pd.Series:
    return texts.map(normalize_location, na_action="ignore")


def location_key(location: Column | str = "location") -> Column:
    """Column expression for the normalised key of a location text."""
    location = F.col(location) if isinstance(location, str) else location
    return _location_key_udf(location)


def street_of(key: Column | str) -> Column:
    """The street of a location key: the key without a leading house number.

    A leading run of digits and the space after it are removed; a key with no
    leading digits is its own street.
    """
    key = F.col(key) if isinstance(key, str) else key
    return F.regexp_replace(key, r"^[0-9]+ ?", "")


def house_number_of(key: Column | str) -> Column:
    """The leading run of digits of a location key, possibly empty."""
    key = F.col(key) if isinstance(key, str) else key
    return F.regexp_extract(key, r"^([0-9]*)", 1)

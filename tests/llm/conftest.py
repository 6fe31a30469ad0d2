from __future__ import annotations

import pytest

# Made-up documents with nulls, empty and blank texts, copies, near copies, ties and a clashing column.
LONG = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (0, LONG, "a"), (1, LONG.replace("word59", "other"), "a"), (2, LONG.upper().replace("WORD", "word"), None),
    (3, "", "b"), (4, None, "b"), (5, " \t\n", "b"), (6, "one two", "b"), (7, "one  two", "c"), (8, "ONE\ntwo ", "c"),
    (9, "x" * 5000, "c"), (10, " ".join(f"w{i % 7}" for i in range(5000)), "d"), (11, "é ü ñ 漢字 \u00a0 end", None),
    (12, "one two", "b"), (12, "one two", "b"), (None, "one two", "b"), (14, " ".join(f"word{i}" for i in range(30)), "a"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame([(*r, r[0]) for r in ROWS], "doc_id long, text string, source string, _one long").repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")

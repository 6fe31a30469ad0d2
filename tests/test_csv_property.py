"""CSV lines written with standard quoting split back into their fields."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from parkwatch.functions.csv_text import split_csv_line

# Field text drawn from characters that exercise quoting: commas, quotes,
# spaces and a few non-ASCII letters; no line breaks, as lines are stored one
# per row.
FIELD = st.text(alphabet=st.sampled_from(list('ab Z1,"\'ßé;\t')), max_size=8)
ROW = st.lists(FIELD, min_size=1, max_size=8)


def to_line(fields: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_split_undoes_standard_quoting(spark, rows):
    lines = [to_line(fields) for fields in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.fields for r in df.select("i", split_csv_line("line").alias("fields")).collect()}
    for i, fields in enumerate(rows):
        expected = next(csv.reader([lines[i]])) if lines[i] else [""]
        assert got[i] == expected, (lines[i], fields)

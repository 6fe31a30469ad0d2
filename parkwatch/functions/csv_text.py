"""CSV line splitting as Spark SQL expressions.

Feed files are stored one line per row, so a line is split where it stands,
with standard quoting: a field in double quotes may hold commas, and a doubled
quote inside it stands for one quote. The split is a single regular
expression over the line and runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each field is preceded by a comma once one is put in front of the line: a
# quoted field (doubled quotes inside) that ends at a comma or the line end,
# or else any run of non-comma characters. The possessive runs (``*+``) keep
# long fields off the matcher's stack.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'


def strip_line_end(line: Column | str) -> Column:
    """The line without a final carriage return."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(line, r"\r\z", "")


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_csv_line(line: Column | str) -> Column:
    """``array<string>`` of the unquoted fields of a CSV line.

    An empty line gives one empty field, a trailing comma a final empty field.
    Field text is never trimmed or case-folded.
    """
    line = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def field_at(fields: Column, position: Column) -> Column:
    """The field at a 1-based position, null when absent or position is 0."""
    return F.when(position > 0, F.try_element_at(fields, position.cast("int")))


def all_empty_from(fields: Column, position: Column) -> Column:
    """True when every field from ``position`` (1-based) on is empty or absent."""
    tail = F.slice(fields, F.greatest(position, F.lit(1)), F.lit(1 << 30))
    return F.when(F.size(fields) < position, F.lit(True)).otherwise(
        F.forall(tail, lambda x: F.coalesce(x, F.lit("")) == F.lit("")))

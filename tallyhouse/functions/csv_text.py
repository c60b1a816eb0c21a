"""Parse CSV content stored in a string column.

``from_csv`` parses one record with a known schema. These expressions parse whole files with any
number of columns. All quantifiers are possessive, so matching runs in linear time and does not
overflow the stack on large files.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff"

# A quote is special only at the start of a field, and a carriage return only before a line feed.
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_QUOTED = rf'{_OPEN_QUOTE}"?+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf"(?:{_QUOTED})?+{_UNQUOTED}"
_UP_TO_CARRIAGE_RETURN = r"[^,\r]*+"
_PLAIN_LINE = r'[^"\r\n]*+'
_RECORD = rf"({_PLAIN_LINE}|{_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def split_csv_records(content: Column | str) -> Column:
    """Split CSV text into records, dropping a leading byte-order mark and empty lines."""
    text = F.regexp_replace(content, rf"\A{_BYTE_ORDER_MARK}", "")
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD)), "")


def first_csv_record(content: Column | str) -> Column:
    """Return the first CSV record without scanning the rest, or an empty string if none exists."""
    return F.regexp_extract(content, rf"\A{_BYTE_ORDER_MARK}?+(?:\r?\n)*+{_RECORD}", 1)


def parse_csv_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields, preserving whitespace."""
    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(record.contains('"'), F.transform(fields, _unquote_field)).otherwise(
        F.split(record, ",")
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    closed_field_pattern = rf'(?:{_OPEN_QUOTE}"|(?!")){_UP_TO_CARRIAGE_RETURN}'
    return line.contains('"') & line.rlike(
        rf"\A(?:{closed_field_pattern}[,\r])*+{_OPEN_QUOTE}\z"
    )


def split_line_into_records(line: Column) -> Column:
    """Split text into records on unquoted carriage returns. Assumes no unquoted line feeds."""
    field_pattern = rf"(?:{_QUOTED})?+{_UP_TO_CARRIAGE_RETURN}"
    records = F.regexp_extract_all(
        line, F.lit(rf"({field_pattern}(?:,{field_pattern})*+)(?:\r|\z)")
    )
    return F.when(line.contains("\r"), records).otherwise(F.array(line))


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a field, keeping any text after the closing quote as is."""
    quoted_text, suffix = (
        F.regexp_extract(field, r'(?s)"((?:[^"]++|"")*+)"?+(.*)', n) for n in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)

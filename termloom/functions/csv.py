"""Column expressions that validate CSV text and split it into records and fields.

`from_csv` is unsuitable here: it parses a single record with a known field count and, with trimming
enabled, fails if a task's first record has a quoted whitespace-only field.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, so matching is linear and stack-safe at any file
# size. A field with escaped (doubled) quotes matches as consecutive quoted segments.
_QUOTED = r'(?:"(?>[^"]*)")++'
_UNQUOTED = r'(?!")(?:[^,\r\n]+|\r(?!\n))*+'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"

_INTEGER = "[+-]?[0-9]++"
_TYPE_PATTERNS = {"int": _INTEGER, "bigint": _INTEGER, "double": "[-+.0-9eE]++"}


def has_valid_quoting(text: Column | str) -> Column:
    """Return whether every quoted field in a file is closed and doubles its embedded quotes."""
    return F.regexp_like(text, F.lit(rf"\A(?:{_RECORD})*+\z"))


def split_records(text: Column | str) -> Column:
    """Split well-formed CSV into records, header first, dropping line endings and blank lines."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(rf"\G{_RECORD}"), 1), "")


def split_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving quotes and any trailing empty field."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )


def unquote_field(field: Column, trim: bool = False) -> Column:
    """Unquote and unescape a field. `trim` strips trailing whitespace from unquoted fields."""
    # A quote is one byte, so slice by bytes. Slicing by characters would scan the field repeatedly.
    body = F.substring(field.cast("binary"), 2, F.octet_length(field) - 2).cast(
        "string"
    )
    unescaped = F.replace(body, F.lit('""'), F.lit('"'))
    unquoted = F.rtrim(field, F.lit(string.whitespace)) if trim else field
    return F.when(field.startswith('"'), unescaped).otherwise(unquoted)


def parse_header(text: Column | str) -> Column:
    """Return the column names from the first record of a well-formed CSV file."""
    header = F.regexp_extract(
        text, rf"\A\N{{ZERO WIDTH NO-BREAK SPACE}}?(?:\r?\n)*+{_RECORD}", 1
    )
    return F.transform(split_fields(header), lambda field: unquote_field(field))


def starts_with_integer(record: Column | str) -> Column:
    """Return whether a record's first field, quoted or not, is an optionally signed integer."""
    return F.regexp_like(record, F.lit(rf'\A("?){_INTEGER}\1(?:,|\z)'))


def try_cast_field(field: Column, data_type: str) -> Column:
    """Cast a field to `data_type`, returning null unless the text is strictly valid for it."""
    if data_type in _TYPE_PATTERNS:
        # A plain cast accepts surrounding whitespace and is slow to reject invalid text.
        field = F.when(
            field.cast("string").rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), field
        )
    return field.try_cast(data_type)

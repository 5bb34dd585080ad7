"""Parse CSV text stored in a string column.

Fields are comma-separated and either unquoted or fully enclosed in double quotes, with embedded
quotes escaped by doubling. Records end with LF or CRLF. All quantifiers are possessive, so matching
takes linear time and constant stack space regardless of input length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_FILE_PATTERN = rf"\A{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\z"
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++)++'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a single leading byte-order mark (BOM), if present."""
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def is_well_formed(text: Column) -> Column:
    """Return whether the entire text matches the CSV grammar."""
    return text.rlike(_FILE_PATTERN)


def split_records(text: Column) -> Column:
    """Split well-formed CSV text into raw records, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def count_fields(record: Column) -> Column:
    """Count the fields in a record."""
    return length(regexp_replace(record, r'"[^"]*+"|[^",]++|"', "")) + 1


def split_fields(record: Column) -> Column:
    """Split a well-formed record into unquoted field values, preserving whitespace."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )

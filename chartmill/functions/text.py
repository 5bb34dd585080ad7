"""String helpers for null tokens, whitespace trimming, SQL identifiers and row hashing."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring,
    when,
)

from chartmill.functions.codegen import codegen_barrier

# Values treated as null by the typed load and the text load, respectively.
TYPED_NULL_TOKENS = ("", "NA", "null")
TEXT_NULL_TOKENS = ("", "NA", "null", "NULL")

# Name normalization: the maximum length, the fallback for empty names, and the prefix for names
# that start with a digit.
MAX_NAME_LENGTH = 63
EMPTY_NAME = "col"
DIGIT_PREFIX = "c_"

_NAME_WORD_PATTERN = "[a-z0-9]+"


def quoted(identifier: str) -> str:
    """Quote an identifier with backticks so dots and reserved words are treated literally."""
    return "`" + identifier.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def named(name: str) -> Column:
    """Reference a top-level column by its literal name."""
    return col(quoted(name))


def without_tokens(
    text: Column, null_tokens: Sequence[str] = TEXT_NULL_TOKENS
) -> Column:
    """Replace exact matches of ``null_tokens`` with null, leaving other values unchanged."""
    tokens = expr(f"array({_format_sql_literals(null_tokens)})")
    return when(~array_contains(tokens, text), text)


def strip_to_null(
    column_name: str, null_tokens: Sequence[str] = TYPED_NULL_TOKENS
) -> Column:
    """Trim Unicode whitespace, returning null if the raw value is blank or exactly a null token."""
    # Skip the regex when both ends are printable ASCII: this is almost always true and is 10x
    # cheaper to check. Written in SQL so each column of a wide table takes only one call to build.
    quoted_name = quoted(column_name)
    return codegen_barrier(
        expr(
            rf"""CASE WHEN {quoted_name} IN ({_format_sql_literals(null_tokens)}) THEN NULL
                WHEN {quoted_name} >= '!' AND {quoted_name} <= '~'
                    AND substring(binary({quoted_name}), -1) BETWEEN X'21' AND X'7E' THEN {quoted_name}
                ELSE regexp_substr({quoted_name}, r'(?Us)\S(?:.*\S)?') END"""
        )
    )


def _format_sql_literals(values: Iterable[str]) -> str:
    return ", ".join(map(sql_literal, values))


def normalize_name(name: str) -> str:
    """Convert a label to a safe table or column name in lowercase ASCII snake_case."""
    normalized = "_".join(re.findall(_NAME_WORD_PATTERN, name.lower())) or EMPTY_NAME
    return (DIGIT_PREFIX + normalized if normalized[0].isdigit() else normalized)[
        :MAX_NAME_LENGTH
    ]


def normalized_name(name: Column) -> Column:
    """Apply the ``normalize_name`` rules to a column of labels, such as downloaded file headers."""
    snake_case = array_join(
        regexp_extract_all(lower(name), lit(_NAME_WORD_PATTERN), 0), "_"
    )
    normalized = regexp_replace(snake_case, "^$", EMPTY_NAME)
    return substring(
        regexp_replace(normalized, "^(?=[0-9])", DIGIT_PREFIX), 1, MAX_NAME_LENGTH
    )


def digest(columns: Iterable[str]) -> Column:
    """Compute a 32-byte SHA-256 hash of trimmed string columns, treating empty and null as equal."""
    # 0xFF never occurs in UTF-8, so it is an unambiguous field delimiter.
    fields = ", ".join(
        f"binary(coalesce({quoted(name)}, '')), X'FF'" for name in columns
    )
    return expr(f"unhex(sha2(concat({fields}), 256))")

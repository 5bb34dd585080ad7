"""Parse dates, timestamps, numbers and booleans. Invalid strings return null instead of raising.

Spark's built-in casts are too lenient for dirty extracts: they accept the lab code ``8302-2`` as
a date and ``12d`` as a number. Every cast here is therefore guarded by a strict format check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    rtrim,
    substring,
    when,
)
from pyspark.sql.types import DataType, DecimalType

AMOUNT = DecimalType(38, 10)

_NUMBER_LIMIT = 1e28
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_DAY_FIRST = rf"\d\d-\d\d-{_YEAR}"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_OF_DAY = rf"{_HOUR_MINUTE}:[0-5]\d(?:\.\d{{1,6}})?"
_UTC_OFFSET = rf"(?:Z|[+-]{_HOUR_MINUTE})"
_TIMESTAMP_PATTERN = (
    rf"\A *({_ISO_DATE}(?:(?= *\z)|[T ]{_TIME_OF_DAY}(?={_UTC_OFFSET}? *\z)))"
)
_MONTH_FIRST_PATTERN = rf"\A(\d\d?)/(\d\d?)/({_YEAR})\z"
_DATE_PATTERN = r"\A(?:\d\d-\d\d-\d{4}|\d{4}-\d\d-\d\d)\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


@dataclass(frozen=True)
class BooleanTokens:
    """Lowercase string tokens that represent true and false."""

    true: tuple[str, ...]
    false: tuple[str, ...]

    @property
    def all(self) -> tuple[str, ...]:
        """All tokens, with the true tokens first."""
        return self.true + self.false


# Tokens accepted for declared boolean columns, and the broader set used for type inference.
YES_NO = BooleanTokens(
    true=("true", "t", "1", "yes", "y"),
    false=("false", "f", "0", "no", "n"),
)
YES_NO_OR_SEX = BooleanTokens(
    true=("true", "t", "1", "yes", "y", "male", "m"),
    false=("false", "f", "0", "no", "n", "female"),
)


def parse_boolean(text: Column, words: BooleanTokens = YES_NO) -> Column:
    """Parse a boolean by case-insensitive match against the tokens in ``words``."""
    token = lower(text)
    return when(token.isin(*words.true), True).when(token.isin(*words.false), False)


def has_day_shape(text: Column) -> Column:
    """Return whether the string matches a date format, even if the date itself is invalid."""
    return text.rlike(_DATE_PATTERN)


def parse_day(text: Column) -> Column:
    """Parse a date in strict ``dd-MM-yyyy`` or ``yyyy-MM-dd`` format."""
    return (
        when(text.rlike(rf"\A{_ISO_DATE}\z"), text)
        .when(text.rlike(rf"\A{_DAY_FIRST}\z"), _reorder_to_iso_date(text))
        .try_cast("date")
    )


def parse_leading_day_first(text: Column) -> Column:
    """Parse a ``dd-MM-yyyy`` date prefix, ignoring any trailing text."""
    return when(text.rlike(rf"\A{_DAY_FIRST}"), _reorder_to_iso_date(text)).try_cast(
        "date"
    )


def _reorder_to_iso_date(text: Column) -> Column:
    return concat(substring(text, 7, 4), substring(text, 3, 4), substring(text, 1, 2))


def parse_month_first(text: Column) -> Column:
    """Parse a date in strict ``M/d/yyyy`` format."""
    year_first = regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2")
    return when(text.rlike(_MONTH_FIRST_PATTERN), year_first).try_cast("date")


def parse_time(text: Column) -> Column:
    """Parse an ISO date or datetime as ``timestamp_ntz``. A UTC offset is dropped, not applied."""
    return nullif(regexp_extract(text, _TIMESTAMP_PATTERN, 1), lit("")).try_cast(
        "timestamp_ntz"
    )


def parse_any_time(text: Column) -> Column:
    """Parse an ISO timestamp, falling back to an ISO, day-first or ``M/d/yyyy`` date at midnight."""
    parsed_date = coalesce(parse_day(text), parse_month_first(text))
    return coalesce(parse_time(text), parsed_date.cast("timestamp_ntz"))


def parse_screening_day(text: Column) -> Column:
    """Parse the date from a ``T``-separated ISO timestamp or a ``dd-MM-yyyy`` prefix.

    These are the only formats that close a gap in the care-gap table.
    """
    timestamp_date = when(text.contains("T"), parse_time(text)).cast("date")
    return coalesce(timestamp_date, parse_leading_day_first(text))


def is_integer_string(text: Column) -> Column:
    """Return whether the string is ASCII digits of any length, with an optional sign."""
    return text.rlike(_INTEGER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse plain or scientific notation as a double with magnitude below 10^28.

    Commas, NaN and infinity are rejected.
    """
    # Short strings without an exponent cannot reach the limit, so avoid parsing them twice.
    is_short_plain = (
        (octet_length(text) <= 28) & ~text.contains("e") & ~text.contains("E")
    )
    value = text.try_cast("double")
    # A value just under the limit rounds up to it as a double, so check it with a decimal cast.
    rounds_to_limit = (F.abs(value) == _NUMBER_LIMIT) & text.try_cast(
        AMOUNT
    ).isNotNull()
    in_range = is_short_plain | (F.abs(value) < _NUMBER_LIMIT) | rounds_to_limit
    return when(text.rlike(_NUMBER_PATTERN) & in_range, value)


def parse_decimal(text: Column, data_type: DecimalType = AMOUNT) -> Column:
    """Parse an exact decimal, rounding half away from zero to the scale of ``data_type``."""
    # Check the magnitude first so extreme exponents like 1e-999999999 are never fully expanded.
    magnitude = F.abs(when(text.rlike(_NUMBER_PATTERN), text).try_cast("double"))
    return (
        when(magnitude < 10.0 ** -(data_type.scale + 1), "0")
        .when(magnitude <= _NUMBER_LIMIT, text)
        .try_cast(data_type)
    )


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse an integer that fits ``data_type``, including forms such as ``12.0`` and ``1e3``."""
    # Inspect the digits directly, since a double or decimal cast would round off a tiny fraction.
    decimal_places = length(regexp_extract(text, r"\.(\d*)", 1))
    digits = regexp_replace(text, r"[eE].*|\D", "")
    significant_length = length(rtrim(digits, lit("0")))
    exponent = coalesce(regexp_substr(text, lit(r"(?<=[eE])[+-]?\d+")), lit("0"))
    trailing_zeros = length(digits) - significant_length
    is_integral = (significant_length == 0) | (
        exponent.try_cast("double") + trailing_zeros >= decimal_places
    )
    return when(is_integer_string(text), text.try_cast(data_type)).when(
        is_integral, parse_decimal(text).try_cast(data_type)
    )

"""Tests for column expressions against hand-computed results. Malformed inputs are synthetic."""

import sys
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ShortType

from chartmill.functions import parsing, temporal, text

PARSER_CASES = {
    "day": (
        parsing.parse_day,
        {
            "06-08-1960": date(1960, 8, 6),
            "2024-02-29": date(2024, 2, 29),
            "0001-01-01": date(1, 1, 1),
            **dict.fromkeys(
                ["31-02-2020", "0000-01-01", " 2024-01-01", "2024-01-01\n", "8302-2"]
            ),
        },
    ),
    "time": (
        parsing.parse_time,
        {
            "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
            " 2024-01-01 10:00:00.25+23:59 ": datetime(2024, 1, 1, 10, 0, 0, 250_000),
            "2024-01-01": datetime(2024, 1, 1),
            **dict.fromkeys(["2024-01-01T24:00:00", "2024-01-01T10:00", "2024-01-01Z"]),
            "01-01-2024": None,
            **dict.fromkeys(
                ["2024-01-01T10:00:00.1234567", "2024-01-01\t", "2023-02-29", ""]
            ),
        },
    ),
    "any time": (
        parsing.parse_any_time,
        {
            "3/4/2024": datetime(2024, 3, 4),
            "03-04-2024": datetime(2024, 4, 3),
            **dict.fromkeys(["13/1/2024", "2024/01/01", "24606-6"]),
        },
    ),
    "screening day": (
        parsing.parse_screening_day,
        {
            "2024-01-01T23:00:00-08:00": date(2024, 1, 1),
            "05-06-2024 and so on": date(2024, 6, 5),
            **dict.fromkeys(["2024-01-01", "2024-01-01 10:00:00", "31-04-2024"]),
        },
    ),
    "number": (
        parsing.parse_number,
        {
            **{"12.": 12.0, " .5 ": 0.5, "-1E3": -1000.0, "9" * 28 + ".9": 1e28},
            **dict.fromkeys(
                ["1e28", "1" + "0" * 28, "12d", "NaN", "1,000", "\t1", "."]
            ),
        },
    ),
    "decimal": (
        parsing.parse_decimal,
        {
            "0.00000000005": Decimal("1e-10"),
            "-0.00000000005": Decimal("-1e-10"),
            "9" * 28: Decimal("9" * 28),
            **dict.fromkeys(["0e99", "1e-999999999"], Decimal(0)),
            **dict.fromkeys(["1e28", "1e999999999", "$5"]),
        },
    ),
    "small integer": (
        lambda value: parsing.parse_integer(value, ShortType()),
        {
            **{
                "02134": 2134,
                "12.0": 12,
                "1.5e1": 15,
                "300e-2": 3,
                "-32768": -32768,
                "0e-5": 0,
            },
            **dict.fromkeys(
                ["32768", "4e4", "2.5", "1." + "0" * 30 + "1", "1e-400", "one"]
            ),
        },
    ),
    "big integer": (
        parsing.parse_integer,
        {"9007199254740993.0": 9007199254740993, "9223372036854775808": None},
    ),
    "boolean": (
        parsing.parse_boolean,
        {"YES": True, "f": False, "m": None, "maybe": None},
    ),
    "tokens": (
        text.without_tokens,
        {"NA": None, "NULL": None, "": None, " NA": " NA", "na": "na"},
    ),
    "stripped": (
        lambda _: text.strip_to_null("value"),
        {
            "NA": None,
            " NA": "NA",
            "NULL": "NULL",
            " \t": None,
            "\na \n b\r": "a \n b",
            "é ": "é",
        },
    ),
    "name": (
        text.normalized_name,
        {
            "Total Cost ($)": "total_cost",
            "2nd__Visit": "c_2nd_visit",
            "???": "col",
            "Größe": "gr_e",
            "1" * 70: "c_" + "1" * 61,
        },
    ),
}


def evaluate(spark, expression, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    result = df.select("value", expression(col("value"))).toArrow()
    return dict(zip(*(column.to_pylist() for column in result.columns)))


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("kind", PARSER_CASES)
def test_string_parsing(spark, settings, kind, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    expression, expected = PARSER_CASES[kind]
    assert evaluate(spark, expression, [*expected, None]) == {**expected, None: None}


def test_strips_only_unicode_whitespace(spark):
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    } - separators
    non_spaces = separators | set(
        "\0\x7f~\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NO-BREAK SPACE}"
    )
    expected = {f"{c}x{c}": "x" for c in spaces} | {
        f"{c}x{c}": f"{c}x{c}" for c in non_spaces
    }
    assert evaluate(spark, lambda _: text.strip_to_null("value"), expected) == expected


@hypothesis_settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.sampled_from("aZ09_ -$é\n"), max_size=80), min_size=30, max_size=60
    )
)
def test_name_normalization_matches_in_python_and_spark(spark, labels):
    expected = {label: text.normalize_name(label) for label in labels}
    assert evaluate(spark, text.normalized_name, labels) == expected


def test_digest_avoids_concatenation_collisions(spark):
    rows = [("ab", None), ("a", "b"), (None, "ab"), ("a\xff", "b"), ("a", "\xffb")]
    digests_df = spark.createDataFrame(rows, "a string, b string").select(
        text.digest(["a", "b"])
    )
    assert digests_df.distinct().count() == len(rows)


@pytest.mark.parametrize(
    ("birth", "on", "age"),
    [
        (date(1960, 8, 6), date(2025, 8, 6), 65),
        (date(1960, 8, 7), date(2025, 8, 6), 64),
        (date(1960, 2, 29), date(2025, 2, 28), 64),
        (date(1960, 2, 29), date(2025, 3, 1), 65),
        (date(2026, 8, 5), date(2025, 8, 6), 0),
        (date(2026, 8, 6), date(2025, 8, 6), -1),
    ],
)
def test_age(spark, birth, on, age):
    assert (
        spark.range(1).select(temporal.age_in_years(lit(birth), lit(on))).first()[0]
        == age
    )


def test_dst_transition_in_session_time_zone_has_no_effect(spark):
    start, stop = (
        parsing.parse_time(lit(f"2024-03-10 0{hour}:30:00.75")) for hour in (2, 4)
    )
    duration = temporal.micros_between(start, stop)
    row = (
        spark.range(1)
        .select(duration, temporal.truncate_to_seconds(start).cast("string"))
        .first()
    )
    assert tuple(row) == (2 * temporal.MICROS_PER_HOUR, "2024-03-10 02:30:00")

"""Tests for the clinical measures and their parameters, using a worked example."""

import math
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from chartmill.clinical import risk, screenings, stays
from chartmill.functions.parsing import parse_any_time
from chartmill.measurements.visits import VITALS, get_readings_by_code
from chartmill.models import tables
from chartmill.models.entities import ENCOUNTERS
from chartmill.rules import DETAIL, EXTRACT_DATE, MART
from chartmill.sources.extracts import Extracts
from tests import worked_example
from tests.support import (
    index_rows_by_key,
    get_executed_plan,
    collect_sorted,
    write_tables,
)


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **worked_example.TABLES)


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (
            risk.readmission_risk,
            "clinical_readmission_risk",
            worked_example.EXPECTED_RISK_SCORES,
        ),
        (screenings.care_gaps, "clinical_care_gaps", worked_example.EXPECTED_CARE_GAPS),
    ],
)
def test_worked_example(spark, example_dir, warehouse, job, table, expected):
    assert collect_sorted(job(spark, example_dir, warehouse=warehouse)) == expected
    assert collect_sorted(warehouse.read(table)) == expected


def test_length_of_stay_variance(spark, example_dir):
    rows = collect_sorted(stays.los_variance(spark, example_dir))
    assert len(rows) == 8
    assert [row for row in rows if row[-1]] == [
        ("p1", "X", 7, 2, pytest.approx(math.sqrt(6)), 1)
    ]
    assert rows[-2:] == [("p3", None, 2, None, None, 0), ("p4", "Y", -1, -1, None, 0)]


def test_numeric_codes_are_normalized_to_strings(spark):
    numeric_df = spark.createDataFrame([(185347001.0,), (2.5,)], "reasoncode double")
    assert collect_sorted(ENCOUNTERS.select(numeric_df, ["reason_code"])) == [
        ("185347001",),
        ("2.5",),
    ]


def test_care_gaps_accepts_custom_date_parser(spark, example_dir):
    gaps_df = screenings.care_gaps(spark, example_dir, read_day=parse_any_time)
    assert index_rows_by_key(gaps_df, "patient_id")["p3"].last_mammogram == date(
        2024, 6, 1
    )


@pytest.mark.parametrize(
    ("table", "column", "passes", "fails"),
    [
        ("patients", "birthdate", "1950/01/01", "31-02-2020"),
        ("encounters", "payer_coverage", " ", "1,000"),
        ("observations", "date", "NULL", "01-02-2020"),
    ],
)
def test_strict_models_fail_on_bad_values(
    spark, warehouse, tmp_path, table, column, passes, fails
):
    job = getattr(tables, f"model_{table}")
    data_dir = write_tables(tmp_path, **{table: [{column: passes}]})
    job(spark, data_dir, strict=True, warehouse=warehouse)
    write_tables(tmp_path, **{table: [{column: fails}]})
    with pytest.raises(PySparkException, match=f"Column {column} has a value"):
        job(spark, data_dir, strict=True, warehouse=warehouse)
    assert warehouse.read(f"transformed_{table}").count() == 1


def test_duplicate_insensitive_jobs_skip_deduplication(spark, sample_dir):
    plan = get_executed_plan(
        screenings.compute_cleaned_gaps(
            Extracts(spark, sample_dir), EXTRACT_DATE, DETAIL
        )
    )
    assert plan.count("Exchange") == 1
    assert "sha2" not in plan


def test_code_filters_are_pushed_down(spark, sample_dir):
    plan = get_executed_plan(get_readings_by_code(Extracts(spark, sample_dir), VITALS))
    assert (
        "PushedFilters: [Or(StringContains(code,7101-1),StringContains(code,72011-3))]"
        in plan
    )

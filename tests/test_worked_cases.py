"""Boundary tests with hand-calculated expected results. All patient data is synthetic."""

from datetime import date, datetime

import pytest

from chartmill.jobs import JOBS
from tests import worked_example
from tests.support import SCHEMAS, collect_sorted, write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, **tables):
        return JOBS[job_name](
            spark, write_tables(tmp_path, **dict.fromkeys(SCHEMAS, []) | tables)
        )

    return run_job


def table(columns, *rows, **constants):
    return [dict(zip(columns.split(), row)) | constants for row in rows]


def make_inpatient_encounters(*rows):
    columns = "id patient start stop total_claim_cost"
    return table(columns, *rows, encounterclass="Inpatient", organization="o")


def january_datetime(day, hour=0):
    return datetime(2025, 1, day, hour)


def test_type_inference_losses_distinguish_female_from_boolean_f(run):
    columns = "gender consent zip"
    patients = table(columns, *[("M", "t", "02134")] * 2, *[("F", "f", "10001")] * 8)
    timestamps = ["2025-01-01T10:00:00Z"] * 8 + ["2025-01-01T10:00:00+02:00", "soon"]
    losses_df = run(
        "type_inference_losses",
        patients=patients,
        encounters=table("start", *zip(timestamps)),
    )
    assert collect_sorted(losses_df) == [
        ("encounters", "start", "TIMESTAMP", "unreadable", 1),
        ("encounters", "start", "TIMESTAMP", "zone", 1),
        ("patients", "gender", "BOOLEAN", "sex", 10),
        ("patients", "zip", "SMALLINT", "leading_zeros", 2),
    ]


def test_screenings_due_soon_includes_today_and_excludes_day_180(run):
    screening_dates = {
        "lapsed": "2015-08-05",
        "today": "2015-08-06",
        "last": "2016-02-01",
    }
    screening_dates |= {
        "later": "2016-02-02",
        "hospice": "2015-09-01",
        "young": "2015-09-01",
    }
    birthdates = dict.fromkeys(screening_dates, "1950-01-01") | {"young": "1960-08-07"}
    patients = table("id birthdate", *birthdates.items())
    observations = table("patient date", *screening_dates.items(), code="73761001")
    observations.append({"patient": "hospice", "code": "Z66"})
    assert collect_sorted(
        run("screenings_due_soon", patients=patients, observations=observations)
    ) == [
        ("last", "colonoscopy", datetime(2016, 2, 1)),
        ("today", "colonoscopy", datetime(2015, 8, 6)),
    ]


def test_person_level_measures_aggregate_risk_and_screenings_across_registrations(run):
    measures_df = run(
        "person_level_measures",
        patients=table(
            "id ssn passport", ("a", "1"), ("b", "1", "X"), ("c", "2", "X"), ("d", "3")
        ),
        encounters=table(
            "patient reasoncode", ("a", "I10"), ("c", "J18"), ("d", "J18")
        ),
        observations=table(
            "patient date code", ("b", "2020-01-01T00:00:00", "73761001")
        ),
    )
    assert collect_sorted(measures_df) == [("a", 3, 5, 3, 0, 1)]


def test_readmission_window_includes_720_hours_and_excludes_discharge_time(run):
    encounters = make_inpatient_encounters(
        ("e1", "p", "2025-01-01", "2025-01-02"),
        ("e2", "p", "2025-02-01", "2025-02-02"),
        ("e3", "p", "2025-02-02", "2025-02-02 00:00:01"),
        ("e4", "p", "2025-03-04 00:00:01", "2025-03-05"),
    )
    result_df = run("readmissions_30_day", encounters=encounters)
    assert collect_sorted(
        result_df.select("encounter_id", "next_admitted_at", "readmitted")
    ) == [
        ("e1", datetime(2025, 2, 1), 1),
        ("e2", datetime(2025, 3, 4, 0, 0, 1), 0),
        ("e3", datetime(2025, 3, 4, 0, 0, 1), 1),
        ("e4", None, 0),
    ]


def test_risk_lookback_includes_365_days_and_excludes_same_timestamp(run):
    encounters = table(
        "id start reasoncode",
        ("e1", "2022-01-01", "I10"),
        ("e2", "2023-01-01", "J18"),
        ("e3", "2023-01-01", "A41"),
        ("e4", "2023-01-01 00:00:00.000001"),
        patient="p",
    )
    result_df = run("risk_score_at_encounter", encounters=encounters)
    assert collect_sorted(result_df.drop("patient_id", "start_timestamp")) == [
        ("e1", 0, 0, 0),
        ("e2", 1, 0, 2),
        ("e3", 1, 0, 2),
        ("e4", 0, 2, 6),
    ]


def test_adjacent_and_nested_stays_merge_into_one_episode(run):
    encounters = make_inpatient_encounters(
        ("long", "p", "2025-01-01", "2025-01-10", "1.5"),
        ("inside", "p", "2025-01-02", "2025-01-03", "unknown"),
        ("touching", "p", "2025-01-10", "2025-01-11", "2"),
        ("apart", "p", "2025-01-11 06:00:00", "2025-01-12"),
        ("empty", "p", "2025-01-20", "2025-01-20"),
    )
    assert collect_sorted(run("care_episodes", encounters=encounters * 2)) == [
        ("p", january_datetime(1), january_datetime(11), 10, 3, 3.5),
        ("p", january_datetime(11, 6), january_datetime(12), 0.75, 1, None),
    ]


def test_census_includes_midnight_admission_and_excludes_midnight_discharge(run):
    encounters = make_inpatient_encounters(
        ("e1", "p", "2025-01-01", "2025-01-03"),
        ("e2", "p", "2025-01-01 00:00:01", "2025-01-03 00:00:01"),
        ("e3", "q", "2025-01-02 08:00:00", "2025-01-02 23:59:59"),
    )
    assert collect_sorted(run("daily_inpatient_census", encounters=encounters)) == [
        ("o", date(2025, 1, 1), 1, 1),
        ("o", date(2025, 1, 2), 2, 1),
        ("o", date(2025, 1, 3), 1, 1),
    ]


def test_census_has_one_row_per_day_for_very_long_stay(run):
    census_df = run(
        "daily_inpatient_census",
        encounters=make_inpatient_encounters(("e", "p", "2000-01-01", "2040-01-01")),
    )
    assert (
        census_df.count() == census_df.select("census_day").distinct().count() == 14_610
    )


def test_patient_history_creates_new_version_when_value_reverts(run):
    updates = table(
        "update_id changed_at city",
        (1, january_datetime(1), "A"),
        (2, january_datetime(2), "A"),
        (3, january_datetime(3), "overruled"),
        (5, january_datetime(3), "B"),
        (4, january_datetime(4), "A"),
        id="p",
    )
    history_df = run("patient_history", patient_updates=updates)
    assert collect_sorted(
        history_df.select("version_no", "city", "valid_from", "valid_to")
    ) == [
        (1, "A", january_datetime(1), january_datetime(3)),
        (2, "B", january_datetime(3), january_datetime(4)),
        (3, "A", january_datetime(4), None),
    ]


def test_observation_link_check_assigns_first_matching_status(run):
    encounters = make_inpatient_encounters(
        ("e", "p", "2025-01-01", "2025-01-02"), ("e", "r"), ("open", "p")
    )
    cases = [
        ("no_encounter", None, "p", "2025-01-01"),
        ("ok", "e", "p", "2025-01-02"),
        ("other_patient", "e", "q", "2025-01-01"),
        ("outside_stay", "e", "p", "2025-01-02 00:00:01"),
        ("unknown_encounter", "x", "p", "2025-01-01"),
        ("untimed", "open", "p", "2025-01-01"),
    ]
    observations = table("category encounter patient date", *cases)
    result_df = run(
        "observation_link_check", encounters=encounters, observations=observations
    )
    assert collect_sorted(result_df) == [(status, status, 1, 1) for status, *_ in cases]


def test_conflicting_values_are_detected_across_timestamp_formats(run):
    observations = table(
        "date value units",
        ("2025-01-01", "5"),
        ("2025-01-01", " 5"),
        ("2025-01-01T00:00:00Z", "5"),
        ("2025-01-01 00:00:00", "6"),
        ("2025-01-01", "7", "mg"),
        patient="p",
        code="c",
    )
    assert collect_sorted(
        run("conflicting_observation_values", observations=observations)
    ) == [
        ("p", "c", None, january_datetime(1), "5", 2, 2),
        ("p", "c", None, january_datetime(1), "6", 1, 2),
    ]


def test_duplicate_groups_link_similar_names_transitively(run):
    last_names = {
        "d": "Lee",
        "c": "LEE",
        "b": "Leeds",
        "a": "Leedsby",
        "e": "Leedsbyton",
        "f": None,
    }
    patients = table("id last", *last_names.items(), first="Al", birthdate="1950-01-01")
    assert collect_sorted(run("duplicate_patient_groups", patients=patients)) == [
        *((patient, "a", 4) for patient in "abcd"),
        ("e", "e", 1),
        ("f", "f", 1),
    ]


def test_mart_diff_reports_changes_caused_by_updates(run):
    update_metadata = {"update_id": 1, "changed_at": january_datetime(1)}
    changes_df = run(
        "mart_changes_between_refreshes",
        **worked_example.TABLES,
        patient_updates=table(
            "id gender state", ("p4", "F", "Ohio"), ("p6",), **update_metadata
        ),
        encounter_updates=table("id change_type", ("e5", "delete"), **update_metadata),
    )
    assert collect_sorted(changes_df.where("patient_id != 'p6'")) == [
        ("p1", "is_los_outlier_last_visit", "changed", "1", "0"),
        ("p2", "readmission_risk_score", "changed", "3", "0"),
        ("p4", "gender", "changed", "f", "F"),
        ("p4", "has_mammogram_gap", "changed", "0", "1"),
        ("p4", "state", "changed", None, "Ohio"),
    ]
    assert (
        collect_sorted(changes_df.where("patient_id = 'p6'").select("change_type"))
        == [("added",)] * 11
    )

"""Tests for the command-line interface."""

import json

import pytest

from chartmill import cli
from chartmill.jobs import JOBS
from tests import worked_example
from tests.support import collect_sorted


@pytest.fixture
def run(warehouse):
    return lambda *args: cli.main([*args, "--database", warehouse.database])


def build_source_options(source_paths):
    return [f"--source={name}={path}" for name, path in source_paths.items()]


def test_jobs_lists_every_job_with_description(capsys):
    assert cli.main(["jobs"]) == cli.EXIT_OK
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == JOBS.keys()


def test_mart_refresh(run, warehouse, tmp_path):
    sources = build_source_options(worked_example.write_csv_sources(tmp_path))
    assert run("refresh-mart", *sources, "--as-of=2025-08-06") == cli.EXIT_OK
    assert (
        collect_sorted(warehouse.read("clinical_analytics_mart"))
        == worked_example.EXPECTED_MART
    )


def test_rejected_publish_returns_not_published_exit_code(run, warehouse, tmp_path):
    sources = build_source_options(
        worked_example.write_csv_sources(tmp_path, patients=[{"id": "p1"}])
    )
    exit_code = run("refresh-detail", *sources, "--column-type=patients.gender=VARCHAR")
    assert exit_code == run("publish") == cli.EXIT_NOT_PUBLISHED
    assert dict(warehouse.read("staging_patients").dtypes)["gender"] == "string"


def test_leftovers_lists_abandoned_and_superseded_versions(
    spark, run, warehouse, capsys
):
    superseded, current, abandoned = (
        warehouse.write("t", spark.range(1)) for _ in range(3)
    )
    warehouse.release(superseded)
    warehouse.release(current)
    assert run("leftovers") == cli.EXIT_OK
    assert sorted(capsys.readouterr().out.splitlines()) == [
        f"t\tabandoned\t{abandoned.folder}",
        f"t\tsuperseded\t{superseded.folder}",
    ]


@pytest.mark.parametrize(
    ("option", "complaint"),
    [
        ("--column-type=patients.zip=POSTCODE", "type POSTCODE of zip"),
        ("--column-type=patients.postcode=VARCHAR", "no columns ['postcode']"),
        ("--rules={folder}/misspelt.json", "no fields ['cronic']"),
        (
            "--source=encounters={folder}/patients.csv",
            "encounters extract lacks the columns",
        ),
    ],
)
def test_invalid_refresh_option_logs_specific_error(
    run, tmp_path, caplog, option, complaint
):
    (tmp_path / "misspelt.json").write_text(json.dumps({"cronic": {}}))
    sources = build_source_options(worked_example.write_csv_sources(tmp_path))
    assert (
        run("refresh-detail", *sources, option.format(folder=tmp_path))
        == cli.EXIT_FAILED
    )
    assert complaint in caplog.text


def test_errors_are_reported_without_traceback(run, caplog):
    assert run("refresh-mart", "--source=patients=anywhere") == cli.EXIT_FAILED
    assert (
        run("run", "csv_records", "--data-dir=anywhere", "--strict") == cli.EXIT_FAILED
    )
    assert "['encounters', 'observations']" in caplog.text
    assert "csv_records does not take strict" in caplog.text

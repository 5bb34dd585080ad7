"""Streaming jobs produce the same tables regardless of batching, arrival order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from chartmill.errors import ConfigurationError
from chartmill.jobs import JOBS
from chartmill.streaming import sinks
from chartmill.streaming.measures import stream_care_gaps, stream_readmission_risk
from chartmill.streaming.runtime import TriggerConfig
from tests.awkward import generate_edge_case_tables
from tests.support import collect_sorted, count_stored_rows, write_tables

TABLES = generate_edge_case_tables()
STREAMING_OUTPUT_TABLES = {
    "stream_extract_ingest": ["extract_files"],
    "stream_clean_observations": ["observations"],
    "stream_encounter_upserts": ["encounter_updates"],
    "stream_readmission_risk": ["encounters"],
    "stream_care_gaps": ["observations"],
    "stream_weekly_visits": ["encounters"],
    "stream_los_alerts": ["encounter_updates"],
    "stream_inpatient_observations": ["encounters", "observations"],
}


def delete_last_checkpoint_commit(warehouse):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    last_commit = max(
        Path(warehouse.location.removeprefix("file:")).glob("_streams/*/commits/[0-9]")
    )
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


def test_batch_writes_are_idempotent_and_reject_older_batch_ids(spark, warehouse):
    table = sinks.BatchTable(warehouse, "numbers", spark.range(1).schema)
    for batch_id in (0, 1, 1):
        table.write(spark.range(1), batch_id)
    with pytest.raises(ConfigurationError, match="ahead of its stream"):
        table.write(spark.range(5), 0)
    assert collect_sorted(table.read()) == [(0, 0), (0, 1)]


def test_running_stream_ingests_new_files(spark, warehouse, tmp_path):
    encounter = {"patient": "p", "reasoncode": "J18"}
    folder = write_tables(tmp_path, encounters=[encounter])

    def wait_for_row(*expected_row):
        deadline = time.monotonic() + 120
        table_name = "current_risk_scores"
        while not warehouse.exists(table_name) or collect_sorted(
            warehouse.read(table_name)
        ) != [expected_row]:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        options = {"warehouse": warehouse, "pace": TriggerConfig(interval="1 second")}
        future = pool.submit(stream_readmission_risk, spark, folder, **options)
        try:
            wait_for_row("p", 0, 1, 3)
            write_tables(tmp_path, encounters=[encounter])
            wait_for_row("p", 0, 2, 6)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted(future.result()) == [("p", 0, 2, 6)]


def test_stay_with_sentinel_end_date_joins_each_observation_once(spark, tmp_path):
    stay = {"id": "e", "start": "2010-01-01T12:00:00", "stop": "9999-12-31"}
    observation_dates = [
        "2010-01-01",
        "2010-01-02",
        "2012-10-21",
        "2025-01-01",
        "9999-12-31",
    ]
    folder = write_tables(
        tmp_path,
        encounters=[stay | {"patient": "p", "encounterclass": "inpatient"}],
        observations=[
            {"encounter": "e", "patient": "p", "date": d, "value": d}
            for d in observation_dates
        ],
    )
    joined_df = JOBS["stream_inpatient_observations"](spark, folder)
    assert collect_sorted(joined_df.select("value")) == [
        (d,) for d in observation_dates[1:]
    ]


def test_care_gaps_update_for_new_patients_and_as_of_date(spark, warehouse, tmp_path):
    def run_care_gaps(as_of):
        gaps_df = stream_care_gaps(
            spark, str(tmp_path), as_of=as_of, warehouse=warehouse
        )
        return collect_sorted(gaps_df.select("patient_id", "has_colonoscopy_gap"))

    screenings = [
        {"patient": "early", "date": "2016-01-01", "code": "73761001"},
        {"patient": "late", "date": "2024-01-01", "code": "73761001"},
    ]
    write_tables(tmp_path, patients=[{"id": "early"}], observations=screenings)
    assert run_care_gaps(date(2025, 8, 6)) == [("early", 0)]
    write_tables(tmp_path, patients=[{"id": "late"}])
    assert run_care_gaps(date(2026, 8, 6)) == [("early", 1), ("late", 0)]
    row_count_before = count_stored_rows(warehouse)
    write_tables(tmp_path, observations=[screenings[0] | {"date": "2026-01-01"}])
    assert run_care_gaps(date(2026, 8, 6)) == [("early", 0), ("late", 0)]
    assert count_stored_rows(warehouse) == row_count_before + 1


def test_rejected_update_is_quarantined_once_across_batches(spark, warehouse, tmp_path):
    for _ in range(2):
        folder = write_tables(tmp_path, encounter_updates=[{"update_id": 7}])
    JOBS["stream_encounter_upserts"](
        spark, folder, warehouse=warehouse, pace=TriggerConfig(1)
    )
    assert collect_sorted(
        warehouse.read("quarantine_current_encounters").select("update_id")
    ) == [(7,)]

"""Tests that merges produce the same tables however updates are batched, ordered or replayed."""

from datetime import datetime

import pytest

from chartmill.plans import merging
from chartmill.sources.warehouse import Warehouse
from chartmill.streaming.sinks import UpsertTable
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_sorted,
    count_stored_rows,
    write_tables,
)

TABLES = generate_edge_case_tables()


def write_incremental_batches(root_dir, base_table, updates_table):
    """Write three directories, each with the base table and an update batch; one batch repeats."""
    changes = TABLES[updates_table]
    batches = [changes[::2], changes[1::2], changes[::2]]
    return [
        write_tables(
            root_dir / str(i), **{base_table: TABLES[base_table], updates_table: batch}
        )
        for i, batch in enumerate(batches)
    ]


@pytest.mark.parametrize(
    ("job", "base", "updates"),
    [
        (merging.merge_encounter_updates, "encounters", "encounter_updates"),
        (merging.merge_patient_updates, "patients", "patient_updates"),
    ],
)
def test_late_and_replayed_batches(
    spark, warehouse, tmp_path, awkward_dir, job, base, updates
):
    for batch_dir in write_incremental_batches(tmp_path, base, updates):
        merged_df = job(spark, batch_dir, warehouse=warehouse)
    assert_same_rows(merged_df.toArrow(), run_sql_definition(job.__name__, awkward_dir))
    null_values = (None, "", "NA", "null", "NULL")
    invalid_ids = {
        change["update_id"] for change in TABLES[updates] if change["id"] in null_values
    }
    quarantined_df = warehouse.read(f"quarantine_merged_{base}").select("update_id")
    assert collect_sorted(quarantined_df) == sorted(
        (update_id,) for update_id in invalid_ids
    )


def test_interrupted_merge_can_be_retried(spark, warehouse, awkward_dir, monkeypatch):
    def fail_upsert(table, df):
        raise OSError("stopped")

    with monkeypatch.context() as patches, pytest.raises(OSError, match="stopped"):
        patches.setattr(UpsertTable, "upsert", fail_upsert)
        merging.merge_encounter_updates(spark, awkward_dir, warehouse=warehouse)
    assert warehouse.read(f"{merging.ENCOUNTERS_TABLE}_newest").isEmpty()
    reopened = Warehouse(spark, warehouse.database)
    merged_df = merging.merge_encounter_updates(spark, awkward_dir, warehouse=reopened)
    assert_same_rows(
        merged_df.toArrow(), run_sql_definition("merge_encounter_updates", awkward_dir)
    )


def test_incremental_scores_match_full_recompute(
    spark, warehouse, tmp_path, awkward_dir
):
    for batch_dir in write_incremental_batches(
        tmp_path, "encounters", "encounter_updates"
    ):
        changed_scores_df = merging.incremental_risk_refresh(
            spark, batch_dir, warehouse=warehouse
        )
    assert changed_scores_df.isEmpty()
    merged_rows = run_sql_definition("merge_encounter_updates", awkward_dir).to_pylist()
    expected = run_sql_definition(
        "stream_readmission_risk", write_tables(tmp_path, encounters=merged_rows)
    )
    assert_same_rows(
        warehouse.read(merging.SCORES_TABLE).toArrow(), expected.drop_null()
    )


@pytest.mark.parametrize(
    ("job", "base", "rows_per_change"),
    [
        (merging.merge_encounter_updates, "encounter", 1),
        (merging.merge_patient_updates, "patient", 1),
        (merging.incremental_risk_refresh, "encounter", 2),
    ],
)
def test_batch_writes_only_new_changes(
    spark, warehouse, tmp_path, job, base, rows_per_change
):
    def merge_and_count(*update_ids):
        shared_fields = {"change_type": "upsert", "patient": "new", "reasoncode": "I10"}
        changes = [
            {
                "update_id": n,
                "changed_at": datetime(2025, 9, n),
                "id": f"new{n}",
                **shared_fields,
            }
            for n in update_ids
        ]
        job(
            spark,
            write_tables(tmp_path, **{f"{base}_updates": changes}),
            warehouse=warehouse,
        )
        return count_stored_rows(warehouse)

    write_tables(tmp_path, **{f"{base}s": TABLES[f"{base}s"]})
    baseline = merge_and_count(1)
    assert (merge_and_count(1), merge_and_count(2)) == (
        baseline,
        baseline + rows_per_change,
    )


def test_partial_updates_support_different_columns_per_batch(spark, warehouse):
    base_df = spark.createDataFrame(
        [("p", "Oslo", "1")], "id string, city string, zip string"
    )
    for i, (column, value) in enumerate(
        [("phone", "none"), ("city", None), ("zip", "2")]
    ):
        schema = f"id string, changed_at int, update_id int, {column} string"
        updates_df = spark.createDataFrame([("p", i, i, value)], schema)
        merged_df = merging.Patch(warehouse, "people", base_df, updates_df).commit()
    assert collect_sorted(merged_df) == [("p", None, "2", "none")]

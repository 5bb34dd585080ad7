"""Tests for full refreshes from CSV, resuming interrupted runs, and publish validation."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from chartmill.errors import ConfigurationError, EmptySourceError, SchemaError
from chartmill.ingest.downloads import extract_load_audit, multi_source_ingest
from chartmill.ingest.transforming import transform_staging
from chartmill.operators.tables import literal_table
from chartmill.plans import publishing
from chartmill.plans.refresh import refresh_detail, refresh_mart
from chartmill.rules import EXTRACT_DATE
from chartmill.sources.warehouse import Warehouse
from tests import worked_example
from tests.support import index_rows_by_key, collect_sorted, write_tables


def overwrite_transformed_tables(warehouse, **tables):
    """Overwrite transformed tables, each given as a `(schema, *rows)` tuple."""
    warehouse.replace_all(
        {
            f"transformed_{name}": literal_table(warehouse.spark, rows, schema)
            for name, (schema, *rows) in tables.items()
        }
    )


def test_detail_refresh_builds_all_tables_and_is_idempotent(warehouse, tmp_path):
    duplicate = worked_example.TABLES["encounters"][0] | {
        "start": " 2025-01-01T00:00:00.5Z"
    }
    sources = worked_example.write_csv_sources(tmp_path, encounters=[duplicate])
    summary = index_rows_by_key(
        refresh_detail(sources, warehouse, EXTRACT_DATE).summary(), "table_name"
    )
    assert sorted(summary) == warehouse.names() and len(summary) == 13
    assert summary["staging_encounters"].row_count == 10
    assert summary["structured_encounters"].row_count == 9
    assert summary["clinical_los_variance"].signal_total == 1
    assert (
        collect_sorted(warehouse.read("clinical_readmission_risk"))
        == worked_example.EXPECTED_RISK_SCORES
    )
    assert (
        collect_sorted(warehouse.read("clinical_quality_measures"))
        == worked_example.EXPECTED_MEASURES
    )
    # Once the column is cast from string, a date-only value also closes a care gap.
    expected_gaps = [
        *worked_example.EXPECTED_CARE_GAPS[:2],
        ("p3", 1, 0, None, date(2024, 6, 1)),
    ]
    assert collect_sorted(warehouse.read("clinical_care_gaps")) == expected_gaps

    assert (
        index_rows_by_key(
            refresh_detail(sources, warehouse, EXTRACT_DATE).summary(), "table_name"
        )
        == summary
    )


def test_detail_refresh_runs_analytics_but_skips_publish_on_key_violations(
    warehouse, tmp_path
):
    sources = worked_example.write_csv_sources(
        tmp_path, observations=[{"patient": "stranger"}]
    )
    refresh = refresh_detail(sources, warehouse, EXTRACT_DATE)
    assert refresh.key_check.violating_rows["structured_observations"] == 1
    assert (len(warehouse.names("clinical_")), warehouse.names("structured_")) == (
        4,
        [],
    )
    assert (
        index_rows_by_key(refresh.summary(), "table_name")[
            "structured_patients"
        ].row_count
        is None
    )


def test_interrupted_refresh_resumes_from_persisted_state(spark, warehouse, tmp_path):
    sources = worked_example.write_csv_sources(tmp_path)

    def interrupt_refresh(table):
        if table == "transformed_patients":
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        refresh_detail(
            sources,
            warehouse,
            EXTRACT_DATE,
            run_id="monday",
            on_table=interrupt_refresh,
        )
    assert warehouse.names() == [*warehouse.names("staging_"), "transformed_patients"]

    (tmp_path / "patients.csv").write_text("no longer readable")
    reopened = Warehouse(spark, f"{warehouse.database}_again", warehouse.location)
    with pytest.raises(ConfigurationError, match="other inputs"):
        refresh_detail(sources, reopened, date(2030, 1, 1), run_id="monday")
    attempts = refresh_detail(sources, reopened, EXTRACT_DATE, run_id="monday").attempts
    assert attempts == {
        name: 1 if name.startswith("staging_") else 2 for name in reopened.names()
    }
    assert (
        collect_sorted(reopened.read("clinical_quality_measures"))
        == worked_example.EXPECTED_MEASURES
    )
    assert reopened.read("structured_patients").count() == 5


def test_resume_fails_if_tables_or_strict_mode_changed(warehouse, tmp_path_factory):
    sources = worked_example.write_csv_sources(tmp_path_factory.mktemp("own"))
    other_sources = worked_example.write_csv_sources(
        tmp_path_factory.mktemp("other"), patients=[{"id": "stranger"}]
    )

    def interrupt_refresh(table):
        if table == "transformed_patients":
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        refresh_mart(
            sources, warehouse, EXTRACT_DATE, run_id="a", on_table=interrupt_refresh
        )
    with pytest.raises(ConfigurationError, match="other inputs"):
        refresh_mart(sources, warehouse, EXTRACT_DATE, run_id="a", strict=True)
    refresh_mart(other_sources, warehouse, EXTRACT_DATE, run_id="b")
    with pytest.raises(ConfigurationError, match="staging_patients.* were replaced"):
        refresh_mart(sources, warehouse, EXTRACT_DATE, run_id="a")


def test_retry_reloads_only_failed_source(warehouse, tmp_path):
    sources = worked_example.write_csv_sources(tmp_path)
    (tmp_path / "encounters.csv").write_text("id\n")
    with pytest.raises(EmptySourceError):
        refresh_mart(sources, warehouse, EXTRACT_DATE, run_id="tuesday")
    worked_example.write_csv_sources(tmp_path)
    refresh = refresh_mart(sources, warehouse, EXTRACT_DATE, run_id="tuesday")
    assert {name for name, attempt in refresh.attempts.items() if attempt == 1} == {
        "staging_patients",
        "staging_observations",
    }
    assert len(warehouse.names()) == 10
    assert (
        collect_sorted(warehouse.read("clinical_analytics_mart"))
        == worked_example.EXPECTED_MART
    )
    for source, df in warehouse.layer("structured_").items():
        assert collect_sorted(df) == collect_sorted(
            warehouse.read(f"transformed_{source}")
        )


def test_failed_strict_mart_refresh_commits_no_transformed_tables(warehouse, tmp_path):
    sources = worked_example.write_csv_sources(
        tmp_path, observations=[{"date": "pending"}]
    )
    with pytest.raises(PySparkException, match="not a time"):
        refresh_mart(sources, warehouse, EXTRACT_DATE, strict=True)
    assert warehouse.names("transformed_") == []


def test_transform_discovers_staging_tables_and_replaces_prefix_once(spark, warehouse):
    df = literal_table(spark, [(" a",), ("a ",), ("",)], "note string")
    for name in ("staging_staging_notes", "notes"):
        df.write.saveAsTable(warehouse.qualified(name))
    assert collect_sorted(transform_staging(warehouse)) == [
        ("transformed_staging_notes", 3, 2, 1)
    ]
    assert warehouse.read("notes").count() == 3


def test_rejected_publish_preserves_published_tables(warehouse):
    overwrite_transformed_tables(
        warehouse,
        patients=("id string", ["p1"]),
        notes=("patient string", ["p1"], [None]),
    )
    assert publishing.publish_validated(warehouse).passed
    overwrite_transformed_tables(
        warehouse,
        patients=("id string", ["p1"], ["p1"], [None], ["p2"]),
        notes=("patient string", ["p1"], ["P2"], [None]),
        wards=("name string", ["East"]),
    )
    assert publishing.publish_validated(warehouse).violating_rows == {
        "structured_patients": 3,
        "structured_notes": 1,
        "structured_wards": 0,
    }
    published = {
        name: collect_sorted(df) for name, df in warehouse.layer("structured_").items()
    }
    assert published == {"patients": [("p1",)], "notes": [(None,), ("p1",)]}


def test_keys_are_validated_after_casting_to_published_schema(warehouse):
    overwrite_transformed_tables(warehouse, patients=("id int, old string", [1, "x"]))
    publishing.publish_validated(warehouse)
    overwrite_transformed_tables(
        warehouse, patients=("new string, id string", ["y", "02"], ["y", "2"])
    )
    assert not publishing.publish_validated(warehouse).passed
    overwrite_transformed_tables(
        warehouse, patients=("new string, id string", ["y", "02"])
    )
    assert publishing.publish_validated(warehouse).passed
    assert warehouse.read("structured_patients").toArrow().to_pylist() == [
        {"id": 2, "old": None}
    ]


@pytest.mark.parametrize(
    "tables", [{}, {"notes": ("id string",)}, {"patients": ("name string",)}]
)
def test_publish_requires_patients_table_with_id_column(warehouse, tables):
    overwrite_transformed_tables(warehouse, **tables)
    with pytest.raises(SchemaError):
        publishing.publish_validated(warehouse)


def test_reload_without_common_columns_fails_and_preserves_table(spark, warehouse):
    publishing.reload_table(warehouse, "t", spark.range(2))
    with pytest.raises(SchemaError):
        publishing.reload_table(warehouse, "t", spark.range(5).toDF("other"))
    assert warehouse.read("t").count() == 2


def test_publish_with_quarantine_satisfies_key_constraints(
    spark, awkward_dir, warehouse
):
    first_run = collect_sorted(
        publishing.publish_with_quarantine(spark, awkward_dir, warehouse=warehouse)
    )
    second_run = collect_sorted(
        publishing.publish_with_quarantine(spark, awkward_dir, warehouse=warehouse)
    )
    assert second_run == first_run
    published = {name: warehouse.read(name) for name in warehouse.names("structured_")}
    assert publishing.check_keys(published).passed
    quarantined_df = warehouse.read("quarantine_encounters")
    assert quarantined_df.columns == [
        *published["structured_encounters"].columns,
        "reason",
    ]


def test_ingest_unions_by_column_name_and_quarantines_malformed_files(
    spark, warehouse, tmp_path
):
    contents = ["A,B\n1,2\n", "c,b,a\n5,4,3\nNA\n", 'a,b\n6,"cut off']
    files = [
        {"file_id": n, "source_name": "Beds ", "content": c}
        for n, c in enumerate(contents)
    ]
    multi_source_ingest(
        spark, write_tables(tmp_path, extract_files=files), warehouse=warehouse
    )
    staged_df = warehouse.read("staging_beds").select("a", "b", "c")
    assert collect_sorted(staged_df) == [
        (None, None, None),
        ("1", "2", None),
        ("3", "4", "5"),
    ]
    assert collect_sorted(warehouse.read("quarantine_files")) == [
        (2, "staging_beds", "malformed", "Beds ", contents[2])
    ]


def test_load_audit_validates_large_files_in_full(spark, tmp_path):
    content = 'a,b\n"' + '""x\n' * 300_000 + '",1\n' + '"2",3\n' * 300_000
    files = [
        {"file_id": 1, "source_name": "s", "content": content + "4"},
        {"file_id": 2, "source_name": "s", "content": content + '"'},
    ]
    assert collect_sorted(
        extract_load_audit(spark, write_tables(tmp_path, extract_files=files))
    ) == [
        (1, "staging_s", "loadable", 300_002, 1),
        (2, "staging_s", "malformed", 0, 0),
    ]

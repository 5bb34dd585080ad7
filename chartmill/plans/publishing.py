"""Publish the structured layer for downstream teams.

The layer guarantees that every patient has exactly one row with a non-null ``id``, and that the
``patient`` column of every other table is null or references one of those ids.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from chartmill.errors import SchemaError
from chartmill.operators import keys
from chartmill.operators.cleaning import strip_text
from chartmill.operators.joins import size_aware_lookup
from chartmill.operators.tables import align_to_schema, union_with_label, literal_table
from chartmill.session import map_concurrently
from chartmill.sources.extracts import Extracts
from chartmill.sources.scratch import checkpoint
from chartmill.sources.warehouse import QUARANTINE, STRUCTURED, TRANSFORMED, Warehouse

log = logging.getLogger(__name__)

_PATIENTS = STRUCTURED + "patients"


@dataclass(frozen=True)
class KeyCheck:
    """Counts of candidate rows and key constraint violations for each structured table."""

    offered_rows: dict[str, int]
    violating_rows: dict[str, int]

    @property
    def passed(self) -> bool:
        """Whether the tables have no key violations and can be published."""
        return not any(self.violating_rows.values())


def align_to_table(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Align ``df`` to the table's schema, or return it unchanged if the table does not exist."""
    return (
        align_to_schema(df, warehouse.read(name).schema)
        if warehouse.exists(name)
        else df
    )


def reload_table(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a table, preserving its schema to avoid breaking downstream consumers."""
    return warehouse.replace(name, align_to_table(warehouse, name, df))


def get_candidate_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the transformed tables aligned for publishing, keyed by structured name, patients first."""
    transformed = warehouse.layer(TRANSFORMED)
    if "patients" not in transformed:
        raise SchemaError(f"There is no {TRANSFORMED}patients to publish.")
    candidates = {
        STRUCTURED + source: align_to_table(warehouse, STRUCTURED + source, df)
        for source, df in transformed.items()
    }
    if (
        "id" not in transformed["patients"].columns
        or "id" not in candidates[_PATIENTS].columns
    ):
        raise SchemaError("Patients cannot be published without an id column.")
    return candidates


def check_keys(candidates: Mapping[str, DataFrame]) -> KeyCheck:
    """Count candidate rows that violate a primary or foreign key. Only key columns are read."""
    patients = candidates[_PATIENTS]
    violations = {
        name: keys.find_orphan_keys(df, "patient", patients, "id")
        for name, df in candidates.items()
        if "patient" in df.columns
    }
    violations[_PATIENTS] = keys.find_invalid_keys(patients, "id")
    violation_counts = dict(
        union_with_label(violations).groupBy("table_name").sum("row_count").collect()
    )
    for name, count in violation_counts.items():
        log.error("%d rows offered for %s break a key", count, name)
    return KeyCheck(
        offered_rows={name: df.count() for name, df in candidates.items()},
        violating_rows={name: violation_counts.get(name, 0) for name in candidates},
    )


def publish_validated(warehouse: Warehouse) -> KeyCheck:
    """Publish all transformed tables if key validation passes. Otherwise change nothing."""
    candidates = get_candidate_tables(warehouse)
    check = check_keys(candidates)
    if check.passed:
        warehouse.replace_all(candidates)
    return check


def publish_report(warehouse: Warehouse, check: KeyCheck) -> DataFrame:
    """Report the validation result and the candidate, violating and published row counts per table."""

    def build_row(name: str) -> tuple:
        published_count = (
            warehouse.read(name).count() if warehouse.exists(name) else None
        )
        return (
            name,
            check.offered_rows[name],
            check.violating_rows[name],
            check.passed,
            published_count,
        )

    return literal_table(
        warehouse.spark,
        map(build_row, check.offered_rows),
        "table_name string, offered_rows bigint, violating_rows bigint, accepted boolean, "
        "published_rows bigint",
    )


def with_key_violations(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add a key violation ``reason`` column to each string-typed source table, null for valid rows.

    Exact duplicates of a patient row are not conflicts. Only the invalid ids are joined to the
    large tables, and there are usually few enough of them to broadcast.
    """
    patients = tables["patients"]
    conflicting_keys = checkpoint(keys.find_invalid_keys(patients.distinct(), "id"))

    def with_reason(
        df: DataFrame, key_col: str, **keys_by_reason: DataFrame
    ) -> DataFrame:
        reasons = union_with_label(keys_by_reason, "reason").select(
            col("key").alias(key_col), "reason"
        )
        return size_aware_lookup(df, reasons, [key_col])

    def flag_violations(source: str) -> DataFrame:
        df = tables[source]
        if source == "patients":
            reason = when(isnull("id"), "null_key").otherwise(col("reason"))
            return with_reason(df, "id", conflicting_key=conflicting_keys).withColumn(
                "reason", reason
            )
        if "patient" not in df.columns:
            return df.withColumn("reason", lit(None).cast("string"))
        orphan_keys = keys.find_orphan_keys(df, "patient", patients, "id")
        return with_reason(
            df, "patient", unknown_patient=orphan_keys, held_patient=conflicting_keys
        )

    return dict(
        zip(tables, map_concurrently(patients.sparkSession, flag_violations, tables))
    )


def publish_with_quarantine(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish rows with valid keys and quarantine the rest, instead of rejecting the load.

    Invalid rows are written in full to ``quarantine_<source>`` as null_key or conflicting_key
    (patients), or as unknown_patient or held_patient (rows referencing a conflicting id). Returns
    row counts per outcome, including published rows and dropped duplicates.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    tables = {
        source: strip_text(df)
        for source, df in Extracts(spark, data_dir).core_tables().items()
    }
    outputs = {}
    for source, df in with_key_violations(tables).items():
        outputs[STRUCTURED + source] = (
            df.where(isnull("reason")).drop("reason").distinct()
        )
        outputs[QUARANTINE + source] = df.where(isnotnull("reason")).distinct()
    written_counts = warehouse.replace_all(outputs)

    def count_outcomes(source: str) -> DataFrame:
        published_count = written_counts[STRUCTURED + source]
        duplicate_count = (
            tables[source].count()
            - published_count
            - written_counts[QUARANTINE + source]
        )
        counts = [("published", published_count), ("repeated", duplicate_count)]
        quarantine_counts = (
            warehouse.read(QUARANTINE + source).groupBy("reason").count()
        )
        return literal_table(spark, counts, "outcome string, row_count bigint").union(
            quarantine_counts
        )

    return union_with_label(
        {source: count_outcomes(source) for source in tables}
    ).where("row_count > 0")


def schema_preserving_reload(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload ``structured_patients`` from ``patient_updates``, whose schema has drifted.

    The table is first created from ``patients`` if it does not exist. Its schema is preserved: new
    columns are dropped, and missing columns are filled with null.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    extracts = Extracts(spark, data_dir)
    if not warehouse.exists(_PATIENTS):
        reload_table(warehouse, _PATIENTS, extracts.raw("patients"))
    return reload_table(warehouse, _PATIENTS, extracts.raw("patient_updates"))

"""Streaming jobs that maintain risk scores, care gaps and visit counts using the mart's rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    trunc,
    zeroifnull,
)

from chartmill.clinical.risk import compute_risk_scores, with_condition_flags
from chartmill.clinical.screenings import (
    EVIDENCE_COLUMNS,
    aggregate_care_evidence,
    last_done_at,
)
from chartmill.functions.logic import flag
from chartmill.models.entities import ENCOUNTERS, OBSERVATIONS, PATIENTS, REASON_COLUMNS
from chartmill.operators.joins import size_aware_lookup
from chartmill.rules import EXTRACT_DATE, MART, RuleSet, Screening
from chartmill.sources.extracts import as_delivered
from chartmill.sources.scratch import spill_to_parquet
from chartmill.sources.warehouse import Warehouse
from chartmill.streaming.runtime import AVAILABLE_NOW, TriggerConfig, StreamJob
from chartmill.streaming.sinks import BATCH_ID_COLUMN, UpsertTable
from chartmill.utilization.admissions import is_inpatient


def stream_readmission_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: RuleSet = MART,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each patient's risk score into ``current_risk_scores`` as encounters arrive."""
    job = StreamJob("current_risk_scores", spark, data_dir, warehouse, pace)
    encounters_df = as_delivered(
        job.source("encounters"), ENCOUNTERS, ["patient_id", *REASON_COLUMNS]
    )
    scores_df = compute_risk_scores(with_condition_flags(encounters_df, rules), rules)
    return _upsert_aggregates(job, scores_df, ["patient_id"])


def stream_weekly_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: RuleSet = MART,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count visits per organization and week (starting Monday), updating counts as late data arrives."""
    job = StreamJob("weekly_visits", spark, data_dir, warehouse, pace)
    columns = ["start_timestamp", "organization_id", "encounter_class", *REASON_COLUMNS]
    weekly_visits_df = (
        as_delivered(job.source("encounters"), ENCOUNTERS, columns)
        .dropna(subset="start_timestamp")
        .groupBy(
            trunc("start_timestamp", "week").alias("week_start"), "organization_id"
        )
        .agg(
            count("*").alias("visits"),
            count_if(is_inpatient()).alias("inpatient_visits"),
            count_if(rules.acute.is_reason()).alias("acute_visits"),
        )
    )
    return _upsert_aggregates(job, weekly_visits_df, ["week_start", "organization_id"])


def _upsert_aggregates(
    job: StreamJob, aggregates_df: DataFrame, key_columns: list[str]
) -> DataFrame:
    table = UpsertTable(job.warehouse, job.name, aggregates_df.schema, key_columns)
    job.for_each_batch(aggregates_df, table.upsert)
    return table.read()


def stream_care_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    rules: RuleSet = MART,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Close care gaps and set hospice exclusions in ``current_care_gaps`` as observations arrive.

    On startup, the table is re-evaluated for ``as_of`` and the currently registered patients, and
    rewritten only if a row changes. Evidence for an unregistered patient is stored but hidden from
    readers until that patient is registered.
    """
    job = StreamJob("current_care_gaps", spark, data_dir, warehouse, pace)
    observations_df = as_delivered(
        job.source("observations"), OBSERVATIONS, EVIDENCE_COLUMNS
    )
    evidence_df = aggregate_care_evidence(observations_df, rules)
    eligibility_flags = [
        bool_or(s.applies_to(col("gender"))).alias(s.name) for s in rules.screenings
    ]
    patients_df = spill_to_parquet(
        job.extracts.as_delivered(PATIENTS, "patient_id", "gender")
        .dropna(subset="patient_id")
        .groupBy("patient_id")
        .agg(struct(*eligibility_flags).alias("needs"))
    )
    columns = _gap_columns(as_of, rules)

    schema = evidence_df.join(patients_df, "patient_id", "left").select(*columns).schema
    table = UpsertTable(
        job.warehouse, job.name, schema, ["patient_id"], hidden="is_unregistered"
    )
    all_patients_df = table.stored().join(patients_df, "patient_id", "full")
    if not all_patients_df.where(struct(*columns) != struct(*schema.names)).isEmpty():
        table.rebase(
            all_patients_df.select(
                *columns, coalesce(BATCH_ID_COLUMN, lit(-1)).alias(BATCH_ID_COLUMN)
            )
        )

    def upsert_care_gaps(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = spill_to_parquet(batch_df)
        matched_patients_df = size_aware_lookup(
            patients_df, updates_df.select("patient_id"), ["patient_id"], "semi"
        )
        table.upsert(
            updates_df.join(matched_patients_df, "patient_id", "left").select(*columns),
            batch_id,
        )

    job.for_each_batch(evidence_df, upsert_care_gaps)
    return table.read()


def _gap_columns(as_of: date, rules: RuleSet) -> list[Column | str]:
    """Build the care gap table's columns from a patient's care evidence and screening eligibility."""

    def build_gap_flag(screening: Screening) -> Column:
        is_overdue = screening.is_overdue(col(last_done_at(screening)), lit(as_of))
        return flag(col("needs")[screening.name] & is_overdue).alias(
            f"has_{screening.name}_gap"
        )

    return [
        "patient_id",
        *map(last_done_at, rules.screenings),
        *map(build_gap_flag, rules.screenings),
        zeroifnull("is_hospice_excluded").alias("is_hospice_excluded"),
        isnull("needs").alias("is_unregistered"),
    ]

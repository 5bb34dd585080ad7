"""Inpatient admissions, readmissions and related outcome metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lower, try_divide

from chartmill.clinical.risk import (
    get_distinct_flagged_encounters,
    contributes_to_risk_score,
    with_cumulative_condition_counts,
)
from chartmill.clinical.stays import is_positive_stay
from chartmill.functions.logic import flag
from chartmill.functions.temporal import days, micros_to_days, micros_between
from chartmill.models.entities import ENCOUNTERS, STAY_COLUMNS
from chartmill.operators.joins import lookup
from chartmill.operators.ordered import (
    OrderedGroups,
    WindowFrame,
    as_of,
    running_min,
    running_sum,
)
from chartmill.rules import DETAIL, RuleSet
from chartmill.sources.extracts import Extracts
from chartmill.sources.scratch import checkpoint

READMISSION_DAYS = 30
ADMISSION_COLUMNS = ("encounter_class", *STAY_COLUMNS)


def is_inpatient() -> Column:
    """Check whether the encounter class is inpatient (case-insensitive)."""
    return lower("encounter_class") == "inpatient"


def is_admission() -> Column:
    """Check whether an encounter is an inpatient stay with a patient id and positive duration."""
    return is_inpatient() & isnotnull("patient_id") & is_positive_stay()


def filter_admissions(encounters: DataFrame) -> DataFrame:
    """Filter to admissions and rename the stay columns to ``admitted_at`` and ``discharged_at``."""
    renames = dict(zip(STAY_COLUMNS, ("admitted_at", "discharged_at")))
    return (
        encounters.where(is_admission())
        .drop("encounter_class")
        .withColumnsRenamed(renames)
    )


def distinct_admissions(extracts: Extracts, *columns: str) -> DataFrame:
    """Return cleaned, deduplicated admissions with the given columns, checkpointed for reuse."""
    encounters = extracts.distinct(
        ENCOUNTERS, *columns, "patient_id", *ADMISSION_COLUMNS
    )
    return checkpoint(filter_admissions(encounters))


def los_days() -> Column:
    """Return an admission's length of stay in days."""
    return micros_to_days(micros_between(col("admitted_at"), col("discharged_at")))


def with_readmission(
    admissions: DataFrame, within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Add the patient's ``next_admitted_at`` after each discharge and a ``readmitted`` flag.

    An admission that starts at or before the discharge counts as a transfer, not a readmission.
    """
    with_next_admission = as_of(
        admissions,
        admissions,
        by=["patient_id"],
        row_time="discharged_at",
        fact_time="admitted_at",
        next_admitted_at=running_min("admitted_at", WindowFrame.AFTER),
    )
    is_within_window = col("next_admitted_at") <= col("discharged_at") + days(
        within_days
    )
    return with_next_admission.withColumn("readmitted", flag(is_within_window))


def admission_outcomes(extracts: Extracts, rules: RuleSet, *columns: str) -> DataFrame:
    """Return admissions with the ``readmitted`` flag and condition counts as of admission time."""
    encounters = get_distinct_flagged_encounters(
        extracts, rules, *columns, *ADMISSION_COLUMNS
    )
    relevant_encounters = checkpoint(
        encounters.where(is_inpatient() | contributes_to_risk_score())
    )
    admissions = with_readmission(filter_admissions(relevant_encounters))
    return with_cumulative_condition_counts(
        admissions, "admitted_at", relevant_encounters
    )


def readmissions_30_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag inpatient stays followed by a readmission to any organization within 30 days."""
    return with_readmission(
        distinct_admissions(Extracts(spark, data_dir), "encounter_id")
    )


def risk_score_backtest(
    spark: SparkSession, data_dir: str, *, rules: RuleSet = DETAIL
) -> DataFrame:
    """Backtest the risk score against observed readmissions, using each score as a threshold.

    For admissions at or above the threshold, ``hit_rate`` is the fraction readmitted (precision)
    and ``recall`` is the fraction of all readmissions that they account for.
    """
    score = rules.risk_score(col("chronic_count"), col("acute_count"))
    by_score = (
        admission_outcomes(Extracts(spark, data_dir), rules)
        .groupBy(score.alias("risk_score"))
        .agg(count("*").alias("admissions"), F.sum("readmitted").alias("readmissions"))
    )
    thresholds = OrderedGroups.of(by_score, [], [desc("risk_score")]).scan(
        flagged=running_sum("admissions", WindowFrame.THROUGH),
        caught=running_sum("readmissions", WindowFrame.THROUGH),
        missed=running_sum("readmissions", WindowFrame.AFTER),
    )
    return thresholds.rows.select(
        *by_score.columns,
        (col("caught") / col("flagged")).alias("hit_rate"),
        try_divide("caught", col("caught") + col("missed")).alias("recall"),
    )


def organization_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected bed days and readmissions for each organization.

    Expected values are adjusted for case mix using per-procedure averages across all organizations.
    """
    admissions = distinct_admissions(
        Extracts(spark, data_dir), "organization_id", "procedure_code"
    )
    case_mix = checkpoint(
        with_readmission(admissions)
        .groupBy("organization_id", "procedure_code")
        .agg(
            count("*").alias("cases"),
            F.sum(los_days()).alias("bed_days"),
            F.sum("readmitted").alias("returns"),
        )
    )
    baselines = case_mix.groupBy("procedure_code").agg(
        (F.sum("bed_days") / F.sum("cases")).alias("usual_days"),
        (F.sum("returns") / F.sum("cases")).alias("usual_returns"),
    )
    expected_days = F.sum(col("cases") * col("usual_days"))
    return (
        lookup(case_mix, baselines, ["procedure_code"], match_nulls=True)
        .groupBy("organization_id")
        .agg(
            F.sum("cases").alias("admissions"),
            F.sum("bed_days").alias("observed_days"),
            expected_days.alias("expected_days"),
            (F.sum("bed_days") / expected_days).alias("los_ratio"),
            F.sum("returns").alias("readmissions"),
            F.sum(col("cases") * col("usual_returns")).alias("expected_readmissions"),
        )
    )

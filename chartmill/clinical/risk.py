"""Rule-based readmission risk scoring from weighted chronic and acute encounter counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, isnotnull, lit, when

from chartmill.functions.temporal import days
from chartmill.models.entities import ENCOUNTERS, REASON_COLUMNS
from chartmill.operators.cleaning import deduplicate_by_digest
from chartmill.operators.ordered import WindowFrame, as_of, running_sum
from chartmill.rules import DETAIL, RuleSet
from chartmill.sources.extracts import Extracts
from chartmill.sources.scratch import checkpoint
from chartmill.sources.warehouse import Warehouse, store

RISK_TABLE = "clinical_readmission_risk"


def with_condition_flags(encounters: DataFrame, rules: RuleSet) -> DataFrame:
    """Replace the reason columns with ``is_chronic`` and ``is_acute`` flags. Both can be true."""
    condition_flags = {
        "is_chronic": rules.chronic.is_reason(),
        "is_acute": rules.acute.is_reason(),
    }
    return encounters.withColumns(condition_flags).drop(*REASON_COLUMNS)


def contributes_to_risk_score() -> Column:
    """Return a predicate for encounters flagged as chronic or acute."""
    return col("is_chronic") | col("is_acute")


def get_distinct_flagged_encounters(
    extracts: Extracts, rules: RuleSet, *columns: str
) -> DataFrame:
    """Return cleaned, distinct encounters with ``patient_id``, ``columns`` and condition flags."""
    encounters = extracts.digested(ENCOUNTERS, "patient_id", *columns, *REASON_COLUMNS)
    return deduplicate_by_digest(with_condition_flags(encounters, rules))


def build_risk_aggregates(rules: RuleSet) -> list[Column]:
    """Build the ``chronic_count``, ``acute_count`` and score aggregates over condition flags."""
    chronic_count = count_if("is_chronic")
    acute_count = count_if("is_acute")
    return [
        chronic_count.alias("chronic_count"),
        acute_count.alias("acute_count"),
        rules.risk_score(chronic_count, acute_count).alias("readmission_risk_score"),
    ]


def compute_risk_scores(encounters: DataFrame, rules: RuleSet) -> DataFrame:
    """Compute one score per ``patient_id`` from flagged encounters. Null IDs form one group."""
    return encounters.groupBy("patient_id").agg(*build_risk_aggregates(rules))


def with_cumulative_condition_counts(
    df: DataFrame, time_column: str, encounters: DataFrame
) -> DataFrame:
    """Add the patient's ``chronic_count`` and ``acute_count`` as of ``time_column``, inclusive."""
    return as_of(
        df,
        encounters.where(contributes_to_risk_score() & isnotnull("start_timestamp")),
        by=["patient_id"],
        row_time=time_column,
        fact_time="start_timestamp",
        chronic_count=running_sum(col("is_chronic").cast("int"), WindowFrame.THROUGH),
        acute_count=running_sum(col("is_acute").cast("int"), WindowFrame.THROUGH),
    )


def compute_trailing_risk(
    encounters: DataFrame, rules: RuleSet, window_days: int
) -> DataFrame:
    """Compute each encounter's risk score over the window ``[start - window_days, start)``.

    An encounter adds 1 to the patient's running count at its start and subtracts 1 after
    ``window_days``.
    """
    valid_encounters = encounters.dropna(subset=["patient_id", "start_timestamp"])
    start = col("start_timestamp")
    delta = col("step")
    delta_events = valid_encounters.where(contributes_to_risk_score()).withColumn(
        "step", explode(lit([1, -1]))
    )
    trailing_counts = as_of(
        valid_encounters.select("encounter_id", "patient_id", start),
        delta_events.withColumn(
            "at", when(delta > 0, start).otherwise(start + days(window_days))
        ),
        by=["patient_id"],
        row_time="start_timestamp",
        fact_time="at",
        chronic_count=running_sum(when(col("is_chronic"), delta), WindowFrame.BEFORE),
        acute_count=running_sum(when(col("is_acute"), delta), WindowFrame.BEFORE),
    )
    score = rules.risk_score(col("chronic_count"), col("acute_count"))
    return trailing_counts.withColumn("risk_score", score)


def compute_cleaned_risk_scores(extracts: Extracts, rules: RuleSet) -> DataFrame:
    """Run ``compute_risk_scores`` on the cleaned extract, deduplicating only scored encounters."""
    encounters = with_condition_flags(
        extracts.digested(ENCOUNTERS, "patient_id", *REASON_COLUMNS), rules
    )
    return compute_risk_scores(
        deduplicate_by_digest(encounters, only=contributes_to_risk_score()), rules
    )


def readmission_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: RuleSet = DETAIL,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Replace ``clinical_readmission_risk`` with each patient's score over all encounters."""
    return store(
        compute_cleaned_risk_scores(Extracts(spark, data_dir), rules),
        RISK_TABLE,
        warehouse,
    )


def risk_score_at_encounter(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: RuleSet = DETAIL,
    window_days: int = 365,
) -> DataFrame:
    """Compute the patient's risk score at each encounter from the preceding ``window_days``."""
    extracts = Extracts(spark, data_dir)
    encounters = get_distinct_flagged_encounters(
        extracts, rules, "encounter_id", "start_timestamp"
    )
    return compute_trailing_risk(checkpoint(encounters), rules, window_days)

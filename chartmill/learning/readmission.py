"""Predict 30-day readmission at discharge."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    lit,
    log,
    log1p,
    struct,
    when,
    zeroifnull,
)

from chartmill.clinical.risk import get_distinct_flagged_encounters
from chartmill.learning import features
from chartmill.measurements.visits import VITALS, get_readings_by_code
from chartmill.operators.ordered import WindowFrame, as_of, running_max, running_sum
from chartmill.operators.tables import union_all
from chartmill.rules import DETAIL, RuleSet
from chartmill.sources.extracts import Extracts
from chartmill.sources.scratch import checkpoint
from chartmill.sources.warehouse import Warehouse
from chartmill.utilization import admissions

# (typical, min, max) per vital sign. Out-of-range readings are treated as data entry errors.
_VITAL_SCALES = {"pressure": (125.0, 50.0, 260.0), "sugar": (6.0, 2.0, 20.0)}


def build_discharge_history(extracts: Extracts, rules: RuleSet) -> DataFrame:
    """Return each admission with its readmission label and patient history as of discharge."""
    encounters = checkpoint(
        get_distinct_flagged_encounters(
            extracts, rules, "encounter_id", *admissions.ADMISSION_COLUMNS
        ).dropna(subset=["patient_id", "start_timestamp"])
    )
    readings = get_readings_by_code(extracts, VITALS)
    events = union_all(
        [
            encounters.withColumnRenamed("start_timestamp", "dated"),
            readings.withColumnRenamed("observation_timestamp", "dated"),
        ]
    )
    count_flags = {
        "visit_count": isnull("measured"),
        "inpatient_count": admissions.is_inpatient(),
        "chronic_count": col("is_chronic"),
        "acute_count": col("is_acute"),
    }
    vitals = {
        name: when(col("observation_code") == code, struct("dated", "measured"))
        for name, code in VITALS.items()
    }
    stays = checkpoint(
        features.with_demographics(admissions.filter_admissions(encounters), extracts)
    )
    return as_of(
        admissions.with_readmission(stays),
        events,
        by=["patient_id"],
        row_time="discharged_at",
        fact_time="dated",
        **{
            name: running_sum(flag.cast("int"), WindowFrame.THROUGH)
            for name, flag in count_flags.items()
        },
        **{
            f"last_{name}": running_max(value, WindowFrame.THROUGH)
            for name, value in vitals.items()
        },
    )


def _build_features() -> dict[str, Column]:
    def normalize_vital(
        name: str, typical: float, min_value: float, max_value: float
    ) -> Column:
        value = col(f"last_{name}.measured")
        return when(value.between(min_value, max_value), log(value / typical))

    return {
        **features.demographic_features("discharged_at"),
        "length": log1p(admissions.los_days()),
        "chronic_stay": col("is_chronic"),
        "acute_stay": col("is_acute"),
        "visit_history": log1p("visit_count"),
        "inpatient_history": log1p("inpatient_count"),
        "chronic_history": log1p("chronic_count"),
        "acute_history": log1p("acute_count"),
        **{
            name: normalize_vital(name, *scale) for name, scale in _VITAL_SCALES.items()
        },
    }


def with_probability(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Add the ``probability`` of ``readmitted`` using logistic regression on ``features``.

    Falls back to the smoothed training readmission rate if either class is missing.
    """
    total, positives = training_df.agg(
        count("*"), zeroifnull(F.sum("readmitted"))
    ).first()
    if positives in (0, total):
        return scoring_df.withColumn("probability", lit((positives + 1) / (total + 2)))
    estimator = LogisticRegression(
        labelCol="readmitted", regParam=1 / total, maxIter=50, tol=1e-4
    )
    scored = estimator.fit(training_df).transform(scoring_df)
    return scored.withColumn("probability", vector_to_array(col("probability"))[1])


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC of ``probability`` for ``readmitted``, or None if a class is missing."""
    if scored.select("readmitted").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="readmitted"
    )
    return evaluator.evaluate(scored)


def readmission_model(
    spark: SparkSession,
    data_dir: str,
    *,
    score_from: date = date(2023, 1, 1),
    rules: RuleSet = DETAIL,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Train a 30-day readmission model and score discharges on or after ``score_from``.

    The training period ends 31 days earlier, so all of its labels are known by ``score_from``.
    The ROC AUC for the scoring period is written to ``readmission_model_metrics``.
    """
    columns = ["encounter_id", "patient_id", "discharged_at", "readmitted"]
    discharges = build_discharge_history(Extracts(spark, data_dir), rules)
    inputs = _build_features()
    vector = array_to_vector(array(*inputs)).alias("features")
    examples = checkpoint(
        features.with_features(discharges, inputs).select(*columns, vector)
    )
    day = col("discharged_at").cast("date")
    train_cutoff = score_from - timedelta(days=admissions.READMISSION_DAYS + 1)
    scored = with_probability(
        examples.where(day < train_cutoff), examples.where(day >= score_from)
    )
    scored = checkpoint(scored.select(*columns, "probability"))
    features.report_metrics(
        warehouse or Warehouse.scratch(spark),
        "readmission_model",
        area_under_roc=area_under_roc(scored),
    )
    return scored

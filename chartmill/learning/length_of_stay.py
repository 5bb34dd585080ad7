"""Predict length of stay (LOS) at admission."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
)

from chartmill.learning import features
from chartmill.rules import DETAIL, RuleSet
from chartmill.sources.extracts import Extracts
from chartmill.sources.scratch import checkpoint
from chartmill.sources.warehouse import Warehouse
from chartmill.utilization import admissions

CATEGORIES = ("procedure_code", "reason_code", "organization_id", "payer_id")

# Feature hashing keeps the model size fixed and handles unseen codes without a special case.
_NUM_HASH_FEATURES = 1 << 16

# L2 penalty. Features are standardized, so it has the weight of this fraction of the training rows.
_REG_PARAM = 0.05


def expected_los_model(
    spark: SparkSession,
    data_dir: str,
    *,
    score_from: date = date(2023, 1, 1),
    rules: RuleSet = DETAIL,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Train on discharges before ``score_from`` and predict LOS for admissions on or after it.

    The model is a ridge regression of log LOS on features available at admission, a fairer
    baseline than the per-procedure mean. Its error and that of a training-median baseline are
    written to ``expected_los_model_metrics``.
    """
    examples = checkpoint(_build_examples(Extracts(spark, data_dir), rules))
    training_df = examples.where(col("discharged_at").cast("date") < score_from)
    scoring_df = examples.where(col("admitted_at").cast("date") >= score_from)
    min_label, median_label, max_label = training_df.agg(
        F.min("log_days"), percentile_approx("log_days", 0.5), F.max("log_days")
    ).first()
    if min_label == max_label:
        scored = scoring_df.withColumn("prediction", lit(median_label or 0.0))
    else:
        estimator = LinearRegression(
            labelCol="log_days", regParam=_REG_PARAM, maxIter=50, tol=1e-4
        )
        clipped = greatest(least("prediction", lit(max_label)), lit(min_label))
        scored = (
            estimator.fit(training_df)
            .transform(scoring_df)
            .withColumn("prediction", clipped)
        )
    scored = checkpoint(scored.drop("features"))
    metrics = scored.agg(
        avg(F.abs(col("log_days") - col("prediction"))).alias("mean_log_error"),
        avg(F.abs(col("log_days") - lit(median_label))).alias(
            "median_baseline_log_error"
        ),
    ).first()
    warehouse = warehouse or Warehouse.scratch(spark)
    features.report_metrics(warehouse, "expected_los_model", **metrics.asDict())
    return scored.select(
        "encounter_id",
        "patient_id",
        "admitted_at",
        "los_days",
        exp("prediction").alias("predicted_los_days"),
    )


def _build_examples(extracts: Extracts, rules: RuleSet) -> DataFrame:
    """Return each admission with its LOS and the ``features`` available at admission time."""
    columns = ["encounter_id", *CATEGORIES, "reason_description"]
    numeric_cols = {
        **features.demographic_features("admitted_at"),
        "chronic_stay": rules.chronic.is_reason(),
        "acute_stay": rules.acute.is_reason(),
    }
    stays = features.with_demographics(
        admissions.distinct_admissions(extracts, *columns), extracts
    )
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=[*numeric_cols, *CATEGORIES],
        outputCol="features",
    )
    return hasher.transform(features.with_features(stays, numeric_cols)).select(
        "encounter_id",
        "patient_id",
        "admitted_at",
        "discharged_at",
        admissions.los_days().alias("los_days"),
        log(admissions.los_days()).alias("log_days"),
        "features",
    )

"""Cluster patients by age, utilization and disease burden."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log1p, stddev_pop, struct

from chartmill.clinical.measures import age_years
from chartmill.clinical.risk import (
    get_distinct_flagged_encounters,
    build_risk_aggregates,
)
from chartmill.models.entities import PATIENTS
from chartmill.rules import DETAIL, EXTRACT_DATE, RuleSet
from chartmill.session import map_concurrently
from chartmill.sources.extracts import Extracts
from chartmill.sources.scratch import checkpoint

COUNT_FEATURES = ("encounter_count", "chronic_count", "acute_count")

# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3


def with_segment(
    df: DataFrame, features: list[Column], segments: int, seed: int
) -> DataFrame:
    """Add a k-means ``segment`` based on the standardized features. ``df`` should be checkpointed.

    Rows with identical features are aggregated into one weighted point, so k-means iterates over
    the much smaller set of distinct feature vectors.
    """
    stats = df.agg(
        *(struct(avg(f), stddev_pop(f), F.min(f) < F.max(f)) for f in features)
    )
    standardized = [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(features, stats.first())
        if has_variance
    ]
    if not standardized:
        return df.withColumn("segment", lit(0))
    point = array(*standardized)
    point_counts = checkpoint(df.groupBy(point.alias("point")).count().orderBy("point"))
    training_df = point_counts.withColumn("features", array_to_vector(col("point")))

    def fit_kmeans(init_seed: int) -> KMeansModel:
        estimator = KMeans(
            k=segments, weightCol="count", maxIter=100, tol=0.02, seed=init_seed
        )
        return estimator.setPredictionCol("segment").fit(training_df)

    models = map_concurrently(
        df.sparkSession, fit_kmeans, range(seed, seed + NUM_INITIALIZATIONS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(df.withColumn("features", array_to_vector(point))).drop(
        "features"
    )


def patient_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    rules: RuleSet = DETAIL,
    segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster all patients with a birth date into care planning segments (five by default)."""
    extracts = Extracts(spark, data_dir)
    birth_dates = (
        extracts.cleaned(PATIENTS, "patient_id", "birth_date")
        .dropna()
        .groupBy("patient_id")
        .agg(F.min("birth_date").alias("birth_date"))
    )
    utilization = (
        get_distinct_flagged_encounters(extracts, rules)
        .groupBy("patient_id")
        .agg(count("*").alias("encounter_count"), *build_risk_aggregates(rules))
    )
    patients = birth_dates.join(utilization, "patient_id", "left").fillna(0)
    features_df = checkpoint(
        patients.select("patient_id", age_years(as_of), *COUNT_FEATURES)
    )
    return with_segment(
        features_df, [col("age_years"), *map(log1p, COUNT_FEATURES)], segments, seed
    )

"""Numeric observation values. Units are never converted: each code and unit is its own series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    max_by,
    percentile_approx,
    try_divide,
)

from chartmill.models.entities import OBSERVATIONS
from chartmill.operators import statistics
from chartmill.operators.ranking import top_rows
from chartmill.operators.tables import union_all
from chartmill.sources.extracts import Extracts
from chartmill.sources.scratch import checkpoint

READING_COLUMNS = (
    "patient_id",
    "observation_timestamp",
    "observation_code",
    "units",
    "measured",
)

_REPORT_NAMES = {"observation_timestamp": "observed_at", "observation_code": "code"}
_SERIES_KEY = ["code", "units"]


def get_latest_two_readings(readings: DataFrame) -> DataFrame:
    """Return the latest two values and the distinct timestamp count per patient and series.

    Readings with the same timestamp are deduplicated by keeping the maximum value.
    """
    group_cols = ["patient_id", *_SERIES_KEY]
    deduplicated_df = checkpoint(
        readings.groupBy(*group_cols, "observed_at").agg(
            F.max("measured").alias("value")
        )
    )
    latest_df = deduplicated_df.groupBy(*group_cols).agg(
        count("*").alias("reading_times"),
        F.max("observed_at").alias("latest_at"),
        max_by("value", "observed_at").alias("latest_value"),
    )
    previous_df = (
        top_rows(deduplicated_df, group_cols, [desc("observed_at")], 2, "place")
        .where(col("place") == 2)
        .drop("place")
        .toDF(*group_cols, "previous_at", "previous_value")
    )
    # Both inputs are partitioned by the grouping key, so union + aggregate needs no extra shuffle.
    # Unlike a plain join, it also keeps series with a null unit.
    combined_df = union_all([latest_df, previous_df])
    return combined_df.groupBy(*group_cols).agg(
        *(F.max(c).alias(c) for c in combined_df.columns if c not in group_cols)
    )


def latest_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest and previous value for every numeric measurement."""
    observations = Extracts(spark, data_dir).cleaned(OBSERVATIONS, *READING_COLUMNS)
    readings = observations.withColumnsRenamed(_REPORT_NAMES)
    return get_latest_two_readings(
        readings.dropna(subset=["patient_id", "code", "observed_at", "measured"])
    )


def measurement_outliers(
    spark: SparkSession, data_dir: str, *, deviations: float = 2.0
) -> DataFrame:
    """Return values over ``deviations`` standard deviations from the mean for their code and unit."""
    values_df = _load_numeric_values(spark, data_dir, *READING_COLUMNS)
    return (
        statistics.with_group_statistics(values_df, _SERIES_KEY, "measured")
        .where(statistics.is_outlier("measured", deviations))
        .withColumn("z_score", try_divide(col("measured") - col("mean"), "deviation"))
        .withColumnsRenamed({"mean": "group_mean", "deviation": "group_stddev"})
    )


def approx_measurement_percentiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 1_000
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles for each code and unit.

    Each estimate is an observed value with a rank error of at most 1/``accuracy`` of the group size.
    """
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = percentile_approx("measured", list(quantiles.values()), accuracy)
    return (
        _load_numeric_values(spark, data_dir, "observation_code", "units", "measured")
        .groupBy(*_SERIES_KEY)
        .agg(
            count("*").alias("value_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def _load_numeric_values(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    observations = Extracts(spark, data_dir).as_delivered(OBSERVATIONS, *columns)
    return observations.withColumnsRenamed(_REPORT_NAMES).dropna(
        subset=["code", "measured"]
    )

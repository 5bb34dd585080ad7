"""Length-of-stay (LOS) metrics and outlier detection against per-procedure baselines.

A stay is an encounter with parseable start and stop timestamps; it is positive if stop > start.
Durations are kept as integer microseconds until output, so equality comparisons are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from chartmill.functions.logic import flag
from chartmill.functions.temporal import (
    micros_to_days,
    micros_between,
    truncate_to_seconds,
)
from chartmill.models.entities import ENCOUNTERS, STAY_COLUMNS
from chartmill.operators import statistics
from chartmill.operators.ranking import first_rows
from chartmill.rules import DETAIL, MART, RuleSet
from chartmill.sources.extracts import Extracts
from chartmill.sources.scratch import checkpoint, spill_to_parquet
from chartmill.sources.warehouse import Warehouse, store

VARIANCE_TABLE = "clinical_los_variance"
LOS_COLUMN = "los_micros"
PROCEDURE_KEY = ["procedure_code"]


def with_length_of_stay(encounters: DataFrame) -> DataFrame:
    """Add the length of stay in microseconds, or null if either timestamp is null."""
    return encounters.withColumn(LOS_COLUMN, micros_between(*map(col, STAY_COLUMNS)))


def is_positive_stay() -> Column:
    """Return a predicate for encounters whose stop timestamp is after their start."""
    return col("stop_timestamp") > col("start_timestamp")


def filter_positive_stays(encounters: DataFrame) -> DataFrame:
    """Filter to positive stays and add the length of stay."""
    return with_length_of_stay(encounters.where(is_positive_stay()))


def micros_column_as_days(column: str, alias: str) -> Column:
    """Convert a column from microseconds to days and name the result ``alias``."""
    return micros_to_days(col(column)).alias(alias)


def compute_los_variance(encounters: DataFrame, rules: RuleSet) -> DataFrame:
    """Return each stay with its procedure's mean, standard deviation and a two-sided outlier flag.

    Timestamps are truncated to seconds. Zero and negative durations are included. Stays without a
    procedure code have no baseline.
    """
    valid_encounters = encounters.dropna(subset=STAY_COLUMNS).withColumns(
        {c: truncate_to_seconds(col(c)) for c in STAY_COLUMNS}
    )
    stays = spill_to_parquet(
        with_length_of_stay(valid_encounters).select(
            "patient_id", *PROCEDURE_KEY, LOS_COLUMN
        )
    )
    return statistics.with_group_statistics(
        stays, PROCEDURE_KEY, LOS_COLUMN, null_is_group=False
    ).select(
        "patient_id",
        "procedure_code",
        micros_column_as_days(LOS_COLUMN, "los_days"),
        micros_column_as_days("mean", "avg_los_days"),
        micros_column_as_days("deviation", "stddev_los_days"),
        flag(statistics.is_outlier(LOS_COLUMN, rules.outlier_deviations)).alias(
            "los_outlier_flag"
        ),
    )


def compute_procedure_baselines(encounters: DataFrame) -> DataFrame:
    """Compute the LOS ``mean`` and ``deviation`` of positive stays per procedure.

    Null procedure codes form their own group.
    """
    baselines = statistics.group_statistics(
        filter_positive_stays(encounters), PROCEDURE_KEY, LOS_COLUMN
    )
    return baselines.select(*PROCEDURE_KEY, "mean", "deviation")


def is_long_stay(rules: RuleSet) -> Column:
    """Return a predicate for long-stay outliers. Requires the procedure baseline columns."""
    return statistics.is_high(LOS_COLUMN, rules.outlier_deviations)


def long_stay_threshold_days(rules: RuleSet) -> Column:
    """Return the threshold, in days, above which a stay is a long-stay outlier."""
    return micros_to_days(statistics.upper_limit(rules.outlier_deviations)).alias(
        "threshold_days"
    )


def flag_long_stay_outliers(encounters: DataFrame, rules: RuleSet) -> DataFrame:
    """Return positive stays with their procedure baseline and an ``is_long_outlier`` flag."""
    stays = statistics.with_group_statistics(
        filter_positive_stays(encounters), PROCEDURE_KEY, LOS_COLUMN
    )
    return stays.withColumn("is_long_outlier", flag(is_long_stay(rules)))


def los_variance(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: RuleSet = DETAIL,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Replace ``clinical_los_variance`` with each stay's LOS compared to its procedure's mean."""
    encounters = Extracts(spark, data_dir).distinct(
        ENCOUNTERS, "patient_id", *PROCEDURE_KEY, *STAY_COLUMNS
    )
    return store(compute_los_variance(encounters, rules), VARIANCE_TABLE, warehouse)


def stay_los_scores(
    spark: SparkSession, data_dir: str, *, rules: RuleSet = MART
) -> DataFrame:
    """List positive stays with their encounter ID and procedure baseline, to trace long stays."""
    return flag_long_stay_outliers(_read_raw_encounters(spark, data_dir), rules).select(
        "encounter_id",
        "patient_id",
        "procedure_code",
        "start_timestamp",
        micros_column_as_days(LOS_COLUMN, "los_days"),
        micros_column_as_days("mean", "avg_los_for_procedure"),
        micros_column_as_days("deviation", "stddev_los_for_procedure"),
        "is_long_outlier",
    )


def last_visit_outlier(
    spark: SparkSession, data_dir: str, *, rules: RuleSet = MART
) -> DataFrame:
    """Return each patient's latest positive stay and whether it is a long-stay outlier.

    Ties on start time are broken by encounter ID, outlier flag, length of stay and procedure code,
    all descending.
    """
    stays = flag_long_stay_outliers(_read_raw_encounters(spark, data_dir), rules)
    sort_columns = [
        "start_timestamp",
        "encounter_id",
        "is_long_outlier",
        LOS_COLUMN,
        "procedure_code",
    ]
    latest_stays = first_rows(
        stays.dropna(subset="patient_id"), ["patient_id"], [*map(desc, sort_columns)]
    )
    return latest_stays.select(
        "patient_id",
        "encounter_id",
        "procedure_code",
        "start_timestamp",
        micros_column_as_days(LOS_COLUMN, "los_days"),
        long_stay_threshold_days(rules),
        col("is_long_outlier").alias("is_los_outlier_last_visit"),
    )


def los_procedure_benchmarks(
    spark: SparkSession, data_dir: str, *, rules: RuleSet = DETAIL
) -> DataFrame:
    """Compute LOS mean, standard deviation, exact p50 and p90, and outlier counts per procedure."""
    stay_lengths = _materialize_stay_lengths(spark, data_dir)
    num_stddevs = rules.outlier_deviations
    procedure_stats = (
        statistics.with_group_statistics(stay_lengths, PROCEDURE_KEY, LOS_COLUMN)
        .groupBy(*PROCEDURE_KEY)
        .agg(
            count("*").alias("stay_count"),
            F.max("mean").alias("mean"),
            F.max("deviation").alias("deviation"),
            count_if(statistics.is_high(LOS_COLUMN, num_stddevs)).alias(
                "long_outliers"
            ),
            count_if(statistics.is_low(LOS_COLUMN, num_stddevs)).alias(
                "short_outliers"
            ),
        )
    )
    percentiles = statistics.exact_percentiles(
        stay_lengths, PROCEDURE_KEY, LOS_COLUMN, {"p50": 0.5, "p90": 0.9}
    )
    return procedure_stats.join(percentiles, PROCEDURE_KEY).select(
        "procedure_code",
        "stay_count",
        micros_column_as_days("mean", "avg_los_days"),
        micros_column_as_days("deviation", "stddev_los_days"),
        micros_column_as_days("p50", "median_los_days"),
        micros_column_as_days("p90", "p90_los_days"),
        "long_outliers",
        "short_outliers",
    )


def los_trimmed_baseline(
    spark: SparkSession, data_dir: str, *, rules: RuleSet = DETAIL, max_passes: int = 10
) -> DataFrame:
    """Iteratively trim outliers so that extreme stays do not inflate the procedure baselines."""
    stay_lengths = _materialize_stay_lengths(spark, data_dir)
    return statistics.trimmed_statistics(
        stay_lengths, PROCEDURE_KEY, LOS_COLUMN, rules.outlier_deviations, max_passes
    ).select(
        "procedure_code",
        col("initial_size").alias("stay_count"),
        col("size").alias("kept_count"),
        col("passes").alias("rounds"),
        micros_column_as_days("mean", "avg_los_days"),
        micros_column_as_days("deviation", "stddev_los_days"),
    )


def _read_raw_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("encounter_id", "patient_id", *PROCEDURE_KEY, *STAY_COLUMNS)
    return Extracts(spark, data_dir).as_delivered(ENCOUNTERS, *columns)


def _materialize_stay_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint the procedure code and LOS of distinct positive stays for reuse.

    Stays without a procedure code are dropped.
    """
    encounters = Extracts(spark, data_dir).distinct(
        ENCOUNTERS, *PROCEDURE_KEY, *STAY_COLUMNS
    )
    stays = filter_positive_stays(encounters.dropna(subset=PROCEDURE_KEY))
    return checkpoint(stays.select(*PROCEDURE_KEY, LOS_COLUMN))

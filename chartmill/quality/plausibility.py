"""Plausibility checks for records that are well formed but logically inconsistent."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    when,
    xxhash64,
)

from chartmill.functions.logic import any_of
from chartmill.models.entities import (
    ENCOUNTERS,
    LIFE_DATE_COLUMNS,
    OBSERVATIONS,
    PATIENTS,
)
from chartmill.operators.cleaning import ROW_DIGEST, deduplicate_by_digest
from chartmill.operators.joins import salted_lookup, size_aware_lookup
from chartmill.operators.tables import union_with_label, union_all
from chartmill.rules import EXTRACT_DATE
from chartmill.sources.extracts import Extracts
from chartmill.sources.scratch import spill_to_parquet

_MEASUREMENT_KEY = ["patient_id", "code", "units", "observed_at"]


def conflicting_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting values per patient, code, unit and time. These survive deduplication."""
    return (
        _conflicting_values(Extracts(spark, data_dir))
        .groupBy(*_MEASUREMENT_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            sort_array(collect_list("value")).alias("distinct_values"),
        )
    )


def conflicting_observation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per value of each conflicting measurement. Scales to any number of values."""
    values_df = spill_to_parquet(_conflicting_values(Extracts(spark, data_dir)))
    distinct_counts = values_df.groupBy(*_MEASUREMENT_KEY).agg(
        count("*").alias("distinct_count")
    )
    return salted_lookup(values_df, distinct_counts, _MEASUREMENT_KEY, match_nulls=True)


def _conflicting_values(extracts: Extracts) -> DataFrame:
    """Return the ``row_count`` per ``value`` for measurements with multiple distinct values.

    Values may be long notes, so conflicts are detected by hash and only those are compared in full.
    """
    columns = [
        "observation_code",
        "units",
        "observation_timestamp",
        "observation_value",
    ]
    observations = (
        extracts.digested(OBSERVATIONS, "patient_id", *columns)
        .toDF(*_MEASUREMENT_KEY, "value", ROW_DIGEST)
        .dropna(subset=["patient_id", "code", "observed_at", "value"])
    )
    has_conflict = (F.min(xxhash64("value")) != F.max(xxhash64("value"))).alias(
        "differ"
    )
    conflict_keys = (
        observations.groupBy(*_MEASUREMENT_KEY)
        .agg(has_conflict)
        .where("differ")
        .drop("differ")
    )
    conflicting_df = size_aware_lookup(
        observations, conflict_keys, _MEASUREMENT_KEY, "semi", match_nulls=True
    )
    row_count = count("*").alias("row_count")
    return (
        deduplicate_by_digest(conflicting_df)
        .groupBy(*_MEASUREMENT_KEY, "value")
        .agg(row_count)
    )


def timeline_violations(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Find encounters and observations dated before birth, after death or after ``as_of``.

    If a patient's records conflict, the earliest birth date and the latest death date are used.
    """
    extracts = Extracts(spark, data_dir)
    lifespans = (
        extracts.cleaned(PATIENTS, "patient_id", *LIFE_DATE_COLUMNS)
        .groupBy("patient_id")
        .agg(F.min("birth_date").alias("birth"), F.max("death_date").alias("death"))
    )
    time_columns = {
        ENCOUNTERS: "start_timestamp",
        OBSERVATIONS: "observation_timestamp",
    }
    event_tables = {
        model.table: extracts.digested(model, "patient_id", column).withColumnRenamed(
            column, "time"
        )
        for model, column in time_columns.items()
    }
    event_date = col("time").cast("date")
    rules = {
        "before_birth": event_date < col("birth"),
        "after_death": event_date > col("death"),
        "future": event_date > lit(as_of),
    }
    join_keys = union_all(
        extracts.cleaned(model, "patient_id") for model in time_columns
    )
    events = salted_lookup(
        union_with_label(event_tables),
        lifespans,
        ["patient_id"],
        "inner",
        keys=join_keys,
    )
    return (
        deduplicate_by_digest(events.where(any_of(rules.values())))
        .withColumn(
            "rule",
            explode(array(*(when(is_violated, r) for r, is_violated in rules.items()))),
        )
        .dropna(subset="rule")
        .groupBy("patient_id", "table_name", "rule")
        .agg(
            count("*").alias("event_count"),
            F.min("time").alias("first_event"),
            F.max("time").alias("last_event"),
        )
    )

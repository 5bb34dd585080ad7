"""Encounter-level observation summaries and the latest measurements before each encounter."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from chartmill.functions.logic import any_of, flag
from chartmill.models.entities import ENCOUNTERS, OBSERVATIONS
from chartmill.operators.joins import salted_lookup
from chartmill.operators.ordered import WindowFrame, as_of, running_max
from chartmill.rules import MART, RuleSet
from chartmill.sources.extracts import Extracts, cleaned

# Observation codes for systolic blood pressure and long-term blood glucose.
VITALS = MappingProxyType({"pressure": "7101-1", "sugar": "72011-3"})


def get_readings_by_code(extracts: Extracts, codes: Mapping[str, str]) -> DataFrame:
    """Return the cleaned numeric readings for the given codes, dropping rows with any null."""
    columns = ["patient_id", "observation_code", "observation_timestamp", "measured"]
    # Unlike the filter on the trimmed code, this predicate can be pushed down to Parquet.
    pushdown_filter = any_of(col("code").contains(code) for code in codes.values())
    observations = cleaned(
        extracts.raw("observations").where(pushdown_filter), OBSERVATIONS, columns
    )
    return observations.where(col("observation_code").isin(*codes.values())).dropna()


def with_last_readings(
    df: DataFrame,
    time_col: str,
    readings: DataFrame,
    codes: Mapping[str, str],
    frame: WindowFrame,
) -> DataFrame:
    """Add the patient's latest reading per code as of ``time_col``: ``<name>_at`` and ``<name>``.

    Timestamp ties are broken by the highest value.
    """
    reading = struct("observation_timestamp", "measured")
    latest_aggs = {
        name: running_max(when(col("observation_code") == code, reading), frame)
        for name, code in codes.items()
    }
    joined = as_of(
        df,
        readings,
        by=["patient_id"],
        row_time=time_col,
        fact_time="observation_timestamp",
        **latest_aggs,
    )
    reading_cols = []
    for name in codes:
        reading_cols.append(col(name)["observation_timestamp"].alias(f"{name}_at"))
        reading_cols.append(col(name)["measured"].alias(name))
    return joined.select(*df.columns, *reading_cols)


def measurements_before_encounter(
    spark: SparkSession, data_dir: str, *, codes: Mapping[str, str] = VITALS
) -> DataFrame:
    """Add the latest blood pressure and glucose readings taken before each encounter started."""
    extracts = Extracts(spark, data_dir)
    encounters = extracts.distinct(
        ENCOUNTERS, "encounter_id", "patient_id", "start_timestamp"
    )
    valid_df = encounters.dropna(subset=["patient_id", "start_timestamp"])
    readings = get_readings_by_code(extracts, codes)
    return with_last_readings(
        valid_df, "start_timestamp", readings, codes, WindowFrame.BEFORE
    )


def encounter_observation_summary(
    spark: SparkSession, data_dir: str, *, rules: RuleSet = MART
) -> DataFrame:
    """Build an encounter-level mart that summarizes the observations linked to each encounter."""
    extracts = Extracts(spark, data_dir)
    encounters = extracts.as_delivered(
        ENCOUNTERS, "encounter_id", "patient_id", "encounter_class"
    )
    observations = extracts.as_delivered(
        OBSERVATIONS, "encounter_id", "observation_code", "observation_timestamp"
    )
    summaries = (
        observations.dropna(subset="encounter_id")
        .groupBy("encounter_id")
        .agg(
            count("*").alias("observations"),
            sort_array(collect_set("observation_code")).alias("codes"),
            F.min("observation_timestamp").alias("first_observed_at"),
            F.max("observation_timestamp").alias("last_observed_at"),
        )
    )
    screening_codes = [code for s in rules.screenings for code in s.concept.codes]
    return salted_lookup(encounters, summaries, ["encounter_id"]).select(
        *encounters.columns,
        zeroifnull("observations").alias("observation_count"),
        coalesce("codes", array()).alias("codes"),
        "first_observed_at",
        "last_observed_at",
        flag(arrays_overlap("codes", lit(screening_codes))).alias("has_screening"),
    )

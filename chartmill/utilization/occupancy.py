"""Continuous care episodes per patient and bed occupancy per organization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from chartmill.clinical.stays import is_positive_stay
from chartmill.functions.logic import flag, null_as_false
from chartmill.functions.temporal import micros_to_days, micros_between
from chartmill.models.entities import ENCOUNTERS, STAY_COLUMNS
from chartmill.operators.ordered import OrderedGroups, WindowFrame, running_max
from chartmill.sources.extracts import Extracts
from chartmill.utilization.admissions import ADMISSION_COLUMNS, filter_admissions

# A stay with a sentinel end date spans millions of days, so date ranges are exploded in chunks.
_DAYS_PER_CHUNK = 4_096


def merge_stays_into_episodes(stays: DataFrame) -> DataFrame:
    """Transitively merge each patient's overlapping or adjacent stays of positive duration."""
    start = col("start_timestamp")
    is_episode_start = ~null_as_false(start <= col("in_care_until"))
    timeline = (
        OrderedGroups.of(stays, ["patient_id"], ["start_timestamp"])
        .scan(in_care_until=running_max("stop_timestamp", WindowFrame.BEFORE))
        .scan(
            episode_start=running_max(
                when(is_episode_start, start), WindowFrame.THROUGH
            )
        )
    )
    stop = F.max("stop_timestamp")
    return timeline.rows.groupBy("patient_id", "episode_start").agg(
        stop.alias("episode_stop"),
        micros_to_days(micros_between(col("episode_start"), stop)).alias(
            "episode_days"
        ),
        count("*").alias("stay_count"),
        F.sum("total_claim_cost").alias("claim_total"),
    )


def midnight_census(admissions: DataFrame) -> DataFrame:
    """Count active stays and distinct patients per organization at each occupied midnight.

    Only admission and discharge events are shuffled, so shuffle size is independent of stay length.
    Each window partition has at most one row per day, regardless of patient or organization volume.
    """
    admit = struct(_next_midnight("admitted_at").alias("day"), lit(1).alias("stays"))
    discharge = struct(
        _next_midnight("discharged_at").alias("day"), lit(-1).alias("stays")
    )
    patient_deltas = (
        admissions.select(
            "organization_id", "patient_id", inline(array(admit, discharge))
        )
        .groupBy("organization_id", "patient_id", "day")
        .agg(F.sum("stays").alias("stays"))
    )
    active_stays = F.sum("stays").over(
        Window.partitionBy("organization_id", "patient_id").orderBy("day")
    )
    organization_deltas = (
        patient_deltas.withColumn(
            "patients", flag(active_stays > 0) - flag(active_stays > col("stays"))
        )
        .groupBy("organization_id", "day")
        .agg(F.sum("stays").alias("stays"), F.sum("patients").alias("patients"))
    )
    organization_window = Window.partitionBy("organization_id").orderBy("day")
    census_intervals = organization_deltas.select(
        "organization_id",
        "day",
        date_sub(lead("day").over(organization_window), 1).alias("last_day"),
        F.sum("stays").over(organization_window).alias("stays_present"),
        F.sum("patients").over(organization_window).alias("patients_present"),
    )
    # Use epoch days, because date sequences depend on the session time zone.
    first_day = col("first_day")
    last_day = unix_date("last_day")
    day_numbers = sequence(first_day, least(first_day + _DAYS_PER_CHUNK - 1, last_day))
    chunk_starts = sequence(unix_date("day"), last_day, lit(_DAYS_PER_CHUNK))
    return (
        census_intervals.where(col("stays_present") > 0)
        .withColumn("first_day", explode(chunk_starts))
        .repartition("organization_id", "first_day")
        .withColumn("day_number", explode(day_numbers))
        .withColumn("census_day", date_from_unix_date("day_number"))
        .select("organization_id", "census_day", "stays_present", "patients_present")
    )


def _next_midnight(timestamp_column: str) -> Column:
    """Return the date of the first midnight at or after the timestamp."""
    day = col(timestamp_column).cast("date")
    return date_add(day, flag(col(timestamp_column) > day.cast("timestamp_ntz")))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping stays and transfers into episodes to avoid double-counting days in care."""
    encounters = Extracts(spark, data_dir).distinct(
        ENCOUNTERS, "patient_id", *STAY_COLUMNS, "total_claim_cost"
    )
    return merge_stays_into_episodes(
        encounters.where(isnotnull("patient_id") & is_positive_stay())
    )


def daily_inpatient_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily midnight inpatient census for each organization."""
    encounters = Extracts(spark, data_dir).distinct(
        ENCOUNTERS, "organization_id", "patient_id", *ADMISSION_COLUMNS
    )
    return midnight_census(filter_admissions(encounters))

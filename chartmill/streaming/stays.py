"""Streaming jobs for length-of-stay alerts and inpatient observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    unix_date,
    when,
)

from chartmill.clinical import stays
from chartmill.functions.temporal import MICROS_PER_HOUR, micros_between
from chartmill.models.entities import ENCOUNTERS, OBSERVATIONS, STAY_COLUMNS
from chartmill.operators.changes import is_deletion
from chartmill.operators.joins import hot_key_hashes, salted_lookup
from chartmill.operators.tables import literal_table
from chartmill.rules import MART, RuleSet
from chartmill.sources.extracts import as_delivered
from chartmill.sources.warehouse import Warehouse
from chartmill.streaming.deduplication import deduplicate_stream
from chartmill.streaming.runtime import AVAILABLE_NOW, TriggerConfig, StreamJob
from chartmill.utilization.admissions import ADMISSION_COLUMNS, filter_admissions

BASELINES_TABLE = "los_alert_baselines"
SALTING_TABLE = "inpatient_observations_salting"

# JOIN_SALTS is the default number of salts per day for a hot encounter. Day numbers wrap modulo
# JOIN_DAYS, which limits the replication of stays with a sentinel end date. JOIN_DAYS determines
# the state store keys, so it must not change while a checkpoint is in use.
JOIN_SALTS = 16
JOIN_DAYS = 1_024

_VISIT_KEY = ("encounter_id", "patient_id")


def stream_los_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: RuleSet = MART,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append to ``los_alerts`` when an update's length of stay far exceeds its procedure baseline.

    Baselines are computed from the encounters extract on the first run and persisted, so they are
    stable across restarts. Each update alerts at most once, and corrections do not retract alerts.
    """
    job = StreamJob("los_alerts", spark, data_dir, warehouse, pace)
    if not job.warehouse.exists(BASELINES_TABLE):
        history = job.extracts.as_delivered(
            ENCOUNTERS, *stays.PROCEDURE_KEY, *STAY_COLUMNS
        )
        job.warehouse.replace(
            BASELINES_TABLE, stays.compute_procedure_baselines(history)
        )
    baselines = job.warehouse.read(BASELINES_TABLE)
    id_columns = ["encounter_id", "patient_id", *stays.PROCEDURE_KEY]
    updates = job.source("encounter_updates").where(~is_deletion())
    visits = as_delivered(
        updates, ENCOUNTERS, [*id_columns, *STAY_COLUMNS], keep=["update_id"]
    )
    # A stream cannot be scanned for hot keys up front, so use the extract, which has the same skew.
    historical_keys = job.extracts.as_delivered(ENCOUNTERS, *stays.PROCEDURE_KEY)
    with_baselines = salted_lookup(
        stays.filter_positive_stays(visits),
        baselines,
        stays.PROCEDURE_KEY,
        match_nulls=True,
        keys=historical_keys,
    )
    los_days = stays.micros_column_as_days(stays.LOS_COLUMN, "los_days")
    alerts = with_baselines.where(stays.is_long_stay(rules)).select(
        "update_id", *id_columns, los_days, stays.long_stay_threshold_days(rules)
    )
    return job.append(deduplicate_stream(alerts, "update_id"))


def join_observations_to_admissions(
    admissions: DataFrame, observations: DataFrame, hot_hashes: list[int], salts: int
) -> DataFrame:
    """Join observations to admissions on encounter, patient and stay interval (inclusive).

    Adaptive query execution does not handle skew in stateful joins, so day and salt are added to
    the join key. Each observation gets its day and one salt, while each admission is replicated
    across all its days and salts. Even if many stays share an encounter id, an observation is only
    compared with the stays in its day bucket. Only keys in ``hot_hashes`` use more than one salt.
    """
    salt_count = when(F.hash(*_VISIT_KEY).isin(hot_hashes), salts).otherwise(1)
    observed_at = col("observation_timestamp")
    admitted_at = col("admitted_at")
    first_day = _day_number(admitted_at)
    last_day = least(_day_number(col("discharged_at")), first_day + JOIN_DAYS - 1)
    replicated_admissions = (
        admissions.withColumn("day", explode(sequence(first_day, last_day)))
        .withColumn("day", pmod("day", JOIN_DAYS))
        .withColumn("salt", explode(sequence(lit(0), salt_count - 1)))
    )
    # Include the partition id in the hash to spread duplicate rows across salts.
    salt = pmod(F.hash(spark_partition_id(), "*"), salt_count)
    salted_observations = observations.dropna(
        subset=[*_VISIT_KEY, "observation_timestamp"]
    ).withColumns({"day": pmod(_day_number(observed_at), JOIN_DAYS), "salt": salt})
    return (
        salted_observations.join(replicated_admissions, [*_VISIT_KEY, "day", "salt"])
        .where(observed_at.between(admitted_at, col("discharged_at")))
        .select(
            "encounter_id",
            "patient_id",
            "organization_id",
            observed_at.alias("observed_at"),
            col("observation_code").alias("code"),
            col("observation_value").alias("value"),
            (micros_between(admitted_at, observed_at) / MICROS_PER_HOUR).alias(
                "hours_since_admission"
            ),
        )
    )


def _day_number(timestamp: Column) -> Column:
    return unix_date(timestamp.cast("date"))


def stream_inpatient_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    salts: int = JOIN_SALTS,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join observations to admissions and append the matches to ``inpatient_observations``.

    Either side may arrive first. The hot keys and the number of ``salts`` are persisted on the
    first run and reused on restart, because the state store keys depend on them.
    """
    job = StreamJob("inpatient_observations", spark, data_dir, warehouse, pace)
    if not job.warehouse.exists(SALTING_TABLE):
        existing_keys = as_delivered(
            job.extracts.arrived("observations"), OBSERVATIONS, _VISIT_KEY
        )
        config_rows = [(hot_key_hashes(existing_keys, _VISIT_KEY), salts)]
        schema = "hot_hashes array<int>, salts int"
        job.warehouse.replace(SALTING_TABLE, literal_table(spark, config_rows, schema))
    value_columns = ["observation_timestamp", "observation_code", "observation_value"]
    encounters = as_delivered(
        job.source("encounters"),
        ENCOUNTERS,
        [*_VISIT_KEY, "organization_id", *ADMISSION_COLUMNS],
    )
    observations = as_delivered(
        job.source("observations"), OBSERVATIONS, [*_VISIT_KEY, *value_columns]
    )
    salt_config = job.warehouse.read(SALTING_TABLE).first()
    return job.append(
        join_observations_to_admissions(
            filter_admissions(encounters), observations, *salt_config
        )
    )

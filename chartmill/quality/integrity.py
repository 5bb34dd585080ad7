"""Primary key and referential integrity checks for the extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from chartmill.functions.logic import null_as_false
from chartmill.models.entities import (
    ENCOUNTERS,
    OBSERVATIONS,
    PATIENTS,
    STAY_COLUMNS,
    Model,
)
from chartmill.operators import keys
from chartmill.operators.cleaning import deduplicate_by_digest, strip_text
from chartmill.operators.joins import lookup, salted_lookup, size_aware_lookup
from chartmill.operators.ordered import WindowFrame, as_of, running_max
from chartmill.operators.tables import union_with_label, union_all
from chartmill.sources.extracts import Extracts
from chartmill.sources.scratch import (
    checkpoint,
    checkpoint_and_measure,
    spill_to_parquet,
)

_VISIT_KEY = ["encounter_id", "patient_id"]


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null and duplicate patient and encounter ids, with the columns where their rows differ.

    Exact duplicate rows do not count as a violation.
    """
    extracts = Extracts(spark, data_dir)
    primary_keys = {PATIENTS: "patient_id", ENCOUNTERS: "encounter_id"}
    return union_with_label(
        {m.table: _key_violations(extracts, m, key) for m, key in primary_keys.items()}
    )


def _key_violations(extracts: Extracts, model: Model, key: str) -> DataFrame:
    """Find invalid keys using row digests, then compare only their rows column by column."""
    key_counts = keys.find_invalid_keys(extracts.distinct(model, key), key)
    invalid_keys = checkpoint(key_counts.withColumnRenamed("key", "id"))
    source_df = strip_text(extracts.raw(model.table))
    invalid_df = size_aware_lookup(
        source_df, invalid_keys, ["id"], "semi", match_nulls=True
    )
    return lookup(
        keys.find_differing_columns(invalid_df, "id"),
        invalid_keys,
        ["id"],
        match_nulls=True,
    ).select(
        "id",
        when(isnull("id"), "null_key").otherwise("duplicate_key").alias("violation"),
        "row_count",
        "differing_columns",
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patient ids referenced by encounters or observations but missing from patients."""
    extracts = Extracts(spark, data_dir)
    patients = extracts.cleaned(PATIENTS, "patient_id")
    child_tables = {
        m.table: extracts.digested(m, "patient_id") for m in (ENCOUNTERS, OBSERVATIONS)
    }
    orphan_keys = keys.find_orphan_keys(
        union_all(child_tables.values()), "patient_id", patients, "patient_id"
    )
    # Find the ids first so that only the orphan rows need to be deduplicated.
    orphan_ids = checkpoint(orphan_keys.select(col("key").alias("patient_id")))
    orphans = {
        name: deduplicate_by_digest(
            size_aware_lookup(df, orphan_ids, ["patient_id"], "semi")
        )
        for name, df in child_tables.items()
    }
    orphan_counts = (
        union_with_label(orphans).groupBy("table_name", "patient_id").count()
    )
    return orphan_counts.withColumnRenamed("count", "row_count")


def link_statuses(
    observations: DataFrame, encounters: DataFrame, visit_keys: DataFrame | None = None
) -> DataFrame:
    """Return the ``count`` of observations by ``category``, ``patient_id`` and link ``status``.

    A combination may appear in multiple rows. A single join on encounter and patient classifies
    nearly all observations; the rest are aggregated and then classified separately. ``visit_keys``
    is an optional, cheaper source of the observations' two join keys, used to detect hot keys.
    """
    start, stop, observed_at = (
        col(name) for name in (*STAY_COLUMNS, "observation_timestamp")
    )
    is_valid_stay = start <= stop
    visits = spill_to_parquet(
        encounters.groupBy(*_VISIT_KEY).agg(
            bool_or(is_valid_stay.isNotNull()).alias("has_stay"),
            F.min(when(is_valid_stay, start)).alias("opens"),
            F.max(when(is_valid_stay, stop)).alias("closes"),
            (
                F.max(when(is_valid_stay, start)) <= F.min(when(is_valid_stay, stop))
            ).alias("is_unbroken"),
        )
    )
    status = (
        when(isnull("encounter_id"), "no_encounter")
        .when(isnull("has_stay"), "unmatched")
        .when(observed_at.isNull() | ~col("has_stay"), "untimed")
        .when(
            ~null_as_false(observed_at.between(col("opens"), col("closes"))),
            "outside_stay",
        )
        .when(col("is_unbroken"), "ok")
        .otherwise("between_stays")
    )
    is_unmatched = col("status") == "unmatched"
    is_between_stays = col("status") == "between_stays"
    status_counts, between_stays_count = checkpoint_and_measure(
        salted_lookup(observations, visits, _VISIT_KEY, keys=visit_keys)
        .withColumn("status", status)
        .groupBy(
            "category",
            "patient_id",
            "status",
            when(is_unmatched | is_between_stays, col("encounter_id")).alias(
                "encounter_id"
            ),
            when(is_between_stays, observed_at).alias("observation_timestamp"),
        )
        .count(),
        count_if(is_between_stays),
    )
    classified_dfs = [
        status_counts.where(~is_unmatched & ~is_between_stays),
        _classify_unmatched(status_counts.where(is_unmatched), visits),
    ]
    if between_stays_count:
        classified_dfs.append(
            _classify_between_stays(
                status_counts.where(is_between_stays), encounters.where(is_valid_stay)
            )
        )
    return union_all(classified_dfs).select("category", "patient_id", "status", "count")


def _classify_unmatched(observations: DataFrame, visits: DataFrame) -> DataFrame:
    """Classify observations with no (encounter, patient) match by whether the encounter exists."""
    known_encounters = visits.select(
        "encounter_id", lit(True).alias("is_known")
    ).distinct()
    status = when(col("is_known"), "other_patient").otherwise("unknown_encounter")
    return salted_lookup(observations, known_encounters, ["encounter_id"]).withColumn(
        "status", status
    )


def _classify_between_stays(observations: DataFrame, stays: DataFrame) -> DataFrame:
    """For encounter ids with disjoint stays, check whether each observation falls within a stay."""
    joined_df = as_of(
        observations,
        size_aware_lookup(
            stays, observations.select(*_VISIT_KEY).distinct(), _VISIT_KEY, "semi"
        ),
        by=_VISIT_KEY,
        row_time="observation_timestamp",
        fact_time="start_timestamp",
        in_care_until=running_max("stop_timestamp", WindowFrame.THROUGH),
    )
    is_within_stay = col("observation_timestamp") <= col("in_care_until")
    return joined_df.withColumn(
        "status", when(is_within_stay, "ok").otherwise("outside_stay")
    )


def observation_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each observation references an encounter of its patient and falls within it.

    ``status`` is the first match among no_encounter, unknown_encounter, other_patient, untimed,
    outside_stay and ok.
    """
    extracts = Extracts(spark, data_dir)
    observations = extracts.distinct(
        OBSERVATIONS, *_VISIT_KEY, "category", "observation_timestamp"
    )
    encounters = extracts.cleaned(ENCOUNTERS, *_VISIT_KEY, *STAY_COLUMNS)
    return (
        link_statuses(
            observations, encounters, extracts.cleaned(OBSERVATIONS, *_VISIT_KEY)
        )
        .groupBy("category", "status")
        .agg(
            F.sum("count").alias("observation_count"),
            count_distinct("patient_id").alias("patient_count"),
        )
    )

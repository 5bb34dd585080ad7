"""Comorbidity analysis based on diagnosis co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartmill.models.entities import ENCOUNTERS
from chartmill.operators.cooccurrence import frequent_pairs
from chartmill.sources.extracts import Extracts
from chartmill.sources.scratch import checkpoint


def reason_code_pairs(
    spark: SparkSession, data_dir: str, *, min_patients: int = 5
) -> DataFrame:
    """Find diagnoses that occur in the same patients, to inform the chronic and acute code lists.

    A ``lift`` above 1 means that more patients have both diagnoses than expected by chance.
    """
    encounters = Extracts(spark, data_dir).cleaned(
        ENCOUNTERS, "patient_id", "reason_code"
    )
    patient_codes = checkpoint(encounters.dropna().distinct().toDF("holder", "item"))
    patient_count = patient_codes.select("holder").distinct().count()
    pairs = frequent_pairs(patient_codes, min_patients).toDF(
        "code_a", "code_b", "patients_a", "patients_b", "patients_both"
    )
    lift = col("patients_both") / col("patients_a") * patient_count / col("patients_b")
    return pairs.withColumn("lift", lift)

"""Build and store the three typed model tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from chartmill.functions.logic import flag
from chartmill.functions.temporal import age_in_years
from chartmill.models.entities import ENCOUNTERS, OBSERVATIONS, PATIENTS
from chartmill.operators.cleaning import nullify_tokens
from chartmill.rules import EXTRACT_DATE
from chartmill.sources.extracts import Extracts
from chartmill.sources.warehouse import Warehouse, store


def typed_patients(
    staged: DataFrame, as_of: date, *, strict: bool = False
) -> DataFrame:
    """Build the patients model with ``age_years`` and ``is_deceased``.

    Age is not capped at the death date. Any parseable death date marks a patient as deceased.
    """
    return PATIENTS.select(staged, strict=strict).withColumns(
        {
            "age_years": age_in_years(col("birth_date"), lit(as_of)),
            "is_deceased": flag(isnotnull("death_date")),
        }
    )


def model_patients(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    strict: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Overwrite ``transformed_patients``: one typed row per registration, with age and death flag.

    With ``strict``, an invalid date or unparseable amount fails the job instead of becoming null.
    """
    staged = nullify_tokens(Extracts(spark, data_dir).raw("patients"))
    return store(
        typed_patients(staged, as_of, strict=strict), "transformed_patients", warehouse
    )


def model_encounters(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Overwrite ``transformed_encounters`` with all encounters, parsing timestamps and amounts.

    With ``strict``, an unparseable timestamp or amount fails the job instead of becoming null.
    """
    staged = nullify_tokens(Extracts(spark, data_dir).raw("encounters"))
    return store(
        ENCOUNTERS.select(staged, strict=strict), "transformed_encounters", warehouse
    )


def model_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Overwrite ``transformed_observations`` with all observations, parsing timestamps.

    Values and codes remain strings. With ``strict``, an unparseable timestamp fails the job.
    """
    staged = nullify_tokens(Extracts(spark, data_dir).raw("observations"))
    return store(
        OBSERVATIONS.select(staged, strict=strict),
        "transformed_observations",
        warehouse,
    )

"""Person-level measures for patients with multiple registrations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, zeroifnull

from chartmill.clinical.risk import compute_cleaned_risk_scores
from chartmill.clinical.screenings import compute_cleaned_gaps
from chartmill.identity.papers import ID_DOCUMENT_COLUMNS, resolve_master_ids
from chartmill.models.entities import PATIENTS
from chartmill.rules import DETAIL, EXTRACT_DATE, RuleSet
from chartmill.sources.extracts import Extracts


def person_level_measures(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    rules: RuleSet = DETAIL,
) -> DataFrame:
    """Aggregate risk scores and care gaps across registrations linked by ID documents.

    Per-registration measures understate these patients' risk, and a screening under one ID leaves
    a false gap under the others. ``highest_single_score`` is the maximum score for any single ID.
    """
    extracts = Extracts(spark, data_dir)
    master_id_map = resolve_master_ids(
        extracts.cleaned(PATIENTS, "patient_id", *ID_DOCUMENT_COLUMNS)
    )
    registrations = master_id_map.union(
        master_id_map.select("master_id", "master_id").distinct()
    )
    risk_score = zeroifnull("readmission_risk_score")
    gap_columns = [f"{screening.name}_gap_flag" for screening in rules.screenings]
    return (
        registrations.join(
            compute_cleaned_risk_scores(extracts, rules), "patient_id", "left"
        )
        .join(compute_cleaned_gaps(extracts, as_of, rules), "patient_id", "left")
        .groupBy("master_id")
        .agg(
            count("*").alias("registrations"),
            F.sum(risk_score).alias("readmission_risk_score"),
            F.max(risk_score).alias("highest_single_score"),
            *(coalesce(F.min(column), lit(1)).alias(column) for column in gap_columns),
        )
    )

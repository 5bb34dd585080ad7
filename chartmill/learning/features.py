"""Feature engineering and metrics reporting shared by the models."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lower, when, zeroifnull

from chartmill.functions.temporal import age_in_years
from chartmill.models.entities import PATIENTS
from chartmill.operators.joins import salted_lookup
from chartmill.operators.tables import literal_table
from chartmill.sources.extracts import Extracts
from chartmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_TYPICAL_AGE = 60
_MAX_PLAUSIBLE_AGE = 120


def with_demographics(df: DataFrame, extracts: Extracts) -> DataFrame:
    """Add each patient's earliest ``birth_date`` and ``is_female``; null for unmatched patients.

    ``df`` is read twice, so it should be checkpointed.
    """
    demographics = (
        extracts.cleaned(PATIENTS, "patient_id", "birth_date", "gender")
        .groupBy("patient_id")
        .agg(
            F.min("birth_date").alias("birth_date"),
            bool_or(lower("gender").isin("f", "female")).alias("is_female"),
        )
    )
    return salted_lookup(df, demographics, ["patient_id"])


def demographic_features(time_col: str) -> dict[str, Column]:
    """Return the sex and age features as of ``time_col``.

    Age is centered on ``_TYPICAL_AGE`` and scaled to decades. Out-of-range ages count as unknown.
    """
    age = age_in_years(col("birth_date"), col(time_col))
    scaled_age = when(age.between(0, _MAX_PLAUSIBLE_AGE), (age - _TYPICAL_AGE) / 10)
    return {
        "age": scaled_age,
        "age_unknown": scaled_age.isNull(),
        "female": col("is_female"),
    }


def with_features(df: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Add the features as double columns, filling nulls with 0."""
    return df.withColumns(
        {name: zeroifnull(f.cast("double")) for name, f in features.items()}
    )


def report_metrics(
    warehouse: Warehouse, model_name: str, **metrics: float | None
) -> None:
    """Log a model's metrics and overwrite the ``<model_name>_metrics`` table with them."""
    log.info("%s: %s", model_name, metrics)
    metrics_df = literal_table(
        warehouse.spark, metrics.items(), "metric string, value double"
    )
    warehouse.replace(f"{model_name}_metrics", metrics_df)

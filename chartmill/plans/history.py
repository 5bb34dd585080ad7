"""Patient attribute history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit, struct

from chartmill.operators.cleaning import nullify_tokens
from chartmill.operators.ordered import (
    OrderedGroups,
    WindowFrame,
    running_max,
    running_min,
    running_sum,
)
from chartmill.operators.ranking import first_rows
from chartmill.sources.extracts import Extracts
from chartmill.sources.warehouse import Warehouse, store

TRACKED_COLUMNS = ("marital", "address", "city", "state", "zip")


def build_version_history(updates: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """Build one SCD2 row for each period in which an id's tracked values were unchanged.

    For changes with the same timestamp, the highest ``update_id`` takes precedence. Reverting to
    earlier values starts a new version.
    """
    valid_updates = updates.dropna(subset="id")
    deduplicated = first_rows(
        valid_updates, ["id", "changed_at"], [desc("update_id")]
    ).select("id", "changed_at", struct(*tracked).alias("details"))
    versions = (
        OrderedGroups.of(deduplicated, ["id"], ["changed_at"])
        .scan(previous=running_max(struct("changed_at", "details"), WindowFrame.BEFORE))
        .where(~col("details").eqNullSafe(col("previous.details")))
        .scan(
            number=running_sum(lit(1), WindowFrame.THROUGH),
            valid_to=running_min("changed_at", WindowFrame.AFTER),
        )
    )
    return versions.rows.select(
        "id",
        col("number").cast("int").alias("version_no"),
        "details.*",
        col("changed_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def patient_history(
    spark: SparkSession,
    data_dir: str,
    *,
    tracked: Sequence[str] = TRACKED_COLUMNS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rebuild ``patient_history``, which tracks each patient's address and marital status over time."""
    updates = nullify_tokens(Extracts(spark, data_dir).raw("patient_updates"))
    history = build_version_history(updates, tracked).withColumnRenamed(
        "id", "patient_id"
    )
    return store(history, "patient_history", warehouse)

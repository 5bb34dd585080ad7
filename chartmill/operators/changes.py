"""Apply change data capture (CDC) records to a table keyed by ``id``.

A change has an ``update_id``, a ``changed_at`` and, if the feed has deletes, a ``change_type``.
Changes may be late, out of order or duplicated: the most recently made change per id is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, isnotnull, isnull, lit, struct

from chartmill.functions.logic import null_as_false
from chartmill.operators.joins import lookup
from chartmill.operators.ranking import first_rows

VERSION_COLUMNS = ("changed_at", "update_id")


def is_deletion() -> Column:
    """Return whether a change record is a delete."""
    return null_as_false(col("change_type") == "delete")


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return changes with a null ``id``, deduplicated by ``update_id``, with a ``reason``."""
    null_key_changes = changes.where(isnull("id")).dropDuplicates(["update_id"])
    return null_key_changes.withColumn("reason", lit("null_key"))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per id by ``changed_at``, breaking ties by highest ``update_id``."""
    return first_rows(
        changes.where(isnotnull("id")), ["id"], [desc(c) for c in VERSION_COLUMNS]
    )


def filter_newer_changes(latest_changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Keep the changes that are newer than the version already ``applied`` to their id, if any."""
    applied_versions = applied.select("id", struct(*VERSION_COLUMNS).alias("_applied"))
    is_stale = null_as_false(struct(*VERSION_COLUMNS) <= col("_applied"))
    return (
        lookup(latest_changes, applied_versions, ["id"])
        .where(~is_stale)
        .drop("_applied")
    )


def filter_new_rejections(rejected: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep the rejected changes that were not already stored by an earlier batch."""
    return rejected.join(stored.select("update_id"), "update_id", "anti").select(
        *rejected.columns
    )

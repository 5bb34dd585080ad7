"""Reclaim storage from superseded table versions and abandoned writes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from chartmill.operators.tables import union_with_label, table_summary
from chartmill.sources.warehouse import CURRENT, TableVersion, Warehouse

log = logging.getLogger(__name__)


def find_stale_versions(warehouse: Warehouse) -> list[TableVersion]:
    """Return the table versions that were superseded or never committed."""
    return [version for version in warehouse.copies() if version.state != CURRENT]


def clean_up(warehouse: Warehouse) -> list[TableVersion]:
    """Delete this run's stale versions and return those of other runs for a retention job.

    A run deletes only what it wrote itself, because it cannot tell whether another run's directory
    is still being written or read.
    """
    stale_versions = find_stale_versions(warehouse)
    warehouse.free_own_leftovers()
    remaining = find_stale_versions(warehouse)
    for version in stale_versions:
        log.info(
            "%s %s %s",
            "Kept" if version in remaining else "Freed",
            version.state,
            version.folder,
        )
    return remaining


def storage_report(warehouse: Warehouse) -> DataFrame:
    """Report each committed table's ``row_count``, ``null_cells`` and ``stored_rows`` (all versions)."""
    versions = warehouse.copies()

    def build_summary(table: str) -> DataFrame:
        paths = [version.folder for version in versions if version.table_name == table]
        stored_count = (
            warehouse.spark.read.schema("_any int").parquet(*paths).agg(count("*"))
        )
        summary = table_summary(warehouse.read(table)).drop("column_count")
        return summary.withColumn("stored_rows", stored_count.scalar())

    return union_with_label(
        {table: build_summary(table) for table in warehouse.released_folders()}
    )

"""Transform staged or raw text into cleaned, typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartmill.ingest.staging import InferredColumns, stage_tables
from chartmill.operators.cleaning import clean_table
from chartmill.operators.coercion import clean_by_declared_types, coerce
from chartmill.operators.tables import union_with_label, table_summary
from chartmill.sources.extracts import Extracts
from chartmill.sources.warehouse import STAGING, TRANSFORMED, Warehouse

REGISTRY_SCHEMA = (
    "id string, birthdate date, gender boolean, consent boolean, household smallint, zip int, "
    "mrn bigint, healthcare_expenses double, registered timestamp_ntz, county string"
)
DECLARED_PATIENT_TYPES = (
    "id string, gender string, zip string, consent boolean, income bigint, "
    "healthcare_expenses decimal(38,10), birthdate date"
)


def build_transformed_layer(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Clean and deduplicate every staging table in the catalog, keyed by target table name."""
    return {
        TRANSFORMED + source: clean_table(df)
        for source, df in warehouse.layer(STAGING).items()
    }


def transform_staging(warehouse: Warehouse) -> DataFrame:
    """Overwrite each staging table's transformed table, and report row and null counts."""
    row_counts = warehouse.replace_all(build_transformed_layer(warehouse))

    def summarize_table(name: str) -> DataFrame:
        rows_in = warehouse.read(STAGING + name.removeprefix(TRANSFORMED)).count()
        return table_summary(warehouse.read(name)).select(
            lit(rows_in).cast("bigint").alias("rows_in"),
            col("row_count").alias("rows_out"),
            "null_cells",
        )

    return union_with_label({name: summarize_table(name) for name in row_counts})


def clean_staging_layer(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the extracts with inferred types, then clean and deduplicate every staging table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    stage_tables(warehouse, Extracts(spark, data_dir).core_tables(), InferredColumns())
    return transform_staging(warehouse)


def coerce_to_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "patients",
    schema: str = REGISTRY_SCHEMA,
) -> DataFrame:
    """Cast a raw extract to an existing schema, replacing invalid values with null."""
    return coerce(Extracts(spark, data_dir).raw(table), schema)


def clean_declared_types(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "patients",
    schema: str = DECLARED_PATIENT_TYPES,
) -> DataFrame:
    """Clean a raw extract using declared types. Codes stay strings and amounts may contain commas."""
    return clean_by_declared_types(Extracts(spark, data_dir).raw(table), schema)

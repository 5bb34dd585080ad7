"""Compare the next patient mart with the current one before it is promoted."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from chartmill.clinical.mart import MART_TABLE, delivered_mart
from chartmill.operators.tables import unpivot_cells, union_all
from chartmill.plans.merging import merge_encounter_updates, merge_patient_updates
from chartmill.rules import EXTRACT_DATE, MART, RuleSet
from chartmill.sources.extracts import Extracts
from chartmill.sources.warehouse import Warehouse

NEXT_MART_TABLE = f"next_{MART_TABLE}"


def changed_values(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row per key and ``column_name`` whose set of values, including null, differs.

    ``old_value`` is the maximum string found only in ``old_df``, and ``new_value`` the maximum
    found only in ``new_df``. ``change_type`` is ``added`` or ``removed`` if the key exists on only
    one side, otherwise ``changed``.
    """

    def unpivot_snapshot(df: DataFrame, is_old: bool) -> DataFrame:
        string_df = df.dropna(subset=key).select(
            *(df[name].cast("string") for name in df.columns)
        )
        return unpivot_cells(string_df, ids=[key]).withColumn("is_old", lit(is_old))

    in_old, in_new = col("was"), col("stays")
    change_type = (
        when(~F.max(in_old), "added")
        .when(~F.max(in_new), "removed")
        .otherwise("changed")
    )
    return (
        union_all([unpivot_snapshot(old_df, True), unpivot_snapshot(new_df, False)])
        .groupBy(key, "column_name", "cell")
        .agg(F.max("is_old").alias("was"), (~F.min("is_old")).alias("stays"))
        .groupBy(key, "column_name")
        .agg(
            change_type.alias("change_type"),
            F.max(when(~in_new, col("cell"))).alias("old_value"),
            F.max(when(~in_old, col("cell"))).alias("new_value"),
            F.max(in_old != in_new).alias("differs"),
        )
        .where("differs")
        .drop("differs")
    )


def mart_changes_between_refreshes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    rules: RuleSet = MART,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """List the changes the delivered updates would make to the mart, without modifying it.

    If no mart exists, one is first built from the extracts and stored. The mart with the updates
    merged in is written to ``next_clinical_analytics_mart``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    extracts = Extracts(spark, data_dir)
    if not warehouse.exists(MART_TABLE):
        warehouse.replace(MART_TABLE, delivered_mart(extracts, as_of, rules))
    updated_mart = delivered_mart(
        extracts,
        as_of,
        rules,
        patients=merge_patient_updates(spark, data_dir, warehouse=warehouse),
        encounters=merge_encounter_updates(spark, data_dir, warehouse=warehouse),
    )
    next_mart = warehouse.replace(NEXT_MART_TABLE, updated_mart)
    return changed_values(warehouse.read(MART_TABLE), next_mart, "patient_id")

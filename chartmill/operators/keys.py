"""Primary and foreign key checks. Rows are counted per key before any join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    sort_array,
    when,
)

from chartmill.operators.tables import unpivot_cells


def count_by_key(df: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` per ``key``, cast to string so key types can differ by table."""
    return df.groupBy(col(column).cast("string").alias("key")).agg(
        count("*").alias("row_count")
    )


def find_invalid_keys(df: DataFrame, column: str) -> DataFrame:
    """Return the ``key`` and ``row_count`` of each null or duplicate key."""
    return count_by_key(df, column).where(isnull("key") | (col("row_count") > 1))


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the ``key`` and ``row_count`` of each non-null foreign key with no parent row."""
    child_keys = count_by_key(child_df, foreign_key).where(isnotnull("key"))
    parent_keys = count_by_key(parent_df, parent_key).toDF("key", "parent_rows")
    # Spark would push an anti join below the aggregation and shuffle every child row by its key.
    return (
        child_keys.join(parent_keys, "key", "left")
        .where(isnull("parent_rows"))
        .drop("parent_rows")
    )


def find_differing_columns(df: DataFrame, key: str) -> DataFrame:
    """For each key of an all-string table, return the sorted names of its conflicting columns."""
    has_null_and_value = (count("cell") > 0) & (count("cell") < count("*"))
    differs = (F.min("cell") != F.max("cell")) | has_null_and_value
    differing_names = collect_list(when(col("differs"), col("column_name")))
    return (
        unpivot_cells(df, ids=[key])
        .groupBy(key, "column_name")
        .agg(differs.alias("differs"))
        .groupBy(key)
        .agg(sort_array(differing_names).alias("differing_columns"))
    )

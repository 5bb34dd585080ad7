"""Reshape, align and summarise whole tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    raise_error,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from chartmill.errors import SchemaError
from chartmill.functions.text import named, quoted

_MERGE_PARTITIONS = 256


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union the tables, prepending a ``label_col`` column with each row's source table name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame of literals, such as a report, that needs no Python worker to read."""
    row_type = StructType.fromDDL(schema)
    structs = [struct(*map(lit, row)).cast(row_type) for row in rows]
    single_row_df = spark.range(1, numPartitions=1)
    if not structs:
        return (
            single_row_df.limit(0)
            .select(lit(None).cast(row_type).alias("row"))
            .select("row.*")
        )
    return single_row_df.select(inline(array(*structs)))


def unpivot_cells(
    df: DataFrame, columns: Sequence[str] = (), ids: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string columns to one row per cell, with the ``ids``, ``column_name`` and ``cell``.

    This lets a single set of expressions handle any number of columns.
    """
    columns = [name for name in columns or df.columns if name not in ids]
    # Avoid `unpivot`: the code generated for downstream common subexpressions fails to compile.
    entries = [
        struct(lit(n).alias("column_name"), named(n).alias("cell")) for n in columns
    ]
    return df.select(*ids, inline(array(*entries)))


def pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on ``columns`` without changing the data.

    Spark pushes a filter below a projection by inlining the column's expression at every reference.
    Columns parsed from text do not benefit, as Parquet cannot apply such a filter, and they would
    be parsed several times per row. Filters on other columns are still pushed down.

    Spark does not reuse computation above the barrier across branches of a plan, so checkpoint
    DataFrames that are used more than once.
    """
    if not columns:
        return df
    passthrough_cols = [quoted(name) for name in df.columns if name not in columns]
    barrier_expr = f"inline(array(struct({', '.join(map(quoted, columns))})))"
    return df.selectExpr(*passthrough_cols, barrier_expr).selectExpr(
        *map(quoted, df.columns)
    )


def partial_sketches(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute up to a few hundred rows of mergeable aggregates, one per bucket of input partitions.

    Every task produces a sketch of many kilobytes. Merging them all in a single task would be the
    bottleneck when scanning a very large table.
    """
    bucketed_df = df.withColumn("_merger", spark_partition_id() % _MERGE_PARTITIONS)
    return bucketed_df.groupBy("_merger").agg(*aggregates).drop("_merger")


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align a DataFrame to an existing table's schema, matching columns by name.

    Extra columns are dropped and missing columns are filled with null. Fails if there are no
    columns in common or if a value cannot be cast to its target type.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    if not any(field.name.lower() in source_fields for field in schema):
        raise SchemaError(f"{df.columns} and {schema.names} have no column in common.")
    return df.select(
        *(
            _cast_to_target(source_fields.get(f.name.lower()), f).alias(f.name)
            for f in schema
        )
    )


def _cast_to_target(source: StructField | None, target: StructField) -> Column:
    if source is None:
        return lit(None).cast(target.dataType)
    value = named(source.name)
    if source.dataType == target.dataType:
        return value
    error_message = f"A value of {source.name} is no {target.dataType.simpleString()}."
    converted = coalesce(
        value.try_cast(target.dataType), raise_error(lit(error_message))
    )
    return when(value.isNotNull(), converted)


def table_summary(df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return one row with ``row_count``, ``column_count``, ``null_cells`` and any extra aggregates."""
    column_count = len(df.columns)
    non_null_count = sum(count(named(name)) for name in df.columns)
    return df.agg(
        count("*").alias("row_count"),
        lit(column_count).alias("column_count"),
        (count("*") * column_count - non_null_count).alias("null_cells"),
        *extra_aggregates,
    )


def column_summary(df: DataFrame) -> DataFrame:
    """Return one row per column with ``ordinal``, ``row_count``, ``null_count`` and ``total_length``."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            count(named(name)).alias("filled"),
            (F.sum(length(named(name))) if dtype == "string" else lit(None)).alias(
                "length"
            ),
        )
        for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return (
        df.agg(count("*").alias("row_count"), array(*summaries).alias("columns"))
        .select("row_count", inline("columns"))
        .select(
            "column_name",
            "ordinal",
            "row_count",
            (col("row_count") - col("filled")).alias("null_count"),
            coalesce("length", lit(0)).cast("bigint").alias("total_length"),
        )
    )

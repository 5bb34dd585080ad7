"""Shared helpers for corpus operators: table reading, word splitting and column passthrough.

A document is a row with a ``text`` column; most operators also use its ``doc_id``. Operators that
add columns overwrite existing columns of the same name and pass all others through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    size,
    struct,
    unhex,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def text_bytes(text: Column | str = "text") -> Column:
    """Cast text to binary, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def text_digest(text: Column | str = "text") -> Column:
    """Return the SHA-256 digest used to identify exact duplicates."""
    return unhex(sha2(text_bytes(text), 256))


def words(text: Column | str = "text") -> Column:
    """Split text into words, preserving order. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words, or 0 for null."""
    return size(words(text)).cast("long")


def deduplicate_texts(documents: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per distinct text: ``digest``, ``bytes``, ``copies`` and a short ``text_id``.

    Duplicates are combined map-side before the shuffle. The ids are nondeterministic until the
    result is materialized.
    """
    return (
        documents.groupBy(text_digest().alias("digest"))
        .agg(
            any_value(text_bytes()).alias("bytes"),
            count("*").alias("copies"),
            *aggregates,
        )
        .withColumn("text_id", monotonically_increasing_id())
    )


def wrap_in_struct(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``temp_cols``, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in temp_cols.items())
    )


def unwrap_struct(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing columns of the same name."""
    replaced = {name.lower() for name in result_cols}
    passthrough = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough), *result_cols
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, evaluating the struct only once."""
    expanded = wrap_in_struct(df, fields=struct_col).select("row", "fields.*")
    return unwrap_struct(expanded, *expanded.columns[1:])

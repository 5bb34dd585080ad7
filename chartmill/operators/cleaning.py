"""Clean column values and deduplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nullif, trim, xxhash64
from pyspark.sql.types import StringType, StructField, TimestampNTZType, TimestampType

from chartmill.functions.codegen import constraint_propagation_barrier
from chartmill.functions.logic import null_as_false
from chartmill.functions.temporal import truncate_to_seconds
from chartmill.functions.text import (
    TEXT_NULL_TOKENS,
    TYPED_NULL_TOKENS,
    named,
    strip_to_null,
    without_tokens,
)
from chartmill.operators.joins import split_by_bloom_filter

ROW_DIGEST = "row_digest"


def nullify_tokens(
    df: DataFrame, tokens: Sequence[str] = TEXT_NULL_TOKENS
) -> DataFrame:
    """Replace exact missing-value tokens with null in every string column."""
    return df.withColumns(
        {n: without_tokens(named(n), tokens) for n in _text_columns(df)}
    )


def strip_text(df: DataFrame, tokens: Sequence[str] = TYPED_NULL_TOKENS) -> DataFrame:
    """In every string column, nullify exact tokens, then trim whitespace and nullify blanks."""
    return df.withColumns(
        {name: strip_to_null(name, tokens) for name in _text_columns(df)}
    )


def _text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def deduplicate_by_digest(df: DataFrame, only: Column | None = None) -> DataFrame:
    """Deduplicate rows that came from identical source rows.

    ``df`` holds just the required columns and a digest of the full source row, so the remaining
    columns are never shuffled. With ``only``, rows that fail the condition skip the shuffle and
    are not deduplicated.
    """
    if only is None:
        return df.distinct().drop(ROW_DIGEST)
    return deduplicate_by_digest(df.where(only)).unionByName(
        df.where(~null_as_false(only)).drop(ROW_DIGEST)
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate like ``distinct``, optimized for large tables with few duplicates.

    Row hashes are counted first. Only candidate duplicates are shuffled and compared in full;
    rows known to have a unique hash skip the shuffle. The input is scanned three times, so it must
    be deterministic and cheap to compute.
    """
    if any(" collate " in dtype for _, dtype in df.dtypes):
        # Collated strings can compare equal even though their hashes differ.
        return df.distinct()
    row_hash = xxhash64(*map(named, df.columns))
    counts = (
        df.select(constraint_propagation_barrier(row_hash).alias("hash"))
        .groupBy("hash")
        .count()
    )
    unique_df, candidates = split_by_bloom_filter(
        df, row_hash, counts.where("count > 1").select("hash")
    )
    return unique_df.union(candidates.distinct())


def clean_table(df: DataFrame) -> DataFrame:
    """Clean each column according to its data type, then drop exact duplicate rows.

    Strings are trimmed and become null if empty. Timestamps are truncated to seconds, and
    timezone-aware ones are converted to session-local time. Other types need no cleaning.
    """
    return distinct_rows(
        df.select(*(_clean_column(field).alias(field.name) for field in df.schema))
    )


def _clean_column(field: StructField) -> Column:
    value = named(field.name)
    if isinstance(field.dataType, StringType):
        return nullif(trim(value), lit(""))
    if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        return truncate_to_seconds(value.cast("timestamp_ntz"))
    return value

"""Ingest downloaded CSV files with schema drift, stored one per row in ``extract_files``.

Files are validated independently, so a bad file never blocks the others. Its ``status`` is the
first that applies: missing, malformed, empty, name_collision, long_record or loadable.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    array_repeat,
    array_size,
    avg,
    col,
    concat,
    count,
    exists,
    get,
    isnull,
    lit,
    posexplode,
    substring_index,
    transform,
    when,
)

from chartmill.functions import csv_text
from chartmill.functions.codegen import codegen_barrier
from chartmill.functions.text import normalized_name, without_tokens
from chartmill.operators.inference import infer_types
from chartmill.operators.tables import (
    column_summary,
    pushdown_barrier,
    union_with_label,
    literal_table,
)
from chartmill.sources.extracts import Extracts
from chartmill.sources.scratch import spill_to_parquet
from chartmill.sources.warehouse import QUARANTINE, STAGING, Warehouse

log = logging.getLogger(__name__)

REJECTED_FILES_TABLE = QUARANTINE + "files"


def parse_files(files: DataFrame) -> DataFrame:
    """Add ``table_name``, ``header``, ``column_names``, the data ``records`` and ``status``."""
    text, lines = col("text"), col("lines")
    split_files = (
        files.withColumn("text", csv_text.strip_byte_order_mark(col("content")))
        .withColumn(
            "lines", when(csv_text.is_well_formed(text), csv_text.split_records(text))
        )
        .select(
            *files.columns,
            concat(lit(STAGING), normalized_name(col("source_name"))).alias(
                "table_name"
            ),
            csv_text.split_fields(get(lines, 0)).alias("header"),
            F.slice(lines, 2, array_size(lines)).alias("records"),
        )
    )
    column_count = array_size("header")
    status = (
        when(isnull("content"), "missing")
        .when(isnull("records"), "malformed")
        .when(array_size("records") == 0, "empty")
        .when(
            array_size(array_distinct("column_names")) < column_count, "name_collision"
        )
        .when(
            exists("records", lambda r: csv_text.count_fields(r) > column_count),
            "long_record",
        )
        .otherwise("loadable")
    )
    return (
        pushdown_barrier(split_files, ["header", "records"])
        .withColumn("column_names", transform("header", normalized_name))
        .withColumn("status", status)
    )


def is_loadable() -> Column:
    """Return whether a parsed file passed all validation checks."""
    return col("status") == "loadable"


def get_rejected_files(parsed_files: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their full content and rejection ``reason``."""
    return parsed_files.where(~is_loadable()).select(
        "file_id", "table_name", col("status").alias("reason"), "source_name", "content"
    )


def explode_records(parsed_files: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode files into one row per data record, with ``columns``, ``record_no`` and ``fields``."""
    # Project the file-level columns before exploding to avoid recomputing them for every record.
    files = parsed_files.select(*columns, "records")
    file_columns = files.columns[:-1]
    return files.select(
        *file_columns, posexplode("records").alias("place", "record")
    ).select(
        *file_columns,
        (col("place") + 1).alias("record_no"),
        csv_text.split_fields(col("record")).alias("fields"),
    )


def pad_fields(min_length: Column) -> Column:
    """Right-pad a record's ``fields`` array with nulls to at least ``min_length``."""
    padding = array_repeat(lit(None).cast("string"), min_length - array_size("fields"))
    return concat("fields", padding)


def align_records_by_name(parsed_files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project records onto the given string columns, matching each file's columns by name."""
    positions = transform(
        lit(list(columns)), lambda c: array_position("column_names", c) - 1
    )
    records = explode_records(
        parsed_files, positions.cast("array<int>").alias("places")
    )
    return records.select(
        *(
            codegen_barrier(without_tokens(get("fields", col("places")[i]))).alias(name)
            for i, name in enumerate(columns)
        )
    )


def csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each well-formed file into records and fields, flagging field count mismatches."""
    files = parse_files(Extracts(spark, data_dir).raw("extract_files"))
    column_count = col("width")
    field_count = array_size("fields")
    return explode_records(
        files, "file_id", array_size("header").alias("width")
    ).select(
        "file_id",
        "record_no",
        pad_fields(column_count).alias("fields"),
        when(field_count < column_count, "short")
        .when(field_count > column_count, "long")
        .otherwise("ok")
        .alias("shape"),
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the normalized table and column name for each header field, flagging collisions."""
    files = parse_files(Extracts(spark, data_dir).raw("extract_files"))
    header_fields = files.select(
        "file_id",
        "table_name",
        "column_names",
        posexplode("header").alias("place", "raw_name"),
    ).withColumn("column_name", get("column_names", "place"))
    other_name_count = array_size(array_remove("column_names", col("column_name")))
    return header_fields.select(
        "file_id",
        (col("place") + 1).alias("ordinal"),
        "table_name",
        "raw_name",
        "column_name",
        (array_size("column_names") - other_name_count > 1).alias("collides"),
    )


def extract_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's validation status and its counts of loadable and short records."""
    files = parse_files(Extracts(spark, data_dir).raw("extract_files"))
    short_records = F.filter(
        "records", lambda r: csv_text.count_fields(r) < array_size("header")
    )

    def count_if_loadable(records: Column) -> Column:
        return when(is_loadable(), array_size(records)).otherwise(0).cast("bigint")

    return files.select(
        "file_id",
        "table_name",
        "status",
        count_if_loadable(col("records")).alias("row_count"),
        count_if_loadable(short_records).alias("short_records"),
    )


def multi_source_ingest(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all files into one string-typed staging table per source, matching columns by name.

    Rejected files go to ``quarantine_files``. Returns a summary of every stored column.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    parsed_files = parse_files(Extracts(spark, data_dir).raw("extract_files"))
    # Parse once and write the result by source, so each table reads only its own files.
    rejected_content = when(~is_loadable(), col("content"))
    files = spill_to_parquet(
        parsed_files.withColumn("content", rejected_content), "table_name"
    )
    loadable_files = files.where(is_loadable())
    column_stats = (
        loadable_files.select(
            "table_name", posexplode("column_names").alias("place", "column_name")
        )
        .groupBy("table_name", "column_name")
        .agg(count("*").alias("files_with_column"), avg("place").alias("place"))
    )
    tables = {
        name: align_records_by_name(
            loadable_files.where(col("table_name") == name), column_order
        )
        for name, column_order in _infer_column_order(column_stats).items()
    }
    row_counts = warehouse.replace_all(
        {**tables, REJECTED_FILES_TABLE: get_rejected_files(files)}
    )
    if row_counts[REJECTED_FILES_TABLE]:
        log.warning("%d files were set aside", row_counts[REJECTED_FILES_TABLE])
    stored_columns = _read_stored_columns(warehouse, tables)
    return column_stats.join(stored_columns, ["table_name", "column_name"]).drop(
        "place", "ordinal"
    )


def _infer_column_order(column_stats: DataFrame) -> dict[str, list[str]]:
    """Return each table's column names, ordered by average position across its files."""
    columns_by_table = defaultdict(list)
    for row in sorted(
        column_stats.collect(), key=lambda row: (row.place, row.column_name)
    ):
        columns_by_table[row.table_name].append(row.column_name)
    return columns_by_table


def _read_stored_columns(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    summaries = {name: column_summary(warehouse.read(name)) for name in table_names}
    if summaries:
        return union_with_label(summaries)
    metrics_schema = "row_count bigint, null_count bigint, total_length bigint"
    return literal_table(
        warehouse.spark, [], f"table_name string, column_name string, {metrics_schema}"
    )


def extract_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file and flag type drift between files from the same source."""
    files = parse_files(Extracts(spark, data_dir).raw("extract_files")).where(
        is_loadable()
    )
    column_key = ["table_name", "column_name"]
    file_cells = (
        explode_records(files, "file_id", "table_name", "column_names")
        .select("*", posexplode("column_names").alias("place", "column_name"))
        .select("file_id", *column_key, get("fields", "place").alias("cell"))
    )
    return (
        infer_types(file_cells, ["file_id", *column_key])
        .groupBy(*column_key, substring_index("sql_type", "(", 1).alias("sql_type"))
        .agg(count("*").alias("file_count"), F.min("file_id").alias("first_file_id"))
        .withColumn("drifts", count("*").over(Window.partitionBy(*column_key)) > 1)
    )

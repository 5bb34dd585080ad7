"""Streaming jobs that ingest, clean and upsert the extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    count,
    count_if,
    map_from_arrays,
    map_values,
    transform,
    zeroifnull,
)

from chartmill.functions.text import digest, without_tokens
from chartmill.ingest import downloads
from chartmill.operators import changes
from chartmill.operators.cleaning import ROW_DIGEST, nullify_tokens, strip_text
from chartmill.operators.tables import union_all
from chartmill.sources.warehouse import QUARANTINE, TRANSFORMED, Warehouse
from chartmill.streaming.deduplication import deduplicate_stream
from chartmill.streaming.runtime import AVAILABLE_NOW, TriggerConfig, StreamJob
from chartmill.streaming.sinks import BatchTable, UpsertTable


def stream_extract_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest downloaded CSV files as they arrive, quarantining invalid ones with a rejection reason.

    To handle schema drift between files, ``streamed_records`` stores each record as a map from column
    name to value. Returns cumulative file, row and non-null cell counts for each staging table.
    """
    job = StreamJob("streamed_records", spark, data_dir, warehouse, pace)
    files_df = downloads.parse_files(job.source("extract_files"))
    records_table = BatchTable(job.warehouse, job.name, _named_records(files_df).schema)
    quarantine_table = BatchTable(
        job.warehouse,
        QUARANTINE + "streamed_files",
        downloads.get_rejected_files(files_df).schema,
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            records_table.write(_named_records(batch_df), batch_id)
            quarantine_table.write(downloads.get_rejected_files(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    job.for_each_batch(files_df, load_batch)
    non_null_count = array_size(array_compact(map_values("cells")))
    return (
        union_all([records_table.read(), quarantine_table.read()])
        .groupBy("table_name")
        .agg(
            count_if(col("record_no") == 1).alias("files_loaded"),
            count("reason").alias("files_rejected"),
            count("record_no").alias("rows_loaded"),
            zeroifnull(F.sum(non_null_count)).alias("filled_cells"),
        )
    )


def _named_records(parsed_df: DataFrame) -> DataFrame:
    loadable_df = parsed_df.where(downloads.is_loadable())
    fields = downloads.pad_fields(array_size("column_names"))
    cells = map_from_arrays(
        "column_names", transform(fields, lambda f: without_tokens(f))
    )
    return downloads.explode_records(
        loadable_df, "table_name", "file_id", "column_names"
    ).select("table_name", "file_id", "record_no", cells.alias("cells"))


def stream_clean_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Trim and deduplicate incoming observations, and append them to the transformed table."""
    job = StreamJob(TRANSFORMED + "observations", spark, data_dir, warehouse, pace)
    cleaned_df = strip_text(job.source("observations"))
    keyed_df = cleaned_df.withColumn(ROW_DIGEST, digest(cleaned_df.columns))
    return job.append(deduplicate_stream(keyed_df, ROW_DIGEST).drop(ROW_DIGEST))


def stream_encounter_upserts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest version of each encounter into ``current_encounters`` as changes arrive.

    An out-of-order change never overwrites a newer one or restores a deleted encounter. Changes
    without an id are deduplicated and written to ``quarantine_current_encounters``.
    """
    job = StreamJob("current_encounters", spark, data_dir, warehouse, pace)
    source_df = nullify_tokens(job.source("encounter_updates"))
    data_columns = source_df.drop("update_id", "changed_at", "change_type").columns
    updates_df = source_df.select(
        *data_columns,
        "update_id",
        "changed_at",
        changes.is_deletion().alias("is_deleted"),
    )
    target_table = UpsertTable(
        job.warehouse,
        job.name,
        updates_df.schema,
        key=["id"],
        version=changes.VERSION_COLUMNS,
        hidden="is_deleted",
    )
    quarantine_table = BatchTable(
        job.warehouse,
        QUARANTINE + job.name,
        changes.get_rejected_changes(updates_df).schema,
    )

    def apply_changes(batch_df: DataFrame, batch_id: int) -> None:
        target_table.upsert(changes.get_latest_changes(batch_df), batch_id)
        rejected_df = changes.get_rejected_changes(batch_df)
        quarantine_table.write(
            changes.filter_new_rejections(rejected_df, quarantine_table.read()),
            batch_id,
        )

    job.for_each_batch(updates_df, apply_changes)
    return target_table.read()

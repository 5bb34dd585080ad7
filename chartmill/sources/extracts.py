"""Readers for the source extract tables, with two modes for handling string values.

* **As delivered**: ``""``, ``NA``, ``null`` and ``NULL`` become null, values are not trimmed and
  duplicates are kept. Used by the mart and everything that must reconcile with it.
* **Cleaned**: ``NA`` and ``null`` become null, whitespace is trimmed, blanks become null and exact
  duplicate rows are counted once. Used by the four clinical tables and most reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chartmill.functions.text import digest, named, strip_to_null, without_tokens
from chartmill.models.entities import Model
from chartmill.operators.cleaning import ROW_DIGEST, deduplicate_by_digest
from chartmill.operators.tables import pushdown_barrier, literal_table
from chartmill.sources.csv_files import read_csv
from chartmill.sources.files import exists

CORE_TABLES = ("patients", "encounters", "observations")

_ENCOUNTERS_SCHEMA = (
    "id string, start string, stop string, patient string, organization string, provider string, "
    "payer string, encounterclass string, code string, description string, "
    "base_encounter_cost string, total_claim_cost string, payer_coverage string, "
    "reasoncode string, reasondescription string"
)
STREAM_SCHEMAS = {
    "encounters": _ENCOUNTERS_SCHEMA,
    "encounter_updates": (
        f"update_id bigint, changed_at timestamp_ntz, change_type string, {_ENCOUNTERS_SCHEMA}"
    ),
    "observations": (
        "date string, patient string, encounter string, category string, code string, "
        "description string, value string, units string"
    ),
    "extract_files": "file_id bigint, source_name string, content string",
}


class Extracts:
    """Reader for a folder with one ``<table>.parquet`` file or subfolder per source table.

    Batch jobs can also read patients, encounters and observations from ``<table>.csv``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._parsed: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        """Read a source table without transforming it."""
        parquet_path, csv_path = (
            f"{self.folder}/{table}.{suffix}" for suffix in ("parquet", "csv")
        )
        if (
            table in CORE_TABLES
            and not exists(self.spark, parquet_path)
            and exists(self.spark, csv_path)
        ):
            if table not in self._parsed:
                self._parsed[table] = read_csv(self.spark, csv_path)
            return self._parsed[table]
        return self.spark.read.parquet(parquet_path)

    def core_tables(self) -> dict[str, DataFrame]:
        """Return the raw patients, encounters and observations tables, keyed by name."""
        return {table: self.raw(table) for table in CORE_TABLES}

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a source table as a file stream with its declared schema."""
        reader = self.spark.readStream.schema(STREAM_SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")

    def arrived(self, table: str) -> DataFrame:
        """Batch-read the data currently available to the table's stream, which may be empty."""
        schema = STREAM_SCHEMAS[table]
        location = f"{self.folder}/{table}.parquet"
        if not exists(self.spark, location):
            return literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(location)

    def as_delivered(self, model: Model, *columns: str) -> DataFrame:
        """Read the given model columns without trimming or deduplicating."""
        return as_delivered(self.raw(model.table), model, columns)

    def cleaned(self, model: Model, *columns: str) -> DataFrame:
        """Read the given model columns from trimmed values, for jobs unaffected by duplicates."""
        return cleaned(self.raw(model.table), model, columns)

    def digested(self, model: Model, *columns: str) -> DataFrame:
        """Like ``cleaned``, plus a full-row digest. Filter and project before ``deduplicate_by_digest``."""
        raw_df = self.raw(model.table)
        raw_columns = {
            f"_raw_{i}": named(name).cast("string")
            for i, name in enumerate(raw_df.columns)
        }
        # Add the digest last so it is computed only for rows that pass the job's filters.
        return (
            cleaned(
                raw_df.withColumns(raw_columns), model, columns, keep=list(raw_columns)
            )
            .withColumns({name: strip_to_null(name) for name in raw_columns})
            .select(*columns, digest(raw_columns).alias(ROW_DIGEST))
        )

    def distinct(self, model: Model, *columns: str) -> DataFrame:
        """Read the given model columns from trimmed values, deduplicating on the full source row."""
        return deduplicate_by_digest(self.digested(model, *columns))


def as_delivered(
    raw_df: DataFrame, model: Model, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select model columns from a raw table or stream in as-delivered mode, plus the ``keep`` columns."""
    nullified_df = raw_df.withColumns(
        {name: without_tokens(named(name)) for name in model.sources(columns)}
    )
    return pushdown_barrier(
        model.select(nullified_df, columns, keep=keep), model.parsed(columns)
    )


def cleaned(
    raw_df: DataFrame, model: Model, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select model columns from a raw table's trimmed values, plus the ``keep`` columns."""
    source_columns = model.sources(columns)
    trimmed_df = pushdown_barrier(
        raw_df.select(
            *(strip_to_null(name).alias(name) for name in source_columns), *keep
        ),
        source_columns,
    )
    return pushdown_barrier(
        model.select(trimmed_df, columns, keep=keep), model.parsed(columns)
    )

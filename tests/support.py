"""Helpers shared by the tests."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import Any
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from chartmill.definitions import SqlDefinitions
from chartmill.operators import joins
from chartmill.sources.warehouse import Warehouse

DEFINITIONS = SqlDefinitions()


def _string_fields(names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names.split()]


_CHANGE_FIELDS = [("update_id", pa.int64()), ("changed_at", pa.timestamp("us"))]
_ENCOUNTER_FIELDS = _string_fields(
    "id start stop patient organization provider payer encounterclass code description "
    "base_encounter_cost total_claim_cost payer_coverage reasoncode reasondescription"
)
SCHEMAS = {
    "patients": _string_fields(
        "id birthdate deathdate ssn drivers passport prefix first middle last marital race "
        "ethnicity gender birthplace address city state zip healthcare_expenses "
        "healthcare_coverage suffix mrn household income consent registered"
    ),
    "encounters": _ENCOUNTER_FIELDS,
    "observations": _string_fields(
        "date patient encounter category code description value units"
    ),
    "encounter_updates": _CHANGE_FIELDS
    + _string_fields("change_type")
    + _ENCOUNTER_FIELDS,
    "patient_updates": _CHANGE_FIELDS
    + _string_fields(
        "id birthdate deathdate first last marital race gender address city state zip"
    )
    + _string_fields("contact_channel"),
    "extract_files": [("file_id", pa.int64()), *_string_fields("source_name content")],
    "concept_rules": _string_fields("concept applies_to match_kind term")
    + [("weight", pa.int32()), ("lookback_years", pa.int32())],
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table. Columns missing from a row are null."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))
        # Write, then rename atomically, so a streaming reader never sees a partial file.
        pq.write_table(table, table_dir / "_arriving")
        (table_dir / "_arriving").rename(table_dir / f"{uuid4().hex}.parquet")
    return str(folder)


@contextmanager
def changed_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs: disable partition coalescing and broadcasts, and salt hot keys."""
    with (
        patch.multiple(joins, BROADCAST_LIMIT_BYTES=-1, HOT_KEY_MIN_ROWS=3),
        changed_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        changed_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        yield


def run_duckdb_query(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named SQL definition against the tables in `data_dir`."""
    return run_duckdb_query(DEFINITIONS.statement(name), data_dir)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match within floating-point tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort row tuples in ascending order, nulls first."""
    return sorted(rows, key=_sort_key)


def index_rows_by_key(df: DataFrame, *key: str) -> Mapping[Any, Any]:
    """Collect the rows into a mapping from key to row. Composite keys are tuples."""
    return {
        row[key[0]] if len(key) == 1 else tuple(row[name] for name in key): row
        for row in df.collect()
    }


def count_stored_rows(warehouse: Warehouse) -> int:
    """Count the rows in all Parquet files of a local warehouse, including non-current versions."""
    files = Path(warehouse.location.removeprefix("file:")).rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run the query and count the records written by shuffles whose schema includes `column`."""

    def sum_shuffle_records(node: Any) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(value: Any) -> tuple:
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, float(f"{value:.9g}")
    return (0,) if value is None else (1, value)


def _values_equal(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

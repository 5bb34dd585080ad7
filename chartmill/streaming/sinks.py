"""Table sinks with idempotent micro-batch writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import LongType, StructField, StructType

from chartmill.errors import ConfigurationError
from chartmill.functions.text import quoted, sql_literal
from chartmill.sources.files import Journal, unique_name
from chartmill.sources.warehouse import Warehouse

BATCH_ID_COLUMN = "batch_id"
COMPACT_EVERY_BATCHES = 32


class BatchTable:
    """A table partitioned by batch id. A batch is committed once it is recorded in the journal."""

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType) -> None:
        self.name = name
        self._warehouse = warehouse
        table_exists = warehouse.exists(name)
        table_schema = StructType([*schema, StructField(BATCH_ID_COLUMN, LongType())])
        self._folder = warehouse.growing_table(
            name, table_schema, partition=BATCH_ID_COLUMN
        )
        self._batches = Journal(warehouse.spark, f"{self._folder}/_batches")
        # If the table is already in the catalog, only the last batch's partition can be missing.
        batches_to_register = (
            [self._batches.last()] if table_exists else self._batches.entries()
        )
        for batch in filter(None, batches_to_register):
            self._show(**batch)

    def next_id(self) -> int:
        """Return the id following the last committed batch, or 0 if there is none."""
        return self._batches.last().get("batch_id", -1) + 1

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping the write if it was already committed before a restart."""
        batch = self._batches.last()
        last_id = batch.get("batch_id", -1)
        if batch_id < last_id:
            raise ConfigurationError(
                f"{self.name} is ahead of its stream. Is its checkpoint lost?"
            )
        if batch_id == last_id:
            # A replayed batch must still be evaluated so that Spark updates the state store.
            df.write.format("noop").mode("append").save()
        else:
            batch = {
                "batch_id": batch_id,
                "folder": f"{self._folder}/{unique_name('batch')}",
            }
            df.write.parquet(batch["folder"])
            self._batches.append(batch)
        self._show(**batch)

    def _show(self, batch_id: int, folder: str) -> None:
        table = self._warehouse.qualified(self.name)
        spark = self._warehouse.spark
        spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({BATCH_ID_COLUMN} = {batch_id}) "
            f"LOCATION {sql_literal(folder)}"
        )
        spark.catalog.refreshTable(table)

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self._warehouse.read(self.name)


class UpsertTable:
    """A merge-on-read table with one row per ``key``. Upsert cost scales with the changed rows.

    Parquet cannot be updated in place, and rewriting the table for every batch would be too slow.
    Instead, batches are appended to ``<name>_changes`` and periodically compacted into
    ``<name>_base``. The view ``<name>`` returns the row with the highest ``version`` for each key.

    Rows where the boolean column ``hidden`` is true, such as deletions, act as tombstones: they are
    excluded from the view but retained so that an older version cannot reappear.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        key: Sequence[str],
        *,
        version: Sequence[str] = (BATCH_ID_COLUMN,),
        hidden: str | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._name = name
        self._columns = schema.names
        self._key = key
        self._version = version
        self._hidden = hidden
        self._base = f"{name}_base"
        self._changes = BatchTable(warehouse, f"{name}_changes", schema)
        self._define_view()

    def is_new(self) -> bool:
        """Return True if no batch has been committed yet."""
        return self._changes.next_id() == 0

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch with at most one row per key. ``batch_id`` defaults to the next id."""
        batch_id = self._changes.next_id() if batch_id is None else batch_id
        self._changes.write(df, batch_id)
        if (batch_id + 1) % COMPACT_EVERY_BATCHES == 0:
            self.rebase(self.stored())

    def read(self) -> DataFrame:
        """Return the latest row per key, excluding tombstones."""
        return self._warehouse.read(self._name)

    def stored(self) -> DataFrame:
        """Return the latest row per key, including tombstones, with its source ``batch_id``."""
        return self._warehouse.spark.sql(self._newest_rows())

    def rebase(self, df: DataFrame) -> None:
        """Replace the base table with a snapshot of all batches, in the ``stored()`` schema."""
        self._warehouse.replace(self._base, df)
        self._define_view()

    def _define_view(self) -> None:
        columns = _quoted_column_list(
            [name for name in self._columns if name != self._hidden]
        )
        where_clause = f"WHERE NOT {quoted(self._hidden)}" if self._hidden else ""
        query = f"SELECT {columns} FROM ({self._newest_rows()}) {where_clause}"
        self._warehouse.define_view(self._name, query)

    def _newest_rows(self) -> str:
        warehouse = self._warehouse
        columns = _quoted_column_list([*self._columns, BATCH_ID_COLUMN])
        versions_sql = (
            f"SELECT {columns} FROM {warehouse.qualified(self._changes.name)}"
        )
        if warehouse.exists(self._base):
            last_compacted_id = (
                warehouse.read(self._base)
                .agg(coalesce(F.max(BATCH_ID_COLUMN), lit(-1)))
                .first()[0]
            )
            versions_sql += f" WHERE {BATCH_ID_COLUMN} > {last_compacted_id}"
            versions_sql += (
                f" UNION ALL SELECT {columns} FROM {warehouse.qualified(self._base)}"
            )
        order_by = ", ".join(f"{quoted(name)} DESC" for name in self._version)
        row_number = f"row_number() OVER (PARTITION BY {_quoted_column_list(self._key)} ORDER BY {order_by})"
        ranked_sql = f"SELECT *, {row_number} AS _place FROM ({versions_sql})"
        return f"SELECT {columns} FROM ({ranked_sql}) WHERE _place = 1"


def _quoted_column_list(columns: Sequence[str]) -> str:
    return ", ".join(map(quoted, columns))

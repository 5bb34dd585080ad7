"""A catalog database of Parquet tables that are replaced in two steps: write, then release.

Each write is staged in a new folder. A release then commits the location of every table in a single
journal entry and updates the catalog. As a result, a failed write leaves the existing table intact,
multi-table commits are atomic, and a table can be overwritten by a query that reads from it.

Superseded folders are retained for in-flight readers; ``plans.cleanup`` handles their cleanup.
Each database supports a single writer job at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartmill.errors import SchemaError
from chartmill.functions.text import quoted, sql_literal
from chartmill.session import map_concurrently, table_codec
from chartmill.sources.files import (
    Journal,
    hadoop_path,
    list_names,
    make_folder,
    unique_name,
)
from chartmill.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

# Table-name prefixes of the layers that an extract passes through.
STAGING = "staging_"
TRANSFORMED = "transformed_"
STRUCTURED = "structured_"
QUARANTINE = "quarantine_"

# The table property that marks this package's tables, and its two values.
_KIND_PROPERTY = "chartmill.kind"
_RELEASED, _GROWING = "released", "growing"

# Table version states: live, replaced by a later release, or never released.
CURRENT = "current"
SUPERSEDED = "superseded"
ABANDONED = "abandoned"
_DRAFT_NAME_PATTERN = re.compile("(?P<table>.+)-[0-9a-f]{16}")


class TableVersion(NamedTuple):
    """One stored version of a table's data."""

    table_name: str
    state: str
    folder: str


@dataclass(frozen=True)
class TableDraft:
    """A staged table version that is not visible to readers until it is released."""

    name: str
    folder: str
    columns: str
    row_count: int


class Warehouse:
    """The database that jobs write to. It is created at ``location`` if it does not exist.

    Initialisation syncs the catalog with the latest release. This completes an interrupted release
    and re-registers the tables in sessions without a persistent metastore.
    """

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.database = database
        location_clause = f" LOCATION {sql_literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}{location_clause}")
        self.location = unquote(
            spark.catalog.getDatabase(quoted(database)).locationUri
        ).rstrip("/")
        self._releases = Journal(spark, f"{self.location}/_releases")
        self._written: set[str] = set()
        for entry in self._releases.last().values():
            self._point_at(TableDraft(**entry))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty database on shared storage whose files are deleted on application exit."""
        return cls(
            spark, f"scratch_{uuid4().hex}", create_scratch_folder(spark, "warehouse")
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of catalog tables that start with the literal ``prefix``."""
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.database)}").collect()
        names = (table.tableName for table in tables if not table.isTemporary)
        return sorted(name for name in names if name.startswith(prefix))

    def exists(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later releases do not affect the returned DataFrame."""
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def layer(self, prefix: str) -> dict[str, DataFrame]:
        """Return a layer's tables keyed by source name, patients first since the others reference it."""
        sources = [name.removeprefix(prefix) for name in self.names(prefix)]
        if not sources:
            raise SchemaError(f"Database {self.database} has no {prefix}* tables.")
        sources.sort(key=lambda source: source != "patients")
        return {source: self.read(prefix + source) for source in sources}

    def write(self, name: str, df: DataFrame) -> TableDraft:
        """Stage a new version of a table without releasing it."""
        folder = f"{self.location}/{unique_name(name)}"
        self._written.add(folder)
        df.write.parquet(folder, compression=table_codec(self.spark))
        staged_df = self.spark.read.schema(df.schema).parquet(folder)
        return TableDraft(name, folder, _schema_ddl(df.schema), staged_df.count())

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[TableDraft]:
        """Stage new versions of several tables concurrently."""
        return map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def release(self, *drafts: TableDraft) -> None:
        """Commit the drafts atomically, then update the catalog in the given order."""
        self._releases.advance(
            lambda manifest: manifest | {draft.name: asdict(draft) for draft in drafts}
        )
        for draft in drafts:
            self._point_at(draft)
            log.info(
                "%s.%s now holds %d rows", self.database, draft.name, draft.row_count
            )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table's schema and data, and read it back."""
        self.release(self.write(name, df))
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Replace all the tables and return their row counts. If any write fails, none is replaced."""
        drafts = self.write_all(tables)
        self.release(*drafts)
        return {draft.name: draft.row_count for draft in drafts}

    def growing_table(
        self, name: str, schema: StructType, partition: str | None = None
    ) -> str:
        """Create a streaming sink table if it does not exist, and return its output folder."""
        folder = f"{self.location}/{name}"
        if not self.exists(name):
            make_folder(self.spark, folder)
            partition_clause = (
                f"PARTITIONED BY ({quoted(partition)})" if partition else ""
            )
            self._declare(name, _schema_ddl(schema), folder, _GROWING, partition_clause)
        elif self._kind_of(name) != _GROWING:
            raise SchemaError(
                f"{self.database}.{name} exists and was not made by a stream."
            )
        return folder

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def released_folders(self) -> dict[str, str]:
        """Return the current data folder of each released table."""
        return {name: table["folder"] for name, table in self._releases.last().items()}

    def copies(self) -> list[TableVersion]:
        """List every table version that is still in storage, with its state."""
        released = (
            table["folder"]
            for manifest in self._releases.entries()
            for table in manifest.values()
        )
        state_by_folder = dict.fromkeys(released, SUPERSEDED)
        state_by_folder |= dict.fromkeys(self.released_folders().values(), CURRENT)
        versions = []
        for match in filter(
            None,
            map(_DRAFT_NAME_PATTERN.fullmatch, list_names(self.spark, self.location)),
        ):
            folder = f"{self.location}/{match[0]}"
            versions.append(
                TableVersion(
                    match["table"], state_by_folder.get(folder, ABANDONED), folder
                )
            )
        return versions

    def free_own_leftovers(self) -> None:
        """Delete the folders written by this instance that no table currently references.

        Only call this when no draft is awaiting release and no reader is using a superseded version.
        """
        for folder in self._written - set(self.released_folders().values()):
            fs, path = hadoop_path(self.spark, folder)
            fs.delete(path, True)
            self._written.remove(folder)

    def _point_at(self, draft: TableDraft) -> None:
        name = draft.name
        qualified_name = self.qualified(draft.name)
        if self.exists(name):
            if self._kind_of(name) != _RELEASED:
                # Rename the table: dropping one that was created elsewhere could delete its files.
                backup_name = self.qualified(f"superseded_{name}_{uuid4().hex[:8]}")
                self.spark.sql(f"ALTER TABLE {qualified_name} RENAME TO {backup_name}")
            elif _schema_ddl(self.read(name).schema) == draft.columns:
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} SET LOCATION {sql_literal(draft.folder)}"
                )
                return
            else:
                self.spark.sql(f"DROP TABLE {qualified_name}")
        self._declare(name, draft.columns, draft.folder, _RELEASED)

    def _declare(
        self,
        name: str,
        columns_ddl: str,
        folder: str,
        kind: str,
        partition_clause: str = "",
    ) -> None:
        """Create an external table, so that dropping it does not delete its files."""
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({columns_ddl}) USING parquet {partition_clause} "
            f"LOCATION {sql_literal(folder)} TBLPROPERTIES ('{_KIND_PROPERTY}' = '{kind}')"
        )

    def _kind_of(self, name: str) -> str | None:
        properties = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.qualified(name)}"
        ).collect()
        return dict(properties).get(_KIND_PROPERTY)


def _schema_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()


def store(df: DataFrame, name: str, warehouse: Warehouse | None) -> DataFrame:
    """Replace a table in the warehouse, or in a scratch one if none is given, and read it back."""
    return (warehouse or Warehouse.scratch(df.sparkSession)).replace(name, df)

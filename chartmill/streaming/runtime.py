"""Run streaming queries against a warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from chartmill.session import default_settings, is_local
from chartmill.sources.extracts import Extracts
from chartmill.sources.warehouse import Warehouse

# Without a watermark, state is unbounded and outgrows the heap, so RocksDB keeps it on disk.
# Changelog checkpointing uploads only each batch's changes, and disabling row count tracking saves
# a read per write. Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming query.

    With an ``interval``, such as ``"5 minutes"``, the query runs until it is stopped. Without one,
    it processes the available files and then terminates.
    """

    files_per_batch: int | None = 1_000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


class StreamJob:
    """A named streaming query with its source folder and target warehouse."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        warehouse: Warehouse | None,
        pace: TriggerConfig,
    ) -> None:
        self.name = name
        self.extracts = Extracts(spark, data_dir)
        self.warehouse = warehouse or Warehouse.scratch(spark)
        self._pace = pace

    def source(self, table: str) -> DataFrame:
        """Read a source table as a stream."""
        return self.extracts.stream(table, self._pace.files_per_batch)

    def append(self, stream_df: DataFrame) -> DataFrame:
        """Append the stream exactly once to the table named after the job, and read the table back."""
        folder = self.warehouse.growing_table(self.name, stream_df.schema)
        self._run(stream_df.writeStream.format("parquet").option("path", folder))
        return self.warehouse.read(self.name)

    def for_each_batch(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each micro-batch's new or updated rows to ``write_batch``, which must be idempotent."""
        self._run(stream_df.writeStream.outputMode("update").foreachBatch(write_batch))

    def _run(self, writer: DataStreamWriter) -> None:
        interval = self._pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        spark = self.warehouse.spark
        settings = dict(STATE_SETTINGS)
        if is_local(spark):
            # Each shuffle partition opens a state store, and the default of 200 overloads one machine.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with default_settings(spark, settings):
            query = (
                writer.queryName(f"{self.warehouse.database}.{self.name}")
                .option(
                    "checkpointLocation",
                    f"{self.warehouse.location}/_streams/{self.name}",
                )
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

"""Materialise intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession

from chartmill.errors import ConfigurationError
from chartmill.session import is_local
from chartmill.sources.files import hadoop_path, unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ConfigurationError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="chartmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named folder on shared storage that is deleted when the application exits."""
    folder = f"{shared_folder(spark)}/{unique_name(prefix)}"
    fs, path = hadoop_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return fs.makeQualified(path).toString()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_measure(
    df: DataFrame, agg_expr: Column
) -> tuple[DataFrame, int | float]:
    """Checkpoint ``df`` and return it with the numeric result of ``agg_expr`` (0 if null)."""
    checkpointed_df = checkpoint(df)
    return checkpointed_df, checkpointed_df.agg(agg_expr).first()[0] or 0


def spill_to_parquet(
    df: DataFrame, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Like ``checkpoint``, but as Parquet, which allows pruning and gives the planner size statistics."""
    spark = df.sparkSession
    folder = f"{create_scratch_folder(spark, 'spill')}/rows"
    df.write.partitionBy(*partition_by).parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)

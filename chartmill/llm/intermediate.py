"""Materialise large intermediate DataFrames and free their storage once no longer needed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartmill.session import default_settings
from chartmill.sources.files import hadoop_path
from chartmill.sources.scratch import create_scratch_folder

# Without this, Spark keeps shuffle files until the plan that produced them is garbage collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A single value can be megabytes, so have the Parquet writer check its buffer size after every row.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1 << 24,
    "parquet.page.size.row.check.min": 1,
}


class Intermediate:
    """A DataFrame materialised on shared storage, so it is computed once and survives executor loss.

    The files are deleted on ``discard``, on exiting a ``with`` block, or when the application ends.
    """

    def __init__(self, df: DataFrame, compression: str = "snappy") -> None:
        spark = df.sparkSession
        self._folder = f"{create_scratch_folder(spark, 'intermediate')}/rows"
        with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
                self._folder, compression=compression
            )
        self.rows = spark.read.schema(df.schema).parquet(self._folder)

    def discard(self) -> None:
        """Delete the files that this object wrote."""
        fs, path = hadoop_path(self.rows.sparkSession, self._folder)
        fs.delete(path, True)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_: object) -> None:
        self.discard()

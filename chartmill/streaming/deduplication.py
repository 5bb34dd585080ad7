"""Deduplicate a stream, regardless of how late the duplicates arrive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, key_column: str) -> DataFrame:
    """Keep the first row for each value of the non-null ``key_column``. Only keys are kept in state.

    Unlike batch ``distinct``, streaming deduplication has no partial aggregation before the shuffle,
    so a hot key with millions of duplicates would overload one task. To limit this skew, each task
    first deduplicates within every Arrow batch that it reads.
    """

    def deduplicate_within_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key_column)
            yield batch.take(pc.index_in(pc.unique(keys), value_set=keys))

    return stream_df.mapInArrow(
        deduplicate_within_batches, stream_df.schema
    ).dropDuplicates([key_column])

"""Split multiline CSV files into records in parallel.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot know
whether it is inside a quoted field. An initial scan resolves this by counting the quotes in each
block. Each task then assembles its own lines into records, and only records that span a block
boundary are left as fragments.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, when

from chartmill.errors import EmptySourceError, MalformedSourceError
from chartmill.session import default_settings

MALFORMED_QUOTE_REASON = "a stray or unclosed quote, or a stray carriage return"

_PIECE_SCHEMA = (
    "text binary, block long, first_block long, starts_inside boolean, ends_inside boolean, "
    "is_header boolean"
)

# The block's id, the id of the block where its first line's record starts, and whether the
# file's header starts in this block.
_BlockStart = tuple[int, int, bool]


def fixed_file_splits(spark: SparkSession) -> AbstractContextManager:
    """Keep file split boundaries stable across scans, even if executors are added or removed."""
    min_partitions = str(spark.sparkContext.defaultParallelism)
    return default_settings(spark, {"spark.sql.files.minPartitionNum": min_partitions})


class CsvScan(NamedTuple):
    """The header ``labels`` of one file, plus the records and record fragments of all files.

    Each row of ``pieces`` holds its ``text`` without the line terminator. A fragment
    ``starts_inside`` or ``ends_inside`` quotes, and all fragments of a record share a
    ``first_block``. ``fragments`` contains only the fragments, read from the blocks that have any,
    or is None if there are none.
    """

    labels: list[str]
    pieces: DataFrame
    fragments: DataFrame | None


def scan_files(spark: SparkSession, location: str) -> CsvScan:
    """Find records by counting quotes. Build and use the result within ``fixed_file_splits``."""
    lines = spark.read.text(location, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS start",
        "binary(value) AS text",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd""",
        r"value NOT IN ('', '\r') AS filled",
    )
    block_starts = _block_starts(lines, location)
    files_with_header = [
        file for (file, _), (_, _, has_header) in block_starts.items() if has_header
    ]
    if not files_with_header:
        raise EmptySourceError(f"{location} has no header.")
    labels = _read_header_labels(lines.where(col("file") == files_with_header[0]))
    return CsvScan(
        labels, _read_pieces(lines, block_starts), _read_fragments(lines, block_starts)
    )


def _read_pieces(
    lines: DataFrame, block_starts: dict[tuple[int, int], _BlockStart]
) -> DataFrame:
    text = col("text").cast("string")
    has_trailing_cr = text.endswith("\r") & ~col("ends_inside")
    trimmed = when(has_trailing_cr, expr("left(text, length(text) - 1)")).otherwise(
        col("text")
    )
    return _assemble_records(lines, block_starts).withColumn(
        "text", trimmed.cast("string")
    )


def _read_fragments(
    lines: DataFrame, block_starts: dict[tuple[int, int], _BlockStart]
) -> DataFrame | None:
    continuation_ids = {
        block_id
        for block_id, first_block, _ in block_starts.values()
        if block_id != first_block
    }
    if not continuation_ids:
        return None
    fragment_blocks = (
        block
        for block, (block_id, _, _) in block_starts.items()
        if continuation_ids & {block_id, block_id + 1}
    )
    # Filtering on the file alone would trigger file pruning and shift the remaining files' splits.
    in_fragment_block = f"(file ^ start) IN ({', '.join(f'{file ^ offset}L' for file, offset in fragment_blocks)})"
    return _read_pieces(lines.where(in_fragment_block), block_starts).where(
        "starts_inside OR ends_inside"
    )


def _read_header_labels(lines: DataFrame) -> list[str]:
    """Return a file's header fields, replacing quotes and quoted separators with spaces."""
    line_limit = 1
    while True:
        text = b"".join(line.text + b"\n" for line in lines.take(line_limit)).lstrip(
            b"\r\n"
        )
        parts = text.decode(errors="replace").split('"')
        parts[1::2] = [re.sub("[,\n]", " ", quoted) for quoted in parts[1::2]]
        record, is_complete, _ = " ".join(parts).partition("\n")
        if is_complete:
            return [label.strip() for label in record.split(",")]
        line_limit *= 8


def _block_starts(
    lines: DataFrame, location: str
) -> dict[tuple[int, int], _BlockStart]:
    """Compute the parser state at the start of each block.

    Collects one small row per block to the driver, comparable in size to Spark's own task list.
    """
    block_stats = (
        lines.groupBy("file", "start").agg(F.sum("odd"), bool_or("filled")).collect()
    )
    block_starts: dict[tuple[int, int], _BlockStart] = {}
    for _, blocks in groupby(sorted(block_stats), key=lambda block: block.file):
        in_quotes = False
        header_seen = False
        first_block = 0
        for file, offset, odd_quote_lines, has_content in blocks:
            block_id = len(block_starts)
            block_starts[file, offset] = (
                block_id,
                first_block if in_quotes else block_id,
                has_content and not header_seen,
            )
            first_block = first_block if in_quotes and not odd_quote_lines else block_id
            in_quotes = in_quotes != odd_quote_lines % 2
            header_seen = header_seen or has_content
        if in_quotes:
            raise MalformedSourceError(f"{location} has {MALFORMED_QUOTE_REASON}.")
    return block_starts


def _assemble_records(
    lines: DataFrame, block_starts: dict[tuple[int, int], _BlockStart]
) -> DataFrame:
    """Assemble each block's lines into records by tracking quote parity.

    The helper functions are nested so that they are pickled by value and shipped to the executors.
    """

    def split_by_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            files = batch["file"].to_numpy()
            offsets = batch["start"].to_numpy()
            boundaries = (
                np.flatnonzero(
                    (files[1:] != files[:-1]) | (offsets[1:] != offsets[:-1])
                )
                + 1
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield (files[start], offsets[start]), batch[start:end]

    def build_batch(
        line_texts: pa.Array,
        record_ends: np.ndarray,
        block_start: _BlockStart,
        ends_in_quotes: bool,
    ) -> pa.RecordBatch:
        block_id, first_block, has_header = block_start
        records = pa.ListArray.from_arrays(
            pa.array(np.append(0, record_ends), pa.int32()), line_texts
        )
        is_first = np.arange(len(record_ends)) == 0
        return pa.record_batch(
            {
                "text": pc.binary_join(records, b"\n"),
                "block": np.full(len(record_ends), block_id),
                "first_block": np.where(is_first, first_block, block_id),
                "starts_inside": is_first & (first_block != block_id),
                "ends_inside": np.full(len(record_ends), ends_in_quotes),
                "is_header": is_first & has_header,
            }
        )

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, block_batches in groupby(
            split_by_block(batches), key=lambda pair: pair[0]
        ):
            block_id, first_block, _ = block_start = block_starts[block]
            in_quotes = first_block != block_id
            buffer = pa.array([], pa.binary())
            for _, batch in block_batches:
                quote_parity = batch["odd"].to_numpy()
                ends_in_quotes = (np.cumsum(quote_parity) + in_quotes) % 2 == 1
                keep_mask = ends_in_quotes | batch["filled"].to_numpy(
                    zero_copy_only=False
                )
                record_ends = (
                    np.flatnonzero(~ends_in_quotes[keep_mask]) + 1 + len(buffer)
                )
                buffer = pa.concat_arrays(
                    [buffer, batch["text"].filter(keep_mask).cast(pa.binary())]
                )
                in_quotes = ends_in_quotes[-1]
                if len(record_ends):
                    yield build_batch(buffer, record_ends, block_start, False)
                    buffer = buffer[record_ends[-1] :]
                    block_start = (block_id, block_id, False)
            if in_quotes:
                yield build_batch(buffer, np.array([len(buffer)]), block_start, True)

    return lines.mapInArrow(assemble_partition, _PIECE_SCHEMA)

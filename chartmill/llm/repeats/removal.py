"""Exact substring deduplication: remove every occurrence of a repeated passage from all documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from chartmill.errors import ConfigurationError
from chartmill.llm.batches import python_values, sliced_udf
from chartmill.llm.corpus import (
    wrap_in_struct,
    deduplicate_texts,
    read_table,
    text_bytes,
    text_digest,
    unwrap_struct,
)
from chartmill.llm.intermediate import Intermediate
from chartmill.llm.repeats.difference_cover import (
    sampling_period,
    sort_suffixes,
    stored_text,
)
from chartmill.llm.repeats.excerpts import find_candidate_excerpts
from chartmill.llm.repeats.parcels import (
    PARCEL_SCHEMA,
    Parcel,
    from_record_batch,
    to_record_batch,
)
from chartmill.llm.repeats.ranking import Arrays, Blocks
from chartmill.operators.joins import salted_lookup
from chartmill.operators.ordered import OrderedGroups, WindowFrame, running_sum

MIN_BYTES = 200
BLOCK_BYTES = 1 << 20


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``spans`` (``start`` and ``end`` of each repeat) and ``kept`` (the remaining bytes).

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs
    elsewhere, in another row or in the same one (overlaps included). All occurrences are removed,
    so duplicate rows become empty unless they are shorter than ``min_bytes``. Matches never cross
    document boundaries, regardless of length. Null is treated as empty text. A span may split a
    multibyte character, so decode ``kept`` with ``make_valid_utf8``.
    """
    if min_bytes < 16:
        raise ConfigurationError("Repeats must be at least 16 bytes long.")
    with Intermediate(
        deduplicate_texts(documents.where(octet_length("text") >= min_bytes))
    ) as long_texts:
        excerpts = find_candidate_excerpts(long_texts, min_bytes)
        metadata_df = Intermediate(
            long_texts.withColumn("length", length("bytes")).drop("bytes")
        ).rows
    with excerpts:
        blocks = _build_blocks(excerpts.rows, min_bytes, block_bytes)
    with blocks.saved:
        encoded_runs_df = sort_suffixes(
            blocks, stored_text, min_bytes, _find_repeated_runs
        ).saved.rows

    runs_df = encoded_runs_df.mapInArrow(
        _decode_run_batches, "text_id long, start long, last long"
    )
    run_span = struct("start", (col("last") + min_bytes).alias("end"))
    runs_by_text = runs_df.groupBy("text_id").agg(
        sort_array(collect_list(run_span)).alias("runs")
    )
    full_span = array(expr("named_struct('start', 0L, 'end', bigint(length))"))
    spans = (
        when(col("copies") > 1, full_span)
        .otherwise(_merge_spans(col("runs")))
        .alias("spans")
    )
    spans_df = (
        metadata_df.join(runs_by_text, "text_id", "left")
        .select("digest", spans)
        .dropna()
    )

    joined_df = salted_lookup(
        wrap_in_struct(documents, digest=text_digest()), spans_df, ["digest"]
    )
    text = text_bytes("row.text")
    has_no_repeats = col("spans").isNull()
    cleaned_text = sliced_udf(_remove_spans, pa.binary())(
        struct(when(~has_no_repeats, text), "spans")
    )
    output_cols = {
        "kept": coalesce(cleaned_text, text),
        "spans": coalesce("spans", array()),
    }
    return unwrap_struct(joined_df.withColumns(output_cols), "spans", "kept")


def _build_blocks(excerpts: DataFrame, window_size: int, block_bytes: int) -> Blocks:
    """Concatenate excerpts into blocks, each with a table of source text IDs and offsets.

    Similar excerpts are colocated and aligned to the sampling period, so most of their keys are
    identical and are shuffled only once.
    """
    period = sampling_period(window_size)

    def build_block(group: pa.Table) -> pa.Table:
        group = group.sort_by("before")
        columns = (
            group[name] for name in ("text_id", "offset", "landmark_at", "bytes")
        )
        symbols = bytearray()
        mask = bytearray()
        origins = []
        for text_id, offset, landmark_at, excerpt in zip(*map(python_values, columns)):
            padding = bytes(-(len(symbols) + landmark_at) % period)
            origins.append((len(symbols) + len(padding), text_id, offset))
            symbols += padding + excerpt
            mask += (
                padding
                + b"\1" * (len(excerpt) - window_size + 1)
                + bytes(window_size - 1)
            )
        arrays = [np.array(symbols), np.array(mask), np.array(origins).T]
        return pa.table(to_record_batch([Parcel(group["block"][0].as_py(), arrays)]))

    padded_size = length("bytes") + period
    total_size, max_size = (
        excerpts.agg(F.sum(padded_size), F.max(padded_size)).fillna(0).first()
    )
    ordered = OrderedGroups.of(excerpts, [], ["landmark", "text_id", "offset"])
    with_offsets = ordered.scan(
        before=running_sum(padded_size, WindowFrame.BEFORE)
    ).rows
    with_block_ids = with_offsets.withColumn("block", expr(f"before div {block_bytes}"))
    saved = Intermediate(
        with_block_ids.groupBy("block").applyInArrow(build_block, PARCEL_SCHEMA),
        compression="none",
    )
    return Blocks(
        saved, count=total_size // block_bytes + 1, capacity=block_bytes + max_size
    )


def _find_repeated_runs(arrays: Arrays, standings: np.ndarray) -> Arrays:
    """Return the text ID and the first and last start offsets of each run of repeated windows."""
    starts = np.flatnonzero(arrays[1])[standings & 1 == 1]
    first_starts = starts[np.diff(starts, prepend=-2) != 1]
    last_starts = starts[np.diff(starts, append=-2) != 1]
    block_offsets, text_ids, text_offsets = arrays[2].view(np.int64)
    excerpt_indices = np.searchsorted(block_offsets, first_starts, side="right") - 1
    shift = text_offsets[excerpt_indices] - block_offsets[excerpt_indices]
    return [
        np.stack([text_ids[excerpt_indices], first_starts + shift, last_starts + shift])
    ]


def _decode_run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, (runs,), _ in from_record_batch(batch):
            yield pa.record_batch(
                list(runs.astype(np.int64)), ["text_id", "start", "last"]
            )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted and have no nested spans."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > get(spans, i - 1).end)
    )
    last_spans = F.filter(
        spans, lambda span, i: ~(span.end >= get(spans, i + 1).start).eqNullSafe(True)
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )


def _remove_spans(rows: pa.Array) -> pa.Array:
    texts = python_values(rows.field(0))
    for i, text in enumerate(texts):
        if text is not None:
            spans = rows.field(1)[i].as_py()
            bounds = [
                0,
                *(bound for span in spans for bound in span.values()),
                len(text),
            ]
            texts[i] = b"".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
    return pa.array(texts, pa.binary())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplication statistics and the SHA-256 of its remaining bytes."""
    cleaned_df = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = length(text_bytes()).cast("long")
    return cleaned_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )

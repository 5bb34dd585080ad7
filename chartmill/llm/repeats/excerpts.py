"""Prefilter texts to the excerpts that may contain a duplicate byte window.

A window's anchor is its half-length substring with the minimum hash, as in Schleimer et al.,
"Winnowing" (2003). Equal windows have equal anchors, so a window with a unique anchor can be left
out of the suffix array. The suffix array then determines which candidates are true duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array

from chartmill.llm.batches import python_values, slice_batches
from chartmill.llm.intermediate import Intermediate
from chartmill.operators.joins import salted_lookup

# Chunk size, in windows, for hashing long texts and splitting long excerpts.
PIECE_WINDOWS = 1 << 15

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_ANCHOR_SCHEMA = "text_id long, anchor long, places long, first long, end long"
_EXCERPT_FIELDS = {
    "text_id": pa.int64(),
    "offset": pa.int64(),
    "landmark": pa.int64(),
    "landmark_at": pa.int64(),
    "bytes": pa.binary(),
}


def find_candidate_excerpts(texts: DataFrame, window_size: int) -> Intermediate:
    """Return excerpts (``text_id``, ``offset``, ``bytes``) that cover every repeated window once.

    ``landmark`` is an excerpt's minimum hash, which similar excerpts share, and ``landmark_at`` is
    its position.
    """
    texts = texts.select("text_id", "bytes")

    def generate_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "bytes"):
            rows = zip(python_values(batch["text_id"]), python_values(batch["bytes"]))
            if runs := [
                chunk_runs
                for row in rows
                for chunk_runs in _anchor_runs(*row, window_size)
            ]:
                yield pa.record_batch(
                    list(np.hstack(runs)), _ANCHOR_SCHEMA.split()[::2]
                )

    def generate_excerpts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "bytes"):
            rows = zip(*map(python_values, batch.columns))
            excerpts = [
                excerpt
                for row in rows
                for excerpt in _extract_excerpts(*row, window_size)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(excerpts, pa.struct(_EXCERPT_FIELDS))
            )

    with Intermediate(texts.mapInArrow(generate_anchors, _ANCHOR_SCHEMA)) as runs:
        repeated_anchors = (
            runs.groupBy("anchor")
            .agg(F.sum("places").alias("places"))
            .where("places > 1")
        )
        candidate_runs = Intermediate(
            salted_lookup(
                runs.drop("places"),
                repeated_anchors.select("anchor"),
                ["anchor"],
                "semi",
            )
            .groupBy("text_id")
            .agg(
                *(
                    sort_array(collect_list(name)).alias(name)
                    for name in ("first", "end")
                )
            )
        )
    with candidate_runs as runs:
        schema = (
            "text_id long, offset long, landmark long, landmark_at long, bytes binary"
        )
        return Intermediate(
            texts.join(runs, "text_id").mapInArrow(generate_excerpts, schema)
        )


def _rolling_hashes(text: bytes, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position by repeatedly combining shorter substring hashes."""
    multiplier = np.uint64(_ODD_MULTIPLIER)
    hashes = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)) * multiplier
    covered = 8
    while step := min(covered, length - covered):
        hashes ^= hashes >> 31
        hashes = hashes[:-step] * multiplier + hashes[step:]
        covered = covered + step
    return hashes


def _anchor_runs(text_id: int, text: bytes, window_size: int) -> Iterator[np.ndarray]:
    """Yield runs of windows that share an anchor hash, with the anchor's occurrence count per run."""
    hashes_per_window = window_size - window_size // 2 + 1
    for offset in range(0, len(text) - window_size + 1, PIECE_WINDOWS):
        hashes = _rolling_hashes(
            text[offset : offset + PIECE_WINDOWS + window_size - 1], window_size // 2
        )
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, hashes_per_window - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        change_points = _run_bounds(minima)
        anchors = hashes[minima[change_points[:-1]] & 0xFFFFFFFF].view(np.int64)
        runs = _run_bounds(anchors)
        bounds = change_points[runs] + offset
        text_ids = np.full(len(runs) - 1, text_id)
        yield np.array(
            [
                text_ids,
                anchors[runs[:-1]],
                runs[1:] - runs[:-1],
                bounds[:-1],
                bounds[1:],
            ]
        )


def _run_bounds(values: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary.nonzero()[0]


def _extract_excerpts(
    text_id: int, text: bytes, starts: np.ndarray, ends: np.ndarray, window_size: int
) -> Iterator[tuple]:
    has_gap = starts[1:] != ends[:-1]
    for start, end in zip(
        starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]
    ):
        for offset in range(start, end, PIECE_WINDOWS):
            excerpt = text[offset : min(offset + PIECE_WINDOWS, end) + window_size - 1]
            hashes = _rolling_hashes(excerpt, window_size // 2)
            min_index = int(hashes.argmin())
            yield text_id, offset, int(hashes[min_index]) >> 1, min_index, excerpt

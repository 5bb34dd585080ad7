"""Process Arrow batches in slices to limit Python worker memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Target slice size, in bytes of text or list elements. A single larger value is never split.
SLICE_SIZE = 1 << 22


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each slice of its input."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in _iter_slices(values):
                yield func(values[row_slice])
            pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, from_arrow_type(return_type))


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of about ``SLICE_SIZE``, measured on ``column``."""
    for batch in batches:
        for row_slice in _iter_slices(batch[column]):
            yield batch[row_slice]
        pa.default_memory_pool().release_unused()


def _iter_slices(values: pa.Array) -> Iterator[slice]:
    """Return row slices of about ``SLICE_SIZE`` for a string, binary or list array.

    Struct arrays are sized by their first field, which must have one of these types.
    """
    if pa.types.is_struct(values.type):
        values = values.field(0)
    starts = np.flatnonzero(
        np.diff(_get_offsets(values)[:-1] // SLICE_SIZE, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)]))


def flatten_with_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened bytes or elements of non-null values, and their zero-based offsets."""
    offsets = _get_offsets(values)
    if pa.types.is_nested(values.type):
        return values.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def python_values(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given element offsets."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def to_list_array(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``elements`` at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _get_offsets(values: pa.Array) -> np.ndarray:
    is_large_type = values.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64 if is_large_type else np.int32
    )
    return offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)

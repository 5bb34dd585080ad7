"""Serialize whole integer arrays into rows. One row per suffix would cost 10x the space and time."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from chartmill.llm.batches import python_values

PARCEL_SCHEMA = "block long, sender long, arrays array<binary>"

_ROW_TYPE = pa.struct(
    {"block": pa.int64(), "sender": pa.int64(), "arrays": pa.list_(pa.binary())}
)
# Item size in bytes, followed by the matrix row count (0 for a vector).
_HEADER_FORMAT = "<BI"

EMPTY_ARRAY = struct.pack(_HEADER_FORMAT, 1, 0) + zstandard.compress(b"")


class Parcel(NamedTuple):
    """Vectors and matrices of non-negative integers that belong to a ``block``."""

    block: int
    arrays: list[np.ndarray]
    sender: int = -1


def flat_map_parcels(
    parcels: DataFrame, func: Callable[[Parcel], Iterable[Parcel]]
) -> DataFrame:
    """Apply ``func`` to each parcel and flatten the results."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(func(parcel))
            for batch in batches
            for parcel in from_record_batch(batch)
        )

    return parcels.mapInArrow(process_batches, PARCEL_SCHEMA)


def flat_map_blocks(
    parcels: DataFrame, func: Callable[[list[Parcel]], Iterable[Parcel]]
) -> DataFrame:
    """Apply ``func`` to each block's parcels, sorted by sender, and flatten the results."""

    def process_group(group: pa.Table) -> pa.Table:
        received = [
            parcel
            for batch in group.to_batches()
            for parcel in from_record_batch(batch)
        ]
        return pa.table(
            to_record_batch(func(sorted(received, key=lambda parcel: parcel.sender)))
        )

    return parcels.groupBy("block").applyInArrow(process_group, PARCEL_SCHEMA)


def to_record_batch(parcels: Iterable[Parcel]) -> pa.RecordBatch:
    """Serialize parcels to a record batch, compressing their arrays."""
    compress = zstandard.ZstdCompressor(level=1).compress
    rows = [
        (p.block, p.sender, [_encode_array(array, compress) for array in p.arrays])
        for p in parcels
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, _ROW_TYPE))


def from_record_batch(batch: pa.RecordBatch) -> Iterator[Parcel]:
    """Deserialize parcels from a record batch. Arrays are decoded as unsigned integers."""
    decompress = zstandard.ZstdDecompressor().decompress
    encoded = python_values(batch["arrays"].values)
    offsets = python_values(batch["arrays"].offsets)
    metadata = zip(python_values(batch["block"]), python_values(batch["sender"]))
    for (block, sender), (start, end) in zip(metadata, pairwise(offsets)):
        yield Parcel(
            block,
            [_decode_array(data, decompress) for data in encoded[start:end]],
            sender,
        )


def _encode_array(array: np.ndarray, compress: Callable) -> bytes:
    """Encode an array as byte planes, least significant first, to improve compression."""
    header = struct.pack(
        _HEADER_FORMAT, array.itemsize, len(array) if array.ndim == 2 else 0
    )
    planes = np.ascontiguousarray(array).reshape(-1, 1).view(np.uint8).T
    return header + compress(np.ascontiguousarray(planes).ravel())


def _decode_array(data: bytes, decompress: Callable) -> np.ndarray:
    itemsize, n_rows = struct.unpack_from(_HEADER_FORMAT, data)
    payload = decompress(data[struct.calcsize(_HEADER_FORMAT) :])
    planes = np.frombuffer(payload, np.uint8).reshape(itemsize, -1)
    values = np.empty(planes.shape[::-1], np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.ravel().view(f"u{itemsize}").reshape((n_rows, -1) if n_rows else -1)

"""Text fingerprints based on content-defined chunking, robust to insertions and deletions.

Text is split wherever the gear hash of the last 32 bytes has enough leading zeros, so an edit only
affects nearby boundaries. As in Xia et al., "FastCDC" (2016), the condition is stricter before the
target chunk size and looser after it, which keeps chunk sizes close to the target.

A fingerprint is a sorted, space-separated list of a text's distinct chunks. Each entry is a
16-digit hexadecimal digest immediately followed by the chunk length in decimal.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_remove,
    arrow_udf,
    coalesce,
    lit,
    split,
    substr,
    try_divide,
)

from chartmill.errors import ConfigurationError
from chartmill.llm.corpus import text_bytes

NORMAL_CHUNK_BYTES = 64

_DIGEST_DIGITS = 16
_HASH_BITS = 32
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)


def fingerprint(text: Column | str, chunk_bytes: int = NORMAL_CHUNK_BYTES) -> Column:
    """Fingerprint the full text, however long. Null or empty text yields an empty string.

    ``chunk_bytes`` must be a power of two. Chunks range from half to eight times that size, though
    the last may be shorter. The result depends only on the text, not on other rows in the batch.
    """
    if not 8 <= chunk_bytes <= 1 << 24 or chunk_bytes.bit_count() != 1:
        raise ConfigurationError(
            "The chunk size must be a power of two from 8 to 2^24."
        )

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_fingerprint(text.as_py(), chunk_bytes) for text in texts),
            pa.string(),
        )

    return arrow_udf(fingerprint_batch, "string")(text_bytes(text))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the fraction (0 to 1) of chunk bytes in ``query`` that also occur in ``reference``.

    An empty or null query fingerprint scores 1 against an empty or null reference, otherwise 0.
    """
    query_chunks = _split_fingerprint(query)
    reference_chunks = _split_fingerprint(reference)
    ratio = try_divide(
        _sum_chunk_bytes(array_intersect(query_chunks, reference_chunks)),
        _sum_chunk_bytes(query_chunks),
    )
    return coalesce(ratio, (F.size(reference_chunks) == 0).cast("double"))


def _split_fingerprint(fingerprint_col: Column | str) -> Column:
    return array_remove(split(coalesce(fingerprint_col, lit("")), " "), "")


def _sum_chunk_bytes(chunks: Column) -> Column:
    return aggregate(
        chunks,
        lit(0).cast("long"),
        lambda total, chunk: total
        + substr(chunk, lit(_DIGEST_DIGITS + 1)).cast("long"),
    )


def _compute_fingerprint(text: bytes, chunk_bytes: int) -> str:
    chunks = {
        text[start:end]
        for start, end in pairwise(find_chunk_boundaries(text, chunk_bytes))
    }
    return " ".join(
        sorted([f"{xxhash.xxh3_64_hexdigest(chunk)}{len(chunk)}" for chunk in chunks])
    )


def _gear_hashes(text: bytes) -> np.ndarray:
    """Compute ``hash = 2 * hash + gear[byte]`` at every byte, doubling the window on each pass."""
    hashes = _GEAR_TABLE.take(np.frombuffer(text, np.uint8))
    for stride in (1, 2, 4, 8, 16):
        hashes[stride:] += hashes[:-stride] << stride
    return hashes


def find_chunk_boundaries(
    text: bytes, chunk_bytes: int = NORMAL_CHUNK_BYTES
) -> Iterator[int]:
    """Yield 0, then the end offset of each chunk."""
    hashes, size = _gear_hashes(text), len(text)
    strict_boundaries, loose_boundaries = (
        [
            *(np.flatnonzero(hashes < (1 << _HASH_BITS) // divisor) + 1).tolist(),
            size + chunk_bytes,
        ]
        for divisor in (chunk_bytes * 2, chunk_bytes // 2)
    )
    yield (start := 0)
    while start < size:
        boundary = strict_boundaries[
            bisect_left(strict_boundaries, start + chunk_bytes // 2)
        ]
        if boundary >= start + chunk_bytes:
            boundary = loose_boundaries[
                bisect_left(loose_boundaries, start + chunk_bytes)
            ]
        yield (start := min(boundary, start + chunk_bytes * 8, size))

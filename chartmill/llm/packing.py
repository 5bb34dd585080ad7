"""Pack token IDs into fixed-length training sequences using best-fit decreasing bin packing.

Implements Ding et al., "Fewer Truncations Improve Language Modeling" (2024): a document is split
only if it exceeds the sequence length, and a segment tree over remaining capacities finds the
fullest sequence that fits each chunk. Chunks are partitioned by a seeded hash into shards of a few
million tokens, so they are packed in parallel and the output is also shuffled.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, octet_length

from chartmill.errors import ConfigurationError
from chartmill.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    flatten_with_offsets,
    to_list_array,
    slice_batches,
)
from chartmill.llm.bpe import ByteLevelBpe
from chartmill.llm.corpus import read_table, sanitize_text
from chartmill.session import task_slots
from chartmill.sources.scratch import create_scratch_folder

SEQUENCE_LENGTH = 2048
TEXT_BYTES_PER_SHARD = 1 << 23

# Shards with more than this many bytes of token IDs are packed in multiple batches.
_LOT_BYTES = 1 << 25

_PIECE_SCHEMA = "shard int, doc_id long, offset long, ids binary"
_SEQUENCE_SCHEMA = (
    "shard int, sequence long, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)


@dataclass(frozen=True)
class SequenceLayout:
    """Packed sequence format.

    ``end_of_text`` is the document terminator, the padding token and the largest token ID.
    """

    end_of_text: int
    length: int = SEQUENCE_LENGTH

    @property
    def dtype(self) -> np.dtype:
        """Little-endian uint16, or uint32 if token IDs or positions do not fit in 16 bits."""
        return np.dtype(
            "<u2" if max(self.end_of_text, self.length - 1) < 1 << 16 else "<u4"
        )


def pack(
    tokenized: DataFrame, layout: SequenceLayout, shards: int, seed: int = 0
) -> DataFrame:
    """Pack rows of ``doc_id`` and token ``ids`` into one row per ``shard`` and ``sequence``.

    * ``input_ids``: ``layout.length`` token IDs as bytes, padded after the first ``n_tokens``.
    * ``position_ids``: one position per token, restarting at 0 in each segment and 0 for padding.
    * ``cu_seqlens``: cumulative segment lengths starting at 0, for variable-length attention.
    * ``doc_ids`` and ``doc_offsets``: each segment's document and starting token offset within it.

    No tokens are dropped: long documents are split across sequences. Documents with null or empty
    ``ids`` are skipped, a null ``doc_id`` is preserved, and duplicate rows are each packed. Chunks
    of equal length are ordered by document and offset, so the result does not depend on how
    distinct rows are partitioned. Null or out-of-vocabulary token IDs raise an error.
    """
    token_ids = coalesce("ids", array()).cast("array<int>")
    return _pack_by_shard(tokenized, token_ids, lambda ids: ids, layout, shards, seed)


def pack_texts(
    documents: DataFrame,
    bpe: ByteLevelBpe,
    length: int = SEQUENCE_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and ``pack`` texts in one step, using one shard per ``TEXT_BYTES_PER_SHARD``."""
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    layout = SequenceLayout(bpe.end_of_text, length)
    shards = total_bytes // TEXT_BYTES_PER_SHARD + 1
    return _pack_by_shard(
        documents, sanitize_text(), bpe.codec.encode, layout, shards, seed
    )


def _pack_by_shard(
    documents: DataFrame,
    content: Column,
    tokenize: Callable[[pa.Array], pa.Array],
    layout: SequenceLayout,
    shards: int,
    seed: int,
) -> DataFrame:
    if shards < 1 or layout.length < 1:
        raise ConfigurationError(
            "Packing needs at least one shard and one token per sequence."
        )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in slice_batches(batches, "content"):
            tokenized = batch.append_column("ids", tokenize(batch["content"]))
            yield _split_documents(tokenized, layout, shards, seed, seen)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for batch in _coalesce_batches(batches):
            yield (sequences := _pack_pieces(batch, layout, next_sequence_id))
            next_sequence_id += sequences.num_rows

    inputs = documents.select(col("doc_id").cast("long"), content.alias("content"))
    chunks = inputs.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
    repartitioned = chunks.repartitionById(
        min(shards, task_slots(chunks.sparkSession)), "shard"
    )
    return repartitioned.groupBy("shard").applyInArrow(pack_shard, _SEQUENCE_SCHEMA)


def _split_documents(
    documents: pa.RecordBatch,
    layout: SequenceLayout,
    shards: int,
    seed: int,
    seen: Counter[bytes],
) -> pa.RecordBatch:
    """Split documents into chunks of at most the sequence length and assign each to a shard.

    The occurrence counts in ``seen`` salt the hash to spread duplicate rows across shards.
    """
    ids, offsets = flatten_with_offsets(documents["ids"])
    if not np.all((ids >= 0) & (ids <= layout.end_of_text)):
        raise ValueError(f"Token ids must lie between 0 and {layout.end_of_text}.")
    ids = ids.astype(layout.dtype)
    itemsize = layout.dtype.itemsize
    eot_bytes = np.array(layout.end_of_text, layout.dtype).tobytes()
    chunks = []
    for doc_id, start, end in zip(
        documents["doc_id"].to_pylist(), offsets, offsets[1:]
    ):
        if start == end:
            continue
        token_bytes = ids[start:end].tobytes() + eot_bytes
        row_hash = xxhash.xxh3_128_digest(f"{doc_id} ".encode() + token_bytes)
        seen[row_hash] += 1
        for offset in range(0, len(token_bytes) // itemsize, layout.length):
            shard = (
                xxhash.xxh3_64_intdigest(
                    row_hash + f"{seed} {seen[row_hash]} {offset}".encode()
                )
                % shards
            )
            chunk = token_bytes[offset * itemsize : (offset + layout.length) * itemsize]
            chunks.append((shard, doc_id, offset, chunk))
    fields = {
        "shard": pa.int32(),
        "doc_id": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
    }
    return pa.RecordBatch.from_struct_array(pa.array(chunks, pa.struct(fields)))


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _LOT_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_pieces(
    chunks: pa.RecordBatch, layout: SequenceLayout, start_id: int
) -> pa.RecordBatch:
    """Pack one batch of chunks into sequences numbered from ``start_id``."""
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("doc_id", "offset", "ids")]
    )
    sizes = np.diff(flatten_with_offsets(chunks["ids"])[1]) // layout.dtype.itemsize
    bins = best_fit_decreasing(sizes.tolist(), layout.length)
    order = np.concatenate(bins)
    chunks, sizes = chunks.take(order), sizes[order]
    bin_offsets = lengths_to_offsets([len(items) for items in bins])
    token_offsets = lengths_to_offsets(sizes)
    token_counts = np.diff(token_offsets[bin_offsets])

    token_mask = np.arange(layout.length) < token_counts[:, None]
    input_ids = np.full(token_mask.shape, layout.end_of_text, layout.dtype)
    input_ids[token_mask] = flatten_with_offsets(chunks["ids"])[0].view(layout.dtype)
    position_ids = np.zeros_like(input_ids)
    positions = np.arange(layout.length, dtype=layout.dtype)
    position_ids[token_mask] = np.concatenate([positions[:size] for size in sizes])
    ends = token_offsets[1:] - np.repeat(
        token_offsets[bin_offsets[:-1]], np.diff(bin_offsets)
    )
    bin_indices = np.arange(len(bins) + 1)
    return pa.record_batch(
        {
            "shard": pa.repeat(chunks["shard"][0], len(bins)),
            "sequence": bin_indices[:-1] + start_id,
            "n_tokens": token_counts.astype(np.int32),
            "input_ids": to_binary_array(
                input_ids.ravel(), bin_indices * layout.length
            ),
            "position_ids": to_binary_array(
                position_ids.ravel(), bin_indices * layout.length
            ),
            "cu_seqlens": to_list_array(
                np.insert(ends, bin_offsets[:-1], 0).astype(np.int32),
                bin_offsets + bin_indices,
            ),
            "doc_ids": to_list_array(chunks["doc_id"], bin_offsets),
            "doc_offsets": to_list_array(chunks["offset"], bin_offsets),
        }
    )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Place each item, largest first, in the fullest bin it fits. Return item indices per bin."""
    bins: list[list[int]] = []
    open_bins = _CapacitySegmentTree(capacity)
    for index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        free_space, items = open_bins.pop_tightest(sizes[index]) or (capacity, [])
        if not items:
            bins.append(items)
        items.append(index)
        if free_space > sizes[index]:
            open_bins.push(free_space - sizes[index], items)
    return bins


class _CapacitySegmentTree:
    """Segment tree of open bins, keyed by free space. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: dict[int, list[list[int]]] = defaultdict(list)

    def push(self, free_space: int, items: list[int]) -> None:
        self._bins[free_space].append(items)
        self._update(free_space)

    def pop_tightest(self, size: int) -> tuple[int, list[int]] | None:
        """Pop the best-fit bin for ``size`` as ``(free_space, items)``, or None if no bin fits."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < size)
        free_space = node - self._leaves
        items = self._bins[free_space].pop()
        self._update(free_space)
        return free_space, items

    def _update(self, free_space: int) -> None:
        tree, node = self._most, self._leaves + free_space
        tree[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def write_packed(sequences: DataFrame, folder: str) -> DataFrame:
    """Write sequences as Parquet to a new folder in a single commit, then read them back."""
    sequences.write.parquet(folder, compression="zstd")
    return sequences.sparkSession.read.schema(_SEQUENCE_SCHEMA).parquet(folder)


def as_matrix(sequences: pa.Table, column: str, layout: SequenceLayout) -> np.ndarray:
    """Decode an Arrow ``input_ids`` or ``position_ids`` column into one matrix row per sequence."""
    data, _ = flatten_with_offsets(
        sequences[column].cast(pa.large_binary()).combine_chunks()
    )
    return data.view(layout.dtype).reshape(-1, layout.length)


def packed_sequences(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and write them to ``folder`` or scratch space."""
    sequences = pack_texts(
        read_table(spark, data_dir, "documents"), ByteLevelBpe(spark)
    )
    return write_packed(
        sequences, folder or f"{create_scratch_folder(spark, 'packed')}/sequences"
    )

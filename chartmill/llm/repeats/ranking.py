"""Rank keys globally across blocks, using a sample sort over Spark's shuffle.

Each block deduplicates its keys, sends them to range partitions defined by sampled splitters, and
receives their rank codes. With more than ``MAX_WAYS`` blocks, each range spans multiple blocks and
is partitioned recursively. No task holds more than a few blocks of data, regardless of input size
or key skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, coalesce, concat, expr, lit

from chartmill.llm.batches import lengths_to_offsets
from chartmill.llm.intermediate import Intermediate
from chartmill.llm.repeats.keys import (
    Comparison,
    count_below,
    sort,
    expand_rank_codes,
    compute_rank_codes,
)
from chartmill.llm.repeats.parcels import (
    EMPTY_ARRAY,
    Parcel,
    flat_map_blocks,
    flat_map_parcels,
)
from chartmill.operators.joins import with_join_hint, lookup

MAX_WAYS = 1024

# At this sample size, the probability of a range getting _SLACK_FACTOR times its share is < 10^-40.
_SAMPLES_PER_RANGE = 64
_SLACK_FACTOR = 4
_BYTES_PER_SPLITTER = 128

Arrays = list[np.ndarray]


class Blocks(NamedTuple):
    """Materialized blocks, one parcel each. Block IDs are below ``count``, and each block yields
    at most ``capacity`` keys."""

    saved: Intermediate
    count: int
    capacity: int

    def holding(self, parcels: DataFrame) -> Blocks:
        """Materialize ``parcels`` as new blocks with the same count and capacity."""
        return self._replace(saved=Intermediate(parcels, compression="none"))


def rank_keys(
    blocks: Blocks,
    keys_of: Callable[[Arrays], Arrays],
    comparison: Comparison,
    finish: Callable[[Arrays, Arrays], Arrays],
) -> Blocks:
    """Rank keys globally, then apply ``finish`` to each block's arrays and rank codes.

    ``keys_of`` returns a block's keys, one matrix per kind. A rank code is twice the rank, plus 1
    if the key has a duplicate in any block. Ranks preserve key order but are not consecutive.
    """
    n_passes = 1
    while MAX_WAYS**n_passes < blocks.count:
        n_passes += 1
    fan_out = math.floor(blocks.count ** (1 / n_passes))
    while fan_out**n_passes < blocks.count:
        fan_out += 1
    ranks_per_range = blocks.capacity * _SLACK_FACTOR**n_passes
    dtype = np.min_scalar_type(2 * ranks_per_range * fan_out**n_passes)
    return _rank_recursively(
        blocks,
        _PartitionPass(
            keys_of, comparison, finish, blocks.count, fan_out, ranks_per_range, dtype
        ),
    )


def _rank_recursively(blocks: Blocks, step: _PartitionPass) -> Blocks:
    blocks_df = blocks.saved.rows
    splitters_df = flat_map_blocks(
        flat_map_parcels(blocks_df, step.sample), step.choose_splitters
    ).selectExpr("block AS range", "arrays AS splitters")
    joined_df = lookup(
        blocks_df.withColumn("range", expr(f"block div {step.width}")),
        with_join_hint(
            splitters_df, blocks.count // step.width * step.ways * _BYTES_PER_SPLITTER
        ),
        ["range"],
    )
    # A range with too few keys to yield a sample is not split.
    splitters = coalesce(
        "splitters", array_repeat(lit(EMPTY_ARRAY), len(step.comparison))
    )
    partitioned_df = flat_map_parcels(
        joined_df.withColumn("arrays", concat(splitters, "arrays")), step.split
    )
    if step.next_width == 1:
        return blocks.holding(
            flat_map_blocks(
                blocks_df.union(flat_map_blocks(partitioned_df, step.rank)),
                step.conclude,
            )
        )

    ranges = blocks.holding(
        flat_map_blocks(partitioned_df, lambda parcels: [_merge_parcels(parcels)])
    )
    ranges = ranges._replace(
        count=blocks.count // step.width * step.ways * step.next_width
    )
    next_step = step._replace(
        keys_of=lambda arrays: arrays[1:],
        finish=lambda arrays, codes_by_kind: [arrays[0], *codes_by_kind],
        width=step.next_width,
    )
    with ranges.saved, _rank_recursively(ranges, next_step).saved as ranked:
        return blocks.holding(
            flat_map_blocks(
                blocks_df.union(flat_map_parcels(ranked, _route_ranks_to_senders)),
                step.conclude,
            )
        )


class _PartitionPass(NamedTuple):
    """One sample sort pass, which splits each range of ``width`` blocks into ``ways`` subranges.

    Each leaf range is a single block and is allocated ``room`` ranks.
    """

    keys_of: Callable[[Arrays], Arrays]
    comparison: Comparison
    finish: Callable[[Arrays, Arrays], Arrays]
    width: int
    ways: int
    room: int
    dtype: np.dtype

    @property
    def next_width(self) -> int:
        return -(-self.width // self.ways)

    def sample(self, parcel: Parcel) -> Iterator[Parcel]:
        keys_by_kind = self.keys_of(parcel.arrays)
        rng = np.random.default_rng(parcel.block)
        sizes = [keys.shape[1] for keys in keys_by_kind]
        rate = _SAMPLES_PER_RANGE * self.ways / self.width / max(sum(sizes), 1)
        sample_indices = (
            rng.integers(size or 1, size=rng.poisson(size * rate)) for size in sizes
        )
        samples = [
            keys[:, indices] for keys, indices in zip(keys_by_kind, sample_indices)
        ]
        if any(keys.size for keys in samples):
            yield Parcel(parcel.block // self.width, samples, parcel.block)

    def choose_splitters(self, samples: list[Parcel]) -> Iterator[Parcel]:
        keys_by_kind = _merge_parcels(samples).arrays[1:]
        order = np.argsort(
            np.concatenate(compute_rank_codes(keys_by_kind, self.comparison)),
            kind="stable",
        )
        is_splitter = np.zeros(len(order), bool)
        is_splitter[order[np.arange(1, self.ways) * len(order) // self.ways]] = True
        masks = np.split(
            is_splitter, np.cumsum([keys.shape[1] for keys in keys_by_kind])
        )
        yield Parcel(
            samples[0].block, [keys[:, mask] for keys, mask in zip(keys_by_kind, masks)]
        )

    def split(self, parcel: Parcel) -> Iterator[Parcel]:
        fields = self.comparison
        splitters = parcel.arrays[: len(fields)]
        arrays = parcel.arrays[len(fields) :]
        partitions = []
        for kind, sorted_keys in enumerate(map(sort, self.keys_of(arrays))):
            keys = sorted_keys.keys.compress(sorted_keys.is_new, axis=1)
            split_points = [
                split_point
                for other_kind, bounds in enumerate(splitters)
                if bounds.size
                for split_point in count_below(
                    keys, fields[kind][other_kind], bounds[fields[other_kind][kind]]
                )
            ]
            partitions.append(np.split(keys, sorted(split_points), axis=1))
        range_id, block_offset = divmod(parcel.block, self.width)
        for subrange_id, keys_by_kind in enumerate(
            zip(*partitions), range_id * self.ways
        ):
            if any(keys.size for keys in keys_by_kind):
                yield Parcel(
                    subrange_id * self.next_width + block_offset // self.ways,
                    keys_by_kind,
                    parcel.block,
                )

    def rank(self, parcels: list[Parcel]) -> Iterator[Parcel]:
        block, (sender_counts, *keys_by_kind), _ = _merge_parcels(parcels)
        if sum(keys.shape[1] for keys in keys_by_kind) > self.room:
            raise RuntimeError(
                "The sample left a range with more keys than it has ranks."
            )
        base_code = 2 * block * self.room
        codes_by_kind = [
            codes.astype(self.dtype) + base_code
            for codes in compute_rank_codes(keys_by_kind, self.comparison)
        ]
        return _route_ranks_to_senders(Parcel(block, [sender_counts, *codes_by_kind]))

    def conclude(self, parcels: list[Parcel]) -> Iterator[Parcel]:
        (block, arrays, _), *replies = parcels
        codes_by_kind = []
        for kind, keys in enumerate(self.keys_of(arrays)):
            received_codes = [
                np.zeros(0, self.dtype),
                *(reply.arrays[kind] for reply in replies),
            ]
            codes_by_kind.append(
                expand_rank_codes(sort(keys), np.concatenate(received_codes))
            )
        yield Parcel(block, self.finish(arrays, codes_by_kind))


def _merge_parcels(parcels: list[Parcel]) -> Parcel:
    """Merge parcels into one: a table of key counts by sender and kind, followed by all the keys."""
    sender_counts = np.array(
        [[p.sender, *(keys.shape[1] for keys in p.arrays)] for p in parcels]
    )
    keys_by_kind = [
        np.hstack(parts) for parts in zip(*(parcel.arrays for parcel in parcels))
    ]
    return Parcel(parcels[0].block, [sender_counts.T, *keys_by_kind])


def _route_ranks_to_senders(ranked: Parcel) -> Iterator[Parcel]:
    """Route rank codes back to the blocks that sent the corresponding keys."""
    (senders, *sizes), *codes_by_kind = ranked.arrays
    parts = [
        np.split(codes, lengths_to_offsets(lengths)[1:-1])
        for codes, lengths in zip(codes_by_kind, sizes)
    ]
    return (
        Parcel(sender, codes, ranked.block)
        for sender, *codes in zip(senders.tolist(), *parts)
    )

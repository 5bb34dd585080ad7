"""Sort and rank keys within a single task. Each key is a column of an unsigned integer matrix.

There may be several kinds of key, each with its own matrix. For each pair of kinds, a
``Comparison`` specifies which fields of the first kind are compared against the second.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

Comparison = Sequence[Sequence[Sequence[int] | slice]]
BY_ALL_FIELDS: Comparison = [[slice(None)]]


class SortedKeys(NamedTuple):
    """Sorted ``keys``, their original indices, and a mask of keys that differ from the previous."""

    keys: np.ndarray
    origins: np.ndarray
    is_new: np.ndarray


def sort(keys: np.ndarray) -> SortedKeys:
    """Sort keys lexicographically by their fields."""
    if not keys.shape[1]:
        return SortedKeys(keys, np.zeros(0, np.int64), np.zeros(0, bool))
    field_mins = keys.min(axis=1)
    bit_widths = [int(span).bit_length() for span in keys.max(axis=1) - field_mins]
    return _sort_within_runs(
        keys, np.zeros(keys.shape[1], np.uint64), field_mins, bit_widths
    )


def _sort_within_runs(
    keys: np.ndarray,
    packed: np.ndarray,
    field_mins: np.ndarray,
    remaining_bits: list[int],
) -> SortedKeys:
    """Sort each run by the ``remaining_bits`` of each field. ``packed`` initially holds run IDs.

    The run ID, as many key bits as fit and the key's index are packed into one 64-bit word, which
    NumPy sorts many times faster than multiple fields. Only runs that still contain different keys
    are sorted recursively.
    """
    index_bits = len(packed).bit_length()
    free_bits = 64 - index_bits - int(packed[-1]).bit_length()
    for field, width in enumerate(remaining_bits):
        if n_bits := min(width, free_bits):
            free_bits, remaining_bits[field] = free_bits - n_bits, width - n_bits
            packed <<= n_bits
            packed |= ((keys[field] - field_mins[field]) >> remaining_bits[field]) & (
                (1 << n_bits) - 1
            )
    packed <<= index_bits
    packed |= np.arange(len(packed), dtype=np.uint64)
    packed.sort()
    origins = (packed & ((1 << index_bits) - 1)).view(np.int64)
    packed >>= index_bits
    keys = keys.take(origins, axis=1)
    is_new = np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
    is_run_start = np.concatenate([[True], packed[1:] != packed[:-1]])
    if len(collisions := np.flatnonzero(is_new > is_run_start)):
        run_ids = np.cumsum(is_run_start, dtype=np.int32)
        needs_sort = np.zeros(run_ids[-1] + 1, bool)
        needs_sort[run_ids[collisions]] = True
        unresolved = np.flatnonzero(needs_sort.take(run_ids))
        unresolved_run_ids = np.cumsum(is_run_start[unresolved], dtype=np.uint64)
        refined = _sort_within_runs(
            keys.take(unresolved, axis=1),
            unresolved_run_ids,
            field_mins,
            remaining_bits,
        )
        origins[unresolved], is_new[unresolved] = (
            origins[unresolved][refined.origins],
            refined.is_new,
        )
        for field, values in zip(keys, refined.keys):
            field[unresolved] = values
    return SortedKeys(keys, origins, is_new)


def compute_rank_codes(
    keys_by_kind: Sequence[np.ndarray], comparison: Comparison
) -> list[np.ndarray]:
    """Return each key's rank code: twice the number of smaller keys, plus 1 if it has a duplicate.

    Keys of different kinds cannot all be sorted at once, so the kinds are merged pairwise.
    """
    if len(keys_by_kind) == 1:
        sorted_keys = sort(keys_by_kind[0])
        return [
            _restore_order(
                sorted_keys,
                2 * _run_starts(sorted_keys) + _equals_neighbour(sorted_keys),
            )
        ]
    doubled_ranks = [np.zeros(keys.shape[1], np.int32) for keys in keys_by_kind]
    tie_flags = [np.zeros(keys.shape[1], np.int32) for keys in keys_by_kind]
    seen_kinds: set[int] = set()
    for a, b in combinations(range(len(keys_by_kind)), 2):
        size_a = keys_by_kind[a].shape[1]
        merged = sort(
            np.hstack(
                [keys_by_kind[a][comparison[a][b]], keys_by_kind[b][comparison[b][a]]]
            )
        )
        # Count smaller keys of the same kind only in that kind's first merge.
        is_a = merged.origins < size_a
        n_smaller = _run_starts(merged)
        n_smaller_a = (np.cumsum(is_a, dtype=np.int32) - is_a).take(n_smaller)
        already_counted = np.where(
            is_a,
            n_smaller_a * (a in seen_kinds),
            (n_smaller - n_smaller_a) * (b in seen_kinds),
        )
        pair_codes = _restore_order(
            merged, 2 * (n_smaller - already_counted) + _equals_neighbour(merged)
        )
        for kind, codes in ((a, pair_codes[:size_a]), (b, pair_codes[size_a:])):
            doubled_ranks[kind] += codes & ~1
            tie_flags[kind] |= codes & 1
        seen_kinds |= {a, b}
    return [ranks + flags for ranks, flags in zip(doubled_ranks, tie_flags)]


def _run_starts(sorted_keys: SortedKeys) -> np.ndarray:
    return np.maximum.accumulate(
        np.arange(len(sorted_keys.is_new), dtype=np.int32) * sorted_keys.is_new
    )


def _equals_neighbour(sorted_keys: SortedKeys) -> np.ndarray:
    return ~(sorted_keys.is_new & np.roll(sorted_keys.is_new, -1))


def _restore_order(sorted_keys: SortedKeys, values: np.ndarray) -> np.ndarray:
    restored = np.empty_like(values)
    restored[sorted_keys.origins] = values
    return restored


def expand_rank_codes(
    sorted_keys: SortedKeys, distinct_codes: np.ndarray
) -> np.ndarray:
    """Expand the rank codes of the sorted distinct keys to all keys, in their original order."""
    sorted_codes = distinct_codes.take(np.cumsum(sorted_keys.is_new) - 1)
    return _restore_order(sorted_keys, sorted_codes | _equals_neighbour(sorted_keys))


def count_below(
    keys: np.ndarray, fields: Sequence[int] | slice, bounds: np.ndarray
) -> np.ndarray:
    """Count the sorted keys below each bound by binary search, comparing only ``fields``."""
    counts = np.zeros(bounds.shape[1], np.int64)
    bound_indices = np.arange(bounds.shape[1])
    for bit in reversed(range(keys.shape[1].bit_length())):
        probe_counts = np.minimum(counts + (1 << bit), keys.shape[1])
        probe_keys = keys[:, probe_counts - 1][fields]
        first_mismatch = (probe_keys != bounds).argmax(axis=0)
        counts = np.where(
            (probe_keys < bounds)[first_mismatch, bound_indices], probe_counts, counts
        )
    return counts
